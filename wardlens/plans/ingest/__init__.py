"""Ingestion of exports, late-arriving events and staff changes into the warehouse."""
