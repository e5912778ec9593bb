"""Warehouse readers and output writers."""
