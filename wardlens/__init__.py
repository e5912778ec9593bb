"""Presence and visit analytics for hospital wards, on Apache Spark."""
