"""Reusable ``DataFrame -> DataFrame`` transformations that take column names and read no tables."""
