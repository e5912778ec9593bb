"""Data quality checks for issues that make reports double-count, drop or misattribute stays."""
