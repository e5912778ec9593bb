"""Approximate metrics with stated error bounds, computed from fixed-size sketches."""
