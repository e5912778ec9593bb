"""Presence analyses for identified staff, at one-second resolution."""
