"""Hourly and visit detail reports for a single request, the full history or a request log."""
