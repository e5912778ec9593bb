"""Jobs that measure bedside care coverage and staff time allocation."""
