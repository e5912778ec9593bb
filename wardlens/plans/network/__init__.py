"""Graph analyses of staff contacts and movement between locations."""
