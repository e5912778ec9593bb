"""Report scope: selection of days, beds, roles and staff, and the stays that match them."""
