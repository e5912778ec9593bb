"""Jobs that build the visit table and analyze visits and the sessionization rule."""
