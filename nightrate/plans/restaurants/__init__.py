"""Location features for listings, derived from nearby restaurants."""
