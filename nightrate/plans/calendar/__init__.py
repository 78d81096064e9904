"""Nightly availability and prices: cleaning, occupancy, seasonality and snapshot merging."""
