"""Restaurant ratings and price levels, aggregated by zipcode and within a radius."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from nightrate.operators.columns import aggregate, with_columns, project
from nightrate.operators.joins import SizedFrame, lookup_join, measure
from nightrate.operators.spatial import (
    RadiusIndex,
    approximate_radius_totals,
    add_ecef_coordinates,
)

ZIPCODE_FEATURES = ("avg_rating_per_zipcode", "avg_prices_per_zipcode")
RADIUS_FEATURES = ("avg_rating_radius", "avg_prices_radius", "restaurants_radius")

_RATING_TOTALS = {"n_rated": "count(rating)", "rating_sum": "sum(rating)"}
_PRICE_TOTALS = {"n_priced": "count(prices)", "prices_sum": "sum(prices)"}


def compute_zipcode_stats(restaurants: DataFrame) -> DataFrame:
    """Compute the restaurant count, mean rating and mean price level per zipcode."""
    return aggregate(
        restaurants.filter("zipcode IS NOT NULL"),
        "zipcode",
        n_restaurants="count(*)",
        avg_rating_per_zipcode="avg(rating)",
        avg_prices_per_zipcode="avg(prices)",
    )


def locate_listings(listings: DataFrame) -> DataFrame:
    """Return listing ids with ECEF coordinates for a radius search."""
    return add_ecef_coordinates(listings, "latitude", "longitude").select(
        "id", "x", "y", "z"
    )


class RestaurantEnricher:
    """Adds restaurant features to listings, using lookups that are built lazily and reused."""

    def __init__(self, restaurants: DataFrame, radius_km: float):
        self.restaurants = restaurants
        self.radius_km = radius_km

    def add_zipcode_features(self, listings: DataFrame) -> DataFrame:
        """Join zipcode averages to ``listings``; they are null for zipcodes without restaurants."""
        return lookup_join(listings, self.zipcodes, "zipcode")

    def radius_features(self, listings: DataFrame) -> DataFrame:
        """Compute nearby restaurants' mean rating, mean price level and rated count per ``id``."""
        return project(
            self._index.totals(locate_listings(listings), "id"),
            "id",
            avg_rating_radius="try_divide(rating_sum, n_rated)",
            avg_prices_radius="try_divide(prices_sum, n_priced)",
            restaurants_radius="coalesce(n_rated, 0)",
        )

    def enrich(self, listings: DataFrame) -> DataFrame:
        """Add zipcode and radius features to ``listings``, which must have one row per id."""
        radius_df = self.radius_features(listings)
        return self.add_zipcode_features(listings).join(radius_df, "id", "left")

    @cached_property
    def zipcodes(self) -> SizedFrame:
        """The lookup table of mean rating and price level per zipcode."""
        return measure(compute_zipcode_stats(self.restaurants).drop("n_restaurants"))

    @cached_property
    def _index(self) -> RadiusIndex:
        restaurant_points = add_ecef_coordinates(self.restaurants, "lat", "lon")
        return RadiusIndex(
            restaurant_points, self.radius_km, _RATING_TOTALS | _PRICE_TOTALS
        )


def count_nearby_changes(
    listings: DataFrame, old_df: DataFrame, new_df: DataFrame, radius_km: float
) -> DataFrame:
    """Count nearby restaurants added and removed between ``old_df`` and ``new_df``, per ``id``.

    Rows are compared exactly on all columns, so an updated restaurant is both removed and added.
    """
    signed_df = with_columns(new_df, _sign="1").unionByName(
        with_columns(old_df, _sign="-1")
    )
    diff_df = aggregate(signed_df, *new_df.columns, _more="sum(_sign)").filter(
        "_more != 0"
    )
    count_aggs = {
        "n_added": "sum(greatest(_more, 0))",
        "n_removed": "sum(greatest(-_more, 0))",
    }
    index = RadiusIndex(
        add_ecef_coordinates(diff_df, "lat", "lon"), radius_km, count_aggs
    )
    totals = index.totals(locate_listings(listings), "id")
    return project(
        totals, "id", **{name: f"coalesce({name}, 0)" for name in count_aggs}
    )


def estimate_nearby_restaurants(
    listings: DataFrame, restaurants: DataFrame, radius_km: float, tolerance_km: float
) -> DataFrame:
    """Estimate the count and mean rating of rated restaurants within ``radius_km``, per ``id``."""
    rated_points = add_ecef_coordinates(
        restaurants.filter("rating IS NOT NULL"), "lat", "lon"
    )
    listing_points = locate_listings(listings)
    return project(
        approximate_radius_totals(
            listing_points, rated_points, radius_km, tolerance_km, _RATING_TOTALS
        ),
        "id",
        approx_restaurants="coalesce(n_rated, 0)",
        approx_rating="try_divide(rating_sum, n_rated)",
    )
