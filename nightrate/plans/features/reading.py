"""Compute feature engineering stages from a data directory, without saving them for later runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.splitting import SplitShares
from nightrate.plans.features.seasons import attach_seasons
from nightrate.plans.features.table import EngineeredFeatures, engineer
from nightrate.plans.listings.transforms import prepare_listings
from nightrate.plans.restaurants.transforms import RestaurantEnricher
from nightrate.settings import Settings
from nightrate.sources.inputs import read_table


def read_engineered(
    spark: SparkSession, data_dir: str, split_shares: SplitShares, settings: Settings
) -> EngineeredFeatures:
    """Read the listings, calendar and restaurants from ``data_dir`` and engineer features."""
    listings, calendar, restaurants = (
        read_table(spark, data_dir, name)
        for name in ("listings", "calendar", "restaurants")
    )
    enricher = RestaurantEnricher(restaurants, settings.radius_km)
    return engineer(listings, calendar, enricher, split_shares, settings)


def read_with_seasons(
    spark: SparkSession,
    data_dir: str,
    split_shares: SplitShares,
    settings: Settings,
    only: Sequence[str],
) -> DataFrame:
    """Read the selected listing columns, remove outliers and join occupancy and seasonal prices."""
    prepared = prepare_listings(
        read_table(spark, data_dir, "listings"), split_shares, settings, only
    )
    return attach_seasons(
        prepared.trimmed, read_table(spark, data_dir, "calendar"), settings
    )
