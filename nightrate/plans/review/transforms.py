"""Transforms for price audits, comparable listings and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from nightrate.functions.parsing import money
from nightrate.functions.sql import all_not_null
from nightrate.models.selection import CrossFittedModels
from nightrate.operators.columns import with_columns, project
from nightrate.operators.drift import compute_feature_drift
from nightrate.operators.encoding import Categories
from nightrate.operators.ordering import with_rank
from nightrate.operators.spatial import AXES, add_ecef_coordinates, nearest_join
from nightrate.operators.splitting import IS_TRAIN
from nightrate.plans.features import catalog
from nightrate.plans.features.categories import NOMINAL_COLUMNS
from nightrate.plans.listings.transforms import clean
from nightrate.runtime import materialize

# Join key for comparables: listings must match on all of these columns.
COMPARABLE_KEY = ("room_type", "accommodates")


def compute_price_excess(
    listings: DataFrame,
    features: DataFrame,
    categories: Categories,
    models: CrossFittedModels,
) -> DataFrame:
    """Compute asking price minus the winter weekday prediction for each row of ``features``.

    The prediction is null if a feature is missing. ``rank`` orders each market (including the null
    market) by descending excess, breaking ties by id; it is null when the excess is null.
    """
    baseline_df = with_columns(materialize(features), summer="0", weekend="0")
    packed_df = catalog.pack(
        baseline_df,
        categories,
        "id",
        is_complete=all_not_null(catalog.LISTING_NUMERIC_FEATURES),
    )
    predictions = project(
        models.predict(packed_df),
        "id",
        "fold",
        prediction="IF(is_complete, prediction, NULL)",
    )
    prices = project(listings, "id", "market", price=money("price"))
    excess_df = materialize(
        with_columns(prices.join(predictions, "id"), excess="price - prediction")
    )
    ranked_df = with_rank(
        excess_df, [desc_nulls_last("excess"), "id"], within=["market"]
    )
    output_columns = ("id", "market", "fold", "price", "prediction", "excess")
    return project(ranked_df, *output_columns, rank="IF(excess IS NULL, NULL, rank)")


def compute_listing_drift(features: DataFrame, new_features: DataFrame) -> DataFrame:
    """Run ``compute_feature_drift`` between the training listings and transformed new listings."""
    train_df = features.filter(f"{IS_TRAIN} AND summer = 0 AND weekend = 0")
    drift_df = compute_feature_drift(
        train_df, new_features, catalog.LISTING_NUMERIC_FEATURES, NOMINAL_COLUMNS
    )
    return drift_df.withColumnsRenamed(
        {"n_known": "n_train", "known_mean": "train_mean"}
    )


def find_comparables(
    new_listings: DataFrame, listings: DataFrame, count: int, radius_km: float
) -> DataFrame:
    """Find the ``count`` nearest valid, priced comparables for each distinct raw new listing.

    A republished listing is never matched to itself. A listing produces no rows if it lacks
    coordinates, room type or size, or has no comparables within the radius.
    """
    distinct_df = new_listings.select(
        "id", "latitude", "longitude", *COMPARABLE_KEY
    ).distinct()
    query_points = add_ecef_coordinates(distinct_df, "latitude", "longitude").select(
        "id", *AXES, *COMPARABLE_KEY
    )
    priced_df = add_ecef_coordinates(
        clean(listings).filter("price IS NOT NULL"), "latitude", "longitude"
    )
    candidates = project(priced_df, *AXES, *COMPARABLE_KEY, "price", comparable_id="id")
    nearest_df = nearest_join(
        query_points,
        candidates,
        count,
        radius_km,
        ("id", "comparable_id"),
        COMPARABLE_KEY,
    )
    median_expr = "median(price) OVER (PARTITION BY id)"
    return project(
        nearest_df,
        "id",
        "rank",
        "comparable_id",
        "km",
        "price",
        median_price=median_expr,
    )
