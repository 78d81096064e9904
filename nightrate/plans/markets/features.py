"""Build the feature tables of all markets together, fitting each market independently.

The steps and their order match ``plans.features.table``. Fitted parameters are kept in DataFrames
with one row per market, which are joined back to the listings and never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from nightrate.functions.aggregates import clamped_mean
from nightrate.functions.sql import literal
from nightrate.operators.columns import aggregate, with_columns, select_columns
from nightrate.operators.encoding import get_top_values, value_counts
from nightrate.operators.imputation import fit_fills_by_group
from nightrate.operators.joins import SizedFrame, lookup_join, measure
from nightrate.operators.splitting import IS_TRAIN, SplitShares
from nightrate.plans.features.catalog import LISTING_NUMERIC_FEATURES, ROW_KEY
from nightrate.plans.features.categories import (
    LUMPED_COLUMNS,
    NOMINAL_COLUMNS,
    recode_with_conditions,
)
from nightrate.plans.features.own import listing_feature_columns
from nightrate.plans.features.seasons import attach_seasons, expand_seasons
from nightrate.plans.features.table import RESTAURANT_MEAN_COLUMNS, SOURCE_TEXT_COLUMNS
from nightrate.plans.listings.columns import MEAN_IMPUTED_COLUMNS, MODE_IMPUTED_COLUMNS
from nightrate.plans.listings.transforms import clean_and_split
from nightrate.plans.pricing.dataset import PipelineInputs
from nightrate.runtime import run_concurrently, materialize_columns

MARKET_COLUMN = "market"


@dataclass(frozen=True)
class MarketFeatures:
    """Feature ``rows`` with their market, and the fitted parameters (``recipes``) per market.

    ``recipes`` has one row for each market with training data, holding the ``fills``, the
    ``price_bounds``, the most frequent categories (``kept``) and all one-hot encoded ``categories``.
    """

    rows: DataFrame
    recipes: DataFrame


def build_market_features(
    inputs: PipelineInputs, shares: SplitShares
) -> MarketFeatures:
    """Build features for listings with a non-null market, sharing calendar and restaurant data."""
    spark = inputs.workspace.spark
    settings = inputs.settings
    listings = _build_shared_features(inputs, shares)

    train_df = listings.filter(IS_TRAIN)
    margin = f"{literal(float(settings.outlier_deviations))} * stddev_samp(price)"
    mean = clamped_mean("price")
    bounds_expr = f"{mean} - {margin} AS lower, {mean} + {margin} AS upper"
    listing_fills, bounds = run_concurrently(
        spark,
        lambda: measure(
            fit_fills_by_group(
                train_df, MARKET_COLUMN, MEAN_IMPUTED_COLUMNS, MODE_IMPUTED_COLUMNS
            )
        ),
        lambda: measure(
            aggregate(train_df, MARKET_COLUMN, price_bounds=f"struct({bounds_expr})")
        ),
    )
    is_within_bounds = "price BETWEEN price_bounds.lower AND price_bounds.upper"
    trimmed_df = lookup_join(listings, bounds, MARKET_COLUMN).filter(
        f"{is_within_bounds} OR NOT {IS_TRAIN}"
    )
    trimmed_df = materialize_columns(
        _apply_market_fills(trimmed_df.drop("price_bounds"), listing_fills)
    )

    seasonal_train_df = expand_seasons(trimmed_df.filter(IS_TRAIN))
    top_values = get_top_values(
        seasonal_train_df, LUMPED_COLUMNS, settings.kept_categories, by=[MARKET_COLUMN]
    )
    occupancy_fills, restaurant_fills, top_categories = run_concurrently(
        spark,
        lambda: measure(
            fit_fills_by_group(
                trimmed_df.filter(IS_TRAIN), MARKET_COLUMN, ["occupancy"]
            )
        ),
        lambda: measure(
            fit_fills_by_group(
                seasonal_train_df, MARKET_COLUMN, RESTAURANT_MEAN_COLUMNS
            )
        ),
        lambda: measure(
            aggregate(
                top_values,
                MARKET_COLUMN,
                kept=_collect_categories_by_column(LUMPED_COLUMNS),
            )
        ),
    )
    imputed_df = lookup_join(
        _apply_market_fills(
            _apply_market_fills(trimmed_df, occupancy_fills), restaurant_fills
        ),
        top_categories,
        MARKET_COLUMN,
    )
    keep_conditions = {
        name: f"array_contains(kept.{name}, {name})" for name in LUMPED_COLUMNS
    }
    columns = [
        MARKET_COLUMN,
        *ROW_KEY,
        "split",
        *NOMINAL_COLUMNS,
        *LISTING_NUMERIC_FEATURES,
        "price",
    ]
    seasonal_df = expand_seasons(recode_with_conditions(imputed_df, keep_conditions))
    features_df = materialize_columns(select_columns(seasonal_df, columns))

    category_counts = value_counts(
        features_df.filter(IS_TRAIN), NOMINAL_COLUMNS, by=[MARKET_COLUMN]
    )
    categories = aggregate(
        category_counts,
        MARKET_COLUMN,
        categories=_collect_categories_by_column(NOMINAL_COLUMNS),
    )
    fills = _join_on_market(
        [
            lookup.rows.select(MARKET_COLUMN, "fills.*")
            for lookup in (listing_fills, occupancy_fills, restaurant_fills)
        ]
    )
    fills = fills.selectExpr(
        MARKET_COLUMN, f"struct(* EXCEPT ({MARKET_COLUMN})) AS fills"
    )
    return MarketFeatures(
        features_df,
        _join_on_market([fills, bounds.rows, top_categories.rows, categories]),
    )


def _build_shared_features(inputs: PipelineInputs, shares: SplitShares) -> DataFrame:
    """Clean and split the listings, and add the features that need no per-market fitting."""
    settings = inputs.settings
    market_listings = inputs.listings.filter(f"{MARKET_COLUMN} IS NOT NULL")
    cleaned_df = clean_and_split(
        with_columns(market_listings, _market=MARKET_COLUMN), shares, settings
    )
    features_df = with_columns(cleaned_df, **listing_feature_columns(settings)).drop(
        *SOURCE_TEXT_COLUMNS
    )
    enriched_df = attach_seasons(
        inputs.surroundings.enrich(features_df), inputs.calendar, settings
    )
    return materialize_columns(enriched_df.withColumnRenamed("_market", MARKET_COLUMN))


def _apply_market_fills(df: DataFrame, fills: SizedFrame) -> DataFrame:
    columns = fills.rows.schema["fills"].dataType.names
    fill_exprs = {name: f"coalesce({name}, fills.{name})" for name in columns}
    return with_columns(lookup_join(df, fills, MARKET_COLUMN), **fill_exprs).drop(
        "fills"
    )


def _collect_categories_by_column(columns: Sequence[str]) -> str:
    """Return an aggregate expression that collects each column's sorted categories in a struct."""
    field_template = (
        "sort_array(collect_list(IF(column_name = '{0}', category, NULL))) AS {0}"
    )
    return f"struct({', '.join(map(field_template.format, columns))})"


def _join_on_market(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, MARKET_COLUMN, "left"), dfs)
