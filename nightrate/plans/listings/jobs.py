"""Jobs that clean, split and impute the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.columns import project
from nightrate.operators.imputation import apply_fills, compute_fill_table
from nightrate.operators.splitting import (
    IS_TRAIN,
    TRAIN_VALIDATION_TEST_SHARES,
    TRAIN_TEST_SHARES,
    fold_number,
    split_name,
)
from nightrate.plans.listings import columns
from nightrate.plans.listings.transforms import (
    clean,
    clean_and_split,
    fit_listing_fills,
)
from nightrate.plans.quality.transforms import invalid_values
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources.inputs import read_table
from nightrate.sources.workspace import Workspace


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the usable listings, with flag, money and percentage columns parsed as numbers.

    Unparseable values become null and are reported in ``reports/invalid_values``.
    """
    listings = read_table(spark, data_dir, "listings")
    Workspace(spark, output_dir).report(
        "invalid_values", invalid_values(listings), settings.strict
    )
    return clean(listings)


def split_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each listing a two-way split, three-way split and fold, deterministically by id."""
    return project(
        read_table(spark, data_dir, "listings"),
        "id",
        split=split_name("id", TRAIN_TEST_SHARES, settings.split_seed),
        split3=split_name("id", TRAIN_VALIDATION_TEST_SHARES, settings.split_seed),
        fold=fold_number("id", settings.n_folds),
    )


def fit_fill_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each imputed column's training mean or mode and save them as ``fill_values``."""
    cleaned_df = clean_and_split(
        read_table(spark, data_dir, "listings"), TRAIN_TEST_SHARES, settings
    )
    fills = compute_fill_table(
        cleaned_df.filter(IS_TRAIN),
        columns.MEAN_IMPUTED_COLUMNS,
        columns.MODE_IMPUTED_COLUMNS,
    )
    return Workspace(spark, output_dir).save("fill_values", fills)


def split_and_impute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split cleaned listings into train and test, imputing nulls from training statistics only."""
    cleaned_df = clean_and_split(
        read_table(spark, data_dir, "listings"), TRAIN_TEST_SHARES, settings
    )
    return apply_fills(cleaned_df, fit_listing_fills(cleaned_df))
