"""Data profiling and data quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.columns import union_with_label
from nightrate.operators.profiling import estimate_distinct_counts, require_empty
from nightrate.operators.splitting import TRAIN_VALIDATION_TEST_SHARES, assign_split
from nightrate.plans.calendar.transforms import find_unreadable_rows
from nightrate.plans.features.reading import read_engineered
from nightrate.plans.features.seasons import attach_seasons
from nightrate.plans.listings.transforms import prepare_listings, find_unusable_listings
from nightrate.plans.quality import transforms
from nightrate.plans.quality.stages import stage_counts, stage_nulls
from nightrate.runtime import materialize
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources.inputs import read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the type and the populated and missing value counts of each raw column."""
    table_names = ("listings", "calendar", "restaurants")
    return transforms.profile_tables(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of the raw columns to spot constant or high-cardinality ones."""
    table_names = ("listings", "calendar")
    estimates = {
        name: estimate_distinct_counts(read_table(spark, data_dir, name))
        for name in table_names
    }
    return union_with_label("table_name", estimates)


def preview_listings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first listings ordered by id, regardless of the table's physical layout."""
    return transforms.first_listings(read_table(spark, data_dir, "listings"), count)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct scrape dates, and room types of listings with a bedroom but no bathroom."""
    return transforms.run_spot_checks(read_table(spark, data_dir, "listings"))


def zero_room_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings with zero bathrooms or bedrooms, to assess which zeros are missing values."""
    return transforms.find_zero_room_listings(read_table(spark, data_dir, "listings"))


def invalid_listing_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Every listing value that cannot be read; in a strict run, the first one is an error."""
    invalid_df = transforms.invalid_values(read_table(spark, data_dir, "listings"))
    if settings.strict:
        require_empty(invalid_df, "Some listing values cannot be read")
    return invalid_df


def dropped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings dropped during cleaning, with the reason for each."""
    return find_unusable_listings(read_table(spark, data_dir, "listings"))


def unreadable_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar rows whose date or price cannot be read, and how often each one came."""
    return find_unreadable_rows(read_table(spark, data_dir, "calendar"))


def calendar_invariants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that nights are priced if and only if available; in strict mode, fail on violations."""
    results = transforms.count_rule_violations(read_table(spark, data_dir, "calendar"))
    if settings.strict:
        results = materialize(results)
        require_empty(results.filter("NOT passed"), "The calendar breaks its rules")
    return results


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listings with the calendar to find missing, unpriced or repeated captures."""
    listings = read_table(spark, data_dir, "listings")
    return transforms.compute_calendar_coverage(
        listings, read_table(spark, data_dir, "calendar")
    )


def null_counts_by_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count nulls per column and split after cleaning, imputation and feature engineering."""
    engineered = read_engineered(
        spark, data_dir, TRAIN_VALIDATION_TEST_SHARES, settings
    )
    return stage_nulls(engineered.prepared, engineered.rows)


def stage_row_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows and listings per split at each stage of the feature pipeline."""
    listings = read_table(spark, data_dir, "listings")
    calendar = read_table(spark, data_dir, "calendar")
    prepared = prepare_listings(
        listings, TRAIN_VALIDATION_TEST_SHARES, settings, only=()
    )
    raw_df = assign_split(
        listings, "id", TRAIN_VALIDATION_TEST_SHARES, settings.split_seed
    )
    seasonal_df = attach_seasons(prepared.trimmed, calendar, settings)
    return stage_counts(raw_df, prepared, seasonal_df, TRAIN_VALIDATION_TEST_SHARES)
