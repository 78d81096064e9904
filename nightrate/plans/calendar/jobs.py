"""Job entry points for the daily calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.plans.calendar import transforms
from nightrate.plans.calendar.captures import LatestCalendar, detect_changes
from nightrate.runtime import map_concurrently
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources.inputs import read_table
from nightrate.sources.tables import Table
from nightrate.sources.workspace import Workspace


def clean_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the calendar, impute missing prices with the listing mean and drop unpriced listings.

    ``reports/unreadable_nights`` holds the raw rows rejected for an invalid date, and those
    whose price could not be parsed and is treated as missing.
    """
    cleaned_df, invalid_df = transforms.clean_and_audit(
        read_table(spark, data_dir, "calendar")
    )
    Workspace(spark, output_dir).report(
        "unreadable_nights", invalid_df, settings.strict
    )
    return cleaned_df


def calendar_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned calendar with weekday, month, week, weekend and summer features."""
    cleaned_df = transforms.clean(read_table(spark, data_dir, "calendar"))
    return transforms.add_date_features(cleaned_df, settings.summer_weeks)


def listing_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's night count, availability rate and mean asking price."""
    return transforms.compute_occupancy(read_table(spark, data_dir, "calendar"))


def period_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listing's mean price by summer and weekend period, with an outlier flag."""
    calendar = read_table(spark, data_dir, "calendar")
    return transforms.unpivot_periods(
        transforms.compute_listing_seasons(calendar, settings.summer_weeks)
    )


def avg_price_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean nightly price for each date."""
    return transforms.compute_daily_prices(read_table(spark, data_dir, "calendar"))


def avg_price_per_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the mean nightly price by week of the year, which shows the peak season."""
    return transforms.compute_weekly_prices(
        read_table(spark, data_dir, "calendar"), settings.summer_weeks
    )


def peak_season_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's highest-priced twelve weeks, as a guide for setting ``summer_weeks``."""
    calendar = read_table(spark, data_dir, "calendar")
    return transforms.find_peak_seasons(
        calendar, read_table(spark, data_dir, "listings")
    )


def merge_calendar_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = 3,
) -> DataFrame:
    """Upsert snapshots into ``latest_calendar``, keeping the latest record per listing and night.

    Rows are split into ``n_deliveries`` batches by scrape date, and the table is readable after
    each batch. Rows with invalid dates go to ``quarantine/calendar_dates``.
    """
    latest_calendar = LatestCalendar(Workspace(spark, output_dir))
    batch_id_expr = f"pmod(coalesce(unix_date(date(scraped_at)), 0), {n_deliveries})"
    updated_tables = latest_calendar.merge(
        read_table(spark, data_dir, "calendar"), batch_id_expr
    )
    map_concurrently(spark, Table.compact, updated_tables)
    return latest_calendar.read()


def calendar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nights that were closed, reopened or repriced between consecutive snapshots."""
    return detect_changes(read_table(spark, data_dir, "calendar"))
