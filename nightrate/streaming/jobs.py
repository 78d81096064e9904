"""Streaming jobs that update tables as calendars, search responses and listings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.columns import with_columns, project
from nightrate.plans.calendar.transforms import (
    compute_listing_seasons,
    compute_occupancy,
    unpivot_periods,
)
from nightrate.plans.features.own import location_columns
from nightrate.plans.listings.transforms import clean, find_unusable_listings
from nightrate.plans.pricing.jobs import saved_model_folder, surroundings_for
from nightrate.plans.pricing.price_model import PriceModel
from nightrate.plans.quality.transforms import run_hourly_checks
from nightrate.plans.restaurants.saved import RESTAURANTS_TABLE, load_restaurants
from nightrate.plans.restaurants.transforms import (
    RADIUS_FEATURES,
    ZIPCODE_FEATURES,
    RestaurantEnricher,
)
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources import files
from nightrate.sources.inputs import read_stream
from nightrate.sources.search_pages import extract_complete_businesses
from nightrate.sources.tables import Table
from nightrate.sources.workspace import Workspace
from nightrate.streaming.runner import upsert_stream_totals
from nightrate.streaming.unseen import write_deduplicated_stream


def stream_listing_occupancy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each listing's availability rate and mean price into ``live/listing_occupancy``."""
    table = Workspace(spark, output_dir).table(
        "live/listing_occupancy", key=["listing_id"]
    )
    return upsert_stream_totals(
        compute_occupancy(read_stream(spark, data_dir, "calendar")), table
    )


def stream_period_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each listing's summer and weekend prices into ``live/period_prices``.

    The state stores counts and sums per listing rather than imputed prices, so a new price
    updates all of that listing's earlier imputations without rereading any calendar rows.
    """
    key = ["listing_id", "summer", "weekend"]
    table = Workspace(spark, output_dir).table("live/period_prices", key)
    seasons = compute_listing_seasons(
        read_stream(spark, data_dir, "calendar"), settings.summer_weeks
    )
    return upsert_stream_totals(unpivot_periods(seasons), table)


def stream_calendar_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track unparseable dates and rule violations per scrape hour in ``live/calendar_checks``."""
    table = Workspace(spark, output_dir).table(
        "live/calendar_checks", key=["hour_start"]
    )
    return upsert_stream_totals(
        run_hourly_checks(read_stream(spark, data_dir, "calendar")), table
    )


def stream_restaurant_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated restaurants from incoming search responses to ``restaurants``.

    The stream can also resume after a batch refresh of the table.
    """
    table = Workspace(spark, output_dir).table(RESTAURANTS_TABLE)
    restaurants = extract_complete_businesses(
        read_stream(spark, data_dir, "restaurant_pages")
    )
    return write_deduplicated_stream(
        restaurants, restaurants.columns, table, lambda df: [(table, df)]
    )


def stream_enrich_new_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append new listings to ``live/enriched_listings`` with location and restaurant features.

    Listings rejected during cleaning are written to ``quarantine/new_listings``.
    """
    workspace = Workspace(spark, output_dir)
    restaurants = load_restaurants(workspace, data_dir, settings.refresh_restaurants)
    enricher = RestaurantEnricher(restaurants, settings.radius_km)
    location_exprs = location_columns(settings.downtown)
    columns = ("id", "zipcode", *location_exprs, *ZIPCODE_FEATURES, *RADIUS_FEATURES)
    table = workspace.table("live/enriched_listings")
    quarantine = workspace.table("quarantine/new_listings")

    def enrich_batch(batch_df: DataFrame) -> list[tuple[Table, DataFrame]]:
        enriched_df = with_columns(enricher.enrich(clean(batch_df)), **location_exprs)
        return [
            (table, project(enriched_df, *columns)),
            (quarantine, find_unusable_listings(batch_df)),
        ]

    return write_deduplicated_stream(
        read_stream(spark, data_dir, "new_listings"), ["id"], table, enrich_batch
    )


def stream_score_new_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score new listings with a saved model and append the prices to ``live/listing_prices``.

    The stream is pinned to the model it started with, even if a newer one is trained.
    Listings that cannot be scored are written to ``quarantine/unpriced_listings``.
    """
    workspace = Workspace(spark, output_dir)
    model = PriceModel.load(
        spark, _get_pinned_model_folder(workspace, data_dir, settings)
    )
    enricher = surroundings_for(model, workspace, data_dir)
    table = workspace.table("live/listing_prices")
    quarantine = workspace.table("quarantine/unpriced_listings")

    def score_batch(batch_df: DataFrame) -> list[tuple[Table, DataFrame]]:
        predictions = model.quote(batch_df, enricher)
        return [(table, predictions.prices), (quarantine, predictions.problems)]

    return write_deduplicated_stream(
        read_stream(spark, data_dir, "new_listings"), ["id"], table, score_batch
    )


def _get_pinned_model_folder(
    workspace: Workspace, data_dir: str, settings: Settings
) -> str:
    spark = workspace.spark
    pin_store = workspace.versions("live/listing_prices/_model")
    if not pin_store.latest():
        relative_path = saved_model_folder(workspace, data_dir, settings).removeprefix(
            workspace.path
        )
        with pin_store.writing(is_full=True) as version_dir:
            files.write_text(spark, f"{version_dir}/folder.txt", relative_path)
    return workspace.path + files.read_text(
        spark, f"{pin_store.latest().path}/folder.txt"
    )
