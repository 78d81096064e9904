"""End-to-end analysis: data quality checks, exploration and model training on shared features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.correlation import correlations
from nightrate.operators.splitting import IS_TRAIN, TRAIN_VALIDATION_TEST_SHARES
from nightrate.plans.calendar import transforms as calendars
from nightrate.plans.exploration import transforms as explore
from nightrate.plans.features.table import EngineeredFeatures, encode
from nightrate.plans.listings.columns import NUMERIC_COLUMNS
from nightrate.plans.listings.transforms import find_unusable_listings
from nightrate.plans.pricing.dataset import Dataset, PipelineInputs
from nightrate.plans.pricing.study import ModelExperiment
from nightrate.plans.quality import transforms as check
from nightrate.plans.quality.stages import stage_nulls
from nightrate.runtime import map_concurrently, create_small_df
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources.workspace import Workspace

TableBuilders = dict[str, Callable[[], DataFrame]]


def analyze_and_model_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the raw tables, save every exploration table, then compare and tune price models.

    Returns a summary: the row count of each table under ``checks`` and ``exploration``, and
    the hyperparameters and validation scores of ``tuned_model``.
    """
    workspace = Workspace(spark, output_dir)
    inputs = PipelineInputs(workspace, data_dir, settings)
    listings = inputs.listings
    calendar = inputs.calendar
    features = inputs.engineer(TRAIN_VALIDATION_TEST_SHARES)
    sections = {
        "checks": _get_check_builders(listings, calendar, features),
        "exploration": _get_exploration_builders(
            listings, calendar, features, settings
        ),
    }

    def save_table(table_id: tuple[str, str]) -> dict:
        section, name = table_id
        n_rows = workspace.save(f"{section}/{name}", sections[section][name]()).count()
        return {"section": section, "name": name, "measure": "n_rows", "value": n_rows}

    table_ids = [
        (section, name) for section, builders in sections.items() for name in builders
    ]
    summary = map_concurrently(spark, save_table, table_ids)

    experiment = ModelExperiment(
        Dataset.of(encode(features, settings), "validation"), settings
    )
    [tuning_result] = experiment.tune(inputs).collect()
    summary += [
        {"section": "tuning", "name": "tuned_model", "measure": measure, "value": value}
        for measure, value in tuning_result.asDict().items()
    ]
    return create_small_df(
        spark, summary, "section string, name string, measure string, value double"
    )


def _get_check_builders(
    listings: DataFrame, calendar: DataFrame, features: EngineeredFeatures
) -> TableBuilders:
    restaurants = features.surroundings.restaurants
    raw_tables = {
        "listings": listings,
        "calendar": calendar,
        "restaurants": restaurants,
    }
    return {
        "table_profile": lambda: check.profile_tables(raw_tables),
        "preview_listings": lambda: check.first_listings(listings),
        "distinct_values": lambda: check.run_spot_checks(listings),
        "zero_room_audit": lambda: check.find_zero_room_listings(listings),
        "dropped_listings": lambda: find_unusable_listings(listings),
        "calendar_invariants": lambda: check.count_rule_violations(calendar),
        "calendar_coverage": lambda: check.compute_calendar_coverage(
            listings, calendar
        ),
        "null_counts_by_split": lambda: stage_nulls(features.prepared, features.rows),
    }


def _get_exploration_builders(
    listings: DataFrame,
    calendar: DataFrame,
    features: EngineeredFeatures,
    settings: Settings,
) -> TableBuilders:
    prepared = features.prepared
    seasonal_df = features.rows
    exploration_df = seasonal_df.filter(f"{IS_TRAIN} AND summer = 0 AND weekend = 0")
    grid_df = explore.price_grid(exploration_df, settings.premium_price)
    seasons = calendars.compute_listing_seasons(calendar, settings.summer_weeks)
    zipcodes = features.surroundings.zipcodes.rows
    return {
        "price_outlier_bounds": lambda: explore.outlier_summary(prepared),
        "price_histogram": lambda: explore.price_histograms(prepared),
        "correlation_matrix": lambda: correlations(exploration_df, NUMERIC_COLUMNS),
        "price_by_feature": lambda: explore.feature_bins(exploration_df),
        "geo_price_grid": lambda: grid_df,
        "premium_areas": lambda: explore.premium_clusters(grid_df),
        "price_box_stats": lambda: explore.price_boxes(exploration_df),
        "category_counts": lambda: explore.category_shares(exploration_df),
        "frequent_property_types": lambda: explore.frequent_types(seasonal_df),
        "amenity_vocabulary": lambda: explore.amenity_tokens(prepared.explored),
        "amenity_price_gap": lambda: explore.amenity_gaps(prepared.explored),
        "avg_price_per_date": lambda: calendars.compute_daily_prices(calendar),
        "avg_price_per_week": lambda: calendars.compute_weekly_prices(
            calendar, settings.summer_weeks
        ),
        "peak_season_by_market": lambda: calendars.find_peak_seasons(
            calendar, listings
        ),
        "approx_price_quartiles": lambda: explore.monthly_quartiles(listings, calendar),
        "seasonal_uplift_by_zipcode": lambda: explore.seasonal_uplift(
            prepared.cleaned, seasons, zipcodes
        ),
    }
