"""Jobs for exploratory price analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.correlation import correlations
from nightrate.operators.imputation import apply_fills
from nightrate.operators.splitting import IS_TRAIN, TRAIN_VALIDATION_TEST_SHARES
from nightrate.plans.calendar.transforms import compute_listing_seasons
from nightrate.plans.exploration import transforms
from nightrate.plans.features.reading import read_with_seasons
from nightrate.plans.features.seasons import expand_seasons, fit_occupancy_fill
from nightrate.plans.listings.columns import NUMERIC_COLUMNS
from nightrate.plans.listings.transforms import (
    PreparedListings,
    clean,
    prepare_listings,
)
from nightrate.plans.restaurants.transforms import compute_zipcode_stats
from nightrate.runtime import materialize
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources.inputs import read_table


def price_outlier_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training set's price outlier bounds and the number of listings they exclude."""
    return transforms.outlier_summary(
        _load_prepared_listings(spark, data_dir, settings)
    )


def price_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count training listings in 50 equal-width price bins, before and after outlier removal."""
    return transforms.price_histograms(
        _load_prepared_listings(spark, data_dir, settings)
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations between the numeric listing columns, including price."""
    return correlations(
        _load_prepared_listings(spark, data_dir, settings, NUMERIC_COLUMNS).explored,
        NUMERIC_COLUMNS,
    )


def price_by_feature(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize price by bin for each of 15 numeric features."""
    listings = read_with_seasons(
        spark, data_dir, TRAIN_VALIDATION_TEST_SHARES, settings, transforms.BINNED
    )
    train_listings = materialize(listings.filter(IS_TRAIN))
    return transforms.feature_bins(
        apply_fills(train_listings, fit_occupancy_fill(train_listings))
    )


def price_box_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute price box plot statistics by cancellation policy and bed, room and property type."""
    return transforms.price_boxes(
        _load_prepared_listings(spark, data_dir, settings, transforms.BOXED).explored
    )


def category_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count training listings by property type and by bed type."""
    train_listings = _load_prepared_listings(
        spark, data_dir, settings, transforms.COUNTED
    ).explored
    return transforms.category_shares(train_listings)


def frequent_property_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find property types frequent enough for their own category (over 5% of training rows)."""
    listings = read_with_seasons(
        spark, data_dir, TRAIN_VALIDATION_TEST_SHARES, settings, ["property_type"]
    )
    return transforms.frequent_types(expand_seasons(listings))


def amenity_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct amenity in the training set with its listing count."""
    return transforms.amenity_tokens(
        _load_prepared_listings(spark, data_dir, settings, ["amenities"]).explored
    )


def amenity_price_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare prices of listings with and without each amenity, by room type."""
    train_listings = _load_prepared_listings(
        spark, data_dir, settings, ["amenities", "room_type"]
    ).explored
    return transforms.amenity_gaps(train_listings)


def geo_price_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the distribution of premium and non-premium listings on a 0.01-degree grid."""
    train_listings = _load_prepared_listings(
        spark, data_dir, settings, ["latitude", "longitude"]
    ).explored
    return transforms.price_grid(train_listings, settings.premium_price)


def premium_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find contiguous clusters of premium listings as candidates for a downtown bounding box."""
    return transforms.premium_clusters(geo_price_grid(spark, data_dir, settings))


def seasonal_uplift_by_zipcode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the summer and weekend price uplift for each zipcode."""
    return transforms.seasonal_uplift(
        clean(read_table(spark, data_dir, "listings")),
        compute_listing_seasons(
            read_table(spark, data_dir, "calendar"), settings.summer_weeks
        ),
        compute_zipcode_stats(read_table(spark, data_dir, "restaurants")),
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly asking price quartiles by room type and month, without sorting the calendar."""
    listings = read_table(spark, data_dir, "listings")
    return transforms.monthly_quartiles(
        listings, read_table(spark, data_dir, "calendar")
    )


def _load_prepared_listings(
    spark: SparkSession, data_dir: str, settings: Settings, only: Sequence[str] = ()
) -> PreparedListings:
    return prepare_listings(
        read_table(spark, data_dir, "listings"),
        TRAIN_VALIDATION_TEST_SHARES,
        settings,
        only,
    )
