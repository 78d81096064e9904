"""Jobs that return each stage of feature building, split into train and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.functions.sql import is_in
from nightrate.operators.columns import project
from nightrate.operators.encoding import collect_categories, one_hot_rows
from nightrate.operators.imputation import apply_fills
from nightrate.operators.splitting import TRAIN_TEST_SHARES
from nightrate.plans.features import catalog, categories, own
from nightrate.plans.features.reading import read_engineered, read_with_seasons
from nightrate.plans.features.seasons import expand_seasons, fit_occupancy_fill
from nightrate.plans.features.table import encode
from nightrate.plans.listings.columns import ORDINAL_SCALES
from nightrate.plans.quality.transforms import invalid_values
from nightrate.runtime import run_concurrently, materialize, create_small_df
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources.inputs import read_table
from nightrate.sources.workspace import Workspace


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's amenities text as 18 yes/no features."""
    return project(
        read_table(spark, data_dir, "listings"), "id", **own.amenity_columns()
    )


def host_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each listing's host: verifications, years as host, and whether they live close by."""
    listings = read_table(spark, data_dir, "listings")
    return project(listings, "id", **own.host_columns(settings.scrape_year))


def location_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Whether each listing is downtown, and its distance in degrees to the city centre."""
    listings = read_table(spark, data_dir, "listings")
    return project(listings, "id", **own.location_columns(settings.downtown))


def trim_and_add_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The listings without train's price outliers, each with its share of available nights."""
    return project(
        _load_listings_with_occupancy(spark, data_dir, settings),
        "id",
        "split",
        "price",
        "occupancy",
    )


def seasonal_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each listing with copies for the summer and weekend periods in which its price differs."""
    rows = expand_seasons(_load_listings_with_occupancy(spark, data_dir, settings))
    return project(rows, *catalog.ROW_KEY, "split", "price", "occupancy")


def top_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The most frequent neighbourhoods and zipcodes of the train rows, which encoding keeps."""
    listings = read_with_seasons(
        spark, data_dir, TRAIN_TEST_SHARES, settings, categories.LUMPED_COLUMNS
    )
    return categories.get_top_train_values(
        expand_seasons(listings), settings.kept_categories
    )


def encode_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Each listing's categories recoded: a bed flag, two scales, and rare values lumped.

    Values that are not on their scale become null and are listed in ``reports/off_scale_values``.
    """
    invalid = invalid_values(read_table(spark, data_dir, "listings"))
    off_scale = invalid.filter(is_in("column_name", ORDINAL_SCALES))
    recoded, _ = run_concurrently(
        spark,
        lambda: _load_recoded_listings(spark, data_dir, settings),
        lambda: Workspace(spark, output_dir).report(
            "off_scale_values", off_scale, settings.strict
        ),
    )
    return project(
        recoded, "id", "split", *categories.ORDINAL_COLUMNS, *categories.NOMINAL_COLUMNS
    )


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Each listing's 0/1 indicator for every train category; those are saved as ``categories``."""
    recoded = _load_recoded_listings(spark, data_dir, settings)
    saved = Workspace(spark, output_dir).save(
        "categories", categories.get_train_categories(recoded)
    )
    rows = one_hot_rows(recoded, saved, categories.NOMINAL_COLUMNS, ["id", "split"])
    return project(rows, "id", "feature", "split", "indicator")


def feature_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The model's features in vector order, each marked as original or engineered."""
    found = categories.get_train_categories(
        _load_recoded_listings(spark, data_dir, settings)
    )
    names = catalog.get_feature_names(
        collect_categories(found, categories.NOMINAL_COLUMNS)
    )
    records = (
        {
            "feature": name,
            "feature_group": catalog.get_feature_group(name),
            "slot": slot,
        }
        for slot, name in enumerate(names)
    )
    return create_small_df(
        spark, records, "feature string, feature_group string, slot int"
    )


def engineer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The seasonal rows with all 31 engineered features; gaps in those are left as they are."""
    engineered = read_engineered(spark, data_dir, TRAIN_TEST_SHARES, settings)
    return project(engineered.rows, *catalog.ENGINEERED_ROW_COLUMNS)


def build_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The seasonal rows with every feature as a named column, filled and recoded, price last."""
    return encode(
        read_engineered(spark, data_dir, TRAIN_TEST_SHARES, settings), settings
    ).rows


def assemble_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The design matrix: a label and a vector of features for each train and test row.

    Rows that lack a number are left out and listed in ``reports/incomplete_rows``.
    """
    table = encode(
        read_engineered(spark, data_dir, TRAIN_TEST_SHARES, settings), settings
    )
    Workspace(spark, output_dir).report(
        "incomplete_rows", catalog.find_excluded_rows(table.rows)
    )
    return catalog.assemble_vectors(table.rows, table.recipe.categories)


def transform_new_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The features of each newly published listing, filled and recoded as train taught."""
    engineered = read_engineered(spark, data_dir, TRAIN_TEST_SHARES, settings)
    arrivals = read_table(spark, data_dir, "new_listings").dropDuplicates(["id"])
    recipe = encode(engineered, settings).recipe
    return recipe.transform(arrivals, engineered.surroundings, settings)


def _load_listings_with_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    listings = materialize(
        read_with_seasons(spark, data_dir, TRAIN_TEST_SHARES, settings, only=())
    )
    return apply_fills(listings, fit_occupancy_fill(listings))


def _load_recoded_listings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    texts = (*categories.ORDINAL_COLUMNS, *categories.NOMINAL_COLUMNS)
    listings = materialize(
        read_with_seasons(spark, data_dir, TRAIN_TEST_SHARES, settings, texts)
    )
    kept = categories.fit_frequent_categories(
        expand_seasons(listings), settings.kept_categories
    )
    return categories.recode(listings, kept)
