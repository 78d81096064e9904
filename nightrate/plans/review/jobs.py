"""Jobs that audit asking prices against the model and monitor new listings for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.models.selection import CrossFittedModels
from nightrate.operators.splitting import TRAIN_TEST_SHARES
from nightrate.plans.pricing.dataset import PipelineInputs, build_matrix
from nightrate.plans.restaurants.transforms import RestaurantEnricher
from nightrate.plans.review import transforms
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources.inputs import read_table
from nightrate.sources.workspace import Workspace


def audit_listing_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each market's listings by how far their price exceeds the out-of-fold prediction.

    Imputation values, bounds and categories are fitted once on the training set. One boosted model
    per fold is then fitted on the other folds' training rows and scores the held-out fold.
    """
    inputs = PipelineInputs(Workspace(spark, output_dir), data_dir, settings)
    table = inputs.feature_table(TRAIN_TEST_SHARES)
    models = CrossFittedModels.fit(
        settings.boosting, build_matrix(table, "train"), settings.n_folds
    )
    features = table.recipe.transform(inputs.listings, inputs.surroundings, settings)
    return transforms.compute_price_excess(
        inputs.listings, features, table.recipe.categories, models
    )


def new_listing_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Measure feature drift between training and new listings, to decide when to retrain."""
    inputs = PipelineInputs(Workspace(spark, output_dir), data_dir, settings)
    table = inputs.feature_table(TRAIN_TEST_SHARES)
    new_listings = read_table(spark, data_dir, "new_listings").dropDuplicates(["id"])
    uncached_enricher = RestaurantEnricher(
        inputs.surroundings.restaurants, settings.radius_km
    )
    return transforms.compute_listing_drift(
        table.rows, table.recipe.transform(new_listings, uncached_enricher, settings)
    )


def comparable_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, count: int = 5
) -> DataFrame:
    """Find each new listing's nearest comparables by room type and size, and their median price."""
    new_listings = read_table(spark, data_dir, "new_listings")
    listings = read_table(spark, data_dir, "listings")
    return transforms.find_comparables(
        new_listings, listings, count, settings.radius_km
    )
