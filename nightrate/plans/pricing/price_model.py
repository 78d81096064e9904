"""A fitted price model bundled with the preprocessing needed to score raw listings."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from nightrate.errors import DataQualityError
from nightrate.functions.sql import all_not_null, literal
from nightrate.models import estimates
from nightrate.models.regressors import Regressor
from nightrate.models.trees import TreeEnsemble
from nightrate.operators.columns import project
from nightrate.operators.joins import lookup_join, measure
from nightrate.plans.features import catalog
from nightrate.plans.features.seasons import expand_all_seasons
from nightrate.plans.features.table import FeatureParams
from nightrate.plans.listings.transforms import find_unusable_listings
from nightrate.plans.restaurants.transforms import RestaurantEnricher
from nightrate.runtime import materialize, create_small_df
from nightrate.settings import DEFAULTS, Settings, apply_overrides
from nightrate.sources import files
from nightrate.sources.tables import VersionStore

PRICE_MODEL = "price_model"
TUNED_MODEL = "tuned_model"


@dataclass(frozen=True)
class PricePredictions:
    """Predicted ``prices`` per listing and season, and the ``problems`` of unscored listings."""

    prices: DataFrame
    problems: DataFrame


@dataclass(frozen=True)
class PriceModel:
    """A boosted tree model with the fitted parameters and settings used to build its features."""

    regressor: Regressor
    recipe: FeatureParams
    settings: Settings

    def quote(
        self, listings: DataFrame, enricher: RestaurantEnricher
    ) -> PricePredictions:
        """Predict prices for raw listings by season and day type. Listing ids must be unique.

        If a numeric feature is still missing after imputation, ``scored`` is false and the
        prediction is null.
        """
        features_df = materialize(
            self.recipe.transform(listings, enricher, self.settings)
        )
        predictions = self.regressor.predict(self._in_every_season(features_df))
        price_expr = "IF(scored, prediction, NULL)"
        missing_values = catalog.find_missing_values(
            features_df, ["id"], catalog.LISTING_NUMERIC_FEATURES
        )
        unusable_df = find_unusable_listings(listings).select("id", "reason")
        return PricePredictions(
            project(predictions, *catalog.ROW_KEY, "scored", prediction=price_expr),
            unusable_df.unionByName(
                project(missing_values, "id", reason="concat('no_', column_name)")
            ),
        )

    def explain(self, listings: DataFrame, enricher: RestaurantEnricher) -> DataFrame:
        """Return the per-feature contributions to each prediction from ``quote``.

        ``base_price`` is the model's mean prediction on the training set. Each prediction equals
        ``base_price`` plus the sum of its contributions. Unused features contribute 0.
        """
        features_df = materialize(
            self.recipe.transform(listings, enricher, self.settings)
        )
        predictions = self.regressor.predict(
            self._in_every_season(features_df).filter("scored")
        )
        trees = self.regressor.model
        layout = self.regressor.subset.layout
        contributions = predictions.withColumn(
            "credits", estimates.contributions(trees, layout)
        ).select(
            *catalog.ROW_KEY,
            "prediction",
            posexplode("credits").alias("slot", "contribution"),
        )
        records = (
            {"slot": index, "feature": name} for index, name in enumerate(layout.names)
        )
        feature_lookup = create_small_df(
            listings.sparkSession, records, "slot int, feature string"
        )
        return project(
            lookup_join(contributions, measure(feature_lookup), "slot"),
            *catalog.ROW_KEY,
            "feature",
            "contribution",
            base_price=literal(trees.mean_estimate),
            prediction="prediction",
        )

    def save(self, versions: VersionStore, tag: str = "") -> None:
        """Save the model as a new version, which can be loaded only once fully written."""
        if self.regressor.model is None:
            raise DataQualityError(
                "There are no complete train rows to fit a price model on"
            )
        metadata = {
            "features": self.regressor.features,
            "recipe": asdict(self.recipe),
            "settings": asdict(self.settings),
        }
        spark = versions.spark
        with versions.writing(is_full=True, tag=tag) as version_dir:
            files.write_bytes(
                spark, f"{version_dir}/trees.npz", self.regressor.model.to_bytes()
            )
            files.write_text(
                spark, f"{version_dir}/model.json", json.dumps(metadata, indent=2)
            )

    @classmethod
    def load(cls, spark: SparkSession, version_dir: str) -> PriceModel:
        """Load the model saved in ``version_dir``."""
        metadata = json.loads(files.read_text(spark, f"{version_dir}/model.json"))
        feature_params = FeatureParams.from_dict(metadata["recipe"])
        trees = TreeEnsemble.from_bytes(
            files.read_bytes(spark, f"{version_dir}/trees.npz")
        )
        subset = catalog.layout(feature_params.categories).subset(metadata["features"])
        return cls(
            Regressor(trees, subset),
            feature_params,
            apply_overrides(DEFAULTS, metadata["settings"]),
        )

    def _in_every_season(self, features_df: DataFrame) -> DataFrame:
        is_complete = all_not_null(catalog.LISTING_NUMERIC_FEATURES)
        seasonal_df = expand_all_seasons(features_df)
        return catalog.pack(
            seasonal_df, self.recipe.categories, *catalog.ROW_KEY, scored=is_complete
        )
