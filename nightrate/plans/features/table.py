"""Build the feature table and the fitted parameters used to transform new listings.

Step order affects the results. Nulls are imputed before outliers are removed, and mean occupancy
is computed over the remaining listings. Restaurant means and frequent categories are fitted
on seasonal rows, where a listing can appear up to four times.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.columns import with_columns, select_columns
from nightrate.operators.encoding import Categories, collect_categories
from nightrate.operators.imputation import FillValues, apply_fills, fit_fills
from nightrate.operators.outliers import Bounds
from nightrate.operators.splitting import IS_TRAIN, SplitShares
from nightrate.plans.features.catalog import NUMERIC_FEATURES, ROW_KEY
from nightrate.plans.features.categories import (
    NOMINAL_COLUMNS,
    fit_frequent_categories,
    recode,
    get_train_categories,
)
from nightrate.plans.features.own import listing_feature_columns
from nightrate.plans.features.seasons import (
    attach_seasons,
    expand_seasons,
    fit_occupancy_fill,
)
from nightrate.plans.listings.transforms import (
    PreparedListings,
    clean,
    prepare_listings,
)
from nightrate.plans.restaurants.transforms import ZIPCODE_FEATURES, RestaurantEnricher
from nightrate.runtime import (
    run_concurrently,
    limit_codegen_method_size,
    materialize_columns,
)
from nightrate.settings import Settings
from nightrate.sources import files

RESTAURANT_MEAN_COLUMNS = (*ZIPCODE_FEATURES, "avg_rating_radius", "avg_prices_radius")

# Text columns that are dropped once features have been derived from them.
SOURCE_TEXT_COLUMNS = (
    "last_scraped",
    "host_since",
    "host_neighbourhood",
    "host_verifications",
    "amenities",
)
_FEATURE_COLUMNS = tuple(
    name for name in (*NOMINAL_COLUMNS, *NUMERIC_FEATURES) if name not in ROW_KEY
)


@dataclass(frozen=True)
class EngineeredFeatures:
    """Seasonal ``rows`` with all engineered features, not yet encoded."""

    prepared: PreparedListings
    surroundings: RestaurantEnricher
    occupancy_fill: FillValues
    rows: DataFrame


@dataclass(frozen=True)
class FeatureParams:
    """Feature engineering parameters fitted on the training set."""

    fills: FillValues
    price_bounds: Bounds
    kept: Categories
    categories: Categories

    @classmethod
    def from_dict(cls, params: dict) -> FeatureParams:
        """Create an instance from the output of ``dataclasses.asdict``."""
        return cls(**{**params, "price_bounds": Bounds(**params["price_bounds"])})

    def transform(
        self,
        listings: DataFrame,
        enricher: RestaurantEnricher,
        settings: Settings,
        calendar: DataFrame | None = None,
    ) -> DataFrame:
        """Build features for each valid raw listing without refitting. Listing IDs must be unique.

        New listings have no ``calendar`` yet, so their occupancy is imputed with the training mean.
        """
        limit_codegen_method_size(listings.sparkSession)
        enriched = with_columns(
            enricher.enrich(clean(listings)), **listing_feature_columns(settings)
        )
        if calendar is None:
            enriched = with_columns(enriched, occupancy="CAST(NULL AS DOUBLE)")
        else:
            enriched = attach_seasons(enriched, calendar, settings)
        encoded = recode(apply_fills(enriched, self.fills), self.kept)
        return select_columns(encoded, ["id", *_FEATURE_COLUMNS])


@dataclass(frozen=True)
class FeatureTable:
    """One row per listing and season, with numeric features imputed where possible."""

    rows: DataFrame
    recipe: FeatureParams

    def save(self, path: str) -> None:
        """Write the rows and fitted parameters to a new directory at ``path``."""
        self.rows.write.parquet(f"{path}/rows")
        params_json = json.dumps(asdict(self.recipe), indent=2)
        files.write_text(self.rows.sparkSession, f"{path}/recipe.json", params_json)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureTable:
        """Load a feature table written by ``save``."""
        feature_params = FeatureParams.from_dict(
            json.loads(files.read_text(spark, f"{path}/recipe.json"))
        )
        return cls(spark.read.parquet(f"{path}/rows"), feature_params)


def engineer(
    listings: DataFrame,
    calendar: DataFrame,
    enricher: RestaurantEnricher,
    split_shares: SplitShares,
    settings: Settings,
) -> EngineeredFeatures:
    """Clean, split and impute raw listings, remove outliers, then enrich and expand by season.

    The calendar is scanned once, into a single materialized table that later steps are fitted on.
    """
    limit_codegen_method_size(listings.sparkSession)
    prepared, radius_features, _ = run_concurrently(
        listings.sparkSession,
        lambda: prepare_listings(listings, split_shares, settings),
        lambda: enricher.radius_features(listings),
        lambda: enricher.zipcodes,
    )
    with_features = with_columns(
        prepared.trimmed, **listing_feature_columns(settings)
    ).drop(*SOURCE_TEXT_COLUMNS)
    with_seasons = attach_seasons(
        enricher.add_zipcode_features(with_features), calendar, settings
    )
    enriched = materialize_columns(with_seasons.join(radius_features, "id", "left"))
    occupancy_fill = fit_occupancy_fill(enriched)
    seasonal_rows = expand_seasons(apply_fills(enriched, occupancy_fill))
    return EngineeredFeatures(prepared, enricher, occupancy_fill, seasonal_rows)


def encode(engineered: EngineeredFeatures, settings: Settings) -> FeatureTable:
    """Impute restaurant features with their training means and encode the categorical columns."""
    df = engineered.rows

    def fit_categories() -> tuple[Categories, Categories]:
        frequent_categories = fit_frequent_categories(df, settings.kept_categories)
        return frequent_categories, collect_categories(
            get_train_categories(recode(df, frequent_categories)), NOMINAL_COLUMNS
        )

    restaurant_means, (frequent_categories, categories) = run_concurrently(
        df.sparkSession,
        lambda: fit_fills(df.filter(IS_TRAIN), mean=RESTAURANT_MEAN_COLUMNS),
        fit_categories,
    )
    fill_values = (
        engineered.prepared.fills | engineered.occupancy_fill | restaurant_means
    )
    encoded = recode(apply_fills(df, restaurant_means), frequent_categories)
    return FeatureTable(
        select_columns(encoded, [*ROW_KEY, "split", *_FEATURE_COLUMNS, "price"]),
        FeatureParams(
            fill_values, engineered.prepared.bounds, frequent_categories, categories
        ),
    )
