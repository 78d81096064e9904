"""Build feature matrices from raw inputs for training and evaluating price models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from nightrate.functions.sql import literal
from nightrate.models.matrix import FeatureMatrix
from nightrate.operators.splitting import SplitShares
from nightrate.plans.calendar.captures import (
    pack_latest_captures,
    unpack_to_raw_calendar,
)
from nightrate.plans.features import catalog
from nightrate.plans.features.table import (
    EngineeredFeatures,
    FeatureTable,
    encode,
    engineer,
)
from nightrate.plans.quality.transforms import invalid_values, count_rule_violations
from nightrate.plans.restaurants.saved import CachedRestaurantEnricher
from nightrate.runtime import (
    run_concurrently,
    limit_codegen_method_size,
    map_concurrently,
    materialize_columns,
)
from nightrate.settings import FEATURE_SETTINGS, Settings
from nightrate.sources.inputs import read_table, compute_table_signature
from nightrate.sources.tables import compute_tag
from nightrate.sources.workspace import Workspace


@dataclass(frozen=True)
class Dataset:
    """A feature table with its training matrix and the ``held_out`` matrix used for evaluation."""

    table: FeatureTable
    train: FeatureMatrix
    held_out: FeatureMatrix

    @classmethod
    def of(cls, table: FeatureTable, held_out_split: str) -> Dataset:
        """Build the training and held-out matrices from ``table``, ignoring any other split."""
        splits = ["train", held_out_split]
        spark = table.rows.sparkSession
        return cls(
            table,
            *map_concurrently(spark, lambda split: build_matrix(table, split), splits),
        )


def build_matrix(table: FeatureTable, split: str) -> FeatureMatrix:
    """Materialize the feature matrix for one split, excluding rows with missing numeric values."""
    complete_df = table.rows.filter(
        f"split = {literal(split)} AND {catalog.IS_COMPLETE}"
    )
    categories = table.recipe.categories
    packed_df = catalog.pack(
        complete_df, categories, *catalog.ROW_KEY, "room_type", label="price"
    )
    return FeatureMatrix.store(packed_df, catalog.layout(categories), catalog.ROW_KEY)


class PipelineInputs:
    """The raw input tables of a pipeline run, and their features cached in the workspace.

    Pass ``restaurants`` to override the workspace's restaurant table.
    """

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        settings: Settings,
        restaurants: DataFrame | None = None,
    ):
        limit_codegen_method_size(workspace.spark)
        self.workspace = workspace
        self.data_dir = data_dir
        self.settings = settings
        if restaurants is None:
            self.surroundings = CachedRestaurantEnricher.of(
                workspace, data_dir, settings
            )
        else:
            self.surroundings = CachedRestaurantEnricher(
                workspace, restaurants, settings
            )

    @property
    def listings(self) -> DataFrame:
        return read_table(self.workspace.spark, self.data_dir, "listings")

    @property
    def calendar(self) -> DataFrame:
        raw_calendar = read_table(self.workspace.spark, self.data_dir, "calendar")
        if self.settings.latest_captures:
            return unpack_to_raw_calendar(self._latest_captures).select(
                raw_calendar.columns
            )
        return raw_calendar

    def calendar_covering(self, listings: DataFrame) -> DataFrame:
        """Return ``calendar`` rows for at least these listings, filtering only if it saves work."""
        if not self.settings.latest_captures:
            return self.calendar
        listing_ids = listings.selectExpr("id AS listing_id")
        return unpack_to_raw_calendar(
            self._latest_captures.join(listing_ids, "listing_id", "semi")
        )

    @cached_property
    def _latest_captures(self) -> DataFrame:
        raw_calendar = read_table(self.workspace.spark, self.data_dir, "calendar")
        return materialize_columns(pack_latest_captures(raw_calendar))

    @cached_property
    def tag(self) -> str:
        """A digest of the input files, restaurants and feature settings, used as a cache key."""
        spark = self.workspace.spark
        signatures = run_concurrently(
            spark,
            lambda: compute_table_signature(spark, self.data_dir, "listings"),
            lambda: compute_table_signature(spark, self.data_dir, "calendar"),
            lambda: self.surroundings.basis,
        )
        return compute_tag(
            *signatures, *(getattr(self.settings, name) for name in FEATURE_SETTINGS)
        )

    def feature_table(self, shares: SplitShares) -> FeatureTable:
        """Load the table from ``feature_tables``, building and saving it on a cache miss.

        The cache key includes ``tag``, so any input change triggers a rebuild. Setting
        ``refresh_radius`` also forces one.
        """
        versions = self.workspace.versions("feature_tables")
        tag = compute_tag(self.tag, shares)
        if self.settings.refresh_radius or not versions.finished(tag):
            table = encode(self.engineer(shares), self.settings)
            with versions.writing(is_full=True, tag=tag) as version_dir:
                table.save(version_dir)
        return FeatureTable.load(self.workspace.spark, versions.finished(tag)[-1].path)

    def engineer(self, shares: SplitShares) -> EngineeredFeatures:
        """Validate the inputs, report data quality issues and engineer features.

        Strict mode fails fast on invalid listing values or calendar rule violations.
        """
        listings = self.listings
        calendar = self.calendar
        strict = self.settings.strict
        if strict:
            failed_rules = count_rule_violations(calendar).filter("NOT passed")
            self.workspace.report("broken_rules", failed_rules, strict)
        self.workspace.report("invalid_values", invalid_values(listings), strict)
        return engineer(listings, calendar, self.surroundings, shares, self.settings)
