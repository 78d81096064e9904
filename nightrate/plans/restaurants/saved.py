"""Workspace caching of the restaurant table and radius features between runs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from nightrate.functions.sql import literal
from nightrate.operators.columns import project
from nightrate.operators.joins import measure, without_known
from nightrate.operators.profiling import compute_content_digest
from nightrate.plans.restaurants.transforms import (
    RADIUS_FEATURES,
    RestaurantEnricher,
    count_nearby_changes,
)
from nightrate.runtime import materialize
from nightrate.settings import Settings
from nightrate.sources.inputs import read_table
from nightrate.sources.search_pages import extract_complete_businesses
from nightrate.sources.workspace import Workspace

RESTAURANTS_TABLE = "restaurants"
POSITION_COLUMNS = ("id", "latitude", "longitude")


def load_restaurants(workspace: Workspace, data_dir: str, refresh: bool) -> DataFrame:
    """Load the restaurant table used for enrichment.

    With ``refresh``, rebuild it from the landed search responses and save it. Otherwise read
    the latest version in the workspace, falling back to ``data_dir`` if there is none.
    """
    table = workspace.table(RESTAURANTS_TABLE)
    if refresh:
        pages = read_table(workspace.spark, data_dir, "restaurant_pages")
        return table.replace(extract_complete_businesses(pages).distinct())
    return (
        table.read()
        if table.exists()
        else read_table(workspace.spark, data_dir, RESTAURANTS_TABLE)
    )


class CachedRestaurantEnricher(RestaurantEnricher):
    """A ``RestaurantEnricher`` that caches radius features by listing id.

    The cache table stores the coordinates used for each listing, and is tagged with the radius and
    a digest of the restaurants, which are snapshotted alongside it. When restaurants change, only
    listings near added or removed ones are recomputed. Their rows and the new tag are committed
    in a single write.

    A row from a republished listing is newer than the listings table, so only another
    republication overwrites it. Features requested for the old position are computed but not cached.
    """

    def __init__(
        self, workspace: Workspace, restaurants: DataFrame, settings: Settings
    ):
        super().__init__(restaurants, settings.radius_km)
        self.table = workspace.table("radius_features", key=["id"])
        self._searched = workspace.versions("radius_restaurants")
        self._must_search = settings.refresh_radius

    @classmethod
    def of(
        cls, workspace: Workspace, data_dir: str, settings: Settings
    ) -> CachedRestaurantEnricher:
        """Create an enricher from ``load_restaurants``, refreshing the table if configured."""
        restaurants = load_restaurants(
            workspace, data_dir, settings.refresh_restaurants
        )
        return cls(workspace, restaurants, settings)

    def bring_up_to_date(self) -> bool:
        """Apply restaurant changes to the cache; return False if it needs a full rebuild."""
        cached_tag = self.table.versions.latest_tag()
        if self._must_search or not cached_tag.startswith(self._radius_tag):
            return False
        if cached_tag == self.basis:
            return True
        snapshots = self._searched.finished(cached_tag)
        if not snapshots:
            return False
        old_restaurants = self.table.spark.read.parquet(snapshots[-1].path)
        cached_df = self.table.read().drop(*RADIUS_FEATURES)
        change_counts = count_nearby_changes(
            cached_df, old_restaurants, self.restaurants, self.radius_km
        )
        stale_df = materialize(
            cached_df.join(
                change_counts.filter("n_added + n_removed > 0"), "id", "semi"
            )
        )
        updates = (
            self.table.read().limit(0) if stale_df.isEmpty() else self._search(stale_df)
        )
        self._keep_restaurants()
        self.table.upsert(updates, self.basis)
        return True

    def radius_features(
        self, listings: DataFrame, republished: bool = False
    ) -> DataFrame:
        """Return the cached radius features, computing any that are missing for ``listings``."""
        positions = project(
            listings, *POSITION_COLUMNS, republished=literal(republished)
        )
        if not self.bring_up_to_date():
            return project(self._search_all(positions), "id", *RADIUS_FEATURES)

        cached_df = self.table.read()
        cache_misses = materialize(
            without_known(measure(positions), cached_df, POSITION_COLUMNS)
        )
        if not cache_misses.isEmpty():
            computed_df = materialize(self._search(cache_misses))
            updates = (
                computed_df
                if republished
                else computed_df.join(cached_df.filter("republished"), "id", "anti")
            )
            if not updates.isEmpty():
                self.table.upsert(updates)
            cached_df = cached_df.join(computed_df, "id", "anti").unionByName(
                computed_df
            )
        return project(cached_df, "id", *RADIUS_FEATURES)

    @cached_property
    def basis(self) -> str:
        """The cache invalidation tag: the radius plus a content digest of the restaurants."""
        return self._radius_tag + compute_content_digest(self.restaurants)

    @property
    def _radius_tag(self) -> str:
        return f"{self.radius_km:.12g}km-"

    def _keep_restaurants(self) -> None:
        if not self._searched.finished(self.basis):
            with self._searched.writing(is_full=True, tag=self.basis) as snapshot_dir:
                self.restaurants.write.parquet(snapshot_dir)

    def _search_all(self, positions: DataFrame) -> DataFrame:
        """Rebuild the cache table, using the last known position of republished listings."""
        computed_df, self._must_search = self._search(positions), False
        self._keep_restaurants()
        republished_df = (
            self.table.read().filter("republished") if self.table.exists() else None
        )
        if republished_df is None or republished_df.isEmpty():
            return self.table.replace(computed_df, self.basis)
        computed_df = materialize(computed_df)
        republished_df = republished_df.select(*positions.columns)
        merged_df = computed_df.join(republished_df, "id", "anti").unionByName(
            self._search(republished_df)
        )
        self.table.replace(merged_df, self.basis)
        return computed_df

    def _search(self, positions: DataFrame) -> DataFrame:
        return positions.join(super().radius_features(positions), "id")
