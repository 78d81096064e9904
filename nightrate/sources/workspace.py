"""The output directory where jobs store tables, reports, models and streaming checkpoints."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightrate.operators.profiling import require_empty
from nightrate.runtime import make_scratch_path
from nightrate.sources.tables import Table, VersionStore

logger = logging.getLogger(__name__)


class Workspace:
    """An output directory through which jobs share results. Defaults to a new scratch path."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else make_scratch_path(spark)

    def table(
        self, name: str, key: Sequence[str] = (), precedence: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", key, precedence)

    def versions(self, name: str) -> VersionStore:
        """Return the version store for a non-table artifact, such as a model."""
        return VersionStore(self.spark, f"{self.path}/{name}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table ``name`` with ``df`` and return the saved data."""
        saved_df = self.table(name).replace(df)
        logger.info("Saved %s/%s", self.path, name)
        return saved_df

    def report(self, name: str, issues_df: DataFrame, strict: bool = False) -> None:
        """Save a report of rows that need review. If ``strict``, fail unless it is empty."""
        saved_df = self.save(f"reports/{name}", issues_df)
        if strict:
            require_empty(saved_df, f"{self.path}/reports/{name} lists problems")
