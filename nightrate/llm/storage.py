"""Materialize intermediate results to truncate lineage between the steps of an operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from nightrate.runtime import materialize_columns

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize_columns
) -> DataFrame:
    """Materialize ``rows`` to shared storage so that the result survives executor loss.

    Upstream shuffle files are cleaned up immediately, limiting local disk usage to a single step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return write(rows)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
