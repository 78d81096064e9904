"""Skew-tolerant join of per-group aggregates back to their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per integer ``key``.

    AQE splits skewed partitions only if both sides are shuffled for the join, but an aggregate is
    already partitioned by its key. Joining on the bitwise complement of the key forces a shuffle.
    """
    join_condition = bitwise_not(key) == bitwise_not("_key")
    return df.join(summary.withColumnRenamed(key, "_key"), join_condition, how).drop(
        "_key"
    )
