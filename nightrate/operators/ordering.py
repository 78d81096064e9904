"""Ranks, running totals and lags that scale to groups of any size.

A regular window processes each group in a single task. These operators split a group into ordered
partitions, process them in parallel, and exchange only a summary of each partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from nightrate.functions.sql import quoted
from nightrate.operators.columns import with_columns
from nightrate.runtime import materialize


def sums_before(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] = materialize,
    **values: str,
) -> DataFrame:
    """Add each named expression's exclusive prefix sum: its total over the group's preceding rows.

    Rows are range-partitioned, then materialized by ``store`` to keep the ranges stable. Offsets
    are computed from just one total per range and group. The ``within`` columns must not be null.
    """
    partitioned_df = rows.repartitionByRange(*within, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = store(partitioned_df)
    range_keys = [*within, "_range"]

    def sum_preceding(
        expr: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(F.expr(expr)).over(window), lit(0))

    totals_df = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in values.items())
    )
    offsets_df = totals_df.withColumns(
        {name: sum_preceding(name, within, ["_range"]) for name in values}
    )
    prefix_sums = {
        name: col(name) + sum_preceding(expr, range_keys, order)
        for name, expr in values.items()
    }
    return (
        partitioned_df.join(offsets_df, range_keys)
        .withColumns(prefix_sums)
        .drop("_range")
    )


def with_rank(
    rows: DataFrame, order: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group, including groups with null keys."""
    keyed_df = rows.withColumn("_group", struct(*map(quoted, within)))
    ranked_df = sums_before(keyed_df, order, ["_group"], rank="1L")
    return with_columns(ranked_df, rank="rank + 1").drop("_group")


def with_previous_row(
    rows: DataFrame, within: Sequence[str], order: str, partition_expr: str
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row in the group, or null if there is none.

    ``order`` must be unique within a group. ``partition_expr`` splits groups into partitions and must
    be non-decreasing in ``order``. Only each partition's first and last rows enter the group window.
    """
    row_struct = struct(*(quoted(name) for name in rows.columns if name not in within))
    group_cols = [col(quoted(name)) for name in within]
    partition_window = Window.partitionBy(*group_cols, F.expr(partition_expr)).orderBy(
        quoted(order)
    )
    group_window = Window.partitionBy(*group_cols).orderBy(quoted(order))
    lagged_df = rows.withColumns(
        {
            "previous": lag(row_struct).over(partition_window),
            "_has_next": lead(lit(True)).over(partition_window),
        }
    )
    is_boundary = "previous IS NULL OR _has_next IS NULL"
    previous_in_group = coalesce("previous", lag(row_struct).over(group_window))
    boundary_df = lagged_df.filter(is_boundary).withColumn(
        "previous", previous_in_group
    )
    return (
        lagged_df.filter(f"NOT ({is_boundary})")
        .unionByName(boundary_df)
        .drop("_has_next")
    )
