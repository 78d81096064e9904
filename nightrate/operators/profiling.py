"""Column-level profiling statistics, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from nightrate.errors import DataQualityError
from nightrate.functions.sql import literal, quoted, named_struct
from nightrate.operators.columns import aggregate

_TYPE_KINDS = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)

# 2^15 registers give a standard error of 0.6% using 32 KiB per column.
SKETCH_BITS = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type category and its total, non-null and null counts."""
    return _aggregate_per_column(
        df,
        lambda column, data_type: {
            "kind": literal(_get_type_kind(data_type)),
            "n_rows": "count(*)",
            "n_filled": f"count({column})",
            "n_null": f"count(*) - count({column})",
        },
    )


def count_nulls(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_null`` for every column that has nulls, grouped by the ``by`` columns."""
    counts_df = _aggregate_per_column(
        df, lambda column, _: {"n_null": f"count(*) - count({column})"}, by
    )
    return counts_df.filter("n_null > 0")


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count.

    Values are hashed first because the sketch supports only some types and skips empty strings.
    """

    def build_metrics(column: str, _: DataType) -> dict[str, str]:
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return {
            "n_filled": f"count({column})",
            "approx_distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {SKETCH_BITS}))",
        }

    return _aggregate_per_column(df, build_metrics)


def preview(df: DataFrame, key: str, limit: int, offset: int = 0) -> DataFrame:
    """Return up to ``limit`` rows in ``key`` order, starting at ``offset`` and numbered by ``row_no``."""
    head_df = df.orderBy(key).limit(offset + limit)
    numbered_df = head_df.selectExpr(
        f"row_number() OVER (ORDER BY {quoted(key)}) - 1 AS row_no", "*"
    )
    return numbered_df.filter(f"row_no >= {offset}")


def compute_content_digest(df: DataFrame) -> str:
    """Return a hex checksum of the data that is independent of row order and partitioning."""
    row_hash = "CAST(xxhash64(to_json(struct(*))) AS DECIMAL(28))"
    [(hash_sum,)] = df.selectExpr(f"coalesce(sum({row_hash}), 0)").collect()
    return f"{int(hash_sum) % 2**64:016x}"


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(3)
    if examples:
        raise DataQualityError(
            f"{message}, such as {[row.asDict() for row in examples]}"
        )


def _aggregate_per_column(
    df: DataFrame,
    build_metrics: Callable[[str, DataType], dict[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column."""
    metric_structs = ", ".join(
        named_struct(
            column_name=literal(field.name),
            **build_metrics(quoted(field.name), field.dataType),
        )
        for field in df.schema
    )
    wide_df = aggregate(df, *by, _summaries=f"array({metric_structs})")
    return wide_df.selectExpr(*map(quoted, by), "inline(_summaries)")


def _get_type_kind(data_type: DataType) -> str:
    kinds = (
        kind for base_type, kind in _TYPE_KINDS if isinstance(data_type, base_type)
    )
    return next(kinds, data_type.typeName())
