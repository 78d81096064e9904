"""Projections and aggregations by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.errors import SchemaError
from nightrate.functions.sql import inline_structs, literal, quoted, named_struct


def require_columns(
    rows: DataFrame, names: Iterable[str], description: str = "The input"
) -> None:
    """Raise ``SchemaError`` unless ``rows`` has all the named columns."""
    present = set(rows.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise SchemaError(f"{description} lacks the columns {', '.join(missing)}")


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, raise an error if a column is missing."""
    require_columns(rows, names)
    return select_columns(rows, [name for name in rows.columns if name not in names])


def select_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return rows.selectExpr(*map(quoted, names))


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns followed by one column per named expression."""
    return rows.selectExpr(*map(quoted, kept), *_alias_expressions(expressions))


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection, evaluating all expressions against the input."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(rows: DataFrame, /, *keys: str, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute one column per named aggregate."""
    return rows.groupBy(*map(quoted, keys)).agg(
        *map(F.expr, _alias_expressions(aggregations))
    )


def unpivot(
    rows: DataFrame,
    columns: Iterable[str],
    id_columns: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to long format: one row per input row and column, with its name and value."""
    structs = (
        named_struct(**{name: literal(column), value: quoted(column)})
        for column in columns
    )
    return rows.selectExpr(*map(quoted, id_columns), inline_structs(structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds each one's key."""
    return union_all(
        df.selectExpr(f"{literal(key)} AS {quoted(label_column)}", "*")
        for key, df in dfs.items()
    )


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in expressions.items()]
