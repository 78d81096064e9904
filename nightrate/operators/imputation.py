"""Null imputation: fit fill values on one DataFrame and apply them to any other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from nightrate.functions.aggregates import clamped_mean
from nightrate.functions.sql import (
    Scalar,
    inline_structs,
    literal,
    quoted,
    named_struct,
)
from nightrate.operators.columns import aggregate, with_columns, project

FillValues = dict[str, Scalar]


def compute_fill_table(
    df: DataFrame, mean: Sequence[str] = (), mode: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column with its fill value and null count, using a single scan.

    Modes come from a grouped count, so no task holds all the values of a column. Ties go to the
    smallest value. A column with no non-null values gets a null fill value.
    """

    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    strategies = dict.fromkeys(mean, "mean") | dict.fromkeys(mode, "mode")

    def build_struct(column: str, value: str) -> str:
        return named_struct(
            column_name=literal(column),
            strategy=literal(strategies[column]),
            number=f"double({'NULL' if column in string_columns else value})",
            text=f"string({value if column in string_columns else 'NULL'})",
        )

    # A zero-weight placeholder keeps each column in the result, even for empty input.
    values = inline_structs(build_struct(name, quoted(name)) for name in strategies)
    placeholders = inline_structs(build_struct(name, "NULL") for name in strategies)
    long_df = df.selectExpr("1 AS weight", values).unionByName(
        df.sparkSession.sql(f"SELECT 0 AS weight, {placeholders}")
    )
    candidates_df = aggregate(
        with_columns(long_df, candidate="IF(strategy = 'mode', number, NULL)"),
        "column_name",
        "strategy",
        "text",
        "candidate",
        number=clamped_mean("number"),
        n_filled="count(number) + count(text)",
        n_rows="sum(weight)",
    )
    fills_df = aggregate(
        candidates_df,
        "column_name",
        "strategy",
        winner="min(struct(-n_filled, text, number))",
        n_missing="sum(n_rows - n_filled)",
    )
    return project(
        fills_df,
        "column_name",
        "strategy",
        number_value="winner.number",
        text_value="winner.text",
        n_missing="n_missing",
    )


def collect_fills(fills_df: DataFrame) -> FillValues:
    """Collect the output of ``compute_fill_table`` as fill values keyed by column name."""
    return {
        row.column_name: row.number_value if row.text_value is None else row.text_value
        for row in sorted(fills_df.collect(), key=lambda row: row.column_name)
    }


def fit_fills(
    df: DataFrame, mean: Sequence[str] = (), mode: Sequence[str] = ()
) -> FillValues:
    """Compute the mean or mode of each named column as its fill value."""
    return collect_fills(compute_fill_table(df, mean, mode))


def fit_fills_by_group(
    df: DataFrame, group_column: str, mean: Sequence[str] = (), mode: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a ``fills`` struct matching ``fit_fills`` on that group."""
    mean_exprs = {f"_{name}": clamped_mean(quoted(name)) for name in mean}
    fills_df = aggregate(df, group_column, _n="count(*)", **mean_exprs)
    if mode:
        # Each struct holds one column's value and nulls for the rest, preserving column types.
        inline_expr = inline_structs(
            named_struct(
                **{name: quoted(name) if name == column else "NULL" for name in mode}
            )
            for column in mode
        )
        counts_df = aggregate(
            df.selectExpr(quoted(group_column), inline_expr),
            group_column,
            *mode,
            _n="count(*)",
        )
        mode_template = "(min(struct(-_n, {0})) FILTER (WHERE {0} IS NOT NULL)).{0}"
        mode_exprs = {f"_{name}": mode_template.format(quoted(name)) for name in mode}
        fills_df = fills_df.join(
            aggregate(counts_df, group_column, **mode_exprs), group_column
        )
    fields = {name: quoted(f"_{name}") for name in (*mean, *mode)}
    return project(fills_df, group_column, fills=named_struct(**fields))


def apply_fills(df: DataFrame, fills: Mapping[str, Scalar]) -> DataFrame:
    """Replace nulls with each column's fill value. Integer columns are widened to hold a mean."""
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {literal(fill)})"
        for name, fill in fills.items()
    }
    return with_columns(df, **fill_exprs)
