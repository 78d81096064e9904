"""Numeric type inference and casting for string columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from nightrate.functions.parsing import full_match, number
from nightrate.functions.sql import is_in, quoted
from nightrate.operators.columns import aggregate, with_columns, project, unpivot
from nightrate.runtime import create_small_df

# Eighteen digits always fit a 64-bit integer.
SAFE_INTEGER_PATTERN = "[+-]?[0-9]{1,18}"


def profile_numeric_columns(
    df: DataFrame, keep_text: Collection[str] = ()
) -> DataFrame:
    """Infer a type that fits all values of each column, and report counts and the numeric range.

    A column with no non-null values becomes ``double``. Columns in ``keep_text`` stay strings.
    """
    non_null_df = unpivot(df, df.columns).filter("value IS NOT NULL")
    # A null placeholder per column keeps every column in the result, even for empty input.
    records = ({"column_name": name} for name in df.columns)
    placeholders_df = create_small_df(
        df.sparkSession, records, "column_name string, value string"
    )
    long_df = non_null_df.unionByName(placeholders_df)
    stats_df = aggregate(
        with_columns(long_df, parsed=number("value")),
        "column_name",
        n_filled="count(value)",
        n_not_numeric="count(value) - count(parsed)",
        n_integers=f"count_if(parsed IS NOT NULL AND {full_match('value', SAFE_INTEGER_PATTERN)})",
        lowest="min(parsed)",
        highest="max(parsed)",
    )
    is_string = f"(n_not_numeric > 0 OR {is_in('column_name', keep_text)})"
    return project(
        stats_df,
        "column_name",
        new_type=f"""CASE WHEN {is_string} THEN 'string'
                          WHEN n_filled > 0 AND n_integers = n_filled THEN 'bigint'
                          ELSE 'double' END""",
        n_filled="n_filled",
        n_not_numeric="n_not_numeric",
        min_value=f"IF({is_string}, NULL, lowest)",
        max_value=f"IF({is_string}, NULL, highest)",
    )


def get_inferred_types(profile_df: DataFrame) -> dict[str, str]:
    """Collect each column's inferred type from the output of ``profile_numeric_columns``."""
    return {row.column_name: row.new_type for row in profile_df.collect()}


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns named in ``types`` and leave the others unchanged."""
    columns = {
        name: (
            f"CAST({quoted(name)} AS {types[name]})" if name in types else quoted(name)
        )
        for name in df.columns
    }
    return project(df, **columns)
