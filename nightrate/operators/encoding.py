"""Counting, ranking and one-hot encoding of categorical string columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from nightrate.functions.sql import literal, quoted
from nightrate.operators.columns import aggregate, with_columns, project, unpivot
from nightrate.operators.joins import lookup_join, measure, tiled_join
from nightrate.runtime import materialize, create_small_df

Categories = Mapping[str, Sequence[str]]

MAX_INLINE_CATEGORIES = 32


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` per ``by`` group, ``column_name`` and non-null ``category`` in one scan."""
    long_df = unpivot(df, columns, by, value="category").filter("category IS NOT NULL")
    return aggregate(long_df, *by, "column_name", "category", n_rows="count(*)")


def compute_value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``value_counts`` with each count's ``share`` of all rows, including nulls."""
    long_df = unpivot(df, columns, value="category")
    counts_df = materialize(
        aggregate(long_df, "column_name", "category", n_rows="count(*)")
    )
    [(n_values,)] = counts_df.selectExpr("coalesce(sum(n_rows), 0)").collect()
    share = f"try_divide(n_rows, {n_values // len(columns)})"
    return with_columns(counts_df.filter("category IS NOT NULL"), share=share)


def get_top_values(
    df: DataFrame, columns: Sequence[str], top_n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` most frequent categories per column and group, smallest first on ties.

    Spark applies the rank limit in every partition before it shuffles by column.
    """
    partition_keys = ", ".join(map(quoted, [*by, "column_name"]))
    ranked_df = project(
        value_counts(df, columns, by),
        *by,
        "column_name",
        rank=f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY n_rows DESC, category)",
        category="category",
        n_rows="n_rows",
    )
    return ranked_df.filter(f"rank <= {top_n}")


def collect_categories(counts_df: DataFrame, columns: Sequence[str]) -> Categories:
    """Collect each column's sorted categories from ``value_counts`` or ``get_top_values``.

    They define a model's feature names, so they are held in driver memory like the model itself.
    """
    rows = counts_df.select("column_name", "category").collect()
    return {
        column: sorted(row.category for row in rows if row.column_name == column)
        for column in columns
    }


def indicators(categories: Categories) -> dict[str, tuple[str, str]]:
    """Map each indicator name, ``column_category``, to its source column and category."""
    return {
        f"{column}_{category}": (column, category)
        for column, values in categories.items()
        for category in values
    }


def one_hot_array(column: str, values: Sequence[str]) -> str:
    """Build SQL to one-hot encode ``column`` over ``values``; null or unseen values give all zeros.

    The values form one array literal, so the generated code does not grow with their number.
    """
    return f"transform({_string_array_literal(values)}, _value -> int({quoted(column)} <=> _value))"


def one_hot_rows(
    df: DataFrame,
    categories_df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return one row per input row and category, with its ``feature`` name and ``indicator``.

    ``categories_df`` holds ``column_name`` and ``category`` and stays a DataFrame. The result is
    in long format because categories are case-sensitive while Spark's column names are not.
    """
    long_df = unpivot(df, columns, id_columns, value="_value")
    lookup = measure(categories_df.select("column_name", "category"))
    return project(
        tiled_join(long_df, lookup, "column_name", "true"),
        *id_columns,
        feature="concat(column_name, '_', category)",
        indicator="int(_value <=> category)",
    )


def index_categories(
    df: DataFrame, column: str, indices: Mapping[str, int], output_column: str
) -> DataFrame:
    """Add ``output_column`` with the index of each row's category, or null if it has none.

    Small mappings are inlined as a map literal. Larger ones are joined as a lookup table.
    """
    if len(indices) <= MAX_INLINE_CATEGORIES:
        values = ", ".join(map(str, indices.values()))
        map_expr = f"map_from_arrays({_string_array_literal(indices)}, array({values}))"
        return with_columns(
            df, **{output_column: f"int(try_element_at({map_expr}, {quoted(column)}))"}
        )
    records = (
        {column: category, output_column: index} for category, index in indices.items()
    )
    lookup_df = create_small_df(
        df.sparkSession,
        records,
        f"{quoted(column)} string, {quoted(output_column)} int",
    )
    return lookup_join(df, measure(lookup_df), column)


def _string_array_literal(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"
