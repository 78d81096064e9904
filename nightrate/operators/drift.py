"""Per-feature distribution drift between reference data and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nightrate.functions.sql import inline_structs, literal, quoted, named_struct
from nightrate.operators.columns import aggregate, with_columns, project, unpivot
from nightrate.operators.ordering import sums_before
from nightrate.runtime import materialize

# Round to this many decimals to ignore floating-point differences caused by summation order.
DECIMALS = 9

_COUNT_AGGREGATES = {"n_known": "sum(n_known)", "n_new": "sum(n_new)"}


def compute_feature_drift(
    reference_df: DataFrame,
    new_df: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``feature``: each numeric column and reference category's 0/1 indicator.

    ``n_known`` and ``n_new`` count the non-null reference and new values, and ``n_new_null`` the
    new nulls. ``n_outside`` counts new values outside the reference range. ``max_gap`` is the
    exact Kolmogorov-Smirnov statistic: the largest absolute difference between the two empirical
    CDFs. It is null if either side has no values, as is that side's mean.

    Rows are pre-aggregated by value and cumulative counts are computed per range, so neither a
    frequent value nor a high-cardinality feature is concentrated in one task.
    """
    cast_exprs = {name: f"double({quoted(name)})" for name in numeric_columns}
    combined_df = materialize(
        project(
            reference_df, *categorical_columns, **cast_exprs, n_known="1", n_new="0"
        ).unionByName(
            project(new_df, *categorical_columns, **cast_exprs, n_known="0", n_new="1")
        )
    )
    # A zero-weight placeholder keeps each numeric column in the result, even for empty input.
    placeholders = inline_structs(
        named_struct(feature=literal(name), value="double(NULL)")
        for name in numeric_columns
    )
    long_df = unpivot(
        combined_df, numeric_columns, list(_COUNT_AGGREGATES), name="feature"
    ).unionByName(
        combined_df.sparkSession.sql(f"SELECT 0 AS n_known, 0 AS n_new, {placeholders}")
    )
    if categorical_columns:
        long_df = long_df.unionByName(
            _count_indicator_values(combined_df, categorical_columns)
        )
    return _compare_distributions(
        materialize(aggregate(long_df, "feature", "value", **_COUNT_AGGREGATES))
    )


def _count_indicator_values(
    combined_df: DataFrame, categorical_columns: Sequence[str]
) -> DataFrame:
    """Derive each indicator's counts of ones and zeros from the category counts."""
    total_reference, total_new = (
        n or 0 for n in project(combined_df, **_COUNT_AGGREGATES).first()
    )
    categories_df = unpivot(
        combined_df, categorical_columns, list(_COUNT_AGGREGATES)
    ).filter("value IS NOT NULL")
    counts_df = aggregate(
        categories_df, "column_name", "value", **_COUNT_AGGREGATES
    ).filter("n_known > 0")
    ones = named_struct(value="1D", n_known="n_known", n_new="n_new")
    zeros = named_struct(
        value="0D", n_known=f"{total_reference} - n_known", n_new=f"{total_new} - n_new"
    )
    return counts_df.selectExpr(
        "concat(column_name, '_', value) AS feature", inline_structs([ones, zeros])
    )


def _compare_distributions(counts_df: DataFrame) -> DataFrame:
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    totals_df = aggregate(
        counts_df,
        "feature",
        all_known=f"coalesce(sum(n_known) {non_null_filter}, 0)",
        all_new=f"coalesce(sum(n_new) {non_null_filter}, 0)",
        n_new_null="sum(IF(value IS NULL, n_new, 0))",
        known_mean=f"try_divide(sum(n_known * value), sum(n_known) {non_null_filter})",
        new_mean=f"try_divide(sum(n_new * value), sum(n_new) {non_null_filter})",
    )
    totals_df = materialize(totals_df)
    rounded_df = with_columns(
        counts_df.filter("value IS NOT NULL"), value=f"round(value, {DECIMALS})"
    )
    cumulative_df = sums_before(
        aggregate(rounded_df, "feature", "value", **_COUNT_AGGREGATES),
        ["value"],
        within=["feature"],
        known_below="n_known",
        new_below="n_new",
    )
    reference_cdf = "try_divide(known_below + n_known, all_known)"
    new_cdf = "try_divide(new_below + n_new, all_new)"
    is_out_of_range = "all_known > 0 AND n_known = 0 AND known_below IN (0, all_known)"
    drift_df = aggregate(
        cumulative_df.join(totals_df, "feature"),
        "feature",
        n_outside=f"sum(IF({is_out_of_range}, n_new, 0))",
        max_gap=f"max(abs({reference_cdf} - {new_cdf}))",
    )
    return project(
        totals_df.join(drift_df, "feature", "left"),
        "feature",
        n_known="all_known",
        n_new="all_new",
        **{name: name for name in ("n_new_null", "known_mean", "new_mean")},
        n_outside="coalesce(n_outside, 0)",
        max_gap="max_gap",
    )
