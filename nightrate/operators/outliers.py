"""Outlier bounds based on standard deviations from the mean."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from nightrate.functions.aggregates import clamped_mean
from nightrate.functions.sql import literal, quoted


@dataclass(frozen=True)
class Bounds:
    """Outlier bounds. With fewer than two values, ``std`` and the bounds are None and match nothing."""

    mean: float | None
    std: float | None
    lower: float | None
    upper: float | None

    def contain(self, expr: str) -> str:
        """Return a SQL predicate testing that ``expr`` is within the inclusive bounds; false for null."""
        in_bounds = (
            f"{expr} >= {literal(self.lower)} AND {expr} <= {literal(self.upper)}"
        )
        return f"coalesce({in_bounds}, false)"


def fit_bounds(df: DataFrame, column: str, n_std: float) -> Bounds:
    """Compute bounds at ``n_std`` sample standard deviations from the mean of ``column``."""
    quoted_col = quoted(column)
    [(mean, std)] = df.selectExpr(
        clamped_mean(quoted_col), f"stddev_samp({quoted_col})"
    ).collect()
    if std is None:
        return Bounds(mean, None, None, None)
    return Bounds(mean, std, mean - n_std * std, mean + n_std * std)
