"""Aggregate expressions."""

from __future__ import annotations

import sys

from nightrate.functions.sql import literal


def clamped_mean(value: str) -> str:
    """Return the mean clamped to [min, max], so the mean of a constant column is exact."""
    return f"least(greatest(avg({value}), min({value})), max({value}))"


def regression_metrics(label: str, prediction: str) -> dict[str, str]:
    """Return expressions for row count, R squared, MSE, MAE and MAPE.

    R squared is null when all labels are equal. MAPE is a fraction, and its denominator is
    floored at machine epsilon.
    """
    abs_error = f"abs({label} - {prediction})"
    mse = f"avg({abs_error} * {abs_error})"
    return {
        "n_rows": "count(*)",
        "r2": f"IF(min({label}) < max({label}), 1 - try_divide({mse}, var_pop({label})), NULL)",
        "mse": mse,
        "mae": f"avg({abs_error})",
        "mape": f"avg({abs_error} / greatest(abs({label}), {literal(sys.float_info.epsilon)}))",
    }
