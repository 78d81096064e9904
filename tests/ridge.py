"""Independent NumPy reference implementation of ridge regression and its metrics."""

from __future__ import annotations

import numpy as np


def solve_ridge(features: np.ndarray, labels: np.ndarray, alpha: float = 1.0):
    """Fit a ridge regression and return the intercept and weights."""
    feature_means = features.mean(axis=0)
    n_features = features.shape[1]
    augmented = np.vstack(
        [features - feature_means, np.sqrt(alpha) * np.eye(n_features)]
    )
    weights = np.linalg.lstsq(
        augmented, np.r_[labels - labels.mean(), np.zeros(n_features)]
    )[0]
    return labels.mean() - feature_means @ weights, weights


def scores(labels: np.ndarray, predictions: np.ndarray) -> tuple:
    """Return the row count, R squared, MSE, MAE and mean relative error."""
    errors = np.abs(labels - predictions)
    mse = np.mean(errors**2)
    r2 = 1 - mse / np.var(labels) if np.ptp(labels) else None
    return (
        len(labels),
        r2,
        mse,
        errors.mean(),
        np.mean(errors / np.maximum(labels, 2.0**-52)),
    )
