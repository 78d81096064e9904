"""Independent reference implementation of Vincenty's (1975) distance on the WGS-84 ellipsoid."""

from __future__ import annotations

import numpy as np

SEMI_MAJOR_AXIS_KM = 6378.137
FLATTENING = 1 / 298.257223563
SEMI_MINOR_AXIS_KM = SEMI_MAJOR_AXIS_KM * (1 - FLATTENING)


def pairwise_distances_km(starts, ends) -> np.ndarray:
    """Return the distance matrix from ``starts`` (rows) to ``ends`` (columns), both (lat, lon)."""
    starts = np.radians(np.array(starts, float))
    ends = np.radians(np.array(ends, float))
    u1 = np.arctan((1 - FLATTENING) * np.tan(starts[:, :1]))
    u2 = np.arctan((1 - FLATTENING) * np.tan(ends[:, 0]))
    lam = delta_lon = ends[:, 1] - starts[:, 1:]
    for _ in range(12):
        north_component = np.cos(u1) * np.sin(u2) - np.sin(u1) * np.cos(u2) * np.cos(
            lam
        )
        sin_sigma = np.hypot(np.cos(u2) * np.sin(lam), north_component)
        cos_sigma = np.sin(u1) * np.sin(u2) + np.cos(u1) * np.cos(u2) * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = (
            np.cos(u1) * np.cos(u2) * np.sin(lam) / np.maximum(sin_sigma, 1e-300)
        )
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = cos_sigma - 2 * np.sin(u1) * np.sin(u2) / np.maximum(
            cos_sq_alpha, 1e-30
        )
        c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
        series = sigma + c * sin_sigma * (
            cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1)
        )
        lam = delta_lon + (1 - c) * FLATTENING * sin_alpha * series
    u_sq = cos_sq_alpha * (SEMI_MAJOR_AXIS_KM**2 / SEMI_MINOR_AXIS_KM**2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    higher_order_term = (
        b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    delta_sigma = (
        b
        * sin_sigma
        * (
            cos_2sigma_m
            + b / 4 * (cos_sigma * (2 * cos_2sigma_m**2 - 1) - higher_order_term)
        )
    )
    return SEMI_MINOR_AXIS_KM * a * (sigma - delta_sigma)
