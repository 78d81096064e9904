"""Coordinate and distance expressions on the WGS-84 ellipsoid.

Distances are computed as the chord between Earth-centred (ECEF) coordinates, then converted to
an arc using the mean radius. The result is within a micrometre or two of the geodesic at 5 km
and within about a metre at 500 km, and comparing two distances requires no trigonometry.
"""

from __future__ import annotations

import math

from nightrate.functions.sql import literal

# WGS-84 semi-major axis, flattening and mean radius.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
MEAN_RADIUS_KM = 6371.0088

_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)


def to_ecef(lat: str, lon: str) -> dict[str, str]:
    """Convert latitude and longitude to ECEF ``x``, ``y`` and ``z`` in kilometres."""
    sin_lat = f"sin(radians({lat}))"
    cos_lat = f"cos(radians({lat}))"
    denominator = f"sqrt(1 - {literal(_ECCENTRICITY_SQUARED)} * {sin_lat} * {sin_lat})"
    normal_radius = f"({literal(EQUATORIAL_RADIUS_KM)} / {denominator})"
    return {
        "x": f"({normal_radius} * {cos_lat} * cos(radians({lon})))",
        "y": f"({normal_radius} * {cos_lat} * sin(radians({lon})))",
        "z": f"({normal_radius} * {literal(1 - _ECCENTRICITY_SQUARED)} * {sin_lat})",
    }


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a surface distance to its chord length."""
    return 2 * MEAN_RADIUS_KM * math.sin(distance_km / (2 * MEAN_RADIUS_KM))


def squared_chord_to_arc_km(squared_chord: str) -> str:
    """Convert a squared chord length to a surface distance."""
    diameter = literal(2 * MEAN_RADIUS_KM)
    return f"({diameter} * asin(sqrt({squared_chord}) / {diameter}))"


def bounding_box_flag(
    lat: str, lon: str, lat_range: tuple[float, float], lon_range: tuple[float, float]
) -> str:
    """Return 1 inside the bounding box (inclusive), and 0 outside it or for null coordinates."""
    south, north, west, east = (literal(bound) for bound in (*lat_range, *lon_range))
    return f"IF({lat} BETWEEN {south} AND {north} AND {lon} BETWEEN {west} AND {east}, 1, 0)"


def degree_distance(lat: str, lon: str, to_lat: float, to_lon: float) -> str:
    """Return the Euclidean distance in degrees, treating latitude and longitude as planar."""
    return (
        f"sqrt(pow({lat} - {literal(to_lat)}, 2) + pow({lon} - {literal(to_lon)}, 2))"
    )
