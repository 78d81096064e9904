from __future__ import annotations

import numpy as np
import pytest

from nightrate.operators.spatial import (
    RadiusIndex,
    approximate_radius_totals,
    add_ecef_coordinates,
    radius_join,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.geodesic import pairwise_distances_km

AGGREGATIONS = {"n": "count(*)", "place_sum": "sum(place)"}


def generate_coordinates(seed: int, count: int) -> list[tuple]:
    """Generate coordinates in a city, across the antimeridian, at both poles and around (0, 0)."""
    rng = np.random.default_rng(seed)
    areas = [
        (47.6, -122.3, 0.1),
        (51.7, 180, 0.1),
        (89.94, 0, 180),
        (-89.94, 0, 180),
        (0, 0, 0.06),
    ]
    lats = np.concatenate(
        [lat + rng.uniform(-0.06, 0.06, count) for lat, _, _ in areas]
    )
    lons = np.concatenate(
        [lon + rng.uniform(-span, span, count) for _, lon, span in areas]
    )
    edge_cases = [
        (0.0, 0.0),
        (0.0, 0.0),
        (90.0, 12.0),
        (51.7, 180.0),
        (None, 0.0),
        (0.0, None),
    ]
    return [*zip(lats.tolist(), ((lons + 180) % 360 - 180).tolist()), *edge_cases]


def make_locations_df(spark, key_col: str, positions: list[tuple]):
    rows = [(location_id, *position) for location_id, position in enumerate(positions)]
    return add_ecef_coordinates(
        make_df(spark, f"{key_col} long, a double, b double", rows), "a", "b"
    ).drop("a", "b")


def brute_force_totals(within_radius: np.ndarray) -> list[tuple]:
    matches = [np.flatnonzero(row) for row in within_radius]
    return [
        (
            (site_id, len(place_ids), int(place_ids.sum()))
            if len(place_ids)
            else (site_id, None, None)
        )
        for site_id, place_ids in enumerate(matches)
    ]


def test_radius_join_matches_brute_force_geodesic_within_one_millimetre(either_spark):
    sites = generate_coordinates(1, 12)
    places = generate_coordinates(2, 12)
    pairs_df = radius_join(
        make_locations_df(either_spark, "site", sites),
        make_locations_df(either_spark, "place", places),
        5,
    )
    actual = pairs_df.collect()
    exact_km = pairwise_distances_km(sites, places)
    assert_rows_equal([row[:2] for row in actual], np.argwhere(exact_km < 5).tolist())
    assert max(abs(row.km - exact_km[row.site, row.place]) for row in actual) < 1e-6


def test_radius_join_uses_ellipsoidal_distance(spark):
    # A spherical model would put the last point 9 m inside the radius instead of 6 m outside.
    places = [
        (47.6703, -122.3355),
        (47.6704, -122.3355),
        (47.6254, -122.269),
        (47.6254, -122.2689),
    ]
    site_df = make_locations_df(spark, "site", [(47.6254, -122.3355)])
    assert_rows_equal(
        radius_join(site_df, make_locations_df(spark, "place", places), 5).select(
            "place"
        ),
        [(0,), (2,)],
    )


def test_totals_match_brute_force(either_spark):
    sites = generate_coordinates(3, 10)
    places = generate_coordinates(4, 15)
    index = RadiusIndex(
        make_locations_df(either_spark, "place", places), 5, AGGREGATIONS
    )
    totals_df = index.totals(make_locations_df(either_spark, "site", sites), "site")
    assert_rows_equal(
        totals_df, brute_force_totals(pairwise_distances_km(sites, places) < 5)
    )


def test_totals_are_exact_with_block_search_in_dense_areas(spark):
    dense_cluster = [(47.6 + step * 1e-9, -122.3) for step in range(8)]
    sites = generate_coordinates(5, 20)
    places = generate_coordinates(6, 400) + dense_cluster
    index = RadiusIndex(
        make_locations_df(spark, "place", places), 5, AGGREGATIONS, crowd=3
    )
    totals_df = index.totals(make_locations_df(spark, "site", sites), "site")
    assert_rows_equal(
        totals_df, brute_force_totals(pairwise_distances_km(sites, places) < 5)
    )


def test_approximate_counts_are_bounded_by_inner_and_outer_radius_counts(spark):
    sites = generate_coordinates(7, 30)
    places = generate_coordinates(8, 300)
    estimates_df = approximate_radius_totals(
        make_locations_df(spark, "site", sites),
        make_locations_df(spark, "place", places),
        5,
        0.25,
        AGGREGATIONS,
    )
    counts = np.array([row.n or 0 for row in sorted(estimates_df.collect())])
    exact_km = pairwise_distances_km(sites, places)
    assert len(counts) == len(sites)
    assert ((exact_km < 4.75).sum(axis=1) <= counts).all()
    assert (counts <= (exact_km < 5.25).sum(axis=1)).all()


@pytest.mark.parametrize("radius_km", [0, 501])
def test_rejects_radius_outside_supported_range(spark, radius_km):
    with pytest.raises(ValueError, match="radius"):
        radius_join(
            make_locations_df(spark, "site", []),
            make_locations_df(spark, "place", []),
            radius_km,
        )
