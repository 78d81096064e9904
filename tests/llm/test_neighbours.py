from __future__ import annotations

import math

import numpy as np
import pytest

from nightrate.llm import neighbours
from nightrate.llm.pstable import BucketIndex, HashTables, ProbingConfig
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.builders import add_conflicting_columns


def make_vectors_df(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return neighbours.filter_valid_vectors(add_conflicting_columns(df))


def brute_force_neighbours(points: np.ndarray, query_ids: range) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1).tolist()
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:10]
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return expected


def compute_recall(actual: list, expected: list) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {row[::2] for row in expected}
    ) / len(expected)


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    tables = HashTables(
        ProbingConfig(width=3, n_probes=400, n_tables=4, n_directions=6), 16
    )
    query = rng.normal(size=16)
    probes = tables.probes(query)
    assert probes[:4].tolist() == tables.buckets(query[None])[:, 0].tolist()
    assert len(set(probes)) == 400

    neighbour_buckets = tables.buckets(query + rng.normal(size=(20_000, 16)) / 4)
    hits = [
        np.isin(neighbour_buckets, probe_group).sum()
        for probe_group in np.split(probes, 4)
    ]
    assert hits == sorted(hits, reverse=True)


def test_clustered_vectors_have_high_recall_with_few_candidates_regardless_of_sharding(
    spark,
):
    rng = np.random.default_rng(1)
    points = 500 * (
        rng.normal(size=(50, 24)).repeat(40, 0) + rng.normal(0, 0.2, (2000, 24))
    )
    points[1000:1040] = points[1000]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    expected = brute_force_neighbours(points, range(0, 2000, 10))
    assert_rows_equal(
        neighbours.exact_neighbours(vectors_df, queries_df, shard_values=16_000),
        expected,
    )

    config = neighbours.tune_probing(vectors_df, queries_df, n_samples=30)
    actual = neighbours.nearest_neighbours(vectors_df, queries_df, config).collect()
    assert compute_recall(actual, expected) >= 0.9
    assert len(BucketIndex(config, points).candidates(points[0])) < 200
    assert_rows_equal(
        neighbours.nearest_neighbours(vectors_df, queries_df, config, 10, 16_000),
        actual,
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), (7, [1.0, 1.0, 1.0])]
    rows += [
        (0, [1.0, 1.0]),
        (3, [4.0, 5.0]),
        (2, [4.0, 5.0]),
        (2, [4.0, 5.0]),
        (1, [1e30, 1.0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id IN (0, 7, 10, 12)")
    expected = [(0, 1, 2, 5.0), (0, 2, 3, 5.0), (0, 3, 1, 1e30)]
    for config in (
        neighbours.tune_probing(vectors_df, queries_df),
        ProbingConfig(width=1e-3),
    ):
        assert_rows_equal(
            neighbours.nearest_neighbours(vectors_df, queries_df, config), expected
        )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_vectors_df(spark, [])
    config = neighbours.tune_probing(empty_df, empty_df)
    assert neighbours.nearest_neighbours(empty_df, empty_df, config).count() == 0
