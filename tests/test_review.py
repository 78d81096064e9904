"""Test price audits, feature drift and comparable listings against Python reference implementations."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from nightrate.operators.drift import compute_feature_drift
from nightrate.operators.ordering import with_previous_row, with_rank
from nightrate.operators.spatial import add_ecef_coordinates, nearest_join
from nightrate.plans.definitions import load_sql_definition
from nightrate.plans.features.catalog import LISTING_NUMERIC_FEATURES
from nightrate.plans.features.categories import NOMINAL_COLUMNS
from nightrate.plans.features.jobs import transform_new_listings
from nightrate.plans.review.jobs import audit_listing_prices, new_listing_drift
from nightrate.settings import DEFAULTS, Boosting
from tests.builders import append_input_file, make_df, make_listing, read_input_records
from tests.compare import assert_rows_equal, get_physical_plan, run_duckdb_sql
from tests.geodesic import pairwise_distances_km


@pytest.fixture(scope="module")
def scattering_spark(spark):
    """Return a session with AQE coalescing disabled so small inputs span multiple shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def data(small_data, tmp_path_factory) -> str:
    """Extend the small dataset with edge-case listings and duplicate every new listing."""
    data_dir = tmp_path_factory.mktemp("review")
    for name in ("calendar", "restaurants"):
        (data_dir / f"{name}.parquet").symlink_to(f"{small_data}/{name}.parquet")
    edge_cases = [
        make_listing(1),
        make_listing(2),
        make_listing(3, accommodates=None),
        make_listing(4, price=None),
    ]
    append_input_file(
        data_dir, "listings", read_input_records(small_data, "listings") + edge_cases
    )
    return append_input_file(
        data_dir,
        "new_listings",
        (read_input_records(small_data, "new_listings") + edge_cases) * 2,
    )


def test_ranks_are_consecutive_and_windows_are_range_partitioned(scattering_spark):
    rows = [
        (n, [None, "hot", "hot", f"town {n // 40}"][n % 4], n * 37 % 50)
        for n in range(400)
    ]
    listings_df = make_df(scattering_spark, "id int, market string, excess int", rows)
    ranked_df = with_rank(listings_df, [desc("excess"), "id"], within=["market"])
    expected = [
        (
            n,
            market,
            x,
            1
            + sum(
                (-y, m) < (-x, n)
                for m, other_market, y in rows
                if other_market == market
            ),
        )
        for n, market, x in rows
    ]
    rank_windows = re.findall(
        r"windowspecdefinition\([^)]*excess", get_physical_plan(ranked_df)
    )
    assert rank_windows and all("_range" in window for window in rank_windows)
    assert_rows_equal(ranked_df, expected)


def test_finds_previous_row_across_partitions_and_gaps(scattering_spark):
    times = {"a": [1, 2, 3, 4, 10, 35, 36, 90], "b": [2], "c": [9, 10]}
    df = make_df(
        scattering_spark,
        "key string, at int",
        [(k, t) for k in times for t in times[k]],
    )
    result_df = with_previous_row(df, ["key"], "at", "at div 10").select(
        "key", "at", "previous.at"
    )
    assert_rows_equal(
        result_df,
        [
            (k, *pair)
            for k, values in times.items()
            for pair in zip(values, [None, *values])
        ],
    )


def test_audit_ranks_valid_listings_within_each_market(spark, data):
    fast_settings = replace(DEFAULTS, boosting=Boosting(iterations=96))
    audit_pdf = (
        audit_listing_prices(spark, data, f"{data}/out", fast_settings)
        .toPandas()
        .set_index("id")
    )
    cleaned_pdf = (
        run_duckdb_sql(load_sql_definition("clean_listings"), data)
        .to_pandas()
        .set_index("id")
    )
    folds = (
        run_duckdb_sql(load_sql_definition("split_listings"), data)
        .to_pandas()
        .set_index("id")
        .fold
    )
    assert audit_pdf.price.sort_index().equals(cleaned_pdf.price.sort_index())
    assert (audit_pdf.fold == folds[audit_pdf.index]).all()
    assert audit_pdf.excess.equals(audit_pdf.price - audit_pdf.prediction)
    assert audit_pdf.prediction[[1, 2, 3, 4]].isna().tolist() == [
        False,
        False,
        True,
        False,
    ]

    excess_by_market = audit_pdf.sort_index().groupby("market", dropna=False).excess
    assert (
        audit_pdf["rank"]
        .sort_index()
        .equals(excess_by_market.rank("first", ascending=False))
    )
    train_pdf = (
        run_duckdb_sql(load_sql_definition("feature_vectors"), data)
        .to_pandas()
        .query("split == 'train'")
    )
    scored_pdf = audit_pdf.dropna(subset="excess")
    assert (
        scored_pdf.excess.abs().mean()
        < 0.85 * (scored_pdf.price - train_pdf.label.mean()).abs().mean()
    )


def compute_reference_drift(
    baseline_pdf: pd.DataFrame, new_pdf: pd.DataFrame, numeric_cols, nominal_cols
) -> list[tuple]:
    samples = {name: (baseline_pdf[name], new_pdf[name]) for name in numeric_cols}
    for name in nominal_cols:
        for category in baseline_pdf[name].dropna().unique():
            samples[f"{name}_{category}"] = (
                baseline_pdf[name] == category,
                new_pdf[name] == category,
            )

    def compute_drift_stats(baseline: np.ndarray, new: np.ndarray) -> tuple:
        means = [
            float(sample.mean()) if len(sample) else None for sample in (baseline, new)
        ]
        counts = (len(baseline), len(new), len(new_pdf) - len(new))
        if None in means:
            return (*counts, *means, 0, None)
        baseline, new = baseline.round(9), new.round(9)
        n_out_of_range = int(((new < baseline.min()) | (new > baseline.max())).sum())
        cdf_diffs = (
            abs((baseline <= x).mean() - (new <= x).mean()) for x in {*baseline, *new}
        )
        return (*counts, *means, n_out_of_range, float(max(cdf_diffs)))

    return [
        (
            name,
            *compute_drift_stats(
                *(sample.dropna().to_numpy(float) for sample in sample_pair)
            ),
        )
        for name, sample_pair in samples.items()
    ]


@pytest.mark.parametrize(("n_known", "n_new"), [(300, 200), (0, 5), (5, 0), (0, 0)])
def test_drift_is_exact_with_ties_nulls_and_empty_inputs(
    scattering_spark, n_known, n_new
):
    rng = random.Random(2)
    numeric_cols = ["spread", "tied", "close", "empty"]

    def make_sample_df(count: int, shift: float, close_value: float):
        rows = [
            (
                rng.gauss(shift),
                rng.choice([1, 1, 2 + shift, None]),
                close_value,
                None,
                kind,
            )
            for kind in rng.choices(["a", "A", f"only {shift}", None], k=count)
        ]
        return make_df(
            scattering_spark, " double, ".join([*numeric_cols, "kind string"]), rows
        )

    baseline_df = make_sample_df(n_known, 0, 0.3)
    new_df = make_sample_df(n_new, 1, 0.1 + 0.2)
    expected = compute_reference_drift(
        baseline_df.toPandas(), new_df.toPandas(), numeric_cols, ["kind"]
    )
    assert_rows_equal(
        compute_feature_drift(baseline_df, new_df, numeric_cols, ["kind"]), expected
    )


def test_drift_compares_deduplicated_new_listings_to_train_split(spark, data):
    features_pdf = run_duckdb_sql(
        load_sql_definition("feature_table"), data
    ).to_pandas()
    train_pdf = features_pdf.query("split == 'train' and summer == 0 and weekend == 0")
    new_pdf = transform_new_listings(spark, data).toPandas()
    assert new_pdf.id.is_unique
    actual = new_listing_drift(spark, data, f"{data}/out").collect()
    assert_rows_equal(
        actual,
        compute_reference_drift(
            train_pdf, new_pdf, LISTING_NUMERIC_FEATURES, NOMINAL_COLUMNS
        ),
    )
    catalog = set(
        run_duckdb_sql(load_sql_definition("feature_catalog"), data)[
            "feature"
        ].to_pylist()
    )
    assert {row.feature for row in actual} == catalog - {"summer", "weekend"}


def test_nearest_join_matches_brute_force(either_spark):
    rng = random.Random(4)

    def generate_points(count: int, stddev: float) -> list[tuple]:
        longitudes = ((rng.gauss(0, stddev) % 360) - 180 for _ in range(count))
        return [
            (51.7 + rng.gauss(0, stddev), lon, rng.choice("ab")) for lon in longitudes
        ]

    colocated = [(51.7, 180.0, "a")] * 30
    null_cases = [(None, 180.0, "a"), (51.7, 180.0, None)]
    places = list(
        enumerate(
            colocated
            + generate_points(70, 0.004)
            + generate_points(20, 0.08)
            + null_cases
        )
    )
    sites = list(
        enumerate(
            colocated[:2]
            + generate_points(10, 0.004)
            + generate_points(15, 0.08)
            + null_cases
        )
    )

    expected = []
    for site_id, site in sites[:-2]:
        candidates = [
            (n, place[:2])
            for n, place in places[:-2]
            if n != site_id and place[2] == site[2]
        ]
        [distances_km] = pairwise_distances_km(
            [site[:2]], [position for _, position in candidates]
        )
        neighbours = sorted(
            (round(1000 * km), n)
            for km, (n, _) in zip(distances_km, candidates)
            if km < 5
        )
        expected += [
            (site_id, n, rank, metres)
            for rank, (metres, n) in enumerate(neighbours[:3], 1)
        ]

    def make_ecef_df(key_col: str, rows: list):
        schema = f"{key_col} int, lat double, lon double, kind string"
        df = make_df(either_spark, schema, [(n, *row) for n, row in rows])
        return add_ecef_coordinates(df, "lat", "lon").drop("lat", "lon")

    key_cols = ("site", "place")
    result_df = nearest_join(
        *map(make_ecef_df, key_cols, (sites, places)),
        3,
        5.0,
        key_cols,
        ["kind"],
        crowd=20,
    )
    assert_rows_equal(
        result_df.selectExpr(*key_cols, "rank", "int(round(1000 * km))"), expected
    )
