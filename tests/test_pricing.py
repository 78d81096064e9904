"""Tests for the production model: training, saving, loading and pricing new listings."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from nightrate.operators.splitting import TRAIN_TEST_SHARES
from nightrate.plans.definitions import load_sql_definition
from nightrate.plans.features.jobs import transform_new_listings
from nightrate.plans.features.reading import read_engineered
from nightrate.plans.features.table import encode
from nightrate.settings import DEFAULTS
from nightrate.streaming.jobs import stream_score_new_listings
from tests.builders import append_input_file, make_listing, read_input_records
from tests.compare import assert_tables_equal, run_duckdb_sql
from tests.ridge import scores

EDGE_CASE_LISTINGS = [
    make_listing(1, zipcode=None),
    make_listing(2, accommodates=None),
    make_listing(3, cancellation_policy="lenient"),
    make_listing(4, room_type=None, beds=None, latitude=0.0),
]


@pytest.fixture(scope="module")
def data(small_data, tmp_path_factory) -> str:
    """Return a data directory with duplicate and edge-case rows added to ``new_listings``."""
    data_dir = tmp_path_factory.mktemp("pricing")
    for name in ("listings", "calendar", "restaurants"):
        (data_dir / f"{name}.parquet").symlink_to(
            Path(small_data, f"{name}.parquet").resolve()
        )
    new_listings = (
        read_input_records(small_data, "new_listings") + EDGE_CASE_LISTINGS * 2
    )
    return append_input_file(data_dir, "new_listings", new_listings)


@pytest.fixture(scope="module")
def vectors(data):
    return run_duckdb_sql(load_sql_definition("feature_vectors"), data)


def test_republished_listing_features_match_training_features(
    spark, tiny_data, tmp_path
):
    for name in ("listings", "calendar", "restaurants"):
        append_input_file(tmp_path, name, read_input_records(tiny_data, name))
    data_dir = append_input_file(
        tmp_path, "new_listings", read_input_records(tiny_data, "listings") * 2
    )
    expected_sql = f"""
        SELECT * EXCLUDE (summer, weekend, split, price)
                 REPLACE (avg(occupancy) FILTER (split = 'train') OVER () AS occupancy)
        FROM ({load_sql_definition("feature_table")}) WHERE summer = 0 AND weekend = 0"""
    expected = run_duckdb_sql(expected_sql, data_dir)
    result_df = transform_new_listings(spark, data_dir)
    assert_tables_equal(
        result_df.filter(result_df.id.isin(expected["id"].to_pylist())).toArrow(),
        expected,
    )


def test_preprocessing_has_no_leakage_from_test_split(spark, tiny_data, tmp_path):
    splits = run_duckdb_sql(
        load_sql_definition("split_listings"), tiny_data
    ).to_pylist()
    test_ids = {row["id"] for row in splits if row["split"] == "test"}
    modified_listings = [
        (
            make_listing(row["id"], room_type="Tent", price="$9,999.00")
            if row["id"] in test_ids
            else row
        )
        for row in read_input_records(tiny_data, "listings")
    ]
    for name in ("calendar", "restaurants"):
        append_input_file(tmp_path, name, read_input_records(tiny_data, name))
    before, after = (
        encode(
            read_engineered(spark, data_dir, TRAIN_TEST_SHARES, DEFAULTS), DEFAULTS
        ).recipe
        for data_dir in (
            tiny_data,
            append_input_file(tmp_path, "listings", modified_listings),
        )
    )
    assert after.fills == pytest.approx(before.fills)
    assert replace(after, fills={}) == replace(before, fills={})
