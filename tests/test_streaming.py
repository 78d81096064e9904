"""Test that streaming jobs match batch results after restarts, including a mid-batch failure."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from nightrate.plans.definitions import load_sql_definition
from nightrate.sources.tables import Table
from nightrate.sources.workspace import Workspace
from nightrate.streaming import jobs
from tests.builders import (
    make_business,
    append_input_file,
    make_listing,
    make_calendar_row,
    make_search_response,
    read_input_records,
    make_restaurant,
    table,
)
from tests.compare import assert_rows_equal, assert_tables_equal, run_duckdb_sql
from tests.faults import interrupt_after_next_write


@pytest.mark.parametrize(
    ("job", "source", "definition"),
    [
        (jobs.stream_listing_occupancy, "calendar", "listing_occupancy"),
        (jobs.stream_calendar_checks, "calendar", "hourly_calendar_checks"),
        (jobs.stream_restaurant_snapshot, "restaurant_pages", "restaurant_snapshot"),
        (jobs.stream_enrich_new_listings, "new_listings", "enriched_new_listings"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, tiny_data, tmp_path, job, source, definition
):
    rows = read_input_records(tiny_data, source)
    random.Random(1).shuffle(rows)
    append_input_file(
        tmp_path, "restaurants", read_input_records(tiny_data, "restaurants")
    )
    data_dir = append_input_file(tmp_path, source, rows[: len(rows) // 2])
    output_dir = str(tmp_path / "out")
    job(spark, data_dir, output_dir)

    append_input_file(tmp_path, source, rows[len(rows) // 4 :])
    with interrupt_after_next_write(), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        job(spark, data_dir, output_dir)

    actual = job(spark, data_dir, output_dir).toArrow()
    assert_tables_equal(
        actual, run_duckdb_sql(load_sql_definition(definition), data_dir)
    )


def test_late_arriving_price_updates_imputed_prices(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    null_price_rows = [
        make_calendar_row(1, "2016-07-04", None),
        make_calendar_row(2, "2016-07-04", None),
    ]
    data_dir = append_input_file(
        tmp_path,
        "calendar",
        [*null_price_rows, make_calendar_row(1, "2016-01-04", "$10")],
    )
    expected_initial = [
        (1, 0, 0, 1, 10.0, 10.0, False),
        (1, 1, 0, 1, 10.0, 10.0, False),
    ]
    assert_rows_equal(
        jobs.stream_period_prices(spark, data_dir, output_dir), expected_initial
    )

    append_input_file(
        tmp_path,
        "calendar",
        [
            make_calendar_row(1, "2016-01-09", "$30"),
            make_calendar_row(2, "2016-07-05", "$7"),
        ],
    )
    assert_rows_equal(
        jobs.stream_period_prices(spark, data_dir, output_dir),
        [
            (1, 0, 0, 1, 10.0, 20.0, True),
            (1, 0, 1, 1, 30.0, 20.0, True),
            (1, 1, 0, 1, 20.0, 20.0, False),
            (2, 1, 0, 2, 7.0, 7.0, False),
        ],
    )


def test_large_batch_is_deduplicated_against_state_without_table_lookup(
    spark, tmp_path
):
    def append_pages(page_numbers: range) -> str:
        pages = [
            make_search_response(n, [make_business(f"{n * 7919 % 10007}")])
            for n in page_numbers
        ]
        return append_input_file(tmp_path, "restaurant_pages", pages)

    workspace = Workspace(spark, str(tmp_path / "out"))
    workspace.save("restaurants", table(spark, "restaurants", [make_restaurant("0")]))
    data_dir = append_pages(range(1, 1500))
    assert (
        jobs.stream_restaurant_snapshot(spark, data_dir, workspace.path).count() == 1500
    )

    append_pages(range(0, 3000, 2))
    with mock.patch.object(Table, "append_unseen", side_effect=AssertionError):
        snapshot_df = jobs.stream_restaurant_snapshot(spark, data_dir, workspace.path)
    assert snapshot_df.count() == snapshot_df.distinct().count() == 2250


def test_invalid_listings_are_quarantined_once(spark, tmp_path):
    append_input_file(tmp_path, "restaurants", [make_restaurant("Diner")])
    data_dir = append_input_file(
        tmp_path, "new_listings", [make_listing(1, zipcode=None)] * 2
    )
    output_dir = str(tmp_path / "out")
    assert jobs.stream_enrich_new_listings(spark, data_dir, output_dir).count() == 0
    quarantined_df = (
        Workspace(spark, output_dir).table("quarantine/new_listings").read()
    )
    assert_rows_equal(quarantined_df.select("id", "reason"), [(1, "no_zipcode")])


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "calendar.parquet").mkdir()
    empty_df = jobs.stream_listing_occupancy(spark, str(tmp_path))
    assert (empty_df.count(), empty_df.columns[0]) == (0, "listing_id")
    (tmp_path / "restaurant_pages.parquet").mkdir()
    empty_df = jobs.stream_restaurant_snapshot(spark, str(tmp_path))
    assert (empty_df.count(), empty_df.columns[0]) == (0, "name")
