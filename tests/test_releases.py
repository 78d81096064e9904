"""Tests for releasing the tuned model and promoting a retrained model."""

from __future__ import annotations

from dataclasses import replace

import pytest
from nightrate.plans.calendar.captures import latest_captures
from nightrate.plans.calendar.transforms import parse_nights
from nightrate.plans.definitions import load_sql_definition
from nightrate.plans.pricing.dataset import PipelineInputs
from nightrate.plans.pricing.study import ModelExperiment
from nightrate.sources.inputs import read_table
from nightrate.sources.workspace import Workspace
from tests.builders import SMALL_CONFIG, append_input_file, make_calendar_row, table
from tests.compare import assert_rows_equal, assert_tables_equal, run_duckdb_sql
from tests.ridge import scores


def test_latest_captures_match_merge_result(spark, small_data):
    latest_df = latest_captures(read_table(spark, small_data, "calendar"))
    expected = run_duckdb_sql(load_sql_definition("latest_calendar"), small_data)
    assert_tables_equal(
        parse_nights(latest_df, keep=["scraped_at"]).toArrow(), expected
    )


def test_latest_captures_are_materialised_once_and_reused(spark, tmp_path):
    expected_rows = [
        make_calendar_row(1, "2016-01-04", "$10"),
        make_calendar_row(2, "0001-01-01", None),
    ]
    data_dir = append_input_file(
        tmp_path,
        "calendar",
        [
            *expected_rows,
            make_calendar_row(1, "2016-01-04", "$9"),
            make_calendar_row(2, "", "$1"),
        ],
    )
    settings = replace(SMALL_CONFIG, latest_captures=True)
    inputs = PipelineInputs(
        Workspace(spark), data_dir, settings, table(spark, "restaurants", [])
    )
    full_df = inputs.calendar
    subset_df = inputs.calendar_covering(spark.range(2))
    assert_rows_equal(full_df, table(spark, "calendar", expected_rows).collect())
    assert_rows_equal(
        subset_df.select(full_df.columns),
        table(spark, "calendar", expected_rows[:1]).collect(),
    )
    assert set(subset_df.inputFiles()) == set(full_df.inputFiles())
    assert not any(data_dir in path for path in full_df.inputFiles())
