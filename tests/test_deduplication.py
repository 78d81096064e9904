from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from nightrate.operators.deduplication import deduplicate_by_key, pack_days
from tests.builders import make_df
from tests.compare import assert_rows_equal

SCHEMA = "id long, day date, rank int, note string"


@pytest.mark.parametrize("hot_keys", [True, False])
def test_deduplication_with_date_key_keeps_max_row_without_sort_aggregate(
    spark, hot_keys
):
    random_choice = random.Random(3).choice
    days = [None, *(date(1970, 1, 1) + timedelta(offset) for offset in range(-70, 70))]
    choices = ([None, 1, 2], days, [None, 1, 2, 3], [None, "a", "b"])
    rows = [tuple(map(random_choice, choices)) for _ in range(2000)]
    sorted_rows = sorted(rows, key=lambda row: (row[2] or 0, row[3] or ""))

    result = deduplicate_by_key(
        make_df(spark, SCHEMA, rows), ["id", "day"], ["rank"], hot_keys
    )
    assert_rows_equal(result, list({row[:2]: row for row in sorted_rows}.values()))
    assert "SortAggregate" not in result._jdf.queryExecution().executedPlan().toString()


def test_pack_days_collapses_identical_values_into_one_row_per_span(spark):
    rows = [(1, date(1970, 1, 1) + timedelta(offset), 1, "a") for offset in range(365)]
    assert pack_days(make_df(spark, SCHEMA, rows * 2), "day").count() == 6
