from __future__ import annotations

import pytest

from nightrate.operators import joins
from nightrate.operators.joins import lookup_join, measure, tiled_join, without_known
from tests.builders import make_df
from tests.compare import assert_rows_equal, get_physical_plan

SKEWED_KEYS = (
    ["it's hot"] * 40 + ["warm"] * 6 + ["a", "b", "b", "absent", "", None, None]
)
LOOKUP = {"it's hot": 1, "warm": 2, "a": 3, "b": 4, "": 5, "unused": 6, None: 7}


def get_largest_partition_fraction(df) -> float:
    partition_ids = [row[0] for row in df.selectExpr("spark_partition_id()").collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.fixture
def uncoalesced(cramped_spark):
    """Disable AQE partition coalescing so that shuffle partition sizes reveal join skew."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    cramped_spark.conf.set(config_key, "false")
    yield cramped_spark
    cramped_spark.conf.unset(config_key)


def test_size_estimate_includes_string_length(spark):
    measured = measure(make_df(spark, "key string", [("x" * 10_000,), (None,)]))
    assert measured.n_rows == 2
    assert 10_000 < measured.n_bytes < 10_100


def test_lookup_join_left_joins_rows_matching_predicate(either_spark):
    df = make_df(either_spark, "n int, key string", enumerate(SKEWED_KEYS))
    lookup = measure(make_df(either_spark, "key string, value int", LOOKUP.items()))
    joined_df = lookup_join(df, lookup, "key", needed="n != 3")
    assert joined_df.columns == ["n", "key", "value"]
    values_by_key = {**LOOKUP, None: None}
    expected = [
        (n, key, values_by_key.get(key) if n != 3 else None)
        for n, key in enumerate(SKEWED_KEYS)
    ]
    assert_rows_equal(joined_df, expected)


def test_anti_join_is_null_safe(either_spark):
    df = make_df(
        either_spark, "a int, b string, c int", [(1, None, 7), (1, "x", 8), (2, "x", 9)]
    )
    existing_df = make_df(
        either_spark, "a int, b string", [(1, None), (1, None), (2, "x"), (3, "y")]
    )
    assert_rows_equal(
        without_known(measure(df), existing_df, ["a", "b"]), [(1, "x", 8)]
    )


def test_hot_keys_over_limit_still_match(cramped_spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    df = make_df(cramped_spark, "key string", [(key,) for key in SKEWED_KEYS if key])
    lookup = measure(make_df(cramped_spark, "key string, value int", LOOKUP.items()))
    joined_df = lookup_join(df, lookup, "key")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, [(key, LOOKUP.get(key)) for key in SKEWED_KEYS if key])


def test_lookup_join_avoids_partition_skew_on_hot_key(uncoalesced):
    df = uncoalesced.range(0, 800, 1, 8).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    lookup = measure(uncoalesced.range(800).selectExpr("id AS key", "-id AS value"))
    assert (
        get_largest_partition_fraction(
            lookup_join(df, lookup, "key").filter("value <= 0")
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_returns_each_matching_pair_once(either_spark, how):
    left_rows = list(enumerate([1] * 15 + [2] * 9 + [3, 4]))
    right_rows = list(enumerate([1] * 11 + [3] * 6 + [5]))
    left = make_df(either_spark, "a int, key int", left_rows)
    right = measure(make_df(either_spark, "b int, key int", right_rows))
    joined_rows = tiled_join(left, right, "key", "a > b", how).collect()

    expected_pairs = [
        (a, key, b)
        for a, key in left_rows
        for b, right_key in right_rows
        if key == right_key and a > b
    ]
    assert_rows_equal([row for row in joined_rows if row.b is not None], expected_pairs)
    retained_rows = left_rows if how == "left" else expected_pairs
    assert {row.a for row in joined_rows} == {row[0] for row in retained_rows}


def test_tiled_join_avoids_skew_when_key_is_hot_on_both_sides(uncoalesced):
    left = uncoalesced.range(40).selectExpr("id AS a", "1 AS key")
    right = measure(uncoalesced.range(40).selectExpr("id AS b", "1 AS key"))
    assert get_largest_partition_fraction(tiled_join(left, right, "key", "true")) < 0.3
