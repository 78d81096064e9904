from __future__ import annotations

import hashlib

import pytest

from nightrate.errors import SchemaError
from nightrate.operators import encoding, profiling
from nightrate.operators.coercion import (
    cast_columns,
    get_inferred_types,
    profile_numeric_columns,
)
from nightrate.operators.columns import drop_columns
from nightrate.operators.imputation import apply_fills, fit_fills
from nightrate.operators.splitting import (
    TRAIN_VALIDATION_TEST_SHARES,
    assign_split,
    split_name,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal, get_physical_plan


def test_dropping_missing_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="colour"):
        drop_columns(spark.range(1), ["id", "colour"])


def test_assigns_split_by_key_hash(spark):
    def get_expected_split(key: int) -> str:
        bucket = int(hashlib.md5(f"12:{key}".encode()).hexdigest()[:8], 16) % 100
        return "train" if bucket < 64 else "validation" if bucket < 80 else "test"

    keys = [*range(-50, 300), 2**62]
    df = make_df(spark, "id long", zip(keys)).repartition(3)
    assert_rows_equal(
        assign_split(df, "id", TRAIN_VALIDATION_TEST_SHARES, 12),
        [(key, get_expected_split(key)) for key in keys],
    )


def test_split_shares_must_sum_to_100():
    with pytest.raises(ValueError, match="100"):
        split_name("id", {"train": 70, "test": 20}, 12)


def test_imputes_with_mean_or_smallest_mode(spark):
    rows = [
        (1, "b", 2.0),
        (2, "a", 1.0),
        (None, "b", 2.0),
        (None, "a", 1.0),
        (None, "B", 3.0),
    ]
    rows += [(None, None, None)] * 3
    train_df = make_df(spark, "rate int, kind string, beds double, empty double", rows)
    fill_values = fit_fills(train_df, mean=["rate", "empty"], mode=["kind", "beds"])
    assert fill_values == {"rate": 1.5, "kind": "a", "beds": 1.0, "empty": None}

    test_df = make_df(
        spark, "rate int, kind string, beds double, empty double", [(), (9, "z", 9, 9)]
    )
    assert_rows_equal(
        apply_fills(test_df, fill_values), [(1.5, "a", 1.0, None), (9.0, "z", 9.0, 9.0)]
    )


def test_top_values_break_ties_by_code_point_and_limit_before_shuffle(spark):
    top_values = encoding.get_top_values(
        make_df(spark, "x string", zip([*"bbbaaZZé", *[None] * 9])), ["x"], 3
    )
    assert_rows_equal(
        top_values, [("x", 1, "b", 3), ("x", 2, "Z", 2), ("x", 3, "a", 2)]
    )
    assert "WindowGroupLimit" in get_physical_plan(top_values)


def test_value_shares_include_nulls_in_denominator(spark):
    df = make_df(
        spark,
        "x string, y string",
        [("a", "a"), ("a", None), (None, None), ("A", None)],
    )
    expected = [("x", "a", 2, 0.5), ("x", "A", 1, 0.25), ("y", "a", 1, 0.25)]
    assert_rows_equal(encoding.compute_value_shares(df, ["x", "y"]), expected)


def test_one_hot_sets_no_indicator_for_unseen_or_null_categories(either_spark):
    rows = [(1, "it's"), (2, "It's"), (3, "new"), (4, None)]
    df = make_df(either_spark, "id int, x string", rows)
    categories = encoding.value_counts(df.filter("id < 3"), ["x"])
    encoded = encoding.one_hot_rows(df, categories, ["x"], ["id"]).collect()
    assert len(encoded) == 8
    assert_rows_equal(
        [row for row in encoded if row.indicator], [(1, "x_it's", 1), (2, "x_It's", 1)]
    )
    assert encoding.one_hot_rows(df, categories.limit(0), ["x"], ["id"]).count() == 0


@pytest.mark.parametrize("n_categories", [3, 3000])
def test_category_indices_match_for_inline_lookup_and_join(spark, n_categories):
    df = make_df(spark, "x string", [("it's 2",), ("It's 2",), (None,)])
    category_indices = {f"it's {n}": 10 + n for n in range(n_categories)}
    indexed_df = encoding.index_categories(df, "x", category_indices, "slot")
    assert_rows_equal(indexed_df, [("it's 2", 12), ("It's 2", None), (None, None)])


def test_infers_numeric_type_only_if_every_value_parses(spark):
    rows = [
        ("1", "1e-05", "1", "01", "1" * 19, None),
        ("-2", "3", "2 ", "02", None, None),
    ]
    names = ("whole", "real", "mixed", "zip", "long", "empty")
    df = make_df(spark, ", ".join(f"{name} string" for name in names), rows)
    profile = profile_numeric_columns(df, keep_text=["zip"])
    assert_rows_equal(
        profile,
        [
            ("whole", "bigint", 2, 0, -2.0, 1.0),
            ("real", "double", 2, 0, 1e-05, 3.0),
            ("mixed", "string", 2, 1, None, None),
            ("zip", "string", 2, 0, None, None),
            ("long", "double", 1, 0, float("1" * 19), float("1" * 19)),
            ("empty", "double", 0, 0, None, None),
        ],
    )
    cast_df = cast_columns(df, get_inferred_types(profile)).filter("whole < 0")
    assert_rows_equal(cast_df, [(-2, 3.0, "2 ", "02", None, None)])


def test_profiles_count_empty_strings_as_non_null(spark):
    df = make_df(
        spark,
        "part int, x string, y double",
        [(1, "", None), (1, "NA", 1), (2, None, 1)],
    )
    assert_rows_equal(
        profiling.profile_columns(df),
        [("part", "integer", 3, 3, 0), ("x", "text", 3, 2, 1), ("y", "float", 3, 2, 1)],
    )
    assert_rows_equal(
        profiling.count_nulls(df, by=["part"]), [(1, "y", 1), (2, "x", 1)]
    )


def test_distinct_estimates_are_within_tolerance_and_exact_at_zero_and_one(spark):
    df = spark.range(200_000).selectExpr("id", "'' AS blank", "double(NULL) AS empty")
    estimates = {
        row[0]: row[1:] for row in profiling.estimate_distinct_counts(df).collect()
    }
    assert estimates == {
        "id": (200_000, pytest.approx(200_000, rel=0.03)),
        "blank": (200_000, 1),
        "empty": (0, 0),
    }


def test_preview_supports_offset(spark):
    df = spark.range(20).selectExpr("100 - id AS id").repartition(4)
    assert_rows_equal(profiling.preview(df, "id", 2, offset=3), [(3, 84), (4, 85)])


def test_digest_depends_on_content_not_row_order(spark):
    def digest(rows):
        return profiling.compute_content_digest(
            make_df(spark, "a double, b double", rows)
        )

    assert (
        digest([(1, None), (2, 3)])
        == digest([(2, 3), (1, None)])
        != digest([(None, 1), (2, 3)])
    )
