from __future__ import annotations

from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightrate.functions import categories, dates, geo, parsing, text
from nightrate.functions.aggregates import regression_metrics, clamped_mean
from nightrate.functions.sql import literal, is_in, quoted
from nightrate.operators.columns import aggregate
from tests.builders import make_df
from tests.compare import assert_rows_equal


def assert_expression_results(
    spark, expression: str, cases: dict, data_type: str = "string"
) -> None:
    """Check an expression of the column ``x`` against a mapping of inputs to outputs."""
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert dict(input_df.selectExpr("x", expression).collect()) == cases


# The malformed strings below are synthetic test data.
@pytest.mark.parametrize(
    ("reader", "readable", "unreadable"),
    [
        (
            parsing.money,
            {"$1,000.00": 1000.0, "85.00": 5.0, "€85.5": 85.5, "🏠7": 7.0, ",$,1": 1.0},
            [
                "",
                "$",
                "$abc",
                "$85.00/night",
                "$85.",
                "$.5",
                "$-5",
                "$1e3",
                "$ 5",
                "$5\n",
                "$٥",
            ],
        ),
        (
            parsing.percent,
            {"34%": 34.0, "97.5%": 97.5, "80": 80.0, "%1%": 1.0},
            ["-", "", "5 %"],
        ),
        (
            parsing.number,
            {"-1.5e-05": -1.5e-05, "+7": 7.0},
            ["1.", "Infinity", "1d", " 1"],
        ),
        (
            parsing.integer,
            {"-7": -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "7.0", "x7", "7 "],
        ),
        (
            parsing.leading_year,
            {"2011-08-11": 2011, "2011": 2011},
            ["unknown", "201", " 2011"],
        ),
        (
            parsing.null_if_missing,
            {"None": "None", " NA": " NA"},
            ["", "NA", "n/a", "nan"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, reader, readable, unreadable):
    assert_expression_results(
        spark, reader("x"), readable | dict.fromkeys([*unreadable, None])
    )


def test_fast_money_parser_matches_regex_on_edge_cases(spark):
    # Synthetic data: every short combination of the characters that a cast treats specially.
    amounts = (
        "".join(chars)
        for length in range(5)
        for chars in product("09.,eE-+ dx\n", repeat=length)
    )
    prices = [
        f"${amount}"
        for amount in (*amounts, "0x1p3", "0X1P3", "NaN", "inf", "1٥1", "9" * 400)
    ]
    df = make_df(
        spark,
        "x string",
        [(price,) for price in (*prices, "E85", "x7", "€8.5", "", None)],
    )
    assert_rows_equal(
        df.filter(f"NOT {parsing.parse_money_fast('x')} <=> {parsing.money('x')}"), []
    )


def test_parse_flag_is_true_only_for_exact_t(spark):
    assert_expression_results(
        spark,
        parsing.parse_flag("x"),
        {"t": 1, "f": 0, "T": 0, "true": 0, "t ": 0, None: 0},
    )


def test_is_date_requires_valid_iso_date(spark):
    invalid_dates = [
        "2016-02-30",
        "0000-00-00",
        "2016-1-04",
        "2016-01-4 ",
        "2016-01-04\n",
        "",
        None,
    ]
    invalid_dates += ["2016", "2016-01-04T00", "+2016-01-04"]
    assert_expression_results(
        spark,
        parsing.is_date("x"),
        {"2016-02-29": True} | dict.fromkeys(invalid_dates, False),
    )


def test_is_date_rejects_non_iso_edge_cases(spark):
    # Generate every ten-character string from the characters that a cast treats specially.
    char_exprs = (
        f"substr('1- T+', int(id DIV {5**position} % 5) + 1, 1)"
        for position in range(10)
    )
    df = spark.range(5**10).selectExpr(f"concat({', '.join(char_exprs)}) AS x")
    assert_rows_equal(df.filter(parsing.is_date("x")), [("1111-11-11",)])


def test_season_flag_wraps_across_year_boundary(spark):
    assert_expression_results(
        spark, dates.season_flag("x", 49, 8), {48: 0, 49: 1, 53: 1, 8: 1, 9: 0}, "int"
    )


def test_weekend_flag_marks_saturday_and_sunday(spark):
    cases = {
        date(2016, 6, 3): 0,
        date(2016, 6, 4): 1,
        date(2016, 6, 5): 1,
        date(2016, 6, 6): 0,
    }
    assert_expression_results(spark, dates.weekend_flag("x"), cases, "date")


def test_truncate_to_hour_ignores_session_timezone_dst_gap(spark):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    hour_expr = dates.truncate_to_hour("TIMESTAMP_NTZ '2016-03-13 02:59:59.5'")
    assert pacific_session.range(1).selectExpr(hour_expr).first()[0] == datetime(
        2016, 3, 13, 2
    )


def test_list_parsing_and_keyword_matching(spark):
    assert_expression_results(
        spark, text.list_length("x"), {"['email', 'phone']": 2, "[]": 1, "": 1, None: 1}
    )
    items = {
        '{TV,"Pool, heated",}': ["TV", "Pool", " heated", ""],
        "{}": [""],
        None: [""],
    }
    assert_expression_results(spark, text.list_items("x"), items)
    assert_expression_results(
        spark, text.keyword_flag("x", "pet"), {"{CarPET}": 1, "{Pét}": 0, None: 0}
    )


def test_category_recoding(spark):
    ranks = {"low": 1, "high": 2, "Low": None, None: None}
    assert_expression_results(
        spark, categories.ordinal_encode("x", ["low", "high"]), ranks
    )
    assert_expression_results(
        spark,
        categories.group_other_categories("x", ["a"], "z"),
        {"a": "a", "A": "z", None: "z"},
    )
    assert_expression_results(
        spark, categories.group_other_categories("x", [], "z"), {"a": "z"}
    )


def test_bounding_box_is_inclusive_and_distance_is_in_degrees(spark):
    points_df = make_df(
        spark, "lat double, lon double", [(1.0, 4.0), (3.0, 4.0), (None, 4.0)]
    )
    in_box_expr = geo.bounding_box_flag("lat", "lon", (0.0, 1.0), (4.0, 5.0))
    result_df = points_df.selectExpr(
        in_box_expr, geo.degree_distance("lat", "lon", 0.0, 0.0)
    )
    assert_rows_equal(result_df, [(1, 17**0.5), (0, 5.0), (0, None)])


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**62), 2**62),
        max_size=20,
    )
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "it's", "a\\nb", "${env:HOME}", "-- x", None, True]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_special_character_identifiers_and_empty_in_list(spark):
    name = "room.type `a`/b"
    result_df = (
        spark.range(1).toDF(name).selectExpr(quoted(name), is_in(quoted(name), []))
    )
    assert_rows_equal(result_df, [(0, False)])


def test_clamped_mean_of_constant_is_exact(spark):
    assert (
        spark.range(0, 1000, 1, 1).selectExpr(clamped_mean("0.1D + 0 * id")).first()[0]
        == 0.1
    )


def test_regression_metrics(spark):
    rows = [
        ("a", 100, 110),
        ("a", 200, 190),
        ("a", 300, 330),
        ("flat", 5, 4),
        ("zero", 0, 1),
    ]
    predictions_df = make_df(
        spark, "name string, label double, prediction double", rows
    )
    assert_rows_equal(
        aggregate(predictions_df, "name", **regression_metrics("label", "prediction")),
        [
            ("a", 3, 0.945, 1100 / 3, 50 / 3, 0.25 / 3),
            ("flat", 1, None, 1.0, 1.0, 0.2),
            ("zero", 1, None, 1.0, 1.0, 2.0**52),
        ],
    )
