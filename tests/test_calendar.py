from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, udf

from nightrate.errors import DataQualityError
from nightrate.plans.calendar import transforms
from nightrate.plans.calendar.captures import LatestCalendar
from nightrate.plans.calendar.jobs import clean_calendar
from nightrate.plans.features.seasons import attach_seasons, expand_seasons
from nightrate.plans.quality.jobs import calendar_invariants
from nightrate.plans.quality.transforms import compute_calendar_coverage
from nightrate.settings import DEFAULTS
from nightrate.sources.inputs import read_table
from nightrate.sources.workspace import Workspace
from tests.builders import (
    CAPTURED_AT,
    append_input_file,
    make_df,
    make_listing,
    make_calendar_row,
    table,
)
from tests.compare import assert_rows_equal, get_physical_plan

# One night in each period, in the order base, weekend, summer, summer weekend.
PERIOD_DATES = ("2016-01-04", "2016-01-09", "2016-07-04", "2016-07-09")


def test_imputes_missing_prices_with_listing_mean_and_reports_invalid_rows(
    spark, tmp_path
):
    prices = ["$100.00", None, "$200.00", "on request"]
    rows = [
        make_calendar_row(1, day, price) for day, price in zip(PERIOD_DATES, prices)
    ]
    rows += [
        make_calendar_row(2, "2016-01-04", None),
        make_calendar_row(2, "2016-02-30", "$5.00"),
    ]
    data_dir = append_input_file(tmp_path, "calendar", rows)
    output_dir = str(tmp_path / "out")

    cleaned = clean_calendar(spark, data_dir, output_dir).drop("date")
    assert_rows_equal(
        cleaned, [(1, 1, 100.0), (1, 0, 150.0), (1, 1, 200.0), (1, 1, 150.0)]
    )
    report = Workspace(spark, output_dir).table("reports/unreadable_nights").read()
    reasons = [("on request", "unreadable_price"), ("$5.00", "unreadable_date")]
    assert_rows_equal(report.select("price", "reason"), reasons)
    with pytest.raises(DataQualityError, match="available_without_price"):
        calendar_invariants(spark, data_dir, replace(DEFAULTS, strict=True))


def test_date_features_at_summer_and_year_boundaries(spark):
    expected = [
        (date(2016, 6, 5), 6, 6, 22, 1, 0),
        (date(2016, 6, 6), 0, 6, 23, 0, 1),
        (date(2016, 8, 28), 6, 8, 34, 1, 1),
        (date(2016, 8, 29), 0, 8, 35, 0, 0),
        (date(2017, 1, 1), 6, 1, 52, 1, 0),
    ]
    dates_df = make_df(spark, "date date", expected)
    assert_rows_equal(
        transforms.add_date_features(dates_df, DEFAULTS.summer_weeks), expected
    )


def test_expand_seasons_adds_only_periods_that_differ_from_average(spark):
    prices = ["$100", "$120", "$130", "$170"]
    rows = [
        make_calendar_row(1, day, price) for day, price in zip(PERIOD_DATES, prices)
    ]
    rows += [make_calendar_row(2, day, "$99.99") for day in PERIOD_DATES] + [
        make_calendar_row(2, PERIOD_DATES[2], None)
    ]
    rows += [
        make_calendar_row(9, day, price) for day, price in zip(PERIOD_DATES, prices)
    ]
    listings = make_df(
        spark, "id long, price double", [(1, 90.0), (2, 80.0), (3, None)]
    )
    assert_rows_equal(
        expand_seasons(
            attach_seasons(listings, table(spark, "calendar", rows), DEFAULTS)
        ),
        [
            (1, 1.0, 0, 0, 90.0),
            (1, 1.0, 0, 1, 120.0),
            (1, 1.0, 1, 1, 170.0),
            (2, 0.8, 0, 0, 80.0),
            (3, None, 0, 0, None),
        ],
    )


def test_constant_price_has_no_rounding_error_over_many_captures(spark):
    calendar = spark.range(200_000).selectExpr(
        "7L AS listing_id",
        "string(date_add(DATE '2016-01-04', int(id % 365))) AS date",
        "'t' AS available",
        "IF(id % 3 = 0, NULL, '$19.99') AS price",
    )
    periods = transforms.unpivot_periods(
        transforms.compute_listing_seasons(calendar, DEFAULTS.summer_weeks)
    )
    assert {(row.price, row.varies) for row in periods.collect()} == {(19.99, False)}


def test_seasons_plan_has_one_scan_and_one_shuffle(spark, tiny_data):
    calendar = read_table(spark, tiny_data, "calendar")
    plan = get_physical_plan(
        transforms.compute_listing_seasons(calendar, DEFAULTS.summer_weeks)
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_seasons_plan_parses_dates_once_without_regex(spark, tiny_data):
    calendar = read_table(spark, tiny_data, "calendar")
    plan = get_physical_plan(
        transforms.compute_listing_seasons(calendar, DEFAULTS.summer_weeks)
    )
    assert (plan.count("try_cast(date"), plan.count("RLIKE")) == (1, 0)


def test_seasons_exclude_rows_with_invalid_dates(spark):
    # These invalid dates are synthetic.
    invalid_dates = ("2016-02-30", "2016-1-04", "2016-01-04T00", "", None)
    valid_rows = [
        make_calendar_row(1, day, price)
        for day, price in zip(PERIOD_DATES, ["$10.00", None, "$30.50"])
    ]
    mixed_rows = valid_rows + [
        make_calendar_row(listing_id, day, "$999.00")
        for listing_id in (1, 2)
        for day in invalid_dates
    ]
    expected, actual = (
        transforms.compute_listing_seasons(
            table(spark, "calendar", rows), DEFAULTS.summer_weeks
        ).collect()
        for rows in (valid_rows, mixed_rows)
    )
    assert actual == expected and [row.price_weekend for row in actual] == [20.25]


def test_peak_season_wraps_year_end_and_breaks_ties_by_earliest_week(spark):
    mondays = {week: str(date.fromisocalendar(2015, week, 1)) for week in range(1, 54)}
    rows = [
        make_calendar_row(1, day, "$1" if 7 <= week <= 46 else "$3")
        for week, day in mondays.items()
    ]
    rows += [make_calendar_row(2, day, "$0.10") for day in mondays.values()]
    rows += [
        make_calendar_row(3, day, "$5") for week, day in mondays.items() if week % 10
    ]
    listing_rows = [
        make_listing(1, market="south"),
        make_listing(2, market="flat"),
        make_listing(3, market="gappy"),
    ]
    listings = table(spark, "listings", listing_rows)
    peaks = transforms.find_peak_seasons(table(spark, "calendar", rows), listings)
    assert_rows_equal(peaks, [("south", 47, 6, 3.0, 1.0), ("flat", 1, 12, 0.1, 0.1)])


def test_counts_distinct_nights_across_unix_epoch(spark):
    days = [date(1969, 10, 1) + timedelta(offset) for offset in range(200)]
    calendar = table(
        spark, "calendar", [make_calendar_row(1, str(day), None) for day in days * 2]
    )
    assert_rows_equal(
        compute_calendar_coverage(
            table(spark, "listings", [make_listing(2)]), calendar
        ),
        [
            (1, "not_listed", 400, 200, days[0], days[-1]),
            (2, "no_calendar", 0, 0, None, None),
        ],
    )


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    later = CAPTURED_AT + timedelta(hours=1)
    older_batch = [
        make_calendar_row(1, "2016-01-04", "$10"),
        make_calendar_row(2, "2016-01-04", "$20"),
        make_calendar_row(1, "", "$1"),
    ]
    newer_batch = [
        make_calendar_row(1, "2016-01-04", None, scraped_at=later),
        make_calendar_row(2, "2016-01-04", "$99", available="f"),
        make_calendar_row(2, "2016-01-04", None, available="t"),
    ]
    latest = LatestCalendar(Workspace(spark, str(tmp_path)))
    for batch in (newer_batch, older_batch, older_batch):
        latest.merge(table(spark, "calendar", batch))
    day = date(2016, 1, 4)
    assert_rows_equal(
        latest.read(), [(1, day, 0, None, later), (2, day, 1, 20.0, CAPTURED_AT)]
    )
    assert_rows_equal(latest.quarantine.read(), [(1, "", "t", "$1", CAPTURED_AT, 1)])


def with_scan_counter(calendar):
    """Return the DataFrame instrumented with an accumulator, and a function giving its scan count."""
    n_rows = calendar.count()
    n_read = calendar.sparkSession.sparkContext.accumulator(0)
    count_row = udf(lambda: n_read.add(1) or True, "boolean").asNondeterministic()
    return calendar.filter(count_row()), lambda: n_read.value / n_rows


def test_merge_scans_once_and_writes_only_affected_quarters(spark, tmp_path):
    latest = LatestCalendar(Workspace(spark, str(tmp_path)))
    assert latest.merge(table(spark, "calendar", [])) == latest.read().collect() == []
    [q1] = latest.merge(
        table(spark, "calendar", [make_calendar_row(1, "2016-01-04", "$1")])
    )

    rows = [make_calendar_row(n, "2016-07-04", "$2") for n in range(3)] + [
        make_calendar_row(1, None, "$2")
    ]
    calendar, get_scan_count = with_scan_counter(table(spark, "calendar", rows))
    [q3] = latest.merge(calendar, delivery="listing_id")
    assert latest.read().count() == 4
    assert get_scan_count() == 1
    assert [len(partition.versions.finished()) for partition in (q1, q3)] == [1, 3]


def test_daily_and_weekly_means_impute_missing_prices_with_listing_mean(either_spark):
    monday = "2016-01-04"
    tuesday = "2016-01-05"
    next_year = "2017-01-02"
    july = "2016-07-04"
    rows = [
        make_calendar_row(1, monday, "$10"),
        make_calendar_row(1, tuesday, None),
        make_calendar_row(1, next_year, "$30"),
    ]
    rows += [
        make_calendar_row(2, monday, None),
        make_calendar_row(2, monday, None),
        make_calendar_row(2, july, "$100"),
    ]
    rows += [
        make_calendar_row(3, monday, None),
        make_calendar_row(3, "2016-03-01", None),
        make_calendar_row(1, "2016-02-30", "$9"),
    ]
    calendar, get_scan_count = with_scan_counter(table(either_spark, "calendar", rows))

    daily = transforms.compute_daily_prices(calendar).withColumn(
        "date", col("date").cast("string")
    )
    assert_rows_equal(
        daily, [(monday, 3, 70), (tuesday, 1, 20), (next_year, 1, 30), (july, 1, 100)]
    )
    assert get_scan_count() == 1
    weekly = transforms.compute_weekly_prices(calendar, DEFAULTS.summer_weeks)
    assert_rows_equal(weekly, [(1, 0, 5, 52.0), (27, 1, 1, 100.0)])
