"""Data quality checks for the raw listings and calendar tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from nightrate.functions.categories import ordinal_encode
from nightrate.functions.dates import truncate_to_hour
from nightrate.functions.parsing import (
    parse_flag,
    is_date,
    leading_year,
    money,
    percent,
)
from nightrate.functions.sql import inline_structs, literal, named_struct
from nightrate.operators.columns import (
    aggregate,
    with_columns,
    union_with_label,
    project,
)
from nightrate.operators.profiling import profile_columns, preview
from nightrate.plans.calendar.transforms import parse_nights
from nightrate.plans.listings import columns

# Parsing expression for each validated listing column; a value is invalid if it parses to null.
_LISTING_PARSERS = {
    **{name: money(name) for name in columns.MONEY_COLUMNS},
    **{name: percent(name) for name in columns.PERCENT_COLUMNS},
    "host_since": leading_year("host_since"),
    **{
        name: ordinal_encode(name, scale)
        for name, scale in columns.ORDINAL_SCALES.items()
    },
}

# A night should have a price if and only if it is available. Each predicate matches a violation.
_CALENDAR_RULES = {
    "available_without_price": "is_available AND NOT has_price",
    "price_while_unavailable": "has_price AND NOT is_available",
}

_ONLY_BATHROOMS_ZERO = "bathrooms = 0 AND NOT bedrooms <=> 0"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``profile_columns`` on each table and union the results, labelled by ``table_name``."""
    profiles = {name: profile_columns(df) for name, df in tables.items()}
    return union_with_label("table_name", profiles)


def first_listings(listings: DataFrame, count: int = 5) -> DataFrame:
    """Preview the main columns of the ``count`` listings with the lowest ids."""
    return preview(
        listings.select("id", "name", "room_type", "price", "amenities"), "id", count
    )


def invalid_values(listings: DataFrame) -> DataFrame:
    """Return each non-null raw value that cannot be parsed or encoded."""
    value_structs = (
        named_struct(
            column_name=literal(name),
            raw_value=f"IF({parse_expr} IS NULL, {name}, NULL)",
        )
        for name, parse_expr in _LISTING_PARSERS.items()
    )
    return listings.selectExpr("id", inline_structs(value_structs)).filter(
        "raw_value IS NOT NULL"
    )


def find_zero_room_listings(listings: DataFrame) -> DataFrame:
    """Return listings with zero bathrooms or bedrooms; ``pattern`` indicates which are zero."""
    labelled_df = with_columns(
        listings.filter("bathrooms = 0 OR bedrooms = 0"),
        pattern=f"""CASE WHEN {_ONLY_BATHROOMS_ZERO} THEN 'bathrooms_zero'
                         WHEN bathrooms = 0 THEN 'both_zero'
                         ELSE 'bedrooms_zero' END""",
        price=money("price"),
    )
    output_columns = (
        "id",
        "pattern",
        "room_type",
        "bathrooms",
        "bedrooms",
        "accommodates",
        "price",
    )
    return project(labelled_df, *output_columns)


def run_spot_checks(listings: DataFrame) -> DataFrame:
    """Return distinct scrape dates, and room types of listings with a bedroom but no bathroom."""
    values_by_column = {
        "last_scraped": project(listings, value="last_scraped"),
        "room_type": project(listings.filter(_ONLY_BATHROOMS_ZERO), value="room_type"),
    }
    return union_with_label("column_name", values_by_column).distinct()


def count_rule_violations(calendar: DataFrame) -> DataFrame:
    """Count the rows and listings that violate each calendar rule."""
    violation_aggs = {
        rule: f"count_if({condition})" for rule, condition in _CALENDAR_RULES.items()
    }
    listing_counts = aggregate(
        _with_rule_flags(calendar), "listing_id", n_rows="count(*)", **violation_aggs
    )
    result_structs = ", ".join(
        named_struct(
            rule=literal(rule),
            n_checked="coalesce(sum(n_rows), 0)",
            n_violations=f"coalesce(sum({rule}), 0)",
            n_listings=f"count_if({rule} > 0)",
            passed=f"count_if({rule} > 0) = 0",
        )
        for rule in _CALENDAR_RULES
    )
    return aggregate(listing_counts, results=f"array({result_structs})").selectExpr(
        "inline(results)"
    )


def run_hourly_checks(calendar: DataFrame) -> DataFrame:
    """Count unparseable dates and violations of each rule per capture hour."""
    return aggregate(
        with_columns(
            _with_rule_flags(calendar), hour_start=truncate_to_hour("scraped_at")
        ),
        "hour_start",
        n_rows="count(*)",
        n_bad_dates=f"count_if(NOT {is_date('date')})",
        **{
            f"n_{rule}": f"count_if({condition})"
            for rule, condition in _CALENDAR_RULES.items()
        },
    )


def compute_calendar_coverage(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarize calendar coverage for each id in either table.

    Distinct nights are counted with 64-day bitmaps. A year of nights is then shuffled as about
    seven rows instead of 365, regardless of how many times it was captured.
    """
    nights = with_columns(parse_nights(calendar), word="shiftright(unix_date(date), 6)")
    bitmaps = aggregate(
        nights,
        "listing_id",
        "word",
        n_rows="count(*)",
        n_priced="count(price)",
        seen="bit_or(shiftleft(1L, unix_date(date) & 63))",
        first_night="min(date)",
        last_night="max(date)",
    )
    combined_df = project(listings, "id", listed="true").unionByName(
        bitmaps.withColumnRenamed("listing_id", "id"), allowMissingColumns=True
    )
    return aggregate(
        combined_df,
        "id",
        status="""CASE WHEN count(listed) = 0 THEN 'not_listed'
                       WHEN count(seen) = 0 THEN 'no_calendar'
                       WHEN sum(n_priced) = 0 THEN 'never_priced'
                       ELSE 'priced' END""",
        n_rows="coalesce(sum(n_rows), 0)",
        n_nights="coalesce(sum(bit_count(seen)), 0)",
        first_night="min(first_night)",
        last_night="max(last_night)",
    )


def _with_rule_flags(calendar: DataFrame) -> DataFrame:
    return with_columns(
        calendar,
        is_available=f"{parse_flag('available')} = 1",
        has_price=f"{money('price')} IS NOT NULL",
    )
