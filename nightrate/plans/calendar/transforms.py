"""Transforms for the calendar, by far the largest table.

Missing nightly prices are imputed with the listing's mean price. Only ``clean`` needs to do
this at row level. The other results are derived from counts and sums that are partially
aggregated before the shuffle, so they take one scan regardless of how often a listing was scraped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nightrate.functions.dates import season_flag, weekend_flag
from nightrate.functions.parsing import (
    parse_flag,
    is_date,
    parse_iso_date,
    money,
    parse_money_fast,
)
from nightrate.functions.sql import inline_structs, named_struct
from nightrate.operators.columns import aggregate, with_columns, project
from nightrate.operators.joins import lookup_join, measure
from nightrate.runtime import materialize, materialize_columns

# Maps each period name to its (summer, weekend) flags.
PERIODS = {
    "base": (0, 0),
    "weekend": (0, 1),
    "summer": (1, 0),
    "summer_weekend": (1, 1),
}

# Relative tolerance for price comparisons, as floating-point sums depend on summation order.
PRICE_TOLERANCE = "1e-9"

WEEKS_PER_YEAR = 52
PEAK_WEEKS = 12

# Whole cents sum exactly, so row count and row order cannot introduce rounding errors.
_CENTS = "IF(rint(price * 100) / 100 = price, rint(price * 100), price * 100)"
_MEAN_PRICE = f"avg({_CENTS}) / 100"


def parse_nights(calendar: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse rows with a valid date into typed columns, without imputing prices."""
    return project(
        calendar.filter(is_date("date")),
        "listing_id",
        date="try_cast(date AS DATE)",
        available=parse_flag("available"),
        price=money("price"),
        **{name: name for name in keep},
    )


def clean(calendar: DataFrame) -> DataFrame:
    """Parse nights, impute prices with the listing mean and drop listings with no prices."""
    mean_prices = aggregate(
        parse_nights(calendar), "listing_id", n_rows="count(*)", mean_price=_MEAN_PRICE
    )
    return _fill_missing_prices(calendar, mean_prices)


def clean_and_audit(calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of both ``clean`` and ``find_unreadable_rows``.

    Mean prices and invalid rows share one scan. A listing's valid rows form one group, which
    gives its mean, and each distinct invalid row forms its own group.
    """
    validated = project(
        _with_reject_reason(calendar),
        "listing_id",
        faulty="IF(reason IS NULL, NULL, struct(* EXCEPT (_amount)))",
        price="_amount",
    )
    totals = materialize(
        aggregate(
            validated, "listing_id", "faulty", n_rows="count(*)", mean_price=_MEAN_PRICE
        )
    )
    valid_date_totals = totals.filter("NOT faulty.reason <=> 'unreadable_date'")
    mean_prices = aggregate(
        valid_date_totals,
        "listing_id",
        n_rows="sum(n_rows)",
        mean_price="max(mean_price)",
    )
    return _fill_missing_prices(calendar, mean_prices), totals.filter(
        "faulty IS NOT NULL"
    ).select("faulty.*", "n_rows")


def find_unreadable_rows(calendar: DataFrame) -> DataFrame:
    """Each distinct raw row whose date or price cannot be read, with ``reason`` and ``n_rows``."""
    invalid_rows = _with_reject_reason(calendar).filter("reason IS NOT NULL")
    return aggregate(invalid_rows, *calendar.columns, "reason", n_rows="count(*)")


def add_date_features(df: DataFrame, summer_weeks: tuple[int, int]) -> DataFrame:
    """Add the weekday (Monday is 0), month, ISO week and the weekend and summer flags."""
    return with_columns(
        df,
        day_of_week="weekday(date)",
        month="month(date)",
        week="weekofyear(date)",
        weekend=weekend_flag("date"),
        summer=season_flag("weekofyear(date)", *summer_weeks),
    )


def compute_occupancy(calendar: DataFrame) -> DataFrame:
    """Compute each listing's fraction of available nights and mean asking price.

    Note that ``occupancy`` is the fraction of nights available, not the fraction booked.
    """
    return aggregate(
        parse_nights(calendar),
        "listing_id",
        n_rows="count(*)",
        n_available="sum(available)",
        occupancy="sum(available) / count(*)",
        n_priced="count(price)",
        avg_price=_MEAN_PRICE,
    )


def compute_listing_seasons(
    calendar: DataFrame, summer_weeks: tuple[int, int]
) -> DataFrame:
    """Return one row per priced listing, with occupancy and per-period statistics in wide format.

    Each period adds ``n_<period>``, ``price_<period>`` and ``varies_<period>``. The last flags
    whether the period's price differs from ``avg_price``, the unweighted mean over the listing's
    periods. This uses a single aggregation, so it also supports streaming DataFrames.
    """
    period_filters = {
        name: f"FILTER (WHERE summer = {summer} AND weekend = {weekend})"
        for name, (summer, weekend) in PERIODS.items()
    }

    def build_imputed_mean_expr(clause: str) -> str:
        n_missing = f"(count(*) {clause} - count(cents) {clause})"
        total_cents = f"coalesce(sum(cents) {clause}, 0) + {n_missing} * avg(cents)"
        return f"try_divide({total_cents}, count(*) {clause}) / 100"

    # Null out rows with invalid dates, since filtering them would parse every date twice.
    parsed = with_columns(
        calendar, date=parse_iso_date("date"), price=parse_money_fast("price")
    )
    totals = aggregate(
        with_columns(
            add_date_features(parsed, summer_weeks),
            available=f"IF(date IS NULL, NULL, {parse_flag('available')})",
            cents=f"IF(date IS NULL, NULL, {_CENTS})",
        ),
        "listing_id",
        occupancy="avg(available)",
        n_priced="count(cents)",
        **{
            f"n_{name}": f"count(*) {clause}" for name, clause in period_filters.items()
        },
        **{
            f"price_{name}": build_imputed_mean_expr(clause)
            for name, clause in period_filters.items()
        },
    )
    price_sum = " + ".join(f"coalesce(price_{name}, 0)" for name in PERIODS)
    n_periods = " + ".join(f"sign(n_{name})" for name in PERIODS)
    priced_listings = with_columns(
        totals.filter("n_priced > 0"), avg_price=f"({price_sum}) / ({n_periods})"
    )
    tolerance = f"{PRICE_TOLERANCE} * greatest(1, avg_price)"
    variation_flags = {
        f"varies_{name}": f"abs(price_{name} - avg_price) > {tolerance}"
        for name in PERIODS
    }
    return with_columns(priced_listings, **variation_flags)


def unpivot_periods(seasons: DataFrame) -> DataFrame:
    """Unpivot ``compute_listing_seasons`` output to one row per listing and non-empty period."""
    period_structs = (
        named_struct(
            summer=str(summer),
            weekend=str(weekend),
            n_rows=f"n_{name}",
            price=f"price_{name}",
            avg_price="avg_price",
            varies=f"varies_{name}",
        )
        for name, (summer, weekend) in PERIODS.items()
    )
    return seasons.selectExpr("listing_id", inline_structs(period_structs)).filter(
        "n_rows > 0"
    )


def compute_daily_prices(calendar: DataFrame) -> DataFrame:
    """Compute the mean price per date after imputation, in a single scan.

    Priced nights are aggregated by date and, separately, by listing. Only unpriced nights are
    counted by both keys, and those counts are then joined to the listing's mean price.
    """
    listing_date_key = named_struct(listing_id="listing_id", date="date")
    date_key = named_struct(listing_id="NULL", date="date")
    listing_key = named_struct(listing_id="listing_id", date="NULL")
    grouping_keys = f"IF(price IS NULL, array({listing_date_key}), array({date_key}, {listing_key}))"
    exploded = parse_nights(calendar).selectExpr(
        f"inline({grouping_keys})", f"{_CENTS} AS cents"
    )
    totals = materialize_columns(
        aggregate(exploded, "listing_id", "date", n_rows="count(*)", cents="sum(cents)")
    )

    listing_means = project(
        totals.filter("date IS NULL"), "listing_id", mean="cents / n_rows"
    )
    imputed = with_columns(
        totals.filter("cents IS NULL").join(listing_means, "listing_id"),
        cents="n_rows * mean",
    )
    combined = totals.filter("listing_id IS NULL").unionByName(imputed.drop("mean"))
    return aggregate(
        combined,
        "date",
        n_rows="sum(n_rows)",
        avg_price="sum(cents) / sum(n_rows) / 100",
    )


def compute_weekly_prices(
    calendar: DataFrame, summer_weeks: tuple[int, int]
) -> DataFrame:
    """Compute the mean price per ISO week number after imputation, across all years."""
    listing_weeks = with_columns(
        _aggregate_listing_weeks(calendar), summer=season_flag("week", *summer_weeks)
    )
    return aggregate(
        listing_weeks,
        "week",
        "summer",
        n_rows="sum(n_rows)",
        avg_price="sum(cents) / sum(n_rows) / 100",
    )


def find_peak_seasons(
    calendar: DataFrame, listings: DataFrame, n_weeks: int = PEAK_WEEKS
) -> DataFrame:
    """Find each market's highest-priced window of ``n_weeks`` consecutive weeks.

    Windows may wrap around the year end. Ties go to the earliest start. Week 53 is excluded.
    """
    markets = project(listings.filter("market IS NOT NULL"), "market", listing_id="id")
    listing_weeks = (
        _aggregate_listing_weeks(calendar)
        .filter(f"week <= {WEEKS_PER_YEAR}")
        .join(markets, "listing_id")
    )
    weekly_prices = aggregate(
        listing_weeks, "market", "week", price="sum(cents) / sum(n_rows) / 100"
    )

    market_window = "OVER (PARTITION BY market)"
    totals = with_columns(
        weekly_prices,
        year_sum=f"sum(price) {market_window}",
        n_known=f"count(*) {market_window}",
    )
    # Explode each week into one row per sliding window that contains it.
    window_starts = with_columns(
        totals, start=f"explode(sequence(week - {n_weeks - 1}, week))"
    )
    candidates = aggregate(
        with_columns(
            window_starts, first_week=f"pmod(start - 1, {WEEKS_PER_YEAR}) + 1"
        ),
        "market",
        "first_week",
        n_inside="count(*)",
        peak_price="avg(price)",
        off_peak_price=f"try_divide(max(year_sum) - sum(price), max(n_known) - {n_weeks})",
    ).filter(f"n_inside = {n_weeks}")
    with_max_price = with_columns(
        candidates, highest=f"max(peak_price) {market_window}"
    )
    return aggregate(
        with_max_price.filter(f"highest - peak_price <= {PRICE_TOLERANCE} * highest"),
        "market",
        first_week="min(first_week)",
        last_week=f"(min(first_week) + {n_weeks - 2}) % {WEEKS_PER_YEAR} + 1",
        peak_price="min_by(peak_price, first_week)",
        off_peak_price="min_by(off_peak_price, first_week)",
    )


def _with_reject_reason(calendar: DataFrame) -> DataFrame:
    return with_columns(
        with_columns(calendar, _amount=money("price")),
        reason=f"""CASE WHEN NOT {is_date("date")} THEN 'unreadable_date'
                        WHEN price IS NOT NULL AND _amount IS NULL THEN 'unreadable_price' END""",
    )


def _fill_missing_prices(calendar: DataFrame, mean_prices: DataFrame) -> DataFrame:
    """Impute prices with the listing mean, looking up only nulls to avoid shuffling priced rows."""
    lookup = measure(mean_prices)
    with_means = lookup_join(
        parse_nights(calendar), lookup, "listing_id", "price IS NULL", lookup.rows
    )
    imputed = with_columns(with_means, price="coalesce(price, mean_price)").drop(
        "n_rows", "mean_price"
    )
    return imputed.filter("price IS NOT NULL")


def _aggregate_listing_weeks(calendar: DataFrame) -> DataFrame:
    """Count rows and sum prices in cents, including imputed ones, per priced listing and week."""
    listing_weeks = aggregate(
        with_columns(parse_nights(calendar), week="weekofyear(date)"),
        "listing_id",
        "week",
        n_rows="count(*)",
        n_priced="count(price)",
        asked=f"sum({_CENTS})",
    )
    listing_window = "OVER (PARTITION BY listing_id)"
    mean_cents = (
        f"try_divide(sum(asked) {listing_window}, sum(n_priced) {listing_window})"
    )
    imputed = with_columns(
        listing_weeks, cents=f"coalesce(asked, 0) + (n_rows - n_priced) * {mean_cents}"
    )
    return imputed.filter("cents IS NOT NULL")
