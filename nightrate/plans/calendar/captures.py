"""Deduplication, upserts and change detection for repeated calendar snapshots (captures)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightrate.functions.parsing import parse_flag, is_date, money
from nightrate.operators.columns import (
    aggregate,
    with_columns,
    select_columns,
    project,
    require_columns,
    union_all,
)
from nightrate.operators.deduplication import (
    deduplicate_packed_days,
    pack_days,
    unpack_days,
)
from nightrate.operators.joins import lookup_join, measure
from nightrate.operators.ordering import with_previous_row
from nightrate.plans.calendar.transforms import parse_nights
from nightrate.runtime import map_concurrently, materialize_columns, create_small_df
from nightrate.sources import files
from nightrate.sources.schemas import CALENDAR, to_ddl
from nightrate.sources.tables import Table
from nightrate.sources.workspace import Workspace

LATEST_CALENDAR_TABLE = "latest_calendar"
NIGHT_KEY = ("listing_id", "date")
PRECEDENCE = ("scraped_at", "available", "price")

_COLUMNS = {**CALENDAR, "date": "date", "available": "int", "price": "double"}


def latest_captures(calendar: DataFrame) -> DataFrame:
    """Return the latest raw row per listing and night, using the precedence of ``LatestCalendar``."""
    return select_columns(
        unpack_to_raw_calendar(pack_latest_captures(calendar)), calendar.columns
    )


def pack_latest_captures(calendar: DataFrame) -> DataFrame:
    """Return ``latest_captures`` with nights that match on all other columns packed into one row."""
    dated_df = with_columns(
        calendar.filter(is_date("date")), date="try_cast(date AS DATE)"
    )
    parsed_df = with_columns(
        pack_days(dated_df, "date"),
        _open=parse_flag("available"),
        _price=money("price"),
    )
    tiebreak_cols = [
        name for name in calendar.columns if name not in (*NIGHT_KEY, "scraped_at")
    ]
    latest_df = deduplicate_packed_days(
        parsed_df, ["listing_id"], ["scraped_at", "_open", "_price", *tiebreak_cols]
    )
    return latest_df.drop("_open", "_price")


def unpack_to_raw_calendar(packed_df: DataFrame) -> DataFrame:
    """Expand packed snapshots back into raw calendar rows."""
    return with_columns(unpack_days(packed_df, "date"), date="string(date)")


def detect_changes(calendar: DataFrame) -> DataFrame:
    """Return each night's availability and price changes between consecutive snapshots.

    Rows with the same listing, night and scrape time are deduplicated as in ``LatestCalendar``. Most
    listings have only one snapshot and cannot change, so their rows are filtered out before shuffling.
    """
    listing_stats_df = aggregate(
        calendar,
        "listing_id",
        n_rows="count(*)",
        again="min(scraped_at) < max(scraped_at)",
    )
    rescraped_listings = measure(listing_stats_df.filter("again"))
    rescraped_df = lookup_join(
        calendar, rescraped_listings, "listing_id", key_counts=rescraped_listings.rows
    ).filter("again")
    preferred_price = (
        "IF(max(available) = 1, max(IF(available = 1, price, NULL)), max(price))"
    )
    snapshots_df = aggregate(
        parse_nights(rescraped_df, keep=["scraped_at"]),
        *NIGHT_KEY,
        "scraped_at",
        available="max(available)",
        price=preferred_price,
    )
    epoch_minute = (
        "timestampdiff(MINUTE, TIMESTAMP_NTZ'1970-01-01 00:00:00', scraped_at)"
    )
    lagged_df = with_previous_row(snapshots_df, NIGHT_KEY, "scraped_at", epoch_minute)
    return project(
        lagged_df.filter("previous IS NOT NULL").filter(
            "available != previous.available OR NOT price <=> previous.price"
        ),
        *NIGHT_KEY,
        "scraped_at",
        previous_scraped_at="previous.scraped_at",
        change="decode(available - previous.available, -1, 'closed', 1, 'opened', 'repriced')",
        old_price="previous.price",
        new_price="price",
    )


class LatestCalendar:
    """Upserts batches of raw calendar rows; merges are idempotent and order-independent.

    Precedence depends only on row values, so a merge writes just its own batch and does not need
    to read existing data. Each calendar quarter is a separate table, so nights that are no longer
    scraped are never rewritten.
    """

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.quarantine = workspace.table(
            "quarantine/calendar_dates", list(CALENDAR), ["n_rows"]
        )

    def merge(self, calendar: DataFrame, delivery: str = "0") -> list[Table]:
        """Upsert the latest record per listing and night, and quarantine rows with invalid dates.

        The input is scanned once and written in batches ordered by ascending ``delivery``, a
        low-cardinality integer expression. Nights with the same state in a snapshot are packed into
        one row for the shuffle. Returns the tables of the affected quarters.
        """
        require_columns(calendar, CALENDAR, "A calendar to merge")
        parsed_date = f"IF({is_date('date')}, try_cast(date AS DATE), NULL)"
        dated_df = with_columns(
            calendar, night=parsed_date, delivery=f"int({delivery})"
        )
        staged_df = project(
            dated_df,
            "listing_id",
            *PRECEDENCE,
            "night",
            "delivery",
            date="IF(night IS NULL, date, NULL)",
            quarter="coalesce(year(night) * 10 + quarter(night), 0)",
        )
        packed_df = materialize_columns(
            pack_days(staged_df, "night", n_rows="count(*)")
        )
        self.quarantine.upsert(
            packed_df.filter("quarter = 0").select(*CALENDAR, "n_rows")
        )

        partition_cols = ("quarter", "delivery")
        valid_df = packed_df.filter("quarter > 0").drop("date", "n_rows")
        parsed_df = with_columns(
            valid_df, available=parse_flag("available"), price=money("price")
        )
        latest_df = deduplicate_packed_days(
            parsed_df, [*partition_cols, "listing_id"], PRECEDENCE
        )
        latest_df = materialize_columns(latest_df, partition_by=partition_cols)

        def merge_quarter(quarter_batches: tuple[int, list[int]]) -> Table:
            quarter, batch_ids = quarter_batches
            table = self._table(f"{quarter // 10:04d}q{quarter % 10}")
            for batch_id in sorted(batch_ids):
                batch_df = latest_df.filter(
                    f"quarter = {quarter} AND delivery = {batch_id}"
                )
                table.upsert(unpack_days(batch_df, "date").select(*_COLUMNS))
            return table

        quarter_batches_df = aggregate(latest_df, "quarter", n="collect_set(delivery)")
        return map_concurrently(
            self.workspace.spark, merge_quarter, quarter_batches_df.collect()
        )

    def read(self) -> DataFrame:
        """Return the latest record for each listing and night."""
        spark = self.workspace.spark
        quarter_names = files.list_names_descending(
            spark, f"{self.workspace.path}/{LATEST_CALENDAR_TABLE}/*q?"
        )
        quarter_dfs = [
            table.read() for table in map(self._table, quarter_names) if table.exists()
        ]
        return (
            union_all(quarter_dfs)
            if quarter_dfs
            else create_small_df(spark, [], to_ddl(_COLUMNS))
        )

    def _table(self, quarter: str) -> Table:
        return self.workspace.table(
            f"{LATEST_CALENDAR_TABLE}/{quarter}", NIGHT_KEY, PRECEDENCE
        )
