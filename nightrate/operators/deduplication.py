"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType

from nightrate.functions.sql import quoted
from nightrate.operators.columns import aggregate, with_columns, select_columns

# Dates are bucketed into 64-day spans so that each span's days fit in one 64-bit mask.
SPAN_DAYS = 64

# Salting spreads the first deduplication pass for a key and span over up to this many tasks.
NUM_SALT_BUCKETS = 64


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: bool = True
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key, with nulls ranked lowest.

    The remaining columns break ties, so the result never depends on row order. Each partition is
    deduplicated first, so a hot key's duplicates never all land in one task. If the last key is a
    date, rows that differ only in that date are shuffled as one row, and ``hot_keys=False`` saves
    a shuffle when the keys cannot be skewed.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    if keys and df.schema[keys[-1]].dataType == DateType():
        *entity_keys, date_column = keys
        deduped_df = deduplicate_packed_days(
            pack_days(df, date_column), entity_keys, [*order_by, *tiebreakers], hot_keys
        )
        return select_columns(unpack_days(deduped_df, date_column), df.columns)
    sort_fields = ", ".join(map(quoted, [*order_by, *tiebreakers]))
    deduped_df = aggregate(df, *keys, _winner=f"max(struct({sort_fields}))")
    return deduped_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_winner.{quoted(name)}"
            for name in df.columns
        )
    )


def pack_days(df: DataFrame, date_column: str, /, **aggregations: str) -> DataFrame:
    """Collapse rows that differ only by date within a ``_span`` into one with a ``_days`` bitmask.

    A null date is stored as the only day of a null span.
    """
    epoch_day = f"unix_date({quoted(date_column)})"
    offset = f"pmod({epoch_day}, {SPAN_DAYS})"
    bucketed_df = with_columns(
        df, _span=f"{epoch_day} - {offset}", _offset=f"coalesce({offset}, 0)"
    )
    group_columns = [name for name in df.columns if name != date_column]
    return aggregate(
        bucketed_df,
        *group_columns,
        "_span",
        _days="bit_or(shiftleft(1L, _offset))",
        **aggregations,
    )


def deduplicate_packed_days(
    packed_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: bool = True,
) -> DataFrame:
    """Keep only the days on which each packed row has the greatest ``order_by`` for its key.

    With ``hot_keys``, rows are first deduplicated within salt buckets. Each bucket keeps at most
    one row per day, so few rows reach the unsalted pass.
    """
    sort_key = f"struct({', '.join(['0', *map(quoted, order_by)])})"
    unsalted_keys = ", ".join([*map(quoted, keys), "_span"])
    salted_keys = f"{unsalted_keys}, pmod(xxhash64({sort_key}), {NUM_SALT_BUCKETS})"
    for partition_keys in [salted_keys, unsalted_keys] if hot_keys else [unsalted_keys]:
        window_frame = (
            f"ORDER BY {sort_key} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        seen_days = f"coalesce(bit_or(_days) OVER (PARTITION BY {partition_keys} {window_frame}), 0L)"
        packed_df = with_columns(packed_df, _days=f"_days & ~{seen_days}").filter(
            "_days != 0"
        )
    return packed_df


def unpack_days(packed_df: DataFrame, date_column: str) -> DataFrame:
    """Explode the output of ``pack_days`` back into one row per date."""
    offsets_df = packed_df.selectExpr(
        "*", f"explode(sequence(0, {SPAN_DAYS - 1})) AS _offset"
    )
    days_df = offsets_df.filter("getbit(_days, _offset) = 1")
    unpacked_df = with_columns(
        days_df, **{date_column: "date_from_unix_date(_span + _offset)"}
    )
    return unpacked_df.drop("_span", "_days", "_offset")
