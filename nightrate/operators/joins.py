"""Skew-resistant equi-joins.

Adaptive query execution does not split a skewed join whose other side comes directly from an
aggregation, and it detects skew by input bytes rather than by matches. These joins therefore
measure their right side, broadcast it only if it is small, and otherwise handle hot keys
explicitly. Either way, the result matches a regular join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import NumericType

from nightrate.functions.sql import is_in, quoted
from nightrate.operators.columns import aggregate, with_columns, select_columns, project
from nightrate.runtime import materialize

BROADCAST_BYTES_CONF = "spark.nightrate.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.nightrate.hotKeyRows"
TILE_ROWS_CONF = "spark.nightrate.tileRows"
_DEFAULTS = {
    BROADCAST_BYTES_CONF: 64 << 20,
    HOT_KEY_ROWS_CONF: 500_000,
    TILE_ROWS_CONF: 10_000,
}

# Caps on the number of hot keys collected or broadcast. Any key past the cap is smaller than
# that many others, so a regular shuffle handles it without skew.
MAX_HOT_KEYS = 2_000
MAX_TILED_KEYS = 100_000


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= _get_int_conf(self.rows, BROADCAST_BYTES_CONF)


def measure(rows: DataFrame) -> SizedFrame:
    """Materialize ``rows`` and estimate their size, for reuse as the right side of joins."""
    materialized_df = materialize(rows)
    size_exprs = [str(8 * (len(materialized_df.columns) + 1))] + [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
        for field in materialized_df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    [stats] = materialized_df.selectExpr(
        "count(*)", f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).collect()
    return SizedFrame(materialized_df, *stats)


def lookup_join(
    rows: DataFrame,
    lookup: SizedFrame,
    key: str,
    needed: str = "true",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` that has one row per string or integer ``key``.

    Only rows matching the ``needed`` predicate are looked up; the rest get nulls. If the lookup
    is too large to broadcast, only its hot-key entries are broadcast, so rows with hot keys and
    rows that need no lookup avoid the shuffle. Pass precomputed ``key_counts`` (the key and its
    ``n_rows``) to skip the scan that detects hot keys.
    """
    probe_df = with_columns(rows, _key=f"IF({needed}, {quoted(key)}, NULL)")
    lookup_df = lookup.rows.withColumnRenamed(key, "_key")
    if lookup.fits_broadcast:
        return probe_df.join(broadcast(lookup_df), "_key", "left").drop("_key")

    if key_counts is None:
        key_counts = project(rows.filter(needed), key, n_rows="1")
    is_hot = is_in("_key", _collect_hot_keys(key_counts, key))
    broadcast_joined_df = probe_df.filter(f"_key IS NULL OR {is_hot}").join(
        broadcast(lookup_df.filter(is_hot)), "_key", "left"
    )
    shuffle_joined_df = probe_df.filter(f"_key IS NOT NULL AND NOT {is_hot}").join(
        lookup_df.hint("merge"), "_key", "left"
    )
    return broadcast_joined_df.unionByName(shuffle_joined_df).drop("_key")


def tiled_join(
    left: DataFrame, right: SizedFrame, key: str, condition: str, how: str = "inner"
) -> DataFrame:
    """Join many-to-many on ``key`` and ``condition``; ``key`` must be the only shared column name.

    If the right side is too large to broadcast, hot keys are salted on both sides: rows are
    hashed into salt buckets, and each pair of left and right buckets (a tile) is joined
    separately. Rows must be distinct for the buckets to be balanced.
    With ``how="left"``, a left row appears unmatched once per tile in which it has no match.
    """
    output_cols = left.columns + [name for name in right.rows.columns if name != key]
    join_condition = f"{quoted(key)} = _key AND {condition}"
    right_df = right.rows.withColumnRenamed(key, "_key")
    if right.fits_broadcast:
        return left.join(broadcast(right_df), expr(join_condition), how).drop("_key")

    salt_counts_df = broadcast(materialize(_compute_salt_counts(left, right.rows, key)))
    salted_left_df = _salt_and_replicate(
        left, salt_counts_df, key, own="left", other="right"
    )
    salted_right_df = _salt_and_replicate(
        right.rows, salt_counts_df, key, own="right", other="left"
    ).withColumnsRenamed({key: "_key", "_left": "_left_met", "_right": "_right_met"})
    salted_condition = f"_left = _left_met AND _right = _right_met AND {join_condition}"
    return select_columns(
        salted_left_df.join(salted_right_df.hint("merge"), expr(salted_condition), how),
        output_cols,
    )


def without_known(
    rows: SizedFrame, known: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` against ``known`` on the ``identity`` columns, using null-safe equality.

    If ``rows`` is small, it is broadcast to prefilter ``known``, which avoids shuffling a large table.
    """
    known_keys_df = project(known, _known=f"struct({', '.join(map(quoted, identity))})")
    join_condition = expr(
        " AND ".join(f"{name} <=> _known.{name}" for name in map(quoted, identity))
    )
    if rows.fits_broadcast:
        known_keys_df = known_keys_df.join(
            broadcast(rows.rows), join_condition, "left_semi"
        )
    return rows.rows.join(known_keys_df, join_condition, "left_anti")


def _collect_hot_keys(key_counts: DataFrame, key: str) -> list:
    totals_df = aggregate(
        key_counts.filter(f"{quoted(key)} IS NOT NULL"), key, _n="sum(n_rows)"
    )
    hot_keys_df = totals_df.filter(
        f"_n > {_get_int_conf(key_counts, HOT_KEY_ROWS_CONF)}"
    ).orderBy(desc("_n"))
    return [row[key] for row in hot_keys_df.limit(MAX_HOT_KEYS).collect()]


def _compute_salt_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the number of salt buckets each side needs for the most skewed keys."""
    tile_rows = _get_int_conf(left, TILE_ROWS_CONF)
    keys_df = project(left, key, is_left="true").unionByName(
        project(right, key, is_left="false")
    )
    salt_counts_df = aggregate(
        keys_df,
        key,
        _n_left=f"greatest(ceil(count_if(is_left) / {tile_rows}), 1)",
        _n_right=f"greatest(ceil(count_if(NOT is_left) / {tile_rows}), 1)",
    )
    hot_keys_df = salt_counts_df.filter("_n_left * _n_right > 1")
    return hot_keys_df.orderBy(expr("-_n_left * _n_right")).limit(MAX_TILED_KEYS)


def _salt_and_replicate(
    rows: DataFrame, salt_counts_df: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Salt each row by its hash and replicate it for every salt value of the other side."""
    row_hash = f"xxhash64({', '.join(map(quoted, rows.columns))})"
    return rows.join(salt_counts_df, key, "left").selectExpr(
        *map(quoted, rows.columns),
        f"pmod({row_hash}, coalesce(_n_{own}, 1)) AS _{own}",
        f"explode(sequence(0L, coalesce(_n_{other}, 1) - 1)) AS _{other}",
    )


def _get_int_conf(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(_DEFAULTS[name])))
