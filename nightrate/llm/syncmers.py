"""Document fingerprinting with closed syncmers (Edgar, 2021), implemented as SQL expressions.

A k-mer is an anchor if its smallest s-mer is its first or last. Selection depends only on the
k-mer itself, so a passage has the same anchors in every document, regardless of context. About
``2 / (k - s + 1)`` of the k-mers are anchors, and two texts that share ``2k - s - 1`` consecutive
tokens are guaranteed to share an anchor.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    isnotnull,
    lead,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from nightrate.llm.corpus import null_to_empty
from nightrate.llm.expressions import let

# Tokens are words. Scripts written without spaces (Thai, Lao, kana, Han) are tokenized per
# character, and any other long run of non-whitespace characters is split into chunks.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{9FFF}"
TOKEN = rf"[^\s{_UNSPACED_SCRIPTS}]{{1,24}}|\S"

HASH_BITS = 40


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmers of ``k`` tokens, selected by their s-mers (substrings of ``s`` tokens)."""

    k: int = 8
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                "The inner substring must be shorter than the k-mer, and not empty"
            )

    def anchors(self, text: Column | str) -> Column:
        """Return a text's anchors in order, each with its k-mer ``hash`` and end position ``at``.

        Both ends get ``k - 1`` padding tokens, so every token is covered by an anchor even in short
        texts. Positions are zero-based token offsets. Null or tokenless texts have no anchors.
        """
        k, s = self.k, self.s

        def hash_ngram(tokens: Column, start: Column, length: int) -> Column:
            return xxhash64(*(tokens[start + offset] for offset in range(length)))

        def get_starts(tokens: Column, length: int) -> Column:
            return sequence(lit(0), size(tokens) - length)

        def is_closed(smers: Column, start: Column) -> Column:
            min_hash = least(*(smers[start + offset] for offset in range(k - s + 1)))
            return least(smers[start], smers[start + (k - s)]) == min_hash

        def build_anchor(tokens: Column, start: Column) -> Column:
            truncated_hash = shiftrightunsigned(
                hash_ngram(tokens, start, k), 64 - HASH_BITS
            )
            return struct(truncated_hash.alias("hash"), start.alias("at"))

        def select_anchors(tokens: Column) -> Column:
            anchor_starts = let(
                transform(
                    get_starts(tokens, s), lambda start: hash_ngram(tokens, start, s)
                ),
                lambda smers: F.filter(
                    get_starts(tokens, k), lambda start: is_closed(smers, start)
                ),
            )
            anchor_starts = when(size(tokens) > 2 * (k - 1), anchor_starts).otherwise(
                array()
            )
            return transform(anchor_starts, lambda start: build_anchor(tokens, start))

        words = regexp_extract_all(null_to_empty(text), lit(TOKEN), 0)
        pad = array_repeat(lit(0).cast("bigint"), k - 1)
        return let(
            concat(pad, transform(words, lambda w: xxhash64(w)), pad), select_anchors
        )

    def shared_passages(self, left: Column | str, right: Column | str) -> Column:
        """Return passages shared by two anchor lists as ``(left_start, right_start, n_tokens)``.

        Overlapping or adjacent matches with the same offset are merged into one passage. Passages
        may include padding, so one at the beginning of both texts has a negative start. Anchors
        that occur more than once in a text are skipped because their position is ambiguous.
        """

        def merge_matches(matches: Column) -> Column:
            def is_boundary(match: Column, neighbour: Column) -> Column:
                is_near = F.abs(match["at"] - neighbour["at"]) <= self.k
                return ~coalesce(
                    is_near & (match["offset"] == neighbour["offset"]), lit(False)
                )

            def build_passage(first: Column, last: Column) -> Column:
                start = first["at"] - (self.k - 1)
                return struct(
                    start.alias("left_start"),
                    (start + first["offset"]).alias("right_start"),
                    (last["at"] + 1 - start).alias("n_tokens"),
                )

            starts = F.filter(
                matches, lambda match, i: is_boundary(match, get(matches, i - 1))
            )
            ends = F.filter(
                matches, lambda match, i: is_boundary(match, get(matches, i + 1))
            )
            return sort_array(zip_with(starts, ends, build_passage))

        return let(_unique_matches(left, right), merge_matches)


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two anchor sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def to_fingerprint(anchors: Column | str) -> Column:
    """Serialize anchors as space-separated ``HASH@position`` entries."""
    entries = transform(anchors, lambda x: concat_ws("@", F.hex(x["hash"]), x["at"]))
    return array_join(entries, " ")


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Parse the output of ``to_fingerprint`` back into anchors to compare saved fingerprints."""

    def parse_entry(entry: Column) -> Column:
        return struct(
            conv(substring_index(entry, "@", 1), 16, 10).cast("bigint").alias("hash"),
            substring_index(entry, "@", -1).cast("int").alias("at"),
        )

    return transform(regexp_extract_all(fingerprint, lit(r"\S+"), 0), parse_entry)


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    into: str = "fingerprint",
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Add the fingerprint of the ``text`` column to ``docs`` as ``into``, without a shuffle.

    Identical texts have identical fingerprints; null or blank texts get an empty one. Ties between
    s-mers favour the first or last position. An existing column named ``into`` is replaced. Texts
    are never truncated, and empty input returns no rows.
    """
    return docs.withColumn(into, to_fingerprint(syncmers.anchors(text)))


def compare_fingerprints(
    df: DataFrame,
    other_cols: Sequence[str],
    syncmers: Syncmers = Syncmers(),
    order: WindowSpec | None = None,
) -> DataFrame:
    """Replace ``text`` and ``other_cols`` with their fingerprints and similarity scores.

    Adds ``fingerprint`` for ``text``, plus ``<name>_fingerprint`` and ``near_<name>`` for each
    other column. Null texts are treated as empty. No shuffle is needed unless ``order`` is given,
    which adds ``near_next``: the similarity to the next row's text, reusing that row's anchors
    instead of recomputing them. It is null for the last row of each window partition.
    """
    anchor_cols = {name: f"_{name}_anchors" for name in ("text", *other_cols)}
    anchors_df = df.withColumns(
        {anchor_cols[name]: syncmers.anchors(name) for name in anchor_cols}
    )
    text_anchors = col(anchor_cols["text"])
    next_col = "_following_row_anchors"
    exprs = {"fingerprint": to_fingerprint(text_anchors)}
    exprs |= {
        f"{name}_fingerprint": to_fingerprint(anchor_cols[name]) for name in other_cols
    }
    exprs |= {
        f"near_{name}": anchor_similarity(text_anchors, col(anchor_cols[name]))
        for name in other_cols
    }
    if order is not None:
        anchors_df = anchors_df.withColumn(next_col, lead(text_anchors).over(order))
        exprs["near_next"] = when(
            isnotnull(next_col), anchor_similarity(text_anchors, col(next_col))
        )
    return anchors_df.withColumns(exprs).drop(
        *anchor_cols, *anchor_cols.values(), next_col
    )


def _unique_matches(left: Column | str, right: Column | str) -> Column:
    """Return the ``offset`` and left position ``at`` of hashes found once in each text, sorted."""

    def tag_side(anchors: Column | str, side: int) -> Column:
        return transform(anchors, lambda x: struct(x["hash"], lit(side), x["at"])).cast(
            "array<struct<hash: bigint, side: int, at: int>>"
        )

    def find_matches(combined: Column) -> Column:
        def match_anchor(anchor: Column, i: Column) -> Column:
            same_hash = [
                get(combined, i + j)["hash"].eqNullSafe(anchor["hash"])
                for j in (-1, 1, 2)
            ]
            other = get(combined, i + 1)
            match = struct(
                (other["at"] - anchor["at"]).alias("offset"), anchor["at"].alias("at")
            )
            return when(
                same_hash[1]
                & (anchor["side"] < other["side"])
                & ~same_hash[0]
                & ~same_hash[2],
                match,
            )

        return sort_array(
            F.filter(transform(combined, match_anchor), lambda x: x.isNotNull())
        )

    return let(sort_array(concat(tag_side(left, 0), tag_side(right, 1))), find_matches)
