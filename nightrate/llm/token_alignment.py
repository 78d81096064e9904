"""Align the output of two tokenizers on the same texts and count the linked token id pairs.

Each text is split into byte ranges, and each range yields a fragment (see ``fragments``). A short
text is a single range and is aligned without a shuffle. The ranges of a long text are expanded to
word boundaries and distributed across tasks, and their fragments are merged by tree reduction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightrate.llm.batches import limit_arrow_batch_size, map_texts, slice_text_batches
from nightrate.llm.fragments import AlignmentFragment
from nightrate.llm.storage import stored
from nightrate.llm.token_pairs import TokenizerPair
from nightrate.operators.columns import aggregate, with_columns, project, union_all
from nightrate.runtime import materialize

RANGE_BYTES = 32 << 10
BLOCK_BYTES = 8 << 20

# Number of fragments merged into one at each level of the tree reduction.
FAN_IN = 16

_WINDOWS_SCHEMA = (
    "windows array<struct<first_range: bigint, bounds: array<bigint>, text: string>>"
)
_FRAGMENTS_SCHEMA = (
    "row_no bigint, doc_id bigint, last_range bigint, range bigint, packed binary"
)


@dataclass(frozen=True)
class Alignments:
    """One materialized row per document: ``doc_id`` and its serialized alignment, ``packed``."""

    rows: DataFrame
    id_type: np.dtype

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``a_ids``, ``b_ids`` and the number of A and B tokens in each group."""

        def to_columns(fragments: Sequence[AlignmentFragment]) -> dict:
            fields = zip(
                *((fragment.a, fragment.b, *fragment.groups) for fragment in fragments)
            )
            arrays = ([values.astype(np.int32) for values in field] for field in fields)
            return dict(zip(output_cols, arrays))

        output_cols = ("a_ids", "b_ids", "a_sizes", "b_sizes")
        return self._per_document(
            to_columns, ", ".join(f"{name} array<int>" for name in output_cols)
        )

    def link_counts(self) -> DataFrame:
        """Count, as ``n_links``, how often each ``a_id`` and ``b_id`` pair ends at the same offset."""
        id_type = self.id_type

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                key_counts = _link_keys(
                    _unpack_fragments(batch, id_type)
                ).value_counts()
                yield pa.record_batch(key_counts.flatten(), names=["key", "n_links"])

        partial_counts = self.rows.select("packed").mapInArrow(
            count_links, "key bigint, n_links bigint"
        )
        totals = aggregate(partial_counts, "key", n_links="sum(n_links)")
        return project(
            totals, a_id=f"key div {2**32}", b_id=f"key % {2**32}", n_links="n_links"
        )

    def scored(self) -> DataFrame:
        """Return token, group and link counts for each document, with link frequency scores.

        ``count_sum`` sums the corpus-wide counts of the document's links. ``n_best`` counts the
        links that are the most frequent for their B id, including ties. ``groups`` formats the
        alignment as ``a1,a2|b1;a3|b2,b3``.

        When two tokens end at the same offset, one is a suffix of the other. The number of linked
        id pairs is therefore at most twice the total bytes in both vocabularies, so they all fit
        in each task's memory.
        """
        is_best_expr = "n_links = max(n_links) OVER (PARTITION BY b_id)"
        key_expr = "shiftleft(a_id, 32) + b_id"
        link_stats = project(
            self.link_counts(), "n_links", key=key_expr, is_best=is_best_expr
        ).toArrow()
        keys, counts, is_best = (
            np.asarray(link_stats[name]) for name in ("key", "n_links", "is_best")
        )

        def score_fragments(fragments: Sequence[AlignmentFragment]) -> dict:
            key_indices = np.asarray(pc.index_in(_link_keys(fragments), pa.array(keys)))
            n_groups = np.array([fragment.groups.shape[1] for fragment in fragments])
            doc_offsets = np.append(0, n_groups.cumsum())
            return {
                "n_a": [len(fragment.a) for fragment in fragments],
                "n_b": [len(fragment.b) for fragment in fragments],
                "n_groups": n_groups,
                "n_links": n_groups,
                "n_best": np.diff(
                    np.append(0, is_best[key_indices].cumsum())[doc_offsets]
                ),
                "count_sum": np.diff(
                    np.append(0, counts[key_indices].cumsum())[doc_offsets]
                ),
                "groups": _format_groups(fragments),
            }

        metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
        return self._per_document(
            score_fragments, " bigint, ".join([*metric_cols, "groups string"])
        )

    def _per_document(
        self, compute_columns: Callable[[list[AlignmentFragment]], dict], schema: str
    ) -> DataFrame:
        id_type = self.id_type

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches, column="packed"):
                columns = compute_columns(_unpack_fragments(batch, id_type))
                yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

        return self.rows.mapInArrow(process_batches, f"doc_id bigint, {schema}")


def align_documents(
    docs: DataFrame, tokenizers: TokenizerPair, range_bytes: int = RANGE_BYTES
) -> Alignments:
    """Align every row of ``docs``. The result does not depend on ``range_bytes``.

    Texts are never truncated, and special tokens in them are treated as plain text. A text has no
    tokens if it is null or empty, or if either tokenizer does not preserve it byte for byte.
    Duplicate rows and rows with duplicate or null ids are each aligned and counted. Other columns
    are ignored, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = project(
        docs, doc_id="bigint(doc_id)", text="concat(' ', coalesce(text, ''))"
    )
    texts = with_columns(
        texts, last_range=f"(octet_length(text) - 1) div {range_bytes}"
    )
    short_texts = texts.filter("last_range = 0")
    short_windows = with_columns(
        short_texts, first_range="0L", bounds="array(0, octet_length(text))"
    )
    # Use a checkpoint: rows can be megabytes each, and Parquet is read thousands of rows at a time.
    completed = [stored(_align_windows(short_windows, tokenizers), materialize)]

    long_texts = with_columns(
        texts.filter("last_range > 0"), row_no="monotonically_increasing_id()"
    )
    windows = stored(
        _split_into_windows(long_texts, tokenizers, range_bytes), materialize
    )
    n_bytes, last_range = windows.selectExpr(
        "sum(octet_length(text))", "max(last_range)"
    ).first()
    if last_range:
        repartitioned = windows.repartition(
            n_bytes // BLOCK_BYTES + 2, "row_no", "first_range"
        )
        pending = _align_windows(repartitioned, tokenizers)
        while last_range:
            merged = stored(
                _merge_adjacent_fragments(pending, tokenizers.id_type), materialize
            )
            completed.append(merged.filter("last_range = 0"))
            pending = merged.filter("last_range > 0")
            last_range = last_range // FAN_IN
    rows = union_all(df.select("doc_id", "packed") for df in completed)
    return Alignments(rows, tokenizers.id_type)


def _split_into_windows(
    texts: DataFrame, tokenizers: TokenizerPair, range_bytes: int
) -> DataFrame:
    """Expand ranges to word boundaries, returning each window's ``text`` and the range ``bounds`` in it.

    Ranges that start in the same word share a row, so no word is encoded more than twice.
    """

    def split_text(text: str) -> tuple[list[tuple]]:
        data, windows = text.encode(), []
        word_starts = np.concatenate([[0], tokenizers.word_starts(data), [len(data)]])
        bounds = np.append(np.arange(0, len(data), range_bytes), len(data))
        window_starts = word_starts[word_starts.searchsorted(bounds[:-1], "right") - 1]
        for first_range, end_range in pairwise(
            [*np.unique(window_starts, return_index=True)[1], len(window_starts)]
        ):
            start = window_starts[first_range]
            end = word_starts[word_starts.searchsorted(bounds[end_range])]
            windows.append(
                (
                    first_range,
                    bounds[first_range : end_range + 1] - start,
                    data[start:end].decode(),
                )
            )
        return (windows,)

    passthrough_cols = ["row_no", "doc_id", "last_range"]
    return map_texts(
        texts, lambda batch: map(split_text, batch), _WINDOWS_SCHEMA, passthrough_cols
    ).selectExpr(*passthrough_cols, "inline(windows)")


def _align_windows(windows: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row per ``range`` with its fragment in ``packed`` (null if it cannot be aligned)."""

    def align_batch(texts: list[str], bounds: list[list[int]]) -> Iterator[tuple]:
        for tokens, window_bounds in zip(
            tokenizers.encode([text.encode() for text in texts]), bounds
        ):
            fragments = (
                tokens and AlignmentFragment.of_range(*tokens, *byte_range)
                for byte_range in pairwise(window_bounds)
            )
            yield (
                [
                    fragment and fragment.pack(tokenizers.id_type)
                    for fragment in fragments
                ],
            )

    passthrough_cols = [
        name for name in windows.columns if name not in ("text", "bounds")
    ]
    aligned = map_texts(
        windows,
        align_batch,
        "found array<binary>",
        passthrough_cols,
        ["bounds"],
        BLOCK_BYTES,
    )
    exploded = aligned.selectExpr(
        *passthrough_cols, "posexplode(found) AS (range, packed)"
    )
    return with_columns(exploded, range="first_range + range").drop("first_range")


def _merge_adjacent_fragments(fragments: DataFrame, id_type: np.dtype) -> DataFrame:
    """Run one level of the tree reduction, merging every ``FAN_IN`` ranges of a text into one."""

    def merge_group(group: pa.Table) -> pa.Table:
        packed = None
        if not group["packed"].null_count:
            sorted_fragments = _unpack_fragments(group.sort_by("place"), id_type)
            packed = reduce(AlignmentFragment.compose, sorted_fragments).pack(id_type)
        first_row = group.select(["row_no", "doc_id", "last_range", "range"]).slice(
            0, 1
        )
        return first_row.append_column("packed", pa.array([packed], pa.binary()))

    parent_exprs = {name: f"{name} div {FAN_IN}" for name in ("range", "last_range")}
    with_parent_range = with_columns(fragments, place="range", **parent_exprs)
    return with_parent_range.groupBy("row_no", "range").applyInArrow(
        merge_group, _FRAGMENTS_SCHEMA
    )


def _unpack_fragments(
    batch: pa.RecordBatch | pa.Table, id_type: np.dtype
) -> list[AlignmentFragment]:
    packed = batch["packed"].to_pylist()
    return [
        AlignmentFragment.unpack(blob, id_type) if blob else AlignmentFragment.empty()
        for blob in packed
    ]


def _link_keys(fragments: Sequence[AlignmentFragment]) -> pa.Array:
    """Return an int64 key per link, in order: the A id in the high 32 bits, the B id in the low."""
    a_ids, b_ids = (
        np.concatenate(side)
        for side in zip(*(fragment.links for fragment in fragments))
    )
    return pa.array(a_ids.astype(np.int64) << 32 | b_ids)


def _format_groups(fragments: Sequence[AlignmentFragment]) -> pa.Array:
    """Format each text's groups as a string, using a lookup table of ids with trailing delimiters."""
    sizes = np.hstack([fragment.groups for fragment in fragments]).T.ravel()
    is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
    codes = np.empty(len(is_b), np.int32)
    codes[~is_b] = np.concatenate([fragment.a for fragment in fragments])
    codes[is_b] = np.concatenate([fragment.b for fragment in fragments])

    n_ids = codes.max(initial=0) + 1
    run_ends = sizes.cumsum() - 1
    text_ends = np.cumsum(
        [0, *(len(fragment.a) + len(fragment.b) for fragment in fragments)]
    )
    for boundary_indices in (run_ends, run_ends[1::2], np.unique(text_ends)[1:] - 1):
        codes[boundary_indices] += n_ids
    id_strings = pa.array(np.arange(n_ids)).cast(pa.string())
    delimited_ids = [
        pc.binary_join_element_wise(id_strings, delimiter, "")
        for delimiter in (",", "|", ";", "")
    ]
    formatted = pa.concat_arrays(delimited_ids).take(codes)
    offsets = np.frombuffer(formatted.buffers()[1], np.int32, len(codes) + 1)[text_ends]
    return pa.StringArray.from_buffers(
        len(fragments), pa.py_buffer(offsets), formatted.buffers()[2]
    )
