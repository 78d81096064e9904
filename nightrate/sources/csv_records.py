"""Split multiline CSV files into records in parallel, with multiple tasks per file.

A newline terminates a record unless it is preceded by an odd number of quotes. Spark reads a file
in byte ranges; one scan counts the quotes in each range, and a second joins lines into records.
Only the first and last fragments of each range are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from nightrate.functions.sql import literal
from nightrate.operators.columns import aggregate, with_columns, project
from nightrate.operators.joins import measure
from nightrate.runtime import materialize_columns, register_pickle_by_value

register_pickle_by_value(__name__)

# A field is either quoted, with inner quotes doubled, or contains no quotes or line breaks.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_FRAGMENT_SCHEMA = (
    "range_id bigint, place bigint, opens boolean, is_edge boolean, text string"
)
_LF, _CR, _CRLF = map(literal, ("\n", "\r", "\r\n"))


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the ``text`` of every record under ``path``, with an ``is_header`` flag.

    Records may end in LF or CRLF, and blank lines are skipped. Quote counting is only correct for
    RFC 4180 quoting, so None is returned if any record is malformed. None is also returned if the
    list of byte ranges is too large to broadcast.
    """
    lines = project(
        spark.read.text(path, lineSep="\n"),
        file="_metadata.file_path",
        start="_metadata.file_block_start",
        range_id="xxhash64(_metadata.file_path, _metadata.file_block_start)",
        text="value",
    )
    quote_count_expr = """sum(octet_length(text) - octet_length(replace(text, '"')))"""
    ranges = materialize_columns(
        aggregate(lines, "file", "start", "range_id", n_quotes=quote_count_expr)
    )
    preceding_quotes_expr = (
        "sum(n_quotes) OVER (PARTITION BY file ORDER BY start) - n_quotes"
    )
    parities = measure(
        project(ranges, "range_id", in_quotes=f"({preceding_quotes_expr}) % 2")
    )
    if not parities.fits_broadcast:
        return None

    # A broadcast join preserves the partitioning and order of the lines.
    lines_with_parity = lines.join(broadcast(parities.rows), "range_id").drop(
        "file", "start"
    )
    fragments = materialize_columns(
        lines_with_parity.mapInArrow(_join_lines, _FRAGMENT_SCHEMA)
    )

    file_window = "PARTITION BY file ORDER BY start, place"
    edge_fragments = fragments.filter("is_edge").join(ranges, "range_id")
    numbered_df = with_columns(
        edge_fragments, record=f"sum(int(opens)) OVER ({file_window})"
    )
    concat_expr = (
        f"array_join(sort_array(collect_list(struct(start, place, text))).text, {_LF})"
    )
    reassembled_df = aggregate(numbered_df, "file", "record", text=concat_expr)
    records = project(reassembled_df, "text", is_header="record = 1").unionByName(
        project(fragments.filter("NOT is_edge"), "text", is_header="false")
    )
    strip_cr_expr = f"replace(left(text, length(text) - 1), {_CRLF}, {_LF})"
    records = with_columns(
        records, text=f"IF(endswith(text, {_CR}), {strip_cr_expr}, text)"
    )
    is_valid = f"regexp_like(text, {literal(_VALID_RECORD_PATTERN)}) AND NOT (is_header AND trim(text) = '')"
    if not records.filter(f"NOT ({is_valid})").isEmpty():
        return None
    return records.filter("trim(text) != ''")


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each range's fragments by ``place``. The first and last may be partial records."""

    def split_by_range() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["range_id"]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    def get_range_key(chunk: pa.RecordBatch) -> tuple[int, int]:
        return chunk["range_id"][0].as_py(), chunk["in_quotes"][0].as_py()

    for (range_id, starts_in_quotes), chunks in groupby(
        split_by_range(), get_range_key
    ):
        n_quotes = starts_in_quotes
        n_fragments = 0
        pending = pa.array([], pa.string())
        for chunk in chunks:
            quote_counts = np.asarray(pc.count_substring(chunk["text"], '"'))
            record_starts = np.flatnonzero(
                (n_quotes + quote_counts.cumsum() - quote_counts) % 2 == 0
            )
            lines = pa.concat_arrays([pending, chunk["text"].cast(pa.string())])
            offsets = np.unique([0, *(len(pending) + record_starts), len(lines)])
            fragments = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            yield _build_fragment_batch(
                fragments[:-1], range_id, n_fragments, starts_in_quotes, is_last=False
            )
            n_quotes = n_quotes + quote_counts.sum()
            n_fragments = n_fragments + len(fragments) - 1
            pending = fragments[-1:]
        yield _build_fragment_batch(
            pending, range_id, n_fragments, starts_in_quotes, is_last=True
        )


def _build_fragment_batch(
    fragments: pa.Array,
    range_id: int,
    start_index: int,
    starts_in_quotes: int,
    is_last: bool,
) -> pa.RecordBatch:
    indices = np.arange(start_index, start_index + len(fragments))
    return pa.record_batch(
        {
            "range_id": np.full(len(fragments), range_id),
            "place": indices,
            "opens": indices >= starts_in_quotes,
            "is_edge": (indices == 0) | is_last,
            "text": fragments,
        }
    )
