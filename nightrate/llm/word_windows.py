"""Count maximum-length word windows (n-grams), from which shorter n-gram counts can be aggregated.

Each word starts exactly one window, consisting of that word and its lead columns. Windows are
padded at the end of a text segment, so a phrase's count equals the number of windows that have it
as a prefix.

Most windows occur only once, and one row per window would be many times larger than the input.
Windows are therefore shuffled as packed rows, one per text block and hash bucket of the first two
words. Within a bucket, suffixes below the minimum count are replaced with padding, which does not
affect the counts of frequent phrases.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from nightrate.llm.batches import limit_arrow_batch_size, rebatch, release_memory
from nightrate.llm.shingles import odd_multipliers
from nightrate.llm.token_blocks import to_binary_array

BLOCK_BYTES = 8 << 20

# A word pair that starts more than this many distinct windows in a block is a hot key, and its windows
# are spread across all buckets. No single bucket has their total counts, so their suffixes are kept.
HOT_PAIR_WINDOWS = 256

PADDING = ""

# These characters delimit segments; spaces and tabs delimit words.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"

_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(SEGMENT_DELIMITERS),
)
_BUNDLES_SCHEMA = (
    "group string, bucket int, is_spread boolean, words binary, counts binary"
)


def word_columns(n_words: int) -> list[str]:
    return [f"word_{position}" for position in range(1, n_words + 1)]


def count_windows(
    texts: DataFrame, n_words: int, min_count: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``group``, ``word_columns`` and a count ``n``, possibly in multiple rows per window.

    ``texts`` must have a non-null ``group`` column and a ``text`` column. When summed by prefix,
    counts are exact for single words and for phrases that occur at least ``min_count`` times.
    """
    limit_arrow_batch_size(texts.sparkSession)
    [n_bytes] = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    n_buckets = n_bytes // block_bytes + 1
    hot_pair_threshold = HOT_PAIR_WINDOWS

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_bytes):
            for group in block["group"].unique():
                group_texts = block["text"].filter(pc.equal(block["group"], group))
                dictionary, windows = _lead_columns(group_texts.drop_null(), n_words)
                if windows.size:
                    yield _bucket_windows(
                        group, dictionary, windows, n_buckets, hot_pair_threshold
                    )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        window_counts = _pad_rare_suffixes(bucket, n_words, min_count)
        release_memory()
        return window_counts

    word_fields = ", ".join(f"{name} string" for name in word_columns(n_words))
    packed_windows = texts.select("group", "text").mapInArrow(
        pack_windows, _BUNDLES_SCHEMA
    )
    buckets = packed_windows.repartitionById(n_buckets, "bucket").groupBy(
        "group", "bucket"
    )
    return buckets.applyInArrow(
        aggregate_bucket, f"group string, {word_fields}, n bigint"
    )


def _lead_columns(texts: pa.Array, n_words: int) -> tuple[pa.Array, np.ndarray]:
    """Tokenise ``texts`` and return the dictionary and the window of word IDs starting at each token."""
    normalised = [
        text.translate(_NORMALISATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    segments = pc.split_pattern(
        pc.split_pattern(pa.array(normalised, pa.binary()), "\n").flatten(), " "
    )
    dictionary, indices = _dictionary_encode(segments.flatten())
    word_ids = indices[indices > 0]
    segment_ids = np.asarray(segments.value_parent_indices())[indices > 0]
    windows = np.zeros((n_words, len(word_ids)), np.int32)
    for offset in range(min(n_words, len(word_ids))):
        n_valid = len(word_ids) - offset
        windows[offset, :n_valid] = word_ids[offset:] * (
            segment_ids[offset:] == segment_ids[:n_valid]
        )
    return dictionary, windows


def _bucket_windows(
    group: pa.Scalar,
    dictionary: pa.Array,
    windows: np.ndarray,
    n_buckets: int,
    hot_pair_threshold: int,
) -> pa.RecordBatch:
    """Pack distinct windows into one row per bucket, with a separate row for its hot-pair windows."""
    windows, counts = _sum_window_counts(windows, np.ones(windows.shape[1]))
    pair_ids = _extend_prefix_ids(windows[0], windows[1])
    is_spread = np.bincount(pair_ids)[pair_ids] > hot_pair_threshold

    # Send a zero-count sentinel to each hot pair's original bucket to mark its counts as incomplete.
    sentinels = np.zeros((len(windows), pair_ids.max() + 1), np.int32)
    sentinels[:2, pair_ids[is_spread]] = windows[:2, is_spread]
    sentinels = sentinels[:, sentinels[0] > 0]
    windows = np.hstack([windows, sentinels])
    counts = np.pad(counts, (0, sentinels.shape[1]))
    is_spread = np.pad(is_spread, (0, sentinels.shape[1]), constant_values=True)

    hashes = np.fromiter(
        map(xxh3_64_intdigest, np.asarray(dictionary)), np.uint64
    ).view(np.int64)
    hashes[0] = 0
    mixed_hashes = hashes[windows] * odd_multipliers(len(windows))[:, None]
    buckets = (
        (mixed_hashes[:2].sum(axis=0) + is_spread * mixed_hashes[2:].sum(axis=0)) >> 16
    ) % n_buckets
    keys = (2 * buckets + is_spread).astype(np.min_scalar_type(2 * n_buckets))
    order, (unique_keys, sizes) = np.argsort(keys, kind="stable"), np.unique(
        keys, return_counts=True
    )

    words = dictionary.take(windows.T[order].ravel())
    word_lists = pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()) * len(windows), words
    )
    return pa.record_batch(
        {
            "group": pa.repeat(group, len(unique_keys)),
            "bucket": (unique_keys // 2).astype(np.int32),
            "is_spread": unique_keys % 2 == 1,
            "words": pc.binary_join(word_lists, b" "),
            "counts": to_binary_array(counts[order].astype(np.int32), 4 * sizes),
        }
    )


def _pad_rare_suffixes(bucket: pa.Table, n_words: int, min_count: int) -> pa.Table:
    word_lists = pc.split_pattern(bucket["words"].combine_chunks(), " ")
    dictionary, word_ids = _dictionary_encode(word_lists.flatten())
    windows = word_ids.reshape(-1, n_words).T.copy()
    counts = np.frombuffer(b"".join(bucket["counts"].to_pylist()), np.int32)
    is_spread = np.repeat(
        bucket["is_spread"], np.asarray(pc.binary_length(bucket["counts"])) // 4
    )

    prefix_ids = windows[0]
    for position in range(1, n_words):
        prefix_ids = _extend_prefix_ids(prefix_ids, windows[position])
        if position == 1:
            is_spread = np.bincount(prefix_ids, is_spread)[prefix_ids] > 0
        windows[position] *= is_spread | (
            np.bincount(prefix_ids, counts)[prefix_ids] >= min_count
        )

    windows, counts = _sum_window_counts(windows, counts)
    words = dict(
        zip(word_columns(n_words), map(dictionary.cast(pa.string()).take, windows))
    )
    return pa.table(
        {"group": pa.repeat(bucket["group"][0], len(counts)), **words, "n": counts}
    )


def _dictionary_encode(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct words and each word's index, reserving 0 for padding."""
    encoded = pa.concat_arrays(
        [pa.array([PADDING], words.type), words]
    ).dictionary_encode()
    return encoded.dictionary, np.asarray(encoded.indices)[1:]


def _extend_prefix_ids(prefix_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Assign a dense, zero-based ID to each distinct (prefix, next word) pair."""
    return np.asarray(
        pa.array(prefix_ids.astype(np.int64) << 32 | words).dictionary_encode().indices
    )


def _sum_window_counts(
    windows: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct windows and their summed counts."""
    names = word_columns(len(windows))
    grouped = pa.table([*windows, counts], names=[*names, "n"]).group_by(
        names, use_threads=False
    )
    totals = grouped.aggregate([("n", "sum")])
    return np.array([totals[name] for name in names]), np.asarray(
        totals["n_sum"]
    ).astype(np.int64)
