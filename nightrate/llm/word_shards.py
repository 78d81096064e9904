"""Sharded vocabulary with routing tables from each shard to the blocks that use its words.

Words are shuffled as strings only once. After that, a word is identified by its index in a shard
(``place``) and its index in each block that contains it (``slot``), so shards and blocks exchange
packed integers, one row per (shard, block) pair. The vocabulary and its labels stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit
from xxhash import xxh3_64_intdigest

from nightrate.llm.batches import release_memory
from nightrate.llm.storage import stored
from nightrate.llm.token_blocks import (
    TokenBlock,
    to_binary_array,
    to_single_row_list,
    read_blocks,
)

_BUNDLES_SCHEMA = (
    "shard int, block_no bigint, words string, counts binary, slots binary"
)
_SHARDS_SCHEMA = """
    shard int, words array<string>, counts array<bigint>, n_routed int,
    block_nos array<bigint>, sizes array<bigint>, slots binary, places binary
"""
_ROUTED_LABELS_SCHEMA = (
    "to_block bigint, shard int, slots binary, places binary, labels binary"
)


@dataclass(frozen=True)
class RoutedWords:
    """Words routed to one block, stored as four parallel arrays sorted by shard."""

    slots: np.ndarray
    shards: np.ndarray
    places: np.ndarray
    labels: np.ndarray


def shard_words(blocks: DataFrame, min_count: int, shard_tokens: int) -> DataFrame:
    """Materialise one row per ``shard`` with its training ``words`` and their ``counts``.

    The first ``n_routed`` words in a shard occur at least ``min_count`` times and are the only ones
    that can be labelled. One shard is created per ``shard_tokens`` corpus tokens.
    """
    n_tokens = F.sum(
        aggregate("lengths", lit(0).cast("bigint"), lambda acc, n: acc + n)
    )
    n_shards = (blocks.select(n_tokens).first()[0] or 0) // shard_tokens + 1

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_no, (block, words) in zip(
                batch["block_no"], read_blocks([batch])
            ):
                yield _partition_block_words(block_no, block, words, n_shards)

    def build_shard(block_words: pa.Table) -> pa.Table:
        return _build_shard(block_words, min_count)

    by_shard = blocks.mapInArrow(partition_words, _BUNDLES_SCHEMA).repartitionById(
        n_shards, "shard"
    )
    return stored(by_shard.groupBy("shard").applyInArrow(build_shard, _SHARDS_SCHEMA))


def map_blocks_with_labels(
    blocks: DataFrame,
    shards: DataFrame,
    labels: DataFrame,
    func: Callable[[TokenBlock, RoutedWords], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its word labels, returning a DataFrame with ``schema``.

    ``labels`` has one row per ``shard``, with an array of integer ``labels`` for its routed words.
    """

    def process_block(block_row: pa.Table, block_labels: pa.Table) -> pa.Table:
        block_labels = block_labels.sort_by("shard")
        slots, word_indices, word_labels = (
            unpack_int32(block_labels[name]) for name in ("slots", "places", "labels")
        )
        sizes = pc.binary_length(block_labels["slots"]).to_numpy() // slots.itemsize
        routed = RoutedWords(
            slots,
            block_labels["shard"].to_numpy().repeat(sizes),
            word_indices,
            word_labels,
        )
        result = func(TokenBlock.read(block_row, 0), routed)
        release_memory()
        return result

    routes = shards.select("shard", "block_nos", "sizes", "slots", "places")
    routed_labels = routes.join(labels, "shard").mapInArrow(
        _route_labels_to_blocks, _ROUTED_LABELS_SCHEMA
    )
    tokens_by_block = blocks.drop("words").groupBy("block_no")
    return tokens_by_block.cogroup(routed_labels.groupBy("to_block")).applyInArrow(
        process_block, schema
    )


def pack_int32(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column of 32-bit integers, with ``sizes`` values per row."""
    return to_binary_array(values.astype(np.int32, copy=False), 4 * sizes)


def unpack_int32(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack a column created by ``pack_int32`` into a flat integer array."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def _partition_block_words(
    block_no: pa.Scalar, block: TokenBlock, words: pa.Array, n_shards: int
) -> pa.RecordBatch:
    counts = np.bincount(block.slots[block.is_training], minlength=len(words))
    slots = 1 + np.flatnonzero(counts[1:])
    word_bytes = np.asarray(words.take(slots).cast(pa.binary()))
    shard_ids = (
        np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64) % n_shards
    ).astype(np.int32)
    slots = slots[np.argsort(shard_ids, kind="stable")]
    unique_shards, sizes = np.unique(shard_ids, return_counts=True)
    word_lists = pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()), words.take(slots)
    )
    return pa.record_batch(
        {
            "shard": unique_shards,
            "block_no": pa.repeat(block_no, len(unique_shards)),
            "words": pc.binary_join(word_lists, " "),
            "counts": pack_int32(counts[slots], sizes),
            "slots": pack_int32(slots, sizes),
        }
    )


def _build_shard(block_words: pa.Table, min_count: int) -> pa.Table:
    word_lists = pc.split_pattern(block_words["words"].combine_chunks(), " ")
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = np.asarray(encoded.indices)
    counts = np.bincount(word_ids, unpack_int32(block_words["counts"])).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    n_routed = np.count_nonzero(counts >= min_count)

    word_indices = np.argsort(order)[word_ids]
    is_routed = word_indices < n_routed
    source_rows = np.asarray(word_lists.value_parent_indices())
    routed_rows, sizes = np.unique(source_rows[is_routed], return_counts=True)
    return pa.table(
        {
            "shard": block_words["shard"][:1],
            "words": to_single_row_list(encoded.dictionary.take(order)),
            "counts": to_single_row_list(counts[order]),
            "n_routed": pa.array([n_routed], pa.int32()),
            "block_nos": to_single_row_list(
                block_words["block_no"].to_numpy()[routed_rows]
            ),
            "sizes": to_single_row_list(sizes),
            "slots": pack_int32(
                unpack_int32(block_words["slots"])[is_routed], sizes.sum(keepdims=True)
            ),
            "places": pack_int32(word_indices[is_routed], sizes.sum(keepdims=True)),
        }
    )


def _route_labels_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        sizes = np.asarray(shard["sizes"].flatten())
        word_indices = unpack_int32(shard["places"])
        yield pa.record_batch(
            {
                "to_block": shard["block_nos"].flatten(),
                "shard": pa.repeat(shard["shard"][0], len(sizes)),
                "slots": pack_int32(unpack_int32(shard["slots"]), sizes),
                "places": pack_int32(word_indices, sizes),
                "labels": pack_int32(
                    np.asarray(shard["labels"].flatten())[word_indices], sizes
                ),
            }
        )
