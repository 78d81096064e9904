"""Distributed word clustering using the exchange algorithm.

Classes are initialised by running sequential exchange on a fixed-size bigram count matrix of the
most frequent words. All words, including those, are then reassigned in parallel on the cluster
until the likelihood of the training text converges.

In each iteration, vocabulary shards send their class assignments to the token blocks. Each block
pre-aggregates the preceding and following classes of each word, so it emits at most two counts per
word and class regardless of word frequency. The shards sum these counts and reassign their words.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from nightrate.llm.batches import CELL_SCHEMA, sum_arrays, sum_cells
from nightrate.llm.exchange import (
    END,
    N_FIXED_CLASSES,
    RARE,
    NeighbourCounts,
    exchange_classes,
    find_best_classes,
    log_likelihood,
)
from nightrate.llm.storage import stored
from nightrate.llm.token_blocks import TokenBlock, to_single_row_list
from nightrate.llm.word_shards import (
    RoutedWords,
    pack_int32,
    shard_words,
    unpack_int32,
    map_blocks_with_labels,
)
from nightrate.operators.columns import aggregate, with_columns, project

_LABELS_SCHEMA = "shard int, labels array<int>"
_BLOCK_COUNTS_SCHEMA = "shard int, cells binary, counts binary"
_SHARD_COUNTS_SCHEMA = "shard int, cells array<bigint>, counts array<double>"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusteringConfig:
    """Configuration for word clustering.

    Attributes:
        n_classes: Number of classes, from 3 to 256, including the two fixed classes.
        core_words: Number of most frequent words used to initialise the classes.
        core_sweeps: Maximum number of exchange passes over the core words during initialisation.
        min_count: Minimum word frequency. Less frequent words have too little context to cluster
            and stay in the rare class.
        min_gain: Convergence threshold. Clustering stops when a pass over all words reduces the
            training perplexity by less than this fraction.
        shard_tokens: Number of corpus tokens per vocabulary shard. Does not affect the result.
    """

    n_classes: int = 64
    core_words: int = 1500
    core_sweeps: int = 8
    min_count: int = 5
    min_gain: float = 0.01
    shard_tokens: int = 1 << 21

    def __post_init__(self) -> None:
        if not N_FIXED_CLASSES < self.n_classes <= 256:
            raise ValueError("n_classes must be from 3 to 256")
        if not 0 < self.min_gain < 1:
            raise ValueError("min_gain must lie between 0 and 1")


def cluster_words(blocks: DataFrame, config: ClusteringConfig) -> DataFrame:
    """Return each ``word`` in the training documents with its count ``n`` and ``word_class``.

    Words are handled the same way regardless of length, and the result is independent of partitioning.
    """
    shards = shard_words(blocks, config.min_count, config.shard_tokens)
    classes = _refine_classes(
        blocks, shards, _seed_classes(blocks, shards, config), config
    )
    labelled = with_columns(
        shards.join(classes, "shard", "left"), labels="coalesce(labels, array())"
    )
    entries = labelled.selectExpr(
        "inline(arrays_zip(words, counts, labels)) AS (word, n, label)"
    )
    return stored(
        project(entries, "word", "n", word_class=f"bigint(coalesce(label, {RARE}))")
    )


def _seed_classes(
    blocks: DataFrame, shards: DataFrame, config: ClusteringConfig
) -> DataFrame:
    """Return initial labels by clustering the most frequent words and marking the rest as rare."""
    explode_expr = (
        "posexplode(slice(arrays_zip(words, counts), 1, n_routed)) AS (place, entry)"
    )
    words = shards.selectExpr("shard", explode_expr).selectExpr(
        "shard", "place", "entry.counts AS n", "xxhash64(entry.words) AS tie_break"
    )
    core_words = (
        words.orderBy(desc("n"), "tie_break").limit(config.core_words).toArrow()
    )
    n_symbols = N_FIXED_CLASSES + core_words.num_rows

    def count_bigrams(block: TokenBlock, routed: RoutedWords) -> pa.Table:
        symbols = _labels_by_slot(block, routed)[block.slots[block.is_training]]
        bigram_ids = np.roll(symbols, 1) * np.int64(n_symbols) + symbols
        cells, counts = np.unique(bigram_ids, return_counts=True)
        return pa.table({"cell": cells, "value": counts.astype(float)})

    symbol_labels = _label_core_words(
        shards, core_words, np.arange(N_FIXED_CLASSES, n_symbols)
    )
    partial_counts = map_blocks_with_labels(
        blocks, shards, symbol_labels, count_bigrams, CELL_SCHEMA
    )
    # Materialise the sums to release the shuffled blocks before the exchange passes begin.
    bigram_counts = sum_cells(
        stored(aggregate(partial_counts, "cell", value="sum(value)")),
        (n_symbols, n_symbols),
    )
    classes = exchange_classes(bigram_counts, config.n_classes, config.core_sweeps)
    return _label_core_words(shards, core_words, classes[N_FIXED_CLASSES:])


def _label_core_words(
    shards: DataFrame, core_words: pa.Table, core_labels: np.ndarray
) -> DataFrame:
    shard_ids = core_words["shard"].to_numpy()
    word_indices = core_words["place"].to_numpy()

    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            labels = np.full(row["n_routed"], RARE)
            in_shard = shard_ids == row["shard"]
            labels[word_indices[in_shard]] = core_labels[in_shard]
            yield _build_label_batch(row["shard"], labels)

    return stored(
        shards.select("shard", "n_routed").mapInArrow(assign_labels, _LABELS_SCHEMA)
    )


def _refine_classes(
    blocks: DataFrame, shards: DataFrame, classes: DataFrame, config: ClusteringConfig
) -> DataFrame:
    """Refine ``classes`` until convergence, reverting an iteration that lowers the likelihood."""
    token_count_expr = "aggregate(counts, 0L, (total, n) -> total + n)"
    n_tokens, n_routed = shards.selectExpr(
        f"sum({token_count_expr})", "sum(n_routed)"
    ).first()
    if not n_routed:
        return classes
    tolerance = -math.log1p(-config.min_gain)

    # Most words start in the rare class, so always accept the first iteration.
    classes = _reassign_classes(
        *_count_neighbours(blocks, shards, classes, config.n_classes)
    )
    prev_classes, prev_likelihood = classes, -math.inf
    while True:
        shard_counts, bigram_counts = _count_neighbours(
            blocks, shards, classes, config.n_classes
        )
        likelihood = log_likelihood(bigram_counts) / n_tokens
        log.info("The log likelihood of the classes is %.4f per token", likelihood)
        if likelihood < prev_likelihood + tolerance:
            return classes if likelihood > prev_likelihood else prev_classes
        prev_classes = classes
        prev_likelihood = likelihood
        classes = _reassign_classes(shard_counts, bigram_counts)


def _count_neighbours(
    blocks: DataFrame, shards: DataFrame, classes: DataFrame, n_classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return per-shard labels and neighbour counts, along with the class bigram count matrix."""

    def count_block(block: TokenBlock, routed: RoutedWords) -> pa.Table:
        return _count_block_neighbours(block, routed, n_classes)

    def count_class_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, labels, neighbours in _read_neighbour_counts(batches, n_classes):
            yield neighbours.class_bigrams(labels, n_classes)

    by_shard = map_blocks_with_labels(
        blocks, shards, classes, count_block, _BLOCK_COUNTS_SCHEMA
    ).groupBy("shard")
    shard_counts = stored(
        by_shard.applyInArrow(_merge_shard_counts, _SHARD_COUNTS_SCHEMA).join(
            classes, "shard"
        )
    )
    return shard_counts, sum_arrays(
        shard_counts, count_class_bigrams, (n_classes, n_classes)
    )


def _reassign_classes(shard_counts: DataFrame, bigram_counts: np.ndarray) -> DataFrame:
    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, labels, neighbours in _read_neighbour_counts(
            batches, len(bigram_counts)
        ):
            yield _build_label_batch(
                shard_id, find_best_classes(bigram_counts, neighbours, labels)
            )

    return stored(shard_counts.mapInArrow(reassign, _LABELS_SCHEMA))


def _count_block_neighbours(
    block: TokenBlock, routed: RoutedWords, n_classes: int
) -> pa.Table:
    """Return a block's neighbour counts per shard, with ``cells`` encoding (word, side, class)."""
    width = 2 * n_classes
    slots = block.slots[block.is_training]
    slot_labels = _labels_by_slot(block, routed).astype(np.uint8)
    slot_offsets = np.full(len(slot_labels), -1)
    slot_offsets[routed.slots] = np.arange(len(routed.slots)) * width

    token_labels = slot_labels[slots]
    offsets = slot_offsets[slots]
    is_routed = offsets >= 0
    offsets = offsets[is_routed].astype(
        np.min_scalar_type((len(routed.slots) + 1) * width)
    )
    prev_labels = np.roll(token_labels, 1)[is_routed]
    next_labels = np.roll(token_labels, -1)[is_routed]
    cells, counts = np.unique(
        np.append(offsets + prev_labels, offsets + n_classes + next_labels),
        return_counts=True,
    )

    word_ids, context_ids = np.divmod(cells, width)
    shard_ids, sizes = np.unique(routed.shards[word_ids], return_counts=True)
    cells = pack_int32(routed.places[word_ids] * width + context_ids, sizes)
    return pa.table(
        {"shard": shard_ids, "cells": cells, "counts": pack_int32(counts, sizes)}
    )


def _merge_shard_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a shard's counts across blocks, streaming batches to keep only running totals in memory."""
    cells, counts = np.zeros(0, np.int64), np.zeros(0)
    for batch in batches:
        merged = pa.array(
            np.append(cells, unpack_int32(batch["cells"]))
        ).dictionary_encode()
        counts = np.bincount(
            merged.indices, np.append(counts, unpack_int32(batch["counts"]))
        )
        cells = np.asarray(merged.dictionary)
    order = np.argsort(cells)
    columns = [
        pa.repeat(key[0], 1),
        to_single_row_list(cells[order]),
        to_single_row_list(counts[order]),
    ]
    yield pa.record_batch(columns, names=["shard", "cells", "counts"])


def _read_neighbour_counts(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[tuple[int, np.ndarray, NeighbourCounts]]:
    for batch in batches:
        for shard_id, *list_scalars in zip(
            *batch.select(["shard", "labels", "cells", "counts"]).columns
        ):
            classes, cells, counts = (
                np.asarray(scalar.values) for scalar in list_scalars
            )
            yield shard_id.as_py(), classes, NeighbourCounts(
                *np.divmod(cells, 2 * n_classes), counts
            )


def _labels_by_slot(block: TokenBlock, routed: RoutedWords) -> np.ndarray:
    labels = np.full(block.slots.max() + 1, RARE, np.int32)
    labels[0], labels[routed.slots] = END, routed.labels
    return labels


def _build_label_batch(shard_id: int, labels: np.ndarray) -> pa.RecordBatch:
    columns = [
        pa.array([shard_id], pa.int32()),
        to_single_row_list(labels.astype(np.int32)),
    ]
    return pa.record_batch(columns, names=["shard", "labels"])
