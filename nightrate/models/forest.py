"""Two-stage distributed random forest training for large datasets (Panda et al., 2009).

Nodes too large for a single task are split using one histogram aggregation shared by all such
nodes across all trees. The rows of each remaining node are shuffled to a single task, which grows
the whole subtree locally. The deep levels, which contain nearly all nodes, therefore shuffle no
histograms, and each row is shuffled at most once per tree, as compressed bin indices.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD

from nightrate.models.deep_trees import (
    NODE_DTYPE,
    STEP_DTYPE,
    DeepTrees,
    TreeGrower,
    Sample,
    left_children,
)
from nightrate.models.matrix import FeatureMatrix
from nightrate.models.tallies import Block, stacked
from nightrate.settings import Forest

# Maximum number of sampled rows in a subtree grown by a single task.
BRANCH_ROWS = 400_000

# Bound shuffle disk usage by limiting the number of trees and the total sampled rows per shuffle.
# Each shuffle still includes at least one tree.
TREES_PER_SHUFFLE = 34
ROWS_PER_SHUFFLE = 20_000_000

MAX_DEPTH = 30

# Maps a tree ID to its current sorted nodes and the indices of the leaves to process.
Leaves = Mapping[int, tuple[np.ndarray, np.ndarray]]


def fit_forest(method: Forest, train: FeatureMatrix, slots: Sequence[int]) -> DeepTrees:
    """Fit each tree on its own Poisson bootstrap sample, considering all ``slots`` at each node."""
    if (
        min(method.n_trees, method.min_leaf_rows) < 1
        or not 0 <= method.depth <= MAX_DEPTH
    ):
        raise ValueError(
            f"A forest needs trees, rows in its leaves and a depth up to {MAX_DEPTH}"
        )
    binned = train.in_bins(method.n_bins)
    is_allowed = np.isin(binned.splits["slot"], slots)
    splits = binned.splits[is_allowed | (np.arange(len(is_allowed)) == 0)]
    grower = TreeGrower(splits, binned.n_bins, method.depth, method.min_leaf_rows)

    root = np.array([(1, train.n_rows, 0, 0, 0.0)], NODE_DTYPE)
    trees, subtree_roots = [root] * method.n_trees, [root[:0]] * method.n_trees
    frontier = dict(enumerate(trees))
    while frontier:
        large_leaves = {}
        for tree_id, nodes in frontier.items():
            is_large = nodes["size"] > BRANCH_ROWS
            subtree_roots[tree_id] = np.concatenate(
                [subtree_roots[tree_id], nodes[~is_large]]
            )
            if is_large.any():
                large_leaves[tree_id] = _locate_nodes(trees[tree_id], nodes[is_large])
        frontier = {}
        for tree_id, (nodes, children) in _split_leaves(
            binned.blocks, grower, large_leaves, method.seed
        ):
            trees[tree_id] = _merge_nodes(trees[tree_id], nodes, children)
            frontier[tree_id] = children[grower.may_split(children)]

    batch_size = max(1, min(TREES_PER_SHUFFLE, ROWS_PER_SHUFFLE // train.n_rows))
    for start in range(0, method.n_trees, batch_size):
        tree_ids = range(method.n_trees)[start : start + batch_size]
        small_leaves = {
            tree_id: _locate_nodes(trees[tree_id], subtree_roots[tree_id])
            for tree_id in tree_ids
        }
        for tree_id, subtree in _grow_branches(
            binned.blocks, grower, small_leaves, method.seed
        ):
            trees[tree_id] = _merge_nodes(trees[tree_id], subtree)

    trees = [nodes for nodes in trees if nodes["size"][0]]
    label_bounds = train.rows.selectExpr("min(label)", "max(label)").first()
    steps = [
        _build_tree_steps(nodes, splits, binned.unit, *label_bounds) for nodes in trees
    ]
    gains = (
        np.bincount(splits["slot"][t["split"]], t["gain"], len(train.names))
        for t in trees
    )
    return DeepTrees(
        steps, method.depth, _normalize_gains(sum(map(_normalize_gains, gains)))
    )


def _draw_bootstrap_samples(
    blocks: RDD, grower: TreeGrower, leaves: Leaves, seed: int
) -> RDD:
    """Return ``(tree_id, sample, row_idx, leaf_idx)`` for each partition and tree.

    The indices cover only the sampled rows that fall in ``leaves``. Sampling is deterministic for
    a given seed, tree and partition, so every job sees the same sample.
    """

    def sample_partition(
        partition_id: int, partition_blocks: Iterable[Block]
    ) -> Iterator[tuple]:
        if not (partition_blocks := list(partition_blocks)):
            return
        block = stacked(partition_blocks)
        bins = block.bins[grower.positions]
        for tree_id, (nodes, target_idx) in leaves.items():
            rng = np.random.default_rng([seed % 2**64, tree_id, partition_id])
            draws = rng.poisson(size=len(block.labels)).astype(np.uint8)
            row_idx = np.flatnonzero(draws)
            node_to_leaf = np.full(len(nodes), -1)
            node_to_leaf[target_idx] = np.arange(len(target_idx))
            leaf_idx = node_to_leaf[grower.route(bins, row_idx, nodes)]
            sample = Sample(bins=bins, labels=block.labels, draws=draws)
            yield tree_id, sample, row_idx[leaf_idx >= 0], leaf_idx[leaf_idx >= 0]

    return blocks.mapPartitionsWithIndex(sample_partition)


def _split_leaves(
    blocks: RDD, grower: TreeGrower, leaves: Leaves, seed: int
) -> list[tuple]:
    """Split ``leaves`` without shuffling rows; return the updated nodes and children per tree."""
    node_ids = {
        tree_id: nodes["number"][target_idx]
        for tree_id, (nodes, target_idx) in leaves.items()
    }
    if not node_ids:
        return []

    def build_histograms(record: tuple) -> tuple[int, np.ndarray]:
        tree_id, sample, row_idx, leaf_idx = record
        return tree_id, grower.histograms(
            sample, row_idx, leaf_idx, len(node_ids[tree_id])
        )

    n_partitions = min(len(node_ids), blocks.getNumPartitions())
    histograms = (
        _draw_bootstrap_samples(blocks, grower, leaves, seed)
        .map(build_histograms)
        .reduceByKey(add, n_partitions, int)
    )
    return _collect_and_clean_shuffle(
        histograms.map(lambda kv: (kv[0], grower.split(node_ids[kv[0]], kv[1])))
    )


def _grow_branches(
    blocks: RDD, grower: TreeGrower, leaves: Leaves, seed: int
) -> list[tuple]:
    """Grow a subtree from each of ``leaves`` and return ``(tree_id, nodes)`` pairs."""
    partition_by_leaf, n_rows = {}, 0
    for tree_id, (nodes, target_idx) in leaves.items():
        for node_id, size in nodes[["number", "size"]][target_idx].tolist():
            partition_by_leaf[tree_id, node_id] = n_rows // BRANCH_ROWS
            n_rows += size
    if not partition_by_leaf:
        return []

    def serialize_by_leaf(record: tuple) -> Iterator[tuple]:
        tree_id, sample, row_idx, leaf_idx = record
        nodes, target_idx = leaves[tree_id]
        order = np.argsort(
            leaf_idx.astype(np.min_scalar_type(len(target_idx))), kind="stable"
        )
        rows_by_leaf = np.split(row_idx[order], np.bincount(leaf_idx).cumsum())
        for node_id, leaf_rows in zip(
            nodes["number"][target_idx].tolist(), rows_by_leaf
        ):
            if len(leaf_rows):
                columns = {
                    key: values.take(leaf_rows, -1, mode="wrap")
                    for key, values in vars(sample).items()
                }
                payload = pickle.dumps(Sample(**columns))
                yield (tree_id, node_id), (
                    pa.compress(payload, "zstd", asbytes=True),
                    len(payload),
                )

    def grow_subtree(group: tuple) -> tuple[int, np.ndarray]:
        (tree_id, node_id), chunks = group
        samples = [pickle.loads(pa.decompress(*chunk, "zstd")) for chunk in chunks]
        return tree_id, grower.grow(node_id, stacked(samples))

    leaf_samples = _draw_bootstrap_samples(blocks, grower, leaves, seed).flatMap(
        serialize_by_leaf
    )
    return _collect_and_clean_shuffle(
        leaf_samples.groupByKey(
            max(partition_by_leaf.values()) + 1, partition_by_leaf.get
        ).map(grow_subtree)
    )


def _collect_and_clean_shuffle(results: RDD) -> list:
    """Collect ``results``, then clean up the RDD's shuffle files."""
    try:
        return results.collect()
    finally:
        results.cleanShuffleDependencies()


def _locate_nodes(
    nodes: np.ndarray, target_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return nodes, np.searchsorted(nodes["number"], target_nodes["number"])


def _merge_nodes(nodes: np.ndarray, *updates: np.ndarray) -> np.ndarray:
    """Upsert ``updates`` into ``nodes`` by node number and return the sorted result."""
    combined = np.concatenate([*updates, nodes])
    return combined[np.unique(combined["number"], return_index=True)[1]]


def _build_tree_steps(
    nodes: np.ndarray, splits: np.ndarray, unit: float, *label_bounds: float
) -> np.ndarray:
    """Build a tree over raw features, clipping values to ``label_bounds`` as labels were rounded."""
    steps = np.zeros(len(nodes), STEP_DTYPE)
    node_splits = splits[nodes["split"]]
    steps["slot"], steps["cut"], steps["left"] = (
        node_splits["slot"],
        node_splits["cut"],
        left_children(nodes),
    )
    steps["value"] = np.clip(nodes["total"] / nodes["size"] * unit, *label_bounds)
    return steps


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / gains.sum() if gains.any() else gains
