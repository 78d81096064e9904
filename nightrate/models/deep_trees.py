"""Regression trees with an independent split per node, and their executor-side training logic.

Nodes are numbered from 1 at the root, and the children of node ``n`` are ``2n`` and ``2n + 1``.
Only arrays, tuples and namespaces are sent between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from nightrate.models.trees import FeatureBatch
from nightrate.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# ``size`` is the node's sampled row count and ``total`` is its label sum. ``split`` is the split
# index (0 for a leaf), and ``gain`` is the resulting reduction in squared error.
NODE_DTYPE = np.dtype(
    {"names": ["number", "size", "total", "split", "gain"], "formats": [*"qqqqd"]}
)

# A row moves to the node at index ``left``, or ``left + 1`` if the feature in ``slot`` exceeds the
# threshold ``cut``. A leaf points to itself.
STEP_DTYPE = np.dtype({"names": ["slot", "left", "cut", "value"], "formats": [*"iidd"]})

# Columnar bootstrap sample: ``bins`` (positions x rows), ``labels`` and ``draws`` (sample counts).
Sample = SimpleNamespace


@dataclass(frozen=True, eq=False)
class DeepTrees:
    """Tree ensemble that predicts the mean of one leaf value per tree.

    Attributes:
        trees: One ``STEP_DTYPE`` array per tree, with the root first.
        shares: Feature importances by slot, as the mean fraction of each tree's total gain.
    """

    trees: Sequence[np.ndarray]
    depth: int
    shares: np.ndarray

    def importances(self, n_features: int) -> np.ndarray:
        return self.shares[:n_features]

    def estimates(self, batch: FeatureBatch) -> np.ndarray:
        total = np.zeros(len(batch))
        min_values = np.inf
        max_values = -np.inf
        for tree in self.trees:
            slots, left_idx = (tree[name].astype(np.intp) for name in ("slot", "left"))
            node_idx = np.zeros(len(batch), np.intp)
            for _ in range(self.depth):
                node_idx = left_idx[node_idx] + (
                    batch.features(slots[node_idx]) > tree["cut"][node_idx]
                )
            values = tree["value"][node_idx]
            total += values
            min_values = np.minimum(min_values, values)
            max_values = np.maximum(max_values, values)
        # Clip because rounding error could push the mean outside the range of the leaf values.
        return np.clip(total / len(self.trees), min_values, max_values)


class TreeGrower:
    """Grows trees by choosing the candidate in ``splits`` that minimizes each node's squared error.

    The first candidate must send every row left. Samples contain only the bins at ``positions``,
    and ``n_bins`` gives the number of bins for every position.
    """

    def __init__(
        self, splits: np.ndarray, n_bins: Sequence[int], depth: int, min_leaf_rows: int
    ):
        self._depth = depth
        self._min_leaf_rows = min_leaf_rows
        self.positions, self._lines = np.unique(splits["position"], return_inverse=True)
        self._lows = splits["low"].copy()
        self._highs = splits["high"].copy()
        # Offsets into a histogram, which concatenates all positions' bins after one empty cell.
        self._firsts = np.cumsum([1, *np.take(n_bins, self.positions)])

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["number"] < 1 << self._depth) & (
            nodes["size"] >= 2 * self._min_leaf_rows
        )

    def route(
        self, bins: np.ndarray, row_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the index of each row's leaf in the tree's sorted ``nodes``."""
        node_idx = np.zeros(len(row_idx), np.intp)
        left_idx = left_children(nodes)
        for _ in range(int(nodes["number"][-1]).bit_length() - 1):
            node_idx = left_idx[node_idx] + self._goes_right(
                bins, row_idx, nodes["split"][node_idx]
            )
        return node_idx

    def histograms(
        self, sample: Sample, row_idx: np.ndarray, node_idx: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Compute sample counts and label sums by node and bin, given each row's ``node_idx``."""
        draws = sample.draws[row_idx].astype(float)
        weights = (draws, draws * sample.labels[row_idx])
        histograms = np.zeros((2, n_nodes, self._firsts[-1]), np.int64)
        for feature_bins, offset, width in zip(
            sample.bins, self._firsts, np.diff(self._firsts)
        ):
            cell_idx = node_idx * width + feature_bins.take(row_idx, mode="wrap")
            for histogram, row_weights in zip(histograms, weights):
                sums = np.bincount(cell_idx, row_weights, n_nodes * width)
                histogram[:, offset : offset + width] = sums.reshape(n_nodes, -1)
        return histograms

    def split(
        self, node_ids: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the best splits from fully aggregated ``histograms``; return nodes and children."""
        cumulative = histograms.cumsum(axis=2)
        offsets = self._firsts[self._lines]
        sizes, totals = cumulative[:, :, self._firsts[1] - 1, None]
        bounds = (offsets + self._lows - 1, offsets + self._highs)
        lower_sums, upper_sums = (
            cumulative.take(bound, axis=2, mode="wrap") for bound in bounds
        )
        n_right, right_totals = upper_sums - lower_sums
        n_left = sizes - n_right
        gains = (
            np.square(right_totals - n_right * (totals / np.maximum(sizes, 1))) * sizes
        )
        gains /= np.maximum(n_left.astype(float) * n_right, 1)
        gains *= np.minimum(n_left, n_right) >= self._min_leaf_rows
        gains[node_ids >= 1 << self._depth] = 0

        nodes = np.zeros(len(node_ids), NODE_DTYPE)
        best_splits = gains.argmax(axis=1)
        nodes["number"], nodes["size"], nodes["total"] = (
            node_ids,
            sizes[:, 0],
            totals[:, 0],
        )
        nodes["split"], nodes["gain"] = (
            best_splits,
            gains[np.arange(len(best_splits)), best_splits],
        )
        parent_idx = np.flatnonzero(best_splits)
        children = np.zeros((len(parent_idx), 2), NODE_DTYPE)
        children["number"] = 2 * node_ids[parent_idx, None] + [0, 1]
        for name, sums in (("size", n_right), ("total", right_totals)):
            right_sums = sums[parent_idx, best_splits[parent_idx]]
            children[name] = np.column_stack(
                [nodes[name][parent_idx] - right_sums, right_sums]
            )
        return nodes, children.ravel()

    def grow(self, node_id: int, sample: Sample) -> np.ndarray:
        """Grow the subtree rooted at ``node_id`` from a sample containing all of its rows.

        Only the smaller child's histogram is built; its sibling's is derived by subtraction.
        """
        row_idx = np.arange(len(sample.labels))
        node_idx = np.zeros_like(row_idx)
        node_ids = np.array([node_id])
        levels = []
        histograms = self.histograms(sample, row_idx, node_idx, 1)
        while True:
            nodes, children = self.split(node_ids, histograms)
            levels.append(nodes)
            if not self.may_split(children).any():
                return np.concatenate([*levels, children])

            is_parent = nodes["split"] > 0
            active_idx = np.flatnonzero(is_parent[node_idx])
            row_idx = row_idx[active_idx]
            node_idx = node_idx[active_idx]
            parent_idx = (is_parent.cumsum() - 1)[node_idx]
            goes_right = self._goes_right(
                sample.bins, row_idx, nodes["split"][node_idx]
            )
            right_is_smaller = children["size"][1::2] < children["size"][::2]
            smaller_rows = np.flatnonzero(goes_right == right_is_smaller[parent_idx])
            smaller_hist = self.histograms(
                sample,
                row_idx[smaller_rows],
                parent_idx[smaller_rows],
                len(right_is_smaller),
            )
            larger_hist = histograms[:, is_parent] - smaller_hist

            smaller_idx = np.arange(0, len(children), 2) + right_is_smaller
            histograms = np.empty((2, len(children), self._firsts[-1]), np.int64)
            histograms[:, smaller_idx], histograms[:, smaller_idx ^ 1] = (
                smaller_hist,
                larger_hist,
            )
            node_idx = 2 * parent_idx + goes_right
            node_ids = children["number"]

    def _goes_right(
        self, bins: np.ndarray, row_idx: np.ndarray, splits: np.ndarray
    ) -> np.ndarray:
        row_bins = bins.ravel()[(self._lines * bins.shape[1])[splits] + row_idx]
        return (row_bins >= self._lows[splits]) & (row_bins <= self._highs[splits])


def left_children(nodes: np.ndarray) -> np.ndarray:
    """Return each node's left child index in the sorted ``nodes``; a leaf maps to itself."""
    node_ids = nodes["number"]
    return np.searchsorted(
        node_ids, np.where(nodes["split"] > 0, 2 * node_ids, node_ids)
    )
