"""An additive ensemble of symmetric regression trees: all nodes of a level share one split."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nightrate.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_DEPTH = 16


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A model that predicts ``start`` plus one leaf value per tree. Arrays have one row per tree.

    Attributes:
        slots: The feature that each level splits on.
        cuts: The split thresholds. A row goes right if its feature exceeds the threshold.
        values: The leaf values. A leaf without training rows inherits its parent's value.
        sizes: The number of training rows in each leaf.
    """

    start: float
    slots: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.slots)

    @property
    def depth(self) -> int:
        return self.slots.shape[1]

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return int(self.sizes[0].sum())

    @property
    def mean_estimate(self) -> float:
        """The mean prediction over the training rows."""
        return float(self.start + compute_node_values(self.values, self.sizes)[0].sum())

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature slot's share of the trees' variance over the training rows."""
        gains = np.zeros(n_features)
        for level, deltas in enumerate(self._credits()):
            sizes = self.sizes.reshape(*deltas.shape, -1).sum(axis=2)
            np.add.at(gains, self.slots[:, level], (sizes * deltas**2).sum(axis=1))
        return gains / gains.sum() if gains.any() else gains

    def staged_estimates(self, batch: FeatureBatch) -> Iterator[np.ndarray]:
        """Yield the cumulative predictions after each tree."""
        predictions = np.full(len(batch), self.start)
        for values, leaves in zip(self.values, self._leaves(batch)):
            predictions = predictions + values[leaves]
            yield predictions

    def estimates(self, batch: FeatureBatch) -> np.ndarray:
        return sum(
            map(np.take, self.values, self._leaves(batch)),
            np.full(len(batch), self.start),
        )

    def contributions(self, batch: FeatureBatch) -> np.ndarray:
        """Return feature contributions relative to ``mean_estimate``, by row and slot.

        Each split on a row's path attributes the child's value minus the parent's to its feature.
        """
        totals = np.zeros((len(batch.positions), len(batch)))
        deltas = self._credits()
        for tree, leaves in enumerate(self._leaves(batch)):
            for level, slot in enumerate(self.slots[tree]):
                totals[slot] += deltas[level][tree, leaves >> (self.depth - 1 - level)]
        return totals.T

    def to_bytes(self) -> bytes:
        """Serialize the model as a compressed NumPy archive."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> TreeEnsemble:
        arrays = dict(np.load(io.BytesIO(data)))
        return cls(float(arrays.pop("start")), **arrays)

    def _leaves(self, batch: FeatureBatch) -> Iterator[np.ndarray]:
        for slots, thresholds in zip(self.slots, self.cuts):
            goes_right = [
                batch.feature(slot) > threshold
                for slot, threshold in zip(slots, thresholds)
            ]
            yield compute_leaf_indices(np.array(goes_right))

    def _credits(self) -> list[np.ndarray]:
        """Return child values minus parent values for each level, or 0 where it has no split."""
        nodes = compute_node_values(self.values, self.sizes)
        is_split = np.isfinite(self.cuts)
        return [
            (children - parents.repeat(2, axis=1)) * is_split[:, level, None]
            for level, (parents, children) in enumerate(zip(nodes, nodes[1:]))
        ]


class FeatureBatch:
    """A batch of feature arrays, accessed through a layout's ``positions`` and ``indicators``."""

    def __init__(
        self, arrays: pa.Array, positions: tuple[int, ...], indicators: frozenset[int]
    ):
        self.positions = positions
        self._indicators = indicators
        self._columns = (
            np.asarray(arrays.flatten()).reshape(-1, max(positions) + 1).T.copy()
        )
        self._firsts = np.array(positions) * len(self)
        self._is_indicator = np.isin(np.arange(len(positions)), list(indicators))

    def __len__(self) -> int:
        return self._columns.shape[1]

    def feature(self, slot: int) -> np.ndarray:
        raw_values = self._columns[self.positions[slot]]
        return raw_values == slot if slot in self._indicators else raw_values

    def features(self, slots: np.ndarray) -> np.ndarray:
        """Return the value of feature ``slots[i]`` for each row ``i``."""
        raw_values = self._columns.ravel()[self._firsts[slots] + np.arange(len(self))]
        return np.where(self._is_indicator[slots], raw_values == slots, raw_values)


def compute_leaf_indices(goes_right: np.ndarray) -> np.ndarray:
    """Return each row's leaf index. The last two axes of ``goes_right`` are levels and rows."""
    leaves = np.zeros((*goes_right.shape[:-2], goes_right.shape[-1]), np.uint16)
    for level in range(goes_right.shape[-2]):
        leaves += leaves + goes_right[..., level, :]
    return leaves


def compute_node_values(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Compute each node's mean leaf value over its training rows, by level from root to leaves.

    An empty node inherits its parent's value.
    """
    levels = [np.zeros((len(values), 1))]
    for level in range(values.shape[1].bit_length()):
        shape = (len(values), 1 << level, -1)
        n_rows, total = (
            array.reshape(shape).sum(axis=2) for array in (sizes, values * sizes)
        )
        parents = levels[-1].repeat(2 if level else 1, axis=1)
        levels.append(np.where(n_rows > 0, total / np.maximum(n_rows, 1), parents))
    return levels[1:]
