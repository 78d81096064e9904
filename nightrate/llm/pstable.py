"""Multiprobe LSH for Euclidean distance (Datar et al., 2004; Lv et al., 2007)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

from nightrate.llm.shingles import odd_multipliers


@dataclass(frozen=True)
class ProbingConfig:
    """Index and search parameters for multiprobe locality-sensitive hashing.

    Attributes:
        width: The bucket width along each random Gaussian projection.
        n_probes: The number of buckets probed per query, across all tables.
        n_tables: The number of independent hash tables.
        n_directions: The number of quantized projections that make up a bucket key.
        max_steps: The maximum number of projections in which a probed bucket may differ from the
            query's bucket.
    """

    width: float = 1.0
    n_probes: int = 2048
    n_tables: int = 32
    n_directions: int = 12
    max_steps: int = 3
    seed: int = 0


class HashTables:
    """The hash functions defined by ``config`` for vectors of dimension ``n_dims``."""

    def __init__(self, config: ProbingConfig, n_dims: int):
        shape = (config.n_tables, config.n_directions)
        rng = np.random.default_rng(config.seed)
        self._directions = rng.standard_normal((*shape, n_dims)) / config.width
        self._shifts = rng.random(shape)
        self._mixers = odd_multipliers(self._shifts.size, seed=3).reshape(shape)
        self._table_keys = odd_multipliers(config.n_tables, seed=4)
        self._n_probes = config.n_probes

        perturbations = _perturbations(config.n_directions, config.max_steps)
        self._moves = np.hstack([perturbations < 0, perturbations > 0]).T.astype(float)
        self._key_changes = self._mixers @ perturbations.T

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table, with one row per table."""
        codes_by_table = (
            _quantize(vectors @ directions.T + shifts)
            for directions, shifts in zip(self._directions, self._shifts)
        )
        keys = [
            codes @ multipliers
            for codes, multipliers in zip(codes_by_table, self._mixers)
        ]
        return np.array(keys) + self._table_keys[:, None]

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe, starting with the most likely to contain a neighbour.

        A neighbour's projection is normally distributed around the query's, so buckets are ranked
        by the sum of squared distances to the boundaries crossed to reach them, smallest first.
        """
        positions = self._directions @ query + self._shifts
        fractions = positions % 1
        costs = (np.hstack([fractions, 1 - fractions]) ** 2 @ self._moves).ravel()
        top_probes = np.argpartition(costs, min(self._n_probes, len(costs)) - 1)[
            : self._n_probes
        ]
        table_ids, perturbation_ids = np.divmod(
            top_probes[np.lexsort((top_probes, costs[top_probes]))],
            self._moves.shape[1],
        )
        query_keys = (_quantize(positions) * self._mixers).sum(
            axis=1
        ) + self._table_keys
        return query_keys[table_ids] + self._key_changes[table_ids, perturbation_ids]


class BucketIndex:
    """An in-memory index of vectors, sorted by bucket key across all hash tables."""

    def __init__(self, config: ProbingConfig, vectors: np.ndarray):
        self._tables = HashTables(config, vectors.shape[1])
        keys = self._tables.buckets(vectors).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = order % len(vectors)
        self._n_rows = len(vectors)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct row indices of the vectors in any probed bucket."""
        keys = np.sort(self._tables.probes(query))
        starts = np.searchsorted(self._keys, keys, "left")
        sizes = np.searchsorted(self._keys, keys, "right") - starts
        entries = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )
        is_candidate = np.zeros(self._n_rows, bool)
        is_candidate[self._rows[entries]] = True
        return np.flatnonzero(is_candidate)


def _quantize(positions: np.ndarray) -> np.ndarray:
    return np.floor(np.nan_to_num(positions).clip(-(2.0**62), 2.0**62)).astype(np.int64)


def _perturbations(n_directions: int, max_steps: int) -> np.ndarray:
    """Return all vectors over {-1, 0, 1} with at most ``max_steps`` non-zero entries."""
    sparse_deltas = (
        dict(zip(indices, signs))
        for n_steps in range(max_steps + 1)
        for indices in combinations(range(n_directions), n_steps)
        for signs in product((-1, 1), repeat=n_steps)
    )
    return np.array(
        [[delta.get(i, 0) for i in range(n_directions)] for delta in sparse_deltas]
    )
