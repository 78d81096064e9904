"""Gradient boosting with squared error loss, training multiple models concurrently.

Each model is initialised to the mean label. Each tree adds its per-leaf mean residual, computed
after all preceding trees and scaled by the learning rate. Trees are symmetric (Prokhorenkova et
al., 2018), and each level uses the best of a random sample of splits (Geurts et al., 2006).

Rows stay in their partitions. A *pass* is a single Spark aggregation shared by all active fits: it
adds a level to every growing tree and computes leaf values for trees at full depth. Training is
pipelined: each fit starts a new batch of trees on every pass, so it needs
``iterations / batch size + depth`` passes instead of ``iterations * depth``. Leaf values are exact,
but splits are selected using the current pass's residuals, which do not yet account for trees that
are still growing.

A hyperparameter search makes hundreds of passes over the same array blocks. As in MLlib, they are
kept in an RDD to avoid query planning and data conversion on each pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.storagelevel import StorageLevel

from nightrate.models.binning import BinnedDataset
from nightrate.models.matrix import FeatureMatrix
from nightrate.models.tallies import (
    FitUpdate,
    FitRequest,
    add,
    update_residuals,
    compute_fit_updates,
    joined,
    aggregate_blocks,
)
from nightrate.models.trees import MAX_DEPTH, TreeEnsemble, compute_node_values
from nightrate.operators.columns import aggregate, project
from nightrate.operators.splitting import fold_number
from nightrate.runtime import get_shared_dir
from nightrate.settings import Boosting
from nightrate.sources import files

# Maximum leaves per batch of trees, which bounds the number of leaf pairs in a partial aggregate.
# A batch's learning rates sum to at most BATCH_RATE; otherwise later trees have little residual to fit.
BATCH_LEAVES = 2_048
BATCH_RATE = 0.8

FITS_PER_TASK = 8
ROWS_PER_TASK = 300_000
PASSES_PER_CHECKPOINT = 10

# Partial aggregates merged per task, and the most that are collected to the driver instead of shuffled.
TALLIES_PER_TASK = 64
COLLECTED_TALLIES = 4

# For a single fit on up to this many rows, a shuffle per pass costs more than extra parallelism saves.
SINGLE_FIT_ROWS = 200_000
SINGLE_FIT_PARTITIONS = COLLECTED_TALLIES

NO_FOLD = -1

# The split fields needed on the executors.
_SPLIT_CONDITION_DTYPE = np.dtype(
    [(name, np.int32) for name in ("position", "low", "high")]
)


@dataclass(frozen=True)
class FitSpec:
    """A model to fit on the features in ``slots``, optionally holding out one ``fold``."""

    method: Boosting
    slots: tuple[int, ...]
    fold: int = NO_FOLD


@dataclass(frozen=True, eq=False)
class BoostingResult:
    """The result of a fit. With no training rows, ``trees`` is None and ``errors`` is empty.

    Attributes:
        errors: Mean squared error on the held-out rows after each tree.
        variance: Variance of the held-out labels, or 0 if they are all equal or there are none.
    """

    trees: TreeEnsemble | None
    n_fit: int
    n_held_out: int = 0
    errors: tuple[float, ...] = ()
    variance: float = 0.0


def boost(
    train: FeatureMatrix,
    fits: Sequence[FitSpec],
    n_folds: int = 1,
    patience: int | None = None,
) -> Iterator[tuple[FitSpec, BoostingResult]]:
    """Train the distinct ``fits`` concurrently, yielding each result as soon as it is ready.

    A model depends on its rows, features and method, but not on partitioning or the other fits,
    and its first trees do not depend on ``iterations``. If ``patience`` is set, a fit stops early
    after that many consecutive trees fail to reduce its held-out error.
    """
    folds = aggregate(
        project(train.rows, "label", fold=fold_number("id", n_folds)),
        "fold",
        n_rows="count(*)",
        total="sum(label)",
        variance="IF(min(label) < max(label), var_pop(label), 0D)",
    ).collect()
    builders: dict[int, _EnsembleBuilder] = {}
    for fit in dict.fromkeys(fits):
        if not 1 <= fit.method.depth <= MAX_DEPTH or fit.method.iterations < 1:
            raise ValueError(
                f"Boosting needs a tree or more, of a depth from 1 to {MAX_DEPTH}"
            )
        if any(fold.fold != fit.fold for fold in folds):
            builders[len(builders)] = _EnsembleBuilder(
                fit, train.binned, folds, n_folds, patience
            )
        else:
            yield fit, BoostingResult(None, 0, train.n_rows)
    if not builders:
        return

    base_scores = {fit_id: builder.start for fit_id, builder in builders.items()}
    costs = {
        fit_id: builder.fit.method.iterations * builder.fit.method.depth
        for fit_id, builder in builders.items()
    }
    with closing(_Residuals(train, base_scores, costs, n_folds)) as residuals:
        while builders:
            requests = {fit_id: builder.order() for fit_id, builder in builders.items()}
            updates = residuals.run_pass(requests)
            if (
                max(len(request.added) for request in requests.values())
                >= PASSES_PER_CHECKPOINT
            ):
                residuals.store(requests)
                for builder in builders.values():
                    builder.mark_stored()
            for fit_id, update in sorted(updates.items()):
                builder = builders[fit_id]
                builder.accept(update)
                if builder.has_ended:
                    yield builder.fit, builders.pop(fit_id).outcome()


def batch_size(method: Boosting) -> int:
    """Return the number of trees that a fit starts on each pass."""
    limits = (BATCH_LEAVES >> method.depth, int(BATCH_RATE / method.learning_rate))
    return max(1, min(method.trees_per_pass, *limits))


def _balance_fits(costs: Mapping[int, int], n_groups: int) -> dict[int, int]:
    """Assign each fit to the least-loaded group, in descending order of cost."""
    loads, groups = [0] * n_groups, {}
    for fit_id in sorted(costs, key=costs.get, reverse=True):
        groups[fit_id] = loads.index(min(loads))
        loads[groups[fit_id]] += costs[fit_id]
    return groups


def _repartition_evenly(blocks: RDD, n_partitions: int) -> RDD:
    """Distribute ``blocks`` round-robin across ``n_partitions`` partitions."""
    if blocks.getNumPartitions() == n_partitions:
        return blocks
    keyed_blocks = blocks.mapPartitionsWithIndex(
        lambda partition_id, partition: enumerate(partition, partition_id)
    )
    return keyed_blocks.partitionBy(n_partitions, int).values()


class _EnsembleBuilder:
    """Builds the trees for one fit. A batch is an array of split IDs indexed by tree and level."""

    def __init__(
        self,
        fit: FitSpec,
        binned: BinnedDataset,
        folds: list,
        n_folds: int,
        patience: int | None,
    ):
        self.fit = fit
        self._binned = binned
        self._n_folds = n_folds
        self._patience = patience
        train_folds = [fold for fold in folds if fold.fold != fit.fold]
        self._held_out = next((fold for fold in folds if fold.fold == fit.fold), None)
        self._n_fit = sum(fold.n_rows for fold in train_folds)
        self.start = round(
            math.fsum(fold.total for fold in train_folds) / self._n_fit / binned.unit
        )

        is_allowed = np.isin(binned.splits["slot"], fit.slots)
        self._weights = np.cumsum(binned.splits["weight"] * is_allowed)
        self._tests = binned.splits[list(_SPLIT_CONDITION_DTYPE.names)].astype(
            _SPLIT_CONDITION_DTYPE
        )
        self._random = np.random.default_rng(fit.method.seed)
        self._n_started = self._n_stored = self._n_scored = 0
        self._growing: list[tuple[np.ndarray, np.ndarray]] = []
        self._complete: np.ndarray | None = None
        self._finished: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._errors: list[float] = []
        self._start_batch()

    def order(self) -> FitRequest:
        """Build the aggregation request for the next pass."""
        conditions = self._tests
        return FitRequest(
            fold=self.fit.fold,
            n_folds=self._n_folds,
            rate=self.fit.method.learning_rate,
            added=[
                (conditions[batch], values)
                for batch, values, _ in self._finished[self._n_stored :]
            ],
            n_unscored=len(self._finished) - self._n_scored,
            growing=[
                (conditions[batch], conditions[candidates[:, 0]])
                for batch, candidates in self._growing
            ],
            complete=None if self._complete is None else conditions[self._complete],
        )

    def mark_stored(self) -> None:
        """Record that the checkpointed residuals include all finished trees."""
        self._n_stored = len(self._finished)

    def accept(self, update: FitUpdate) -> None:
        """Apply ``update`` to advance each batch by one step, then start a new batch."""
        self._errors += update.errors.tolist()
        self._n_scored = len(self._finished)
        if self._complete is not None:
            self._finished.append((self._complete, update.values, update.sizes))

        prev_growing, self._growing, self._complete = self._growing, [], None
        for (batch, candidates), best_indices in zip(prev_growing, update.chosen):
            level_splits = np.where(
                best_indices < 0, 0, candidates[np.arange(len(batch)), 0, best_indices]
            )
            if candidates.shape[1] > 1:
                self._growing.append(
                    (np.column_stack([batch, level_splits]), candidates[:, 1:])
                )
            else:
                self._complete = np.column_stack([batch, level_splits])
        self._start_batch()

    @property
    def has_ended(self) -> bool:
        if self._held_out is None:
            return not self._growing and self._complete is None
        return (
            len(self._errors) == self.fit.method.iterations
            or self._stalled_at() is not None
        )

    def outcome(self) -> BoostingResult:
        unit = self._binned.unit
        tree_slice = slice(self._stalled_at())
        split_ids, values, sizes = (
            np.concatenate(arrays)[tree_slice] for arrays in zip(*self._finished)
        )
        slots, thresholds = (
            self._binned.splits[field][split_ids] for field in ("slot", "cut")
        )
        values = compute_node_values(values.astype(float), sizes)[-1]
        trees = TreeEnsemble(self.start * unit, slots, thresholds, values * unit, sizes)
        if self._held_out is None:
            return BoostingResult(trees, self._n_fit)
        n_rows = self._held_out.n_rows
        errors = tuple(error * unit**2 / n_rows for error in self._errors[tree_slice])
        return BoostingResult(
            trees, self._n_fit, n_rows, errors, self._held_out.variance
        )

    def _start_batch(self) -> None:
        """Start a batch, selecting candidate splits for every level by weighted stratified sampling."""
        method = self.fit.method
        n_trees = min(batch_size(method), method.iterations - self._n_started)
        if n_trees:
            shape = (n_trees, method.depth, method.n_candidates)
            sample_points = (np.arange(shape[2]) + self._random.random(shape)) / shape[
                2
            ]
            candidates = np.searchsorted(
                self._weights, sample_points * self._weights[-1]
            )
            self._growing.append((np.zeros((n_trees, 0), int), candidates))
            self._n_started += n_trees

    def _stalled_at(self) -> int | None:
        """Return the tree count at which the error first failed to improve for ``patience`` trees, if any."""
        if self._patience is None or self._held_out is None:
            return None
        best_errors = np.minimum.accumulate(self._errors)
        plateau_starts = np.flatnonzero(
            best_errors[self._patience :] == best_errors[: -self._patience]
        )
        return (
            int(plateau_starts[0]) + self._patience + 1 if len(plateau_starts) else None
        )


class _Residuals:
    """Row blocks and their per-fit residuals as of the last checkpoint.

    Fits are split into groups that aggregate in separate tasks. This bounds task memory and keeps
    cores busy when they outnumber the partitions. Each partition emits one partial aggregate per fit
    and pass, so fewer partitions are used when there are more fits to run in parallel.
    """

    def __init__(
        self,
        train: FeatureMatrix,
        base_scores: Mapping[int, int],
        costs: Mapping[int, int],
        n_folds: int = 1,
    ):
        self._spark = train.rows.sparkSession
        self._context = self._spark.sparkContext
        blocks, n_cores = train.binned.blocks, self._context.defaultParallelism
        min_partitions = math.ceil(
            max(train.n_rows / ROWS_PER_TASK, n_cores / len(base_scores))
        )
        target_partitions = next(
            n for n in count(min_partitions) if n_cores % n == 0 or n % n_cores == 0
        )
        if len(base_scores) == 1 and train.n_rows <= SINGLE_FIT_ROWS:
            target_partitions = min(target_partitions, SINGLE_FIT_PARTITIONS)
        self._n_parts = min(target_partitions, blocks.getNumPartitions())
        n_parallel_groups = min(n_cores // self._n_parts, len(base_scores))
        self._n_groups = max(
            math.ceil(len(base_scores) / FITS_PER_TASK), n_parallel_groups
        )
        self._group_of = _balance_fits(costs, self._n_groups)
        blocks = _repartition_evenly(blocks, self._n_parts).mapPartitions(
            partial(joined, n_folds=n_folds)
        )

        def init_residuals(group: int) -> RDD:
            scores = {
                fit_id: score
                for fit_id, score in base_scores.items()
                if self._group_of[fit_id] == group
            }
            return blocks.map(
                lambda block: (
                    block,
                    {fit_id: block.labels - scores[fit_id] for fit_id in scores},
                )
            )

        group_rdds = list(map(init_residuals, range(self._n_groups)))
        self._rows = (
            self._context.union(group_rdds) if len(group_rdds) > 1 else group_rdds[0]
        )
        self._rows.persist(StorageLevel.MEMORY_AND_DISK)
        self._orders: Broadcast | None = None

    def run_pass(self, requests: Mapping[int, FitRequest]) -> dict[int, FitUpdate]:
        """Aggregate each partition, tree-reduce the results, and return an update for each fit."""
        bc_requests = self._context.broadcast(requests)

        def aggregate_partition(partition_id: int, blocks: Iterator) -> Iterator:
            return (
                ((fit_id, partition_id), stats)
                for fit_id, stats in aggregate_blocks(blocks, bc_requests.value)
            )

        def merge_partials(partials: RDD, n_outputs: int) -> RDD:
            rekeyed = partials.map(lambda kv: ((kv[0][0], kv[0][1] % n_outputs), kv[1]))
            return rekeyed.reduceByKey(
                add, n_outputs * self._n_groups, lambda k: k[0] * n_outputs + k[1]
            )

        partials, n_partials = (
            self._rows.mapPartitionsWithIndex(aggregate_partition),
            self._n_parts,
        )
        while n_partials > max(1, COLLECTED_TALLIES // len(requests)):
            n_partials = math.ceil(n_partials / TALLIES_PER_TASK)
            partials = merge_partials(partials, n_partials)
        if n_partials == 1:
            partials = partials.mapPartitions(
                lambda partition: compute_fit_updates(partition, bc_requests.value)
            )
        try:
            return dict(
                partials.collect()
                if n_partials == 1
                else compute_fit_updates(partials.collect(), requests)
            )
        finally:
            partials.cleanShuffleDependencies()
            bc_requests.destroy()

    def store(self, requests: Mapping[int, FitRequest]) -> None:
        """Apply the added trees and checkpoint the residuals so later passes do not reapply them."""
        get_shared_dir(self._spark)
        bc_requests = self._context.broadcast(requests)
        rows = self._rows.map(lambda row: update_residuals(*row, bc_requests.value))
        rows.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        rows.count()
        self.close()
        self._rows, self._orders = rows, bc_requests

    def close(self) -> None:
        """Unpersist the residuals and release their checkpoint and broadcast, if any."""
        self._rows.unpersist()
        if self._orders is not None:
            files.remove(self._spark, self._rows.getCheckpointFile())
            self._orders.destroy()
