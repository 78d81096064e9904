"""Executor-side work of a boosting pass: aggregate blocks, merge statistics and compute updates.

The size of the statistics depends on the trees, never on the row count. Only arrays, tuples and
namespaces are sent between tasks.
"""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from nightrate.models.trees import compute_node_values
from nightrate.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

PACKED_SCHEMA = "arrays binary"
BLOCK_ROWS = 10_000

# Blocks are concatenated up to this size to amortize the fixed per-block aggregation cost.
MAX_AGGREGATED_ROWS = 65_535

# Rows sharing an id are aggregated as one run if at most this many splits can divide any run.
MOST_PARTING_SPLITS = 16

# Maximum candidates aggregated at once, and the bits of every split mask, most significant first.
_MAX_BITS = 9
_BIT_PATTERNS = (
    np.arange(1 << _MAX_BITS) >> np.arange(_MAX_BITS)[::-1, None] & 1
).astype(float)

# A feature position and the inclusive lower and upper bounds of the bins routed right.
Split = tuple[int, int, int]

# Maps splits to a bitmask for each row or run, with one bit per split.
SplitEvaluator = Callable[[Sequence[Split]], np.ndarray]

# A columnar block: ``bins`` (one array per feature position), ``labels`` and ``fold_hashes``.
Block = SimpleNamespace

# Runs of near-duplicate rows. ``bins``, ``fold_hashes`` and ``sizes`` have one entry per run.
# ``labels`` is per row, and ``parting`` maps each position that varies in a run to per-row bins.
Runs = SimpleNamespace

# One fit's request for a pass. Trees come in batches of equal depth, as arrays of splits.
#   fold, n_folds: the rows to hold out.
#   rate: the learning rate.
#   added: the splits and leaf values of the batches that the stored residuals do not yet include.
#   n_unscored: how many of those have not been scored on the held-out rows.
#   growing: for each batch below full depth, its current splits and next-level candidates.
#   complete: the splits of the batch that only needs leaf values, or None.
FitRequest = SimpleNamespace

# Partial statistics for a request, to be summed over all rows.
#   errors: the held-out squared error after each newly added tree.
#   histograms: per growing batch, each node's row count and residual sum, in total and for the
#     right side of each candidate.
#   leaves: the row count and residual sum of each leaf of the complete batch.
#   pairs, shared: sorted pairs of those leaves from different trees, and their shared row counts.
FitStats = SimpleNamespace

# The model update computed from fully merged statistics.
#   errors: the aggregated held-out errors.
#   chosen: per growing batch and tree, the best candidate, or -1 if none lowers the error.
#   values, sizes: the value and row count of each leaf of the complete batch.
FitUpdate = SimpleNamespace


def pack(
    batches: Iterable[pa.RecordBatch], edges: Sequence[Sequence[float]], unit: float
) -> Iterator[pa.RecordBatch]:
    """Serialize rows into binned blocks. A value's bin counts its position's ``edges`` below it."""
    bin_type = np.min_scalar_type(max(map(len, edges)))
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(start, BLOCK_ROWS)
            buffer = io.BytesIO()
            columns = (
                np.asarray(rows["features"].flatten()).reshape(rows.num_rows, -1).T
            )
            np.savez(
                buffer,
                bins=np.array(list(map(np.searchsorted, edges, columns)), bin_type),
                labels=np.rint(np.asarray(rows["label"]) / unit),
                fold_hashes=np.asarray(rows["fold_hash"]).astype(np.uint32),
            )
            yield pa.record_batch({"arrays": [buffer.getvalue()]})


def unpack(row: tuple[bytes]) -> Block:
    return Block(**np.load(io.BytesIO(row[0])))


def joined(blocks: Iterable[Block], n_folds: int = 1) -> Iterator[Runs]:
    """Merge blocks up to ``MAX_AGGREGATED_ROWS`` rows and yield them as runs sorted by fold."""
    pending, n_rows = [], 0
    for block in blocks:
        if pending and n_rows + len(block.labels) > MAX_AGGREGATED_ROWS:
            yield _group_into_runs(stacked(pending), n_folds)
            pending, n_rows = [], 0
        pending.append(block)
        n_rows += len(block.labels)
    if pending:
        yield _group_into_runs(stacked(pending), n_folds)


def stacked(blocks: Sequence[Block]) -> Block:
    return Block(
        **{
            key: np.hstack([vars(block)[key] for block in blocks])
            for key in vars(blocks[0])
        }
    )


def update_residuals(
    block: Runs, residuals: Mapping[int, np.ndarray], requests: Mapping[int, FitRequest]
) -> tuple[Runs, dict[int, np.ndarray]]:
    """Return the block and each active fit's residuals after applying the added trees."""
    router = _RowRouter(block.bins, block.parting, block.sizes)
    return block, {
        fit_id: previous - router.added_by(requests[fit_id].added)
        for fit_id, previous in residuals.items()
        if fit_id in requests
    }


def aggregate_blocks(
    blocks: Iterable[tuple[Runs, Mapping[int, np.ndarray]]],
    requests: Mapping[int, FitRequest],
) -> Iterable[tuple[int, FitStats]]:
    """Aggregate statistics per fit over all blocks in a partition.

    The folds of a model sample the same candidates, so these are evaluated once and cached.
    """
    totals: dict[int, FitStats] = {}
    for block, residuals in blocks:
        router = _RowRouter(block.bins, block.parting, block.sizes)
        fit_groups = defaultdict(list)
        for fit_id in residuals.keys() & requests.keys():
            fit_groups[
                tuple(
                    candidates.tobytes() for _, candidates in requests[fit_id].growing
                )
            ].append(fit_id)
        for fit_ids in fit_groups.values():
            cached_evaluator = cache(router.run_turns) if len(fit_ids) > 1 else None
            for fit_id in fit_ids:
                stats = _compute_fit_stats(
                    router,
                    block.fold_hashes,
                    residuals[fit_id],
                    requests[fit_id],
                    cached_evaluator,
                )
                totals[fit_id] = (
                    add(totals[fit_id], stats) if fit_id in totals else stats
                )
    return totals.items()


def add(first: FitStats, second: FitStats) -> FitStats:
    pairs = np.concatenate([first.pairs, second.pairs])
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    shared = np.concatenate([first.shared, second.shared])[order]
    is_duplicate = np.zeros(len(pairs), bool)
    is_duplicate[1:] = pairs[1:] == pairs[:-1]
    shared = shared.astype(np.int64)
    shared[:-1] += shared[1:] * is_duplicate[1:]
    unique_indices = np.flatnonzero(~is_duplicate)
    return FitStats(
        errors=first.errors + second.errors,
        histograms=list(map(np.add, first.histograms, second.histograms)),
        leaves=first.leaves + second.leaves,
        pairs=pairs[unique_indices],
        shared=_downcast_counts(shared[unique_indices]),
    )


def compute_fit_updates(
    parts: Iterable[tuple[tuple[int, int], FitStats]],
    requests: Mapping[int, FitRequest],
) -> Iterator[tuple[int, FitUpdate]]:
    """Merge partial statistics, keyed by fit and task, and yield an update for each fit."""
    totals: dict[int, FitStats] = {}
    for (fit_id, _), stats in parts:
        totals[fit_id] = add(totals[fit_id], stats) if fit_id in totals else stats
    for fit_id, total in totals.items():
        best_candidates = [
            _select_best_candidates(*histogram) for histogram in total.histograms
        ]
        values = (
            None
            if requests[fit_id].complete is None
            else _compute_leaf_values(total, requests[fit_id].rate)
        )
        sizes = total.leaves[0]
        yield fit_id, FitUpdate(
            errors=total.errors, chosen=best_candidates, values=values, sizes=sizes
        )


def _group_into_runs(block: Block, n_folds: int) -> Runs:
    """Group adjacent rows with the same fold hash into runs, unless too many splits divide them."""
    fold_order = np.argsort(block.fold_hashes % n_folds, kind="stable")
    bins = block.bins.take(fold_order, axis=1)
    hashes = block.fold_hashes[fold_order]
    continues_run = hashes[1:] == hashes[:-1]
    varying_positions = np.flatnonzero(
        ((bins[:, 1:] != bins[:, :-1]) & continues_run).any(axis=1)
    ).tolist()
    if bins[varying_positions].max(axis=1).sum() > MOST_PARTING_SPLITS:
        continues_run[:], varying_positions = False, []
    run_starts = np.flatnonzero(np.append(True, ~continues_run))
    return Runs(
        bins=bins.take(run_starts, axis=1),
        fold_hashes=hashes[run_starts],
        sizes=_downcast_counts(np.diff(run_starts, append=len(hashes))),
        labels=block.labels[fold_order],
        parting={position: bins[position] for position in varying_positions},
    )


class _RowRouter:
    """Routes runs of rows through splits. Most splits send a whole run to the same side."""

    def __init__(
        self, bins: np.ndarray, parting: Mapping[int, np.ndarray], sizes: np.ndarray
    ):
        self.parting = parting
        self.sizes = sizes.astype(np.intp)
        self.run_of = np.arange(len(sizes)).repeat(self.sizes)
        self._bins, self._lines = bins, list(bins)
        self._tops = bins.max(axis=1, initial=0).tolist()

    def only(self, run_mask: np.ndarray) -> _RowRouter:
        """Return a router for the runs selected by ``run_mask``."""
        select_runs = _make_mask_selector(run_mask)
        select_rows = _make_mask_selector(run_mask[self.run_of])
        varying_bins = {
            position: select_rows(column) for position, column in self.parting.items()
        }
        return _RowRouter(
            select_runs(self._bins), varying_bins, select_runs(self.sizes)
        )

    def is_parted_by(self, splits: Sequence[Split]) -> bool:
        return any(position in self.parting for position, _, _ in splits)

    def by_run(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.run_of, weights)

    def run_turns(self, splits: Sequence[Split]) -> np.ndarray:
        """Return each run's split bitmask: 1 for right, 0 for left or if the split may divide it."""
        if len(splits) > 8:
            return self.run_turns(splits[:-8]).astype(np.uint16) * 256 + self.run_turns(
                splits[-8:]
            )
        bitmasks = np.zeros(len(self.sizes), np.uint8)
        for position, low, high in splits:
            bitmasks += bitmasks
            column = self._lines[position]
            max_bin = self._tops[position]
            if position in self.parting:
                continue
            if low == high:
                bitmasks += (
                    column if low == max_bin == 1 else (column == low).view(np.uint8)
                )
            else:
                bitmasks += (
                    column >= low if high >= max_bin else _in_range(column, low, high)
                ).view(np.uint8)
        return bitmasks

    def turns(self, splits: Sequence[Split]) -> np.ndarray:
        """Return each row's split bitmask, with a bit set for every split that routes it right."""
        bitmasks = self.run_turns(splits).take(self.run_of, mode="wrap")
        for bit, (position, low, high) in enumerate(reversed(splits)):
            if position in self.parting:
                bitmasks += (
                    _in_range(self.parting[position], low, high).astype(bitmasks.dtype)
                    * 2**bit
                )
        return bitmasks

    def added_by(self, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Sum the predictions of all trees in ``batches`` for each row."""
        row_totals = np.zeros(len(self.run_of))
        run_totals = np.zeros(len(self.sizes))
        for batch, values in batches:
            for splits, leaf_values in zip(batch.tolist(), values.astype(float)):
                if self.is_parted_by(splits):
                    row_totals += leaf_values.take(self.turns(splits), mode="wrap")
                else:
                    run_totals += leaf_values.take(self.run_turns(splits), mode="wrap")
        return row_totals + run_totals[self.run_of]


def _in_range(values: np.ndarray, low: int, high: int) -> np.ndarray:
    return (values >= low) & (values <= high)


def _make_mask_selector(mask: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a last-axis array filter, which is fast if ``mask`` has few contiguous ranges."""
    bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist() or [
        0,
        0,
    ]
    segments = list(map(slice, bounds[::2], bounds[1::2]))
    return lambda array: np.concatenate(
        [array[..., segment] for segment in segments], axis=-1
    )


def _compute_fit_stats(
    rows: _RowRouter,
    fold_hashes: np.ndarray,
    residuals: np.ndarray,
    order: FitRequest,
    known: SplitEvaluator | None,
) -> FitStats:
    """Compute one fit's statistics. If given, ``known`` caches candidate bitmasks across folds."""
    is_held_out = fold_hashes % order.n_folds == order.fold
    errors = []
    n_scored = len(order.added) - order.n_unscored
    if is_held_out.any():
        held_out = rows.only(is_held_out)
        is_train = ~is_held_out[rows.run_of]
        held_out_residuals = residuals[~is_train] - held_out.added_by(
            order.added[:n_scored]
        )
        for batch, values in order.added[n_scored:]:
            for splits, leaf_values in zip(batch.tolist(), values.astype(float)):
                held_out_residuals -= leaf_values.take(
                    held_out.turns(splits), mode="wrap"
                )
                errors.append(np.square(held_out_residuals).sum())
        rows = rows.only(~is_held_out)
        residuals = residuals[is_train]
    else:
        errors = [0.0] * sum(len(batch) for batch, _ in order.added[n_scored:])

    residuals = residuals - rows.added_by(order.added)
    leaves = np.zeros((2, 0, 0))
    pairs = np.zeros(0, np.int32)
    shared = np.zeros(0, np.uint8)
    if order.complete is not None:
        leaves, pairs, shared = _compute_leaf_totals(rows, residuals, order.complete)
    select_train = _make_mask_selector(~is_held_out)
    evaluate_splits = (
        rows.run_turns if known is None else lambda group: select_train(known(group))
    )
    histograms = _build_histograms(rows, residuals, order.growing, evaluate_splits)
    return FitStats(
        errors=np.array(errors),
        histograms=histograms,
        leaves=leaves,
        pairs=pairs,
        shared=shared,
    )


def _compute_leaf_totals(
    rows: _RowRouter, residuals: np.ndarray, batch: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the ``leaves``, ``pairs`` and ``shared`` fields of ``FitStats``."""
    n_trees = len(batch)
    n_leaves = 1 << batch.shape[1]
    splits = batch.tolist()
    divides_runs = list(map(rows.is_parted_by, splits))
    sizes = {True: None, False: rows.sizes.astype(float)}
    sums = {True: residuals, False: rows.by_run(residuals)}

    @cache
    def get_leaf_indices(tree: int, by_row: bool) -> np.ndarray:
        return (rows.turns if by_row else rows.run_turns)(splits[tree])

    leaves = np.zeros((2, n_trees, n_leaves))
    pairs = [np.zeros(0, np.int32)]
    shared = [np.zeros(0, np.int32)]
    for tree, by_row in enumerate(divides_runs):
        leaf_indices = get_leaf_indices(tree, by_row).astype(np.intp)
        leaves[:, tree] = [
            np.bincount(leaf_indices, weights[by_row], n_leaves)
            for weights in (sizes, sums)
        ]
        counts = np.empty((n_leaves, tree, n_leaves), np.int32)
        for earlier_tree in range(tree):
            pair_by_row = by_row or divides_runs[earlier_tree]
            offsets = (
                get_leaf_indices(tree, pair_by_row).astype(
                    np.min_scalar_type(n_leaves**2)
                )
                * n_leaves
            )
            pair_counts = np.bincount(
                offsets + get_leaf_indices(earlier_tree, pair_by_row),
                sizes[pair_by_row],
                n_leaves**2,
            )
            counts[:, earlier_tree] = pair_counts.reshape(n_leaves, -1)
        if tree:
            nonzero = np.flatnonzero(counts > 0)
            skipped = nonzero // (tree * n_leaves) * (n_trees - tree)
            pairs.append(nonzero + (tree * n_trees * n_leaves + skipped) * n_leaves)
            shared.append(counts.ravel()[nonzero])
    return (
        leaves,
        np.concatenate(pairs, dtype=np.int32),
        _downcast_counts(np.concatenate(shared)),
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _build_histograms(
    rows: _RowRouter,
    residuals: np.ndarray,
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    run_turns: SplitEvaluator,
) -> list[np.ndarray]:
    """Compute each batch's row counts and residual sums by tree, candidate and node.

    Index 0 of the candidate axis holds the node totals. Both statistics are packed into one sum,
    with the count in the low bits, as long as a double can represent it exactly.
    """
    count_bits = len(residuals).bit_length()
    sum_weights = partial(_sums, rows, batches, run_turns)
    max_abs_sum = (np.abs(residuals).sum() + abs(residuals.sum())) / 2
    if max_abs_sum + 1 < 2 ** (53 - count_bits):
        packed = (
            sums.astype(np.int64) for sums in sum_weights(residuals * 2**count_bits + 1)
        )
        histograms = (
            (sums & (2**count_bits - 1), sums >> count_bits) for sums in packed
        )
    else:
        histograms = zip(sum_weights(np.ones(len(residuals))), sum_weights(residuals))
    return [np.array(histogram, float) for histogram in histograms]


def _sums(
    rows: _RowRouter,
    batches: Sequence[tuple[np.ndarray, np.ndarray]],
    run_turns: SplitEvaluator,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Compute ``_sum_right_weights`` for each tree in each batch.

    Weights are aggregated by run, once for each side of a split that divides runs. Only a tree
    with several such splits is aggregated by row.
    """

    @cache
    def get_run_weights(*conditions: tuple[Split, bool]) -> np.ndarray:
        masked = weights
        for (position, low, high), is_right in conditions:
            masked = masked * (_in_range(rows.parting[position], low, high) == is_right)
        return rows.by_run(masked)

    def aggregate_tree(splits: list[Split], candidates: list[Split]) -> np.ndarray:
        n_nodes = 1 << len(splits)
        evaluate_splits = cache(run_turns)

        def aggregate_runs(
            nodes: np.ndarray, *conditions: tuple[Split, bool]
        ) -> np.ndarray:
            totals = _sum_right_weights(
                nodes,
                n_nodes,
                get_run_weights(*conditions),
                candidates,
                evaluate_splits,
            )
            for index, candidate in enumerate(candidates, 1):
                if candidate[0] in rows.parting:
                    totals[index] = np.bincount(
                        nodes, get_run_weights(*conditions, (candidate, True)), n_nodes
                    )
            return totals

        row_splits = [
            item for item in enumerate(reversed(splits)) if item[1][0] in rows.parting
        ]
        if len(row_splits) > 1:
            return _sum_right_weights(
                rows.turns(splits), n_nodes, weights, candidates, rows.turns
            )
        nodes = rows.run_turns(splits)
        if not row_splits:
            return aggregate_runs(nodes)
        [(bit, split)] = row_splits
        return aggregate_runs(nodes, (split, False)) + aggregate_runs(
            nodes + 2**bit, (split, True)
        )

    return [
        np.array(list(map(aggregate_tree, splits.tolist(), candidates.tolist())))
        for splits, candidates in batches
    ]


def _sum_right_weights(
    nodes: np.ndarray,
    n_nodes: int,
    weights: np.ndarray,
    candidates: Sequence[Split],
    evaluate_splits: SplitEvaluator,
) -> np.ndarray:
    """Return each node's total weight, followed by the weight each candidate routes right.

    Weights are bucketed by node and the bitmask of several candidates at once. Each candidate's
    sums are then derived from the buckets, which are fewer than the weights.
    """
    max_width = min(
        max(len(weights).bit_length() - n_nodes.bit_length() - 1, 2), _MAX_BITS
    )
    width = math.ceil(len(candidates) / math.ceil(len(candidates) / max_width))
    offsets = nodes.astype(np.min_scalar_type(n_nodes << width)) * (1 << width)
    totals = np.empty((1 + len(candidates), n_nodes))
    for start in range(0, len(candidates), width):
        group = tuple(candidates[start : start + width])
        sums = np.bincount(
            offsets + evaluate_splits(group), weights, n_nodes << width
        ).reshape(n_nodes, -1)
        totals[1 + start : 1 + start + width] = (
            _BIT_PATTERNS[-len(group) :, : 1 << width] @ sums.T
        )
    totals[0] = sums.sum(axis=1)
    return totals


def _select_best_candidates(sizes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Select, per tree, the candidate that minimizes squared error when applied to every node."""

    def compute_gain(n_rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.einsum("tcn,tcn->tc", total, total / np.maximum(n_rows, 1))

    # Index 0 is the no-split baseline; a candidate must beat it by more than rounding error.
    gains = compute_gain(sizes, sums) + compute_gain(
        sizes[:, :1] - sizes, sums[:, :1] - sums
    )
    gains[:, 0] *= 1 + 1e-12
    return gains.argmax(axis=1) - 1


def _compute_leaf_values(total: FitStats, rate: float) -> np.ndarray:
    """Compute each leaf's mean residual after earlier trees, scaled by ``rate`` and rounded.

    Shared row counts between leaves determine how much each earlier tree in the batch reduces a
    later tree's residuals, so the result matches running one pass per tree.
    """
    sizes, sums = total.leaves
    n_leaves = sizes.shape[1]
    values = np.zeros(sizes.shape, np.float32)
    later_leaves, earlier_leaves = np.divmod(total.pairs, sizes.size)
    bounds = np.searchsorted(later_leaves, np.arange(0, sizes.size + 1, n_leaves))
    for tree, tree_slice in enumerate(map(slice, bounds, bounds[1:])):
        contributions = total.shared[tree_slice].astype(float) * values.take(
            earlier_leaves[tree_slice]
        )
        correction = np.bincount(
            later_leaves[tree_slice] % n_leaves, contributions, n_leaves
        )
        values[tree] = np.rint(
            rate * (sums[tree] - correction) / np.maximum(sizes[tree], 1)
        )
    inherited = np.rint(compute_node_values(values, sizes)[-1])
    return np.where(sizes > 0, values, inherited).astype(np.float32)
