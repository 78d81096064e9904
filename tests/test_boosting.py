"""Test gradient-boosted trees against a row-level NumPy reference."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest
from pyspark import RDD

from nightrate.models import boosting, estimates, tallies
from nightrate.models.boosting import FitSpec, boost
from nightrate.models.matrix import FeatureMatrix
from nightrate.models.regressors import fit
from nightrate.models.selection import CrossFittedModels, cross_validate_boosting
from nightrate.models.trees import TreeEnsemble
from nightrate.operators.splitting import fold_number
from nightrate.settings import Boosting
from tests.test_models import (
    FEATURE_NAMES,
    make_feature_matrix,
    generate_regression_data,
)

FEATURES, LABELS = generate_regression_data(600, seed=1)
BOOSTING_PARAMS = Boosting(iterations=21, depth=5, learning_rate=0.1)


@pytest.fixture(scope="module")
def train(spark) -> FeatureMatrix:
    return make_feature_matrix(spark, FEATURES, LABELS)


@pytest.fixture(scope="module")
def trees(train) -> TreeEnsemble:
    return fit(BOOSTING_PARAMS, train).model


def collect_in_row_order(df, column) -> np.ndarray:
    return np.array([row[1] for row in sorted(df.select("n", column).collect())])


def get_decision_paths(trees: TreeEnsemble, tree_index: int) -> np.ndarray:
    """Return a boolean (row, level) array that is true where the row takes the right branch."""
    return FEATURES[:, trees.slots[tree_index]] > trees.cuts[tree_index]


def compute_node_means(paths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, return the mean of ``values`` over the rows with the same decision path."""
    same_node = (paths[:, None] == paths).all(axis=2)
    return same_node @ values / same_node.sum(axis=1)


def test_each_leaf_adds_scaled_mean_residual_of_previous_trees(train, trees):
    expected = np.full(len(LABELS), LABELS.mean())
    for tree_index in range(BOOSTING_PARAMS.iterations):
        expected += BOOSTING_PARAMS.learning_rate * compute_node_means(
            get_decision_paths(trees, tree_index), LABELS - expected
        )
    assert boosting.batch_size(BOOSTING_PARAMS) == 8
    actual = collect_in_row_order(
        train.rows, estimates.predict_with_selected_model([trees], train.layout)
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_feature_contributions_sum_node_mean_changes_across_splits(train, trees):
    expected = np.zeros(FEATURES.shape)
    for tree_index in range(len(trees)):
        paths = get_decision_paths(trees, tree_index)
        leaf_values = trees.values[
            tree_index, paths @ (1 << np.arange(trees.depth)[::-1])
        ]
        node_means = [
            compute_node_means(paths[:, :level], leaf_values)
            for level in range(trees.depth + 1)
        ]
        for feature_index, contribution in zip(
            trees.slots[tree_index], np.diff(node_means, axis=0)
        ):
            expected[:, feature_index] += contribution
    actual = collect_in_row_order(
        train.rows, estimates.contributions(trees, train.layout)
    )
    assert actual == pytest.approx(expected, abs=1e-9)
    assert not actual[:, FEATURE_NAMES.index("flat")].any()


@pytest.mark.parametrize("n_collected", [1, 4])
def test_trees_are_unaffected_by_partitioning_checkpoints_and_cache_eviction(
    spark, train, trees, monkeypatch, n_collected
):
    monkeypatch.setattr(boosting, "TALLIES_PER_TASK", 2)
    monkeypatch.setattr(boosting, "COLLECTED_TALLIES", n_collected)
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(tallies, "BLOCK_ROWS", 50)
    run_pass = boosting._Residuals.run_pass

    def run_pass_after_eviction(residuals, requests):
        for cached in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached.unpersist(True)
        return run_pass(residuals, requests)

    monkeypatch.setattr(boosting._Residuals, "run_pass", run_pass_after_eviction)
    model = fit(
        BOOSTING_PARAMS, replace(train, rows=train.rows.repartition(3, "label"))
    ).model
    for name, expected in vars(trees).items():
        assert np.array_equal(getattr(model, name), expected), name


@pytest.mark.parametrize("depth", [3, 9])
def test_merging_near_duplicate_rows_does_not_change_trees(spark, monkeypatch, depth):
    features = FEATURES.repeat(2, axis=0)
    features[:, 0] = np.arange(len(features)) % 2
    matrix = make_feature_matrix(
        spark, features, LABELS.repeat(2) + 60 * features[:, 0]
    )
    assert matrix.binned.blocks.mapPartitions(tallies.joined).first().bins.shape[
        1
    ] == len(LABELS)

    spec = FitSpec(
        replace(BOOSTING_PARAMS, depth=depth), tuple(range(len(FEATURE_NAMES))), fold=1
    )
    [(_, merged)] = boost(matrix, [spec], n_folds=3)
    monkeypatch.setattr(tallies, "MOST_PARTING_SPLITS", 0)
    [(_, unmerged)] = boost(matrix, [spec], n_folds=3)
    assert merged.trees.importances(len(FEATURE_NAMES))[0] > 0
    assert merged.errors == unmerged.errors
    for name, expected in vars(unmerged.trees).items():
        assert np.array_equal(getattr(merged.trees, name), expected), name


@pytest.mark.parametrize("largest", [2**10, 2**27])
def test_histograms_are_exact_for_large_residuals(largest):
    rng = np.random.default_rng(2)
    n_rows = tallies.MAX_AGGREGATED_ROWS + 900
    bins = rng.integers(0, 4, (2, n_rows), np.uint8)
    labels = rng.integers(-largest, largest, n_rows).astype(float)
    blocks = (
        tallies.Block(
            bins=bins[:, indices], labels=labels[indices], fold_hashes=indices
        )
        for indices in np.array_split(np.arange(n_rows), 9)
    )
    batch = [
        np.array([[condition]], boosting._SPLIT_CONDITION_DTYPE)
        for condition in [(0, 2, 3), (1, 1, 2)]
    ]
    request = tallies.FitRequest(
        fold=boosting.NO_FOLD,
        n_folds=1,
        added=[],
        n_unscored=0,
        growing=[batch],
        complete=None,
    )
    runs = [(block, {0: block.labels}) for block in tallies.joined(blocks)]
    [(_, stats)] = tallies.aggregate_blocks(runs, {0: request})
    masks = (np.ones(n_rows), np.isin(bins[1], [1, 2]))
    expected = [
        [[np.bincount(bins[0] >= 2, mask * weights) for mask in masks]]
        for weights in (1, labels)
    ]
    assert len(runs) == 2 and np.array_equal(stats.histograms[0], expected)


@pytest.mark.parametrize("positions", [(1, 2), (0, 1), (1, 0), (0, 0)])
def test_folds_evaluate_shared_candidates_once_with_exact_histograms(positions):
    rng = np.random.default_rng(3)
    hashes = np.arange(200).repeat(3)
    bins = rng.integers(0, 3, (4, 200), np.uint8).repeat(3, axis=1)
    bins[0] = np.arange(len(hashes)) % 3
    labels = rng.integers(-99, 99, len(hashes)).astype(float)
    splits = [(positions[0], 1, 2), (positions[1], 2, 2)]
    candidates = [(3, 1, 2), (0, 1, 1), (2, 1, 2)]
    batch = [
        np.array([conditions], boosting._SPLIT_CONDITION_DTYPE)
        for conditions in (splits, candidates)
    ]
    common_kwargs = {
        "n_folds": 3,
        "added": [],
        "n_unscored": 0,
        "growing": [batch],
        "complete": None,
    }
    requests = {
        fold: tallies.FitRequest(fold=fold, **common_kwargs) for fold in range(3)
    }
    [runs] = tallies.joined(
        [tallies.Block(bins=bins, labels=labels, fold_hashes=hashes)]
    )

    run_turns = tallies._RowRouter.run_turns
    with mock.patch.object(
        tallies._RowRouter, "run_turns", autospec=True, side_effect=run_turns
    ) as spy:
        actual = dict(
            tallies.aggregate_blocks(
                [(runs, dict.fromkeys(requests, runs.labels))], requests
            )
        )

    first, second, *masks = (
        (bins[i] >= lo) & (bins[i] <= hi) for i, lo, hi in splits + candidates
    )
    for fold in requests:
        train_masks = [mask & (hashes % 3 != fold) for mask in (True, *masks)]
        expected = [
            [[np.bincount(2 * first + second, mask * weights) for mask in train_masks]]
            for weights in (1, labels)
        ]
        assert np.array_equal(actual[fold].histograms[0], expected)
    # If two splits separate rows with the same ID, the tree is aggregated per row for each fold.
    candidate_calls = [
        call for call in spy.call_args_list if len(call.args[1]) == len(candidates)
    ]
    assert len(candidate_calls) == (len(requests) if positions == (0, 0) else 1)


def test_multiple_fits_use_fewer_partitions_without_changing_trees(train, trees):
    repartitioned = replace(train, rows=train.rows.repartition(5))
    uniform_sizes = dict.fromkeys(range(4), 1)
    with closing(
        boosting._Residuals(repartitioned, uniform_sizes, uniform_sizes)
    ) as residuals:
        assert (residuals._n_parts, residuals._n_groups) == (2, 4)
    specs = [
        FitSpec(
            replace(BOOSTING_PARAMS, seed=BOOSTING_PARAMS.seed + n),
            tuple(range(len(FEATURE_NAMES))),
        )
        for n in uniform_sizes
    ]
    assert np.array_equal(
        dict(boost(repartitioned, specs))[specs[0]].trees.values, trees.values
    )


def test_single_fit_on_small_input_does_not_shuffle_aggregates(train, trees):
    with mock.patch.object(
        RDD, "reduceByKey", side_effect=AssertionError("tallies were shuffled")
    ):
        model = fit(
            BOOSTING_PARAMS, replace(train, rows=train.rows.repartition(8))
        ).model
    for name, expected in vars(trees).items():
        assert np.array_equal(getattr(model, name), expected), name


def test_cross_fitted_predictions_are_out_of_fold(spark, train):
    folds = collect_in_row_order(
        train.rows.selectExpr("n", f"{fold_number('id', 3)} AS fold"), "fold"
    )
    corrupted = make_feature_matrix(
        spark, FEATURES, np.where(folds == 1, LABELS.max(), LABELS)
    )
    before, after = (
        collect_in_row_order(
            CrossFittedModels.fit(BOOSTING_PARAMS, matrix, 3).predict(train.rows),
            "prediction",
        )
        for matrix in (train, corrupted)
    )
    assert ((before == after) == (folds == 1)).all()

    [trial] = cross_validate_boosting([BOOSTING_PARAMS], train, n_folds=3)
    for fold, scores in enumerate(trial.folds):
        errors = (LABELS - before)[folds == fold]
        assert (scores["n_rows"], scores["n_fit"]) == (
            len(errors),
            len(LABELS) - len(errors),
        )
        assert scores["r2"] == pytest.approx(
            1 - np.mean(errors**2) / LABELS[folds == fold].var()
        )


def test_folds_with_empty_training_or_validation_set_have_no_score(spark):
    single_id_matrix = make_feature_matrix(spark, FEATURES[:2], LABELS[:2])
    [trial] = cross_validate_boosting(
        [replace(BOOSTING_PARAMS, depth=1)], single_id_matrix, n_folds=2
    )
    assert sorted((fold["n_fit"], fold["n_rows"]) for fold in trial.folds) == [
        (0, 2),
        (2, 0),
    ]
    assert trial.mean_r2 is None


@pytest.mark.parametrize("change", [{"depth": 0}, {"depth": 17}, {"iterations": 0}])
def test_rejects_invalid_hyperparameters(train, change):
    with pytest.raises(ValueError, match="depth"):
        list(boost(train, [FitSpec(replace(BOOSTING_PARAMS, **change), (0,))]))
