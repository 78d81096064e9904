from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import SparseVector

from nightrate.models import boosting, selection
from nightrate.models.layout import NO_CATEGORY, VECTOR_COLUMN, FeatureLayout
from nightrate.models.matrix import FeatureMatrix
from nightrate.models.regressors import INTERCEPT, fit
from nightrate.settings import Boosting, Forest, Ridge, SearchSpace
from tests.builders import make_df
from tests.ridge import solve_ridge

FEATURE_NAMES = ("flat", "noise", "size", "latitude", "entire", "not_entire")
BOOSTING_PARAMS = Boosting(iterations=6, depth=3, learning_rate=0.5)


def generate_regression_data(n_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate features and labels where only ``size`` and ``entire`` affect the label."""
    rng = np.random.default_rng(seed)
    size = rng.integers(1, 9, n_rows)
    entire = rng.integers(0, 2, n_rows)
    latitude = 47.6 + rng.normal(0, 1e-4, n_rows)
    columns = [
        np.full(n_rows, 0.1),
        rng.normal(size=n_rows),
        size,
        latitude,
        entire,
        1 - entire,
    ]
    return np.column_stack(columns), 20 * size + 40 * entire + rng.normal(50, 5, n_rows)


def make_feature_matrix(
    spark,
    features: np.ndarray,
    labels: np.ndarray,
    layout=FeatureLayout.plain(FEATURE_NAMES),
) -> FeatureMatrix:
    """Build a feature matrix with two consecutive rows per ID."""
    rows = [
        (n // 2, n, *row)
        for n, row in enumerate(zip(labels.tolist(), features.tolist()))
    ]
    schema = "id long, n int, label double, features array<double>"
    return FeatureMatrix.store(make_df(spark, schema, rows), layout, ["n"])


@pytest.fixture(scope="module")
def train(spark) -> FeatureMatrix:
    return make_feature_matrix(spark, *generate_regression_data(600, seed=1))


@pytest.fixture(scope="module")
def unseen(spark) -> FeatureMatrix:
    return make_feature_matrix(spark, *generate_regression_data(200, seed=2))


@pytest.mark.parametrize("alpha", [1.0, 250.0])
def test_ridge_matches_exact_solution(train, alpha):
    intercept, weights = solve_ridge(*generate_regression_data(600, seed=1), alpha)
    actual = fit(Ridge(alpha), train).coefficients()
    assert actual == pytest.approx(
        {INTERCEPT: intercept, **dict(zip(FEATURE_NAMES, weights))}, abs=1e-8
    )
    assert actual["flat"] == 0


@pytest.mark.parametrize("labels", [[7.0], [7.0, 7.0], [6.0, 8.0]])
def test_ridge_with_constant_features_predicts_mean(spark, labels):
    matrix = make_feature_matrix(
        spark, np.ones((len(labels), len(FEATURE_NAMES))), np.array(labels)
    )
    expected = {INTERCEPT: 7.0, **dict.fromkeys(FEATURE_NAMES, 0.0)}
    assert fit(Ridge(), matrix).coefficients() == pytest.approx(expected)


def test_empty_training_set_gives_null_scores(spark, unseen):
    regressor = fit(
        Ridge(), make_feature_matrix(spark, *generate_regression_data(0, seed=1))
    )
    assert regressor.coefficients() == {}
    assert regressor.score(unseen) == {
        "n_rows": 200,
        **dict.fromkeys(["r2", "mse", "mae", "mape"]),
    }


@pytest.mark.parametrize("method", [Forest(n_trees=10, depth=5), BOOSTING_PARAMS])
def test_tree_ensembles_learn_synthetic_signal(train, unseen, method):
    regressor = fit(method, train)
    assert regressor.score(unseen)["r2"] > 0.85
    assert regressor.top_features(1) == ["size"]
    assert regressor.importances["flat"] == 0
    assert sum(regressor.importances.values()) == pytest.approx(1)
    assert len(regressor.top_features(99)) == len(FEATURE_NAMES)


def predict_with_best_stump(sizes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return predictions from the decision stump on ``sizes`` with the lowest squared error."""
    left_masks = (sizes <= threshold for threshold in np.unique(sizes)[:-1])
    candidates = [
        np.where(mask, targets[mask].mean(), targets[~mask].mean())
        for mask in left_masks
    ]
    return min(candidates, key=lambda predictions: np.sum((targets - predictions) ** 2))


def compute_stump_train_errors(
    learning_rate: float, n_trees: int, trees_per_pass: int
) -> list[float]:
    """Return the training MSE after each stump on ``size``, with splits chosen a pass earlier."""
    features, labels = generate_regression_data(600, seed=1)
    residual_history = [labels - labels.mean()]
    for tree_index in range(n_trees):
        lagged_residuals = residual_history[
            max(tree_index // trees_per_pass - 1, 0) * trees_per_pass
        ]
        predictions = predict_with_best_stump(
            features[:, FEATURE_NAMES.index("size")], lagged_residuals
        )
        mask, residuals = predictions == predictions[0], residual_history[-1]
        leaf_means = np.where(mask, residuals[mask].mean(), residuals[~mask].mean())
        residual_history.append(residuals - learning_rate * leaf_means)
    return [np.mean(residuals**2) for residuals in residual_history[1:]]


@pytest.mark.parametrize(("rate", "per_pass"), [(0.01, 16), (0.04, 3), (0.5, 1)])
def test_boosting_fits_updated_residuals_and_applies_learning_rate(
    train, rate, per_pass
):
    params = Boosting(
        iterations=5 * per_pass, depth=1, learning_rate=rate, trees_per_pass=per_pass
    )
    actual = fit(params, train, ["size", "flat"]).errors_by_tree(train)
    assert actual == pytest.approx(
        compute_stump_train_errors(rate, params.iterations, per_pass)
    )


def test_early_stopping_uses_validation_error_without_changing_trees(train):
    spec = boosting.FitSpec(
        Boosting(iterations=60, depth=4, learning_rate=0.2), (1, 2, 3, 4), fold=0
    )
    [(_, full_fit)] = boosting.boost(train, [spec], n_folds=2)
    [(_, stopped_fit)] = boosting.boost(train, [spec], n_folds=2, patience=5)
    n_trees = next(
        n
        for n in range(6, 60)
        if min(full_fit.errors[:n]) == min(full_fit.errors[: n - 5])
    )
    assert len(stopped_fit.trees) == n_trees > 10
    assert stopped_fit.errors == full_fit.errors[:n_trees]


def test_sampled_hyperparameters_run_all_iterations_on_large_matrix(spark):
    candidates = selection.sample_hyperparameters(Boosting(), SearchSpace())
    min_iteration_params = min(candidates, key=lambda params: params.iterations)
    regressor = fit(
        min_iteration_params,
        make_feature_matrix(spark, *generate_regression_data(10_000, seed=4)),
    )
    assert regressor.n_rounds == min_iteration_params.iterations >= 50
    assert SearchSpace().patience is None


def test_fit_cleans_up_checkpoints(spark, train, monkeypatch):
    monkeypatch.setattr(boosting, "PASSES_PER_CHECKPOINT", 2)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(checkpoint_dir.iterdir())
    fit(BOOSTING_PARAMS, train)
    assert set(checkpoint_dir.iterdir()) <= before


def test_boosting_with_constant_label_never_splits(spark):
    matrix = make_feature_matrix(
        spark, generate_regression_data(90, seed=1)[0], np.full(90, 0.1)
    )
    regressor = fit(BOOSTING_PARAMS, matrix)
    assert set(regressor.importances.values()) == {0}
    assert regressor.score(matrix)["mse"] == pytest.approx(0)


@pytest.mark.parametrize("n_kinds", [3, 300])
def test_index_encoded_categories_match_one_hot_encoding(spark, n_kinds):
    rng = np.random.default_rng(5)
    sizes = rng.normal(4, 1, 900)
    categories = np.minimum(rng.zipf(1.3, 900) - 1, n_kinds)
    labels = 10 * sizes + 50 * (categories == 1) + rng.normal(size=900)
    names = (*(f"kind_{category}" for category in range(n_kinds)), "size")
    layout = FeatureLayout(names, (*[1] * n_kinds, 0), frozenset(range(n_kinds)))
    category_indices = np.where(categories < n_kinds, categories, NO_CATEGORY)
    matrix = make_feature_matrix(
        spark, np.column_stack([sizes, category_indices]), labels, layout
    )

    intercept, weights = solve_ridge(
        np.c_[categories[:, None] == np.arange(n_kinds), sizes], labels
    )
    expected = {INTERCEPT: intercept, **dict(zip(names, weights))}
    assert fit(Ridge(), matrix).coefficients() == pytest.approx(expected, abs=1e-8)
    assert fit(BOOSTING_PARAMS, matrix).top_features(2) == ["kind_1", "size"]

    vector = layout.subset().add_vector(matrix.rows).first()[VECTOR_COLUMN]
    assert isinstance(vector, SparseVector) == (n_kinds > 3) and len(vector.values) <= 4


def test_tree_size_scales_with_data_regardless_of_core_count(spark):
    def fit_with_cores(n_cores: int) -> tuple[int, int, dict]:
        with mock.patch.object(SparkContext, "defaultParallelism", n_cores):
            matrix = make_feature_matrix(spark, *generate_regression_data(5000, seed=3))
        forest = fit(Forest(n_trees=1), matrix)
        return (
            matrix.rows.rdd.getNumPartitions(),
            forest.model.totalNumNodes,
            forest.importances,
        )

    n_partitions, n_nodes, _ = single_core_result = fit_with_cores(1)
    assert n_partitions > 1 and n_nodes > 2 * 400
    assert fit_with_cores(64) == single_core_result


def test_sweep_refits_and_scores_each_feature_count(train, unseen):
    ranker = fit(BOOSTING_PARAMS, train)
    counts = [1, len(FEATURE_NAMES) - 1, len(FEATURE_NAMES)]
    steps = selection.sweep_feature_counts(
        BOOSTING_PARAMS, train, unseen, ranker, [99, *counts]
    )
    assert [len(step.features) for step in steps] == [*counts, len(FEATURE_NAMES)]
    for step in steps[:2]:
        assert step.scores == pytest.approx(
            fit(BOOSTING_PARAMS, train, step.features).score(unseen)
        )
    assert selection.best_step([steps[0], *steps[2:]]).count == len(FEATURE_NAMES)


def test_cross_validation_shares_passes_and_reuses_trees_for_shorter_runs(train):
    candidates = [
        BOOSTING_PARAMS,
        replace(BOOSTING_PARAMS, iterations=1),
        replace(BOOSTING_PARAMS, depth=1),
    ]
    run_pass = boosting._Residuals.run_pass
    with mock.patch.object(
        boosting._Residuals, "run_pass", autospec=True
    ) as run_pass_spy:
        run_pass_spy.side_effect = run_pass
        trials = {
            trial.method: trial
            for trial in selection.cross_validate_boosting(candidates, train, 3)
        }
    assert (
        run_pass_spy.call_count
        == BOOSTING_PARAMS.iterations + BOOSTING_PARAMS.depth + 1
    )
    assert len(run_pass_spy.call_args_list[0].args[1]) == 2 * 3
    assert trials[candidates[0]].mean_r2 > trials[candidates[1]].mean_r2
    assert [trials[candidates[1]]] == list(
        selection.cross_validate_boosting(candidates[1:2], train, n_folds=3)
    )


def test_folds_cover_all_rows_and_group_by_id(train):
    folds = train.folds(3)
    ids_by_fold = [
        [row.id for row in validation.rows.collect()] for _, validation in folds
    ]
    assert [len(ids) for ids in ids_by_fold] == [
        validation.n_rows for _, validation in folds
    ]
    assert sum(len(set(ids)) for ids in ids_by_fold) == 300
    fold_train, _ = folds[0]
    assert sorted(row.id for row in fold_train.rows.collect()) == sorted(
        ids_by_fold[1] + ids_by_fold[2]
    )


def test_sampled_hyperparameters_are_unique_deterministic_and_in_grid():
    search_space = SearchSpace()
    candidates = selection.sample_hyperparameters(Boosting(), search_space)
    assert len(set(candidates)) == 10
    assert candidates == selection.sample_hyperparameters(Boosting(), search_space)
    for params in candidates:
        assert params.depth in search_space.depths
        assert params.learning_rate in search_space.learning_rates
        assert params.iterations in search_space.iterations


def test_best_trial_selects_first_highest_score_even_if_negative():
    scores = [[None, None], [-3.0, None], [-1.0, -3.0], [-2.0, None]]
    trials = [
        selection.Trial(Ridge(), [{"r2": r2} for r2 in fold_scores])
        for fold_scores in scores
    ]
    assert selection.best_trial(trials) is trials[2]


def test_sweep_batch_scoring_matches_individual_scoring(train, unseen):
    ranker = fit(BOOSTING_PARAMS, train)
    with mock.patch.object(
        type(ranker), "score", side_effect=AssertionError("a pass per model")
    ):
        steps = selection.sweep_feature_counts(
            BOOSTING_PARAMS, train, unseen, ranker, [9, 1, 2]
        )
    assert [step.count for step in steps] == [1, 2, 9]
    for step in steps:
        expected = fit(BOOSTING_PARAMS, train, step.features).score(unseen)
        assert step.scores == pytest.approx(expected, rel=1e-12)
