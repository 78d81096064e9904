"""Test the large-dataset random forest against a node-by-node NumPy reference implementation."""

from __future__ import annotations

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from nightrate.models import forest, regressors
from nightrate.models.deep_trees import DeepTrees
from nightrate.models.layout import NO_CATEGORY, FeatureLayout
from nightrate.models.matrix import FeatureMatrix
from nightrate.models.regressors import fit
from nightrate.models.tallies import stacked
from nightrate.settings import Forest
from tests.test_models import (
    FEATURE_NAMES,
    make_feature_matrix,
    generate_regression_data,
)

FOREST_PARAMS = Forest(n_trees=3, depth=6)


@pytest.fixture(autouse=True)
def every_matrix_is_large(monkeypatch):
    monkeypatch.setattr(regressors, "MLLIB_FOREST_ROWS", 0)


@pytest.fixture(scope="module")
def train(spark) -> FeatureMatrix:
    return make_feature_matrix(spark, *generate_regression_data(2400, seed=1))


def compute_reference_leaf_means(
    split_masks: np.ndarray, labels: np.ndarray, depth: int
) -> list[float]:
    """Return the sorted leaf means of a tree that evaluates all ``split_masks`` at each node."""
    valid_masks = [
        mask
        for mask in split_masks
        if min(mask.sum(), (~mask).sum()) >= FOREST_PARAMS.min_leaf_rows
    ]
    if not depth or not valid_masks:
        return [labels.mean()]
    best_mask = min(
        valid_masks,
        key=lambda mask: sum(labels[side].var() * side.sum() for side in (mask, ~mask)),
    )
    subtrees = (
        compute_reference_leaf_means(split_masks[:, side], labels[side], depth - 1)
        for side in (best_mask, ~best_mask)
    )
    return sorted(mean for subtree in subtrees for mean in subtree)


@pytest.mark.parametrize("branch_rows", [1, 500, 400_000])
def test_nodes_use_best_split_regardless_of_branch_size(
    train, monkeypatch, branch_rows
):
    monkeypatch.setattr(forest, "BRANCH_ROWS", branch_rows)
    monkeypatch.setattr(forest, "TREES_PER_SHUFFLE", 2)
    model = fit(FOREST_PARAMS, train).model
    binned = train.in_bins(FOREST_PARAMS.n_bins)
    assert isinstance(model, DeepTrees) and len(model.trees) == FOREST_PARAMS.n_trees

    partitions = list(map(stacked, binned.blocks.glom().collect()))
    rows = stacked(partitions)
    splits = binned.splits[:, None]
    split_bins = rows.bins[binned.splits["position"]]
    split_masks = (split_bins >= splits["low"]) & (split_bins <= splits["high"])
    for tree_index, nodes in enumerate(model.trees):
        bootstrap_counts = [
            np.random.default_rng(
                [FOREST_PARAMS.seed, tree_index, partition_id]
            ).poisson(size=len(partition.labels))
            for partition_id, partition in enumerate(partitions)
        ]
        sample_indices = np.arange(train.n_rows).repeat(
            np.concatenate(bootstrap_counts)
        )
        expected = compute_reference_leaf_means(
            split_masks[:, sample_indices],
            rows.labels[sample_indices] * binned.unit,
            FOREST_PARAMS.depth,
        )
        assert sorted(nodes["value"][np.isinf(nodes["cut"])]) == pytest.approx(expected)


@pytest.mark.parametrize(("most_rows", "expected"), [(5_000, [2, 1]), (100, [1, 1, 1])])
def test_row_limit_reduces_trees_per_shuffle(train, monkeypatch, most_rows, expected):
    baseline = fit(FOREST_PARAMS, train).model
    monkeypatch.setattr(forest, "ROWS_PER_SHUFFLE", most_rows)
    with mock.patch.object(
        forest, "_grow_branches", wraps=forest._grow_branches
    ) as grow_spy:
        batched = fit(FOREST_PARAMS, train).model
    assert [len(call.args[2]) for call in grow_spy.call_args_list] == expected
    assert [tree.tolist() for tree in batched.trees] == [
        tree.tolist() for tree in baseline.trees
    ]


def test_forest_learns_signal_from_selected_features(spark, train):
    regressor = fit(FOREST_PARAMS, train)
    assert (
        regressor.score(
            make_feature_matrix(spark, *generate_regression_data(200, seed=2))
        )["r2"]
        > 0.95
    )
    assert regressor.top_features(1) == ["size"]
    assert regressor.importances["flat"] == 0
    assert sum(regressor.importances.values()) == pytest.approx(1)
    assert fit(FOREST_PARAMS, train, ["entire", "flat"]).importances == {
        "entire": 1,
        "flat": 0,
    }


def test_categorical_split_matches_one_hot_encoding(spark):
    categories = np.arange(300) % 4
    layout = FeatureLayout(
        ("kind_0", "kind_1", "kind_2"), (0, 0, 0), frozenset(range(3))
    )
    category_indices = np.where(categories < 3, categories, NO_CATEGORY).astype(float)
    matrix = make_feature_matrix(
        spark, category_indices[:, None], 50.0 * (categories == 1), layout
    )
    regressor = fit(FOREST_PARAMS, matrix)
    assert regressor.importances["kind_1"] == 1
    assert regressor.score(matrix)["mse"] == 0


@pytest.mark.parametrize("depth", [0, 6])
def test_constant_label_is_predicted_exactly(spark, depth):
    matrix = make_feature_matrix(
        spark, generate_regression_data(90, seed=1)[0], np.full(90, 0.1)
    )
    regressor = fit(replace(FOREST_PARAMS, depth=depth), matrix)
    assert regressor.importances == dict.fromkeys(FEATURE_NAMES, 0)
    assert {row.prediction for row in regressor.predict(matrix.rows).collect()} == {0.1}
