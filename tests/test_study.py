"""Test model comparison results against individually fitted models."""

from __future__ import annotations

from dataclasses import replace
from unittest import mock

import pytest

from nightrate.models import regressors
from nightrate.plans.pricing import study
from nightrate.plans.pricing.dataset import Dataset
from nightrate.settings import DEFAULTS
from tests.test_models import (
    BOOSTING_PARAMS,
    FEATURE_NAMES,
    make_feature_matrix,
    generate_regression_data,
)


def test_boosted_models_on_top_features_share_training_passes(spark, monkeypatch):
    feature_counts = (1, 3, 20)
    matrix = make_feature_matrix(spark, *generate_regression_data(300, seed=1))
    monkeypatch.setattr(
        study, "COMPARISONS", [("boosting", "all", count) for count in feature_counts]
    )
    experiment = study.ModelExperiment(
        Dataset(None, matrix, matrix), replace(DEFAULTS, boosting=BOOSTING_PARAMS)
    )
    with mock.patch.object(regressors, "boost", wraps=regressors.boost) as boost_spy:
        results = {row.feature_set: row for row in experiment.comparison().collect()}
    assert [len(call.args[1]) for call in boost_spy.call_args_list] == [1, 3]
    for count in feature_counts:
        reference_model = regressors.fit(
            BOOSTING_PARAMS, matrix, experiment.model("boosting").top_features(count)
        )
        assert results[f"all_top{count}"].n_features == min(count, len(FEATURE_NAMES))
        assert results[f"all_top{count}"].mse == pytest.approx(
            reference_model.score(matrix)["mse"], rel=1e-12
        )
