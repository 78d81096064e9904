"""Feature selection, hyperparameter search and out-of-fold prediction."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame

from nightrate.models import estimates
from nightrate.models.boosting import BoostingResult, FitSpec, boost
from nightrate.models.layout import FeatureLayout
from nightrate.models.matrix import FeatureMatrix
from nightrate.models.regressors import (
    Method,
    Regressor,
    Scores,
    fit,
    fit_regressors,
    score_regressors,
)
from nightrate.models.trees import TreeEnsemble
from nightrate.operators.splitting import fold_number
from nightrate.runtime import map_concurrently
from nightrate.settings import Boosting, SearchSpace


@dataclass(frozen=True)
class SweepStep:
    """Validation scores for a model trained on the top ``count`` features, listed by rank."""

    count: int
    features: list[str]
    scores: Scores


@dataclass(frozen=True)
class Trial:
    """Per-fold cross-validation scores for one model configuration.

    Scores include ``n_fit``, the training row count, and ``n_trees`` for boosted models.
    """

    method: Method
    folds: list[Scores]

    @property
    def mean_r2(self) -> float | None:
        """The unweighted mean R squared across folds, ignoring missing scores."""
        r2_scores = [fold["r2"] for fold in self.folds if fold["r2"] is not None]
        return fmean(r2_scores) if r2_scores else None


@dataclass(frozen=True)
class CrossFittedModels:
    """One boosted model per fold, each trained with that fold held out."""

    models: tuple[TreeEnsemble | None, ...]
    layout: FeatureLayout

    @classmethod
    def fit(
        cls, method: Boosting, train: FeatureMatrix, n_folds: int
    ) -> CrossFittedModels:
        """Fit the per-fold models together, using all features."""
        specs = [
            FitSpec(method, train.layout.subset().slots, fold)
            for fold in range(n_folds)
        ]
        results = dict(boost(train, specs, n_folds))
        return cls(tuple(results[spec].trees for spec in specs), train.layout)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each row's ``fold``, derived from its id, and its out-of-fold ``prediction``."""
        with_fold_df = df.selectExpr(
            "*", f"{fold_number('id', len(self.models))} AS fold"
        )
        return with_fold_df.withColumn(
            "prediction",
            estimates.predict_with_selected_model(self.models, self.layout, "fold"),
        )


def sweep_feature_counts(
    method: Boosting,
    train: FeatureMatrix,
    validation: FeatureMatrix,
    ranker: Regressor,
    counts: Iterable[int],
) -> list[SweepStep]:
    """Evaluate ``method`` on the top features of ``ranker`` for each count, in ascending order."""
    sorted_counts = sorted(counts)
    feature_sets = [ranker.top_features(count) for count in sorted_counts]
    scores = score_regressors(fit_regressors(method, train, feature_sets), validation)
    return list(map(SweepStep, sorted_counts, feature_sets, scores))


def best_step(steps: Sequence[SweepStep]) -> SweepStep:
    """Return the first step with the highest R squared, even if it is negative."""
    return max(steps, key=lambda step: _nulls_last(step.scores["r2"]))


def cross_validate(
    method: Method,
    train: FeatureMatrix,
    n_folds: int,
    features: Collection[str] | None = None,
) -> Trial:
    """Run k-fold cross-validation for a single configuration of any model type."""

    def evaluate_fold(split: tuple[FeatureMatrix, FeatureMatrix]) -> Scores:
        fold_train, fold_validation = split
        return {
            "n_fit": fold_train.n_rows,
            **fit(method, fold_train, features).score(fold_validation),
        }

    return Trial(
        method,
        map_concurrently(train.rows.sparkSession, evaluate_fold, train.folds(n_folds)),
    )


def cross_validate_boosting(
    methods: Sequence[Boosting],
    train: FeatureMatrix,
    n_folds: int,
    features: Collection[str] | None = None,
    patience: int | None = None,
) -> Iterator[Trial]:
    """Cross-validate boosting configurations, yielding each trial as soon as its folds complete.

    All configurations and folds share passes over the data. Configurations that differ only in
    ``iterations`` also share trees: shorter runs are scored on a prefix of the longest run.
    """
    methods_by_longest: dict[Boosting, list[Boosting]] = defaultdict(list)
    for method in methods:
        variants = (
            other
            for other in methods
            if replace(other, iterations=method.iterations) == method
        )
        methods_by_longest[
            max(variants, key=lambda variant: variant.iterations)
        ].append(method)

    slots = train.layout.subset(features).slots
    completed = defaultdict(dict)
    specs = [
        FitSpec(longest, slots, fold)
        for longest in methods_by_longest
        for fold in range(n_folds)
    ]
    for spec, result in boost(train, specs, n_folds, patience):
        fold_results = completed[spec.method]
        fold_results[spec.fold] = result
        if len(fold_results) == n_folds:
            for method in methods_by_longest[spec.method]:
                yield Trial(
                    method,
                    [
                        _compute_scores(fold_results[fold], method)
                        for fold in range(n_folds)
                    ],
                )
            fold_results.clear()


def sample_hyperparameters(base: Boosting, search_space: SearchSpace) -> list[Boosting]:
    """Sample distinct variants of ``base``, sorted by depth, learning rate and iterations."""
    grid = sorted(
        set(
            product(
                search_space.depths,
                search_space.learning_rates,
                search_space.iterations,
            )
        )
    )
    sampled = random.Random(search_space.seed).sample(
        grid, min(search_space.n_draws, len(grid))
    )
    return [
        replace(base, depth=depth, learning_rate=rate, iterations=iterations)
        for depth, rate, iterations in sorted(sampled)
    ]


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the first trial with the highest mean R squared."""
    return max(trials, key=lambda trial: _nulls_last(trial.mean_r2))


def _compute_scores(result: BoostingResult, method: Boosting) -> Scores:
    errors = result.errors[: method.iterations]
    return {
        "n_fit": result.n_fit,
        "n_trees": result.trees and min(len(result.trees), method.iterations),
        "n_rows": result.n_held_out,
        "r2": 1 - errors[-1] / result.variance if errors and result.variance else None,
        "mse": errors[-1] if errors else None,
    }


def _nulls_last(score: float | None) -> float:
    return -math.inf if score is None else score
