"""A common interface for ridge, random forest and boosted tree regressors."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Model
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from nightrate.functions.aggregates import regression_metrics
from nightrate.models import estimates
from nightrate.models.boosting import FitSpec, boost
from nightrate.models.deep_trees import DeepTrees
from nightrate.models.forest import fit_forest
from nightrate.models.layout import VECTOR_COLUMN, FeatureSubset, FeatureLayout
from nightrate.models.matrix import FeatureMatrix
from nightrate.models.trees import TreeEnsemble
from nightrate.operators.columns import aggregate, with_columns, project
from nightrate.runtime import map_concurrently
from nightrate.settings import Boosting, Forest, Ridge

Method = Ridge | Forest | Boosting
Scores = dict[str, float | None]

SCORE_SCHEMA = "n_rows bigint, r2 double, mse double, mae double, mape double"
INTERCEPT = "(intercept)"

# MLlib's forest shuffles a histogram per node and partition, so use it only up to this row count.
MLLIB_FOREST_ROWS = 20_000


@dataclass(frozen=True)
class Regressor:
    """A model fitted on a ``subset`` of the features.

    If the training set is empty, ``model`` is None and every prediction is null.
    """

    model: Model | TreeEnsemble | DeepTrees | None
    subset: FeatureSubset

    @property
    def names(self) -> tuple[str, ...]:
        """The names of all features in the input layout."""
        return self.subset.layout.names

    @property
    def features(self) -> list[str]:
        """The names of the features that the model uses."""
        return self.subset.names

    @property
    def n_rounds(self) -> int | None:
        """The number of boosting rounds, or None if the model is not boosted."""
        return len(self.model) if isinstance(self.model, TreeEnsemble) else None

    def reading(self, layout: FeatureLayout) -> Regressor:
        """Return a copy that reads the same features from a different ``layout``."""
        return replace(self, subset=replace(self.subset, layout=layout))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``features`` column."""
        if self.model is None:
            return with_columns(rows, prediction="CAST(NULL AS DOUBLE)")
        if isinstance(self.model, TreeEnsemble | DeepTrees):
            return rows.withColumn(
                "prediction",
                estimates.predict_with_selected_model([self.model], self.subset.layout),
            )
        return self.model.transform(self.subset.add_vector(rows)).drop(VECTOR_COLUMN)

    def score(self, matrix: FeatureMatrix) -> Scores:
        """Compute ``n_rows``, ``r2``, ``mse``, ``mae`` and ``mape`` over all rows of ``matrix``."""
        return compute_scores(self.predict(matrix.rows))

    @cached_property
    def importances(self) -> dict[str, float]:
        """A tree model's normalized gain per feature, sorted descending and then by name."""
        if self.model is None:
            importances = [0] * len(self.features)
        elif isinstance(self.model, TreeEnsemble | DeepTrees):
            importances = self.model.importances(len(self.names))[
                list(self.subset.slots)
            ]
        else:
            importances = self.model.featureImportances.toArray()
        pairs = zip(self.features, map(float, importances))
        return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))

    def top_features(self, count: int) -> list[str]:
        """Return the ``count`` most important features, or all of them if there are fewer."""
        return list(self.importances)[:count]

    def coefficients(self) -> dict[str, float]:
        """Return a ridge model's intercept and coefficients for all ``names``, in raw units."""
        if self.model is None:
            return {}
        weights = self.model.coefficients.toArray()
        return {
            INTERCEPT: self.model.intercept - float(weights @ self.subset.centres),
            **dict.fromkeys(self.names, 0.0),
            **dict(zip(self.features, weights.tolist())),
        }

    def errors_by_tree(self, matrix: FeatureMatrix) -> list[float]:
        """Return a boosted model's mean squared error after each boosting round."""
        return (
            [] if self.model is None else estimates.errors_by_tree(self.model, matrix)
        )


def compute_scores(predictions_df: DataFrame) -> Scores:
    """Compute regression metrics from the ``label`` and ``prediction`` columns."""
    return (
        project(predictions_df, **regression_metrics("label", "prediction"))
        .collect()[0]
        .asDict()
    )


def score_regressors(
    regressors: Sequence[Regressor], matrix: FeatureMatrix
) -> list[Scores]:
    """Evaluate each model on ``matrix``, in a single pass if all models are boosted."""
    models = [regressor.model for regressor in regressors]
    if not (
        models
        and matrix.n_rows
        and all(isinstance(model, TreeEnsemble) for model in models)
    ):
        return map_concurrently(
            matrix.rows.sparkSession,
            lambda regressor: regressor.score(matrix),
            regressors,
        )
    exploded = posexplode(estimates.predict_with_all_models(models, matrix.layout))
    predictions_df = matrix.rows.select("label", exploded.alias("model", "prediction"))
    metrics = regression_metrics("label", "prediction")
    metric_rows = sorted(aggregate(predictions_df, "model", **metrics).collect())
    return [{name: row[name] for name in metrics} for row in metric_rows]


def fit(
    method: Method, train: FeatureMatrix, features: Collection[str] | None = None
) -> Regressor:
    """Fit a regressor on ``features`` (all by default). Their order does not affect the model."""
    return fit_regressors(method, train, [features])[0]


def fit_regressors(
    method: Method, train: FeatureMatrix, feature_sets: Sequence[Collection[str] | None]
) -> list[Regressor]:
    """Fit one model per feature set. Boosted models share passes over the data."""
    subsets = [train.layout.subset(features) for features in feature_sets]
    if not train.n_rows:
        return [Regressor(None, subset) for subset in subsets]
    if isinstance(method, Boosting):
        specs = [FitSpec(method, subset.slots) for subset in subsets]
        results = dict(boost(train, specs))
        return [
            Regressor(results[spec].trees, subset)
            for spec, subset in zip(specs, subsets)
        ]
    fit_fn = _fit_ridge if isinstance(method, Ridge) else _fit_forest
    spark = train.rows.sparkSession
    return map_concurrently(
        spark, lambda subset: fit_fn(method, train, subset), subsets
    )


def _fit_ridge(method: Ridge, train: FeatureMatrix, subset: FeatureSubset) -> Regressor:
    """Fit ridge regression by the normal equations, or L-BFGS above MLlib's 4,096-feature limit.

    Constant features would make the system singular, so they are dropped and get weight 0.
    Numeric features are centred to avoid precision loss on low-variance columns such as latitude.
    """
    moments, layout = train.moments, train.layout
    varying_slots = [
        slot for slot in subset.slots if moments.min[slot] < moments.max[slot]
    ] or subset.slots[:1]
    centres = (
        0.0 if slot in layout.indicators else float(moments.mean[slot])
        for slot in varying_slots
    )
    centred_subset = FeatureSubset(layout, tuple(varying_slots), tuple(centres))

    # Rescale alpha because MLlib averages the squared errors and standardizes the label.
    penalty = method.alpha * moments.label_std / train.n_rows
    estimator = LinearRegression(
        featuresCol=VECTOR_COLUMN,
        standardization=False,
        regParam=penalty,
        maxIter=1_000,
        tol=1e-12,
    )
    return Regressor(
        estimator.fit(centred_subset.add_vector(train.rows)), centred_subset
    )


def _fit_forest(
    method: Forest, train: FeatureMatrix, subset: FeatureSubset
) -> Regressor:
    if train.n_rows > MLLIB_FOREST_ROWS:
        return Regressor(fit_forest(method, train, subset.slots), subset)
    estimator = RandomForestRegressor(
        featuresCol=VECTOR_COLUMN,
        numTrees=method.n_trees,
        maxDepth=method.depth,
        minInstancesPerNode=method.min_leaf_rows,
        maxBins=method.n_bins,
        featureSubsetStrategy="all",
        bootstrap=True,
        cacheNodeIds=True,
        seed=method.seed,
    )
    return Regressor(estimator.fit(subset.add_vector(train.rows)), subset)
