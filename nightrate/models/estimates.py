"""Batch inference with tree models on a DataFrame's ``features`` column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from nightrate.models.deep_trees import DeepTrees
from nightrate.models.layout import FeatureLayout
from nightrate.models.matrix import FeatureMatrix
from nightrate.models.trees import FeatureBatch, TreeEnsemble
from nightrate.operators.columns import aggregate


def predict_with_selected_model(
    models: Sequence[TreeEnsemble | DeepTrees | None],
    layout: FeatureLayout,
    model_index_expr: str = "0",
) -> Column:
    """Predict each row with the model selected by the SQL expression ``model_index_expr``.

    The prediction is null if the selected model is missing.
    """
    read_features = _make_feature_reader(layout)

    @arrow_udf("double")
    def predict(model_indices: pa.Array, features: pa.Array) -> pa.Array:
        predictions = np.full(len(features), np.nan)
        for index, model in enumerate(models):
            row_idx = np.flatnonzero(np.asarray(model_indices) == index)
            if model is not None and len(row_idx):
                predictions[row_idx] = model.estimates(
                    read_features(features.take(row_idx))
                )
        return pa.array(predictions, from_pandas=True)

    return predict(expr(model_index_expr), "features")


def predict_with_all_models(
    models: Sequence[TreeEnsemble | DeepTrees], layout: FeatureLayout
) -> Column:
    """Return an array column with one prediction per model, reading the features only once."""
    read_features = _make_feature_reader(layout)

    @arrow_udf("array<double>")
    def predict(features: pa.Array) -> pa.Array:
        batch = read_features(features)
        predictions = np.column_stack([model.estimates(batch) for model in models])
        return pa.ListArray.from_arrays(
            np.arange(0, predictions.size + 1, len(models)), predictions.ravel()
        )

    return predict("features")


def contributions(model: TreeEnsemble, layout: FeatureLayout) -> Column:
    """Return an array column of feature contributions by slot, relative to the mean prediction."""
    read_features = _make_feature_reader(layout)

    @arrow_udf("array<double>")
    def explain(features: pa.Array) -> pa.Array:
        values = model.contributions(read_features(features))
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, values.shape[1]), values.ravel()
        )

    return explain("features")


def errors_by_tree(model: TreeEnsemble, matrix: FeatureMatrix) -> list[float]:
    """Return the MSE after each boosting round, or an empty list if ``matrix`` has no rows."""
    read_features = _make_feature_reader(matrix.layout)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, stages = np.asarray(batch["label"]), model.staged_estimates(
                read_features(batch[0])
            )
            errors = [np.square(labels - predictions).sum() for predictions in stages]
            yield pa.record_batch({"tree": np.arange(len(errors)), "error": errors})

    batch_errors_df = matrix.rows.select("features", "label").mapInArrow(
        sum_squared_errors, "tree long, error double"
    )
    totals = aggregate(batch_errors_df, "tree", error="sum(error)").collect()
    return [error / matrix.n_rows for _, error in sorted(totals)]


def _make_feature_reader(layout: FeatureLayout) -> partial[FeatureBatch]:
    return partial(
        FeatureBatch, positions=layout.positions, indicators=layout.indicators
    )
