"""Per-group ridge regression that scales to any number and size of groups.

A group may span many partitions. Each partition pre-aggregates its rows into means and cross
products, and only those go to the task that solves the normal equations. The fitted models remain
in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightrate.functions.sql import literal, quoted
from nightrate.operators.columns import with_columns, project
from nightrate.operators.joins import lookup_join, measure
from nightrate.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_MOMENTS_SCHEMA = """
    key string, n_rows bigint, indicators array<string>, means array<double>, products array<double>
"""
_MODELS_SCHEMA = """
    key string, n_train bigint, intercept double, weights array<double>,
    indicators array<string>, indicator_weights array<double>
"""


@dataclass(frozen=True)
class GroupedRidge:
    """Regresses ``label`` on the ``numbers`` columns and the one-hot encoded ``nominal`` columns.

    Each value of the string column ``group`` gets its own model and encoding. The group, label
    and numeric columns must not be null. ``alpha`` must be positive.
    """

    group: str
    label: str
    numbers: Sequence[str]
    nominal: Sequence[str]
    alpha: float

    def fit(self, df: DataFrame) -> DataFrame:
        """Return ``n_train``, ``intercept``, ``weights`` and ``indicator_weights`` for each group.

        ``weights`` follows the order of ``numbers``; ``indicator_weights`` is a map keyed by name.
        """
        alpha = self.alpha

        def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            moments = reduce(
                _merge_moments,
                (partial for batch in batches for partial in _unpack_moments(batch)),
            )
            yield _to_single_row_batch(_solve_ridge(moments, alpha))

        input_df = project(
            df,
            key=quoted(self.group),
            values=self._values([self.label, *self.numbers]),
            indicators=self._indicators,
        )
        # Range partitioning spreads large groups across tasks and keeps small groups together.
        partitioned_df = with_columns(
            input_df, _hash="xxhash64(values)"
        ).repartitionByRange("key", "_hash")
        moments_df = partitioned_df.sortWithinPartitions("key").mapInArrow(
            _aggregate_moments, _MOMENTS_SCHEMA
        )
        models_df = moments_df.groupBy("key").applyInArrow(fit_group, _MODELS_SCHEMA)
        result_df = with_columns(
            models_df,
            indicator_weights="map_from_arrays(indicators, indicator_weights)",
        )
        return result_df.drop("indicators").withColumnRenamed("key", self.group)

    def predict(self, df: DataFrame, models_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using each group's model; null if the group has none."""
        param_cols = ["intercept", "weights", "indicator_weights"]
        joined_df = lookup_join(
            df, measure(project(models_df, self.group, *param_cols)), self.group
        )
        terms = f"""concat(
            zip_with({self._values(self.numbers)}, weights, (value, weight) -> value * weight),
            transform({self._indicators}, name -> coalesce(indicator_weights[name], 0D)))"""
        prediction = f"aggregate({terms}, intercept, (total, term) -> total + term)"
        return with_columns(joined_df, prediction=prediction).drop(*param_cols)

    @staticmethod
    def _values(columns: Sequence[str]) -> str:
        return f"CAST(array({', '.join(map(quoted, columns))}) AS ARRAY<DOUBLE>)"

    @property
    def _indicators(self) -> str:
        """SQL expression for the names of a row's active one-hot indicators."""
        name_exprs = (
            f"concat({literal(f'{name}_')}, {quoted(name)})" for name in self.nominal
        )
        return f"CAST(array_compact(array({', '.join(name_exprs)})) AS ARRAY<STRING>)"


def _aggregate_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row of moments per group in a partition, which must be sorted by group."""

    def iter_partial_moments() -> Iterator[dict]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["key"]).run_ends.to_pylist()
            yield from (
                _compute_moments(batch[start:end])
                for start, end in pairwise([0, *run_ends])
            )

    for _, group_moments in groupby(iter_partial_moments(), itemgetter("key")):
        yield _to_single_row_batch(reduce(_merge_moments, group_moments))


def _compute_moments(batch: pa.RecordBatch) -> dict:
    """Compute means and centred cross products of the label, numeric features and indicators."""
    encoded = batch["indicators"].flatten().dictionary_encode()
    row_idx = np.repeat(np.arange(batch.num_rows), batch["indicators"].value_lengths())
    one_hot = np.zeros((batch.num_rows, len(encoded.dictionary)))
    one_hot[row_idx, np.asarray(encoded.indices)] = 1
    values = np.hstack(
        [np.asarray(batch["values"].flatten()).reshape(batch.num_rows, -1), one_hot]
    )
    centred = values - values.mean(axis=0)
    return {
        "key": batch["key"][0].as_py(),
        "n_rows": batch.num_rows,
        "indicators": encoded.dictionary.to_pylist(),
        "means": values.mean(axis=0),
        "products": centred.T @ centred,
    }


def _merge_moments(first: dict, second: dict) -> dict:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
    indicators = sorted({*first["indicators"], *second["indicators"]})
    n_fixed = len(first["means"]) - len(first["indicators"])
    index_by_name = {name: index for index, name in enumerate(indicators, n_fixed)}
    width = n_fixed + len(indicators)
    n_rows = first["n_rows"] + second["n_rows"]
    means = np.zeros((2, width))
    products = np.zeros((width, width))
    for side, moments in enumerate([first, second]):
        col_idx = [*range(n_fixed), *map(index_by_name.get, moments["indicators"])]
        means[side, col_idx] = moments["means"]
        products[np.ix_(col_idx, col_idx)] += moments["products"]
    delta = means[1] - means[0]
    second_weight = second["n_rows"] / n_rows
    return {
        "key": first["key"],
        "n_rows": n_rows,
        "indicators": indicators,
        "means": means[0] + second_weight * delta,
        "products": products + first["n_rows"] * second_weight * np.outer(delta, delta),
    }


def _solve_ridge(moments: dict, alpha: float) -> dict:
    means = moments["means"]
    products = moments["products"]
    weights = np.linalg.solve(
        products[1:, 1:] + alpha * np.eye(len(means) - 1), products[0, 1:]
    )
    n_numeric = len(weights) - len(moments["indicators"])
    return {
        "key": moments["key"],
        "n_train": moments["n_rows"],
        "intercept": means[0] - means[1:] @ weights,
        "weights": weights[:n_numeric],
        "indicators": moments["indicators"],
        "indicator_weights": weights[n_numeric:],
    }


def _to_single_row_batch(fields: dict) -> pa.RecordBatch:
    columns = {
        name: [value.ravel() if isinstance(value, np.ndarray) else value]
        for name, value in fields.items()
    }
    columns["indicators"] = pa.array(columns["indicators"], pa.list_(pa.string()))
    return pa.record_batch(columns)


def _unpack_moments(batch: pa.RecordBatch) -> Iterator[dict]:
    for fields, products in zip(
        batch.drop_columns("products").to_pylist(), batch["products"]
    ):
        means = np.array(fields["means"])
        yield {
            **fields,
            "means": means,
            "products": np.reshape(products.values, (len(means), -1)),
        }
