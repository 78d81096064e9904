"""Labelled feature matrix, partitioned and materialized for repeated training."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, stddev_pop

from nightrate.models.binning import N_BINS, BinnedDataset, bin_rows
from nightrate.models.layout import VECTOR_COLUMN, FeatureLayout
from nightrate.operators.columns import aggregate, project
from nightrate.operators.splitting import fold_number
from nightrate.runtime import materialize

# Each task shuffles one histogram per tree node, which costs as much as reading this many rows.
TASK_COST_IN_ROWS = 2_000
MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class FeatureMatrix:
    """Rows with an ``id``, a ``label`` and a ``features`` array described by ``layout``.

    Rows with the same id represent the same entity and always stay on the same side of a split.
    """

    rows: DataFrame
    layout: FeatureLayout
    n_rows: int
    _binned: dict[int, BinnedDataset] = field(
        default_factory=dict, init=False, compare=False
    )
    _binning: threading.Lock = field(
        default_factory=threading.Lock, init=False, compare=False
    )

    @classmethod
    def store(
        cls, df: DataFrame, layout: FeatureLayout, key_cols: Sequence[str]
    ) -> FeatureMatrix:
        """Materialize ``df`` with partitioning determined only by row count and unique key.

        Bootstrap samples depend on partitioning, so this makes a seed reproducible on any cluster.
        """
        n_rows = df.count()
        balanced_partitions = math.ceil(math.sqrt(n_rows / TASK_COST_IN_ROWS))
        n_partitions = max(
            balanced_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK), 1
        )
        sorted_df = df.repartition(n_partitions, *key_cols).sortWithinPartitions(
            *key_cols
        )
        return cls(materialize(sorted_df), layout, n_rows)

    @property
    def names(self) -> tuple[str, ...]:
        return self.layout.names

    @cached_property
    def moments(self) -> Row:
        """The ``mean``, ``min`` and ``max`` vectors of the features, and the ``label_std``."""
        summary = Summarizer.metrics("mean", "min", "max").summary(col(VECTOR_COLUMN))
        vectors_df = self.layout.subset().add_vector(self.rows)
        stats_df = vectors_df.select(
            summary.alias("of"), stddev_pop("label").alias("label_std")
        )
        return stats_df.select("of.*", "label_std").first()

    @property
    def binned(self) -> BinnedDataset:
        """The binned dataset used for boosting."""
        return self.in_bins(N_BINS)

    def in_bins(self, n_bins: int) -> BinnedDataset:
        """Return the binned dataset, cached per ``n_bins`` and safe for concurrent fits."""
        with self._binning:
            if n_bins not in self._binned:
                self._binned[n_bins] = bin_rows(self.rows, self.layout, n_bins)
        return self._binned[n_bins]

    def folds(self, n_folds: int) -> list[tuple[FeatureMatrix, FeatureMatrix]]:
        """Return a ``(train, validation)`` pair for each fold."""
        fold_expr = fold_number("id", n_folds)
        fold_sizes = dict(
            aggregate(
                project(self.rows, fold=fold_expr), "fold", n="count(*)"
            ).collect()
        )

        def split_fold(fold: int) -> tuple[FeatureMatrix, FeatureMatrix]:
            n_validation = fold_sizes.get(fold, 0)
            n_train = self.n_rows - n_validation
            return (
                replace(
                    self,
                    rows=self.rows.filter(f"{fold_expr} != {fold}"),
                    n_rows=n_train,
                ),
                replace(
                    self,
                    rows=self.rows.filter(f"{fold_expr} = {fold}"),
                    n_rows=n_validation,
                ),
            )

        return [split_fold(fold) for fold in range(n_folds)]
