"""Discretise feature rows into blocks of bin indices and enumerate the candidate splits."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.storagelevel import StorageLevel

from nightrate.functions.sql import literal, is_in
from nightrate.models import tallies
from nightrate.models.layout import NO_CATEGORY, FeatureLayout
from nightrate.operators.columns import aggregate, with_columns, project
from nightrate.operators.splitting import fold_hash

N_BINS = 64

# Thresholds lie at this fraction of the interval between adjacent quantiles. Round fractions coincide
# with data values, where floating-point error in a mean would determine which branch a row takes.
CUT_FRACTION = math.sqrt(0.249)

# Labels are quantised to this many bits, relative to the largest magnitude. Residual sums are then
# exact integers, so trees are independent of partitioning and summation order.
LABEL_BITS = 26

# A row goes right if its bin at ``position`` is in [``low``, ``high``], i.e. if the feature in
# ``slot`` exceeds ``cut``. Splits are sampled in proportion to their ``weight``.
SPLIT_DTYPE = np.dtype(
    {
        "names": ["position", "low", "high", "slot", "cut", "weight"],
        "formats": [*"qqqqdd"],
    }
)


@dataclass(frozen=True, eq=False)
class BinnedDataset:
    """Cached row ``blocks``, with labels in multiples of ``unit``, and their candidate ``splits``.

    The first split sends every row left and is the fallback when no other split is useful. Rows with
    the same ID are contiguous. Bin indices at each position are less than its entry in ``n_bins``.
    """

    blocks: RDD
    splits: np.ndarray
    unit: float
    n_bins: tuple[int, ...]


def bin_rows(
    df: DataFrame, layout: FeatureLayout, n_bins: int = N_BINS
) -> BinnedDataset:
    """Bin numeric features by quantiles of their distinct values, and assign one bin per category.

    Each layout position has the same total sampling weight. Within a position, a category is weighted
    by the row count on the smaller side of its split, so rare categories cannot dominate sampling.
    """
    categorical_positions = {layout.positions[slot] for slot in layout.indicators}
    exploded = df.selectExpr(
        "posexplode(array_append(features, abs(label))) AS (position, value)"
    )
    value_counts = aggregate(exploded, "position", "value", n_rows="count(*)")
    probabilities = ", ".join(literal(step / n_bins) for step in range(n_bins + 1))
    summaries = aggregate(
        with_columns(
            value_counts,
            category=f"IF({is_in('position', sorted(categorical_positions))}, value, NULL)",
        ),
        "position",
        "category",
        n_rows="sum(n_rows)",
        quantiles=f"approx_percentile(value, array({probabilities})) FILTER (WHERE category IS NULL)",
    )
    by_position = defaultdict(list)
    for summary in summaries.collect():
        by_position[summary.position].append(summary)
    [label_stats] = by_position.pop(layout.width)

    edges, splits = [], [(0, 1, 0, 0, math.inf, 0.0)]
    for position, feature_stats in sorted(by_position.items()):
        if position in categorical_positions:
            category_counts = {int(row.category): row.n_rows for row in feature_stats}
            edges.append(sorted({NO_CATEGORY, *category_counts}))
            candidates = [
                (
                    bin_id,
                    bin_id,
                    slot,
                    0.5,
                    min(
                        category_counts[slot],
                        label_stats.n_rows - category_counts[slot],
                    ),
                )
                for bin_id, slot in enumerate(edges[-1][1:], 1)
            ]
        else:
            edges.append(_cuts_between(feature_stats[0].quantiles))
            slot, max_bin = layout.positions.index(position), len(edges[-1])
            candidates = [
                (bin_id, max_bin, slot, threshold, 1)
                for bin_id, threshold in enumerate(edges[-1], 1)
            ]
        total_weight = sum(weight for *_, weight in candidates)
        splits += [
            (position, *split, weight / total_weight)
            for *split, weight in candidates
            if weight
        ]

    unit = 2.0 ** (math.frexp(label_stats.quantiles[-1])[1] - LABEL_BITS)
    by_id = df.select("id", "label", "features").repartition(
        df.rdd.getNumPartitions(), "id"
    )
    sorted_df = by_id.sortWithinPartitions(*by_id.columns)
    hashed_df = project(sorted_df, "features", "label", fold_hash=fold_hash("id"))
    packed_df = hashed_df.mapInArrow(
        partial(tallies.pack, edges=edges, unit=unit), tallies.PACKED_SCHEMA
    )
    blocks = packed_df.rdd.map(tallies.unpack).persist(StorageLevel.MEMORY_AND_DISK)
    return BinnedDataset(
        blocks,
        np.array(splits, SPLIT_DTYPE),
        unit,
        tuple(len(bin_edges) + 1 for bin_edges in edges),
    )


def _cuts_between(quantiles: list[float]) -> list[float]:
    intervals = (
        pair for pair in pairwise(quantiles) if not math.isclose(*pair, rel_tol=1e-12)
    )
    return [low + CUT_FRACTION * (high - low) for low, high in intervals]
