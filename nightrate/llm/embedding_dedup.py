"""Find near-duplicate embeddings with an exact similarity join, pruned along the principal axes.

Exact duplicates are merged first. The distinct vectors are Z-ordered by their leading principal
coordinates and partitioned into tiles of bounded size. Two tiles are compared in a task only if
their bounding boxes are close enough to contain a match, and the task prunes each pair as early as
possible (``cosine_tiles``). It emits a spanning forest and match counts, never individual pairs.

No match is missed, so the cost depends on the data: the more variance the leading axes explain,
the fewer tile pairs are compared. For isotropic vectors, nearly all tile pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from nightrate.functions.sql import literal
from nightrate.llm.batches import limit_arrow_batch_size, release_memory, sum_arrays
from nightrate.llm.components import connected_components
from nightrate.llm.corpus import IS_USABLE_VECTOR
from nightrate.llm.cosine_tiles import (
    TOLERANCE,
    link_tiles,
    project_onto_axes,
    scale_vectors,
)
from nightrate.llm.ordering import exclusive_prefix_sums
from nightrate.llm.storage import stored
from nightrate.llm.summaries import join_summary
from nightrate.operators.columns import aggregate, with_columns, project

TILE_VALUES = 1 << 20

# Number of leading coordinates in the Z-order key, and bits per coordinate. A tile's bounding box
# has one extra dimension for the residual norm of the remaining coordinates.
CURVE_AXES, CURVE_BITS = 6, 10
SIDES = range(CURVE_AXES + 1)

# Branching factor of the bounding box hierarchy.
FAN_OUT = 16


class PrincipalAxes(NamedTuple):
    """Principal ``directions`` as columns, and the RMS along each, in descending order."""

    directions: np.ndarray
    spreads: np.ndarray


def group_similar_embeddings(
    df: DataFrame, threshold: float = 0.95, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``df``.

    Two rows match when the cosine similarity of their ``embedding``, in double precision, is
    greater than or equal to ``threshold``. Each connected component is labelled with its minimum
    id, which is null only if all its ids are null, and the rows with that id are marked ``kept``.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, never match.
    Neither do vectors of different dimensions. Duplicate rows match each other; rows that only
    share an id do not. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    limit_arrow_batch_size(df.sparkSession)
    typed = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    digest = "struct(xxhash64(embedding), xxhash64(1, embedding))"
    keyed = with_columns(typed, digest=f"IF({IS_USABLE_VECTOR}, {digest}, NULL)")
    deduplicated = aggregate(
        with_columns(typed.filter(IS_USABLE_VECTOR), digest=digest),
        "digest",
        first_id="min(vec_id)",
        n_copies="count(*)",
        embedding="any_value(embedding)",
    )
    vectors = stored(with_columns(deduplicated, node="monotonically_increasing_id()"))

    edges = _compare_tiles(vectors, threshold, tile_values)
    components = connected_components(edges.select("node", "root"))
    nodes = vectors.drop("embedding").join(components, "node", "left")
    nodes = nodes.join(aggregate(edges, "node", n_links="sum(n_links)"), "node", "left")
    nodes = stored(with_columns(nodes, component="coalesce(component, node)"))
    canonical_ids = aggregate(nodes, "component", head="min(first_id)")
    labelled = project(
        keyed.drop("embedding").join(
            join_summary(nodes, canonical_ids, "component"), "digest", "left"
        ),
        "vec_id",
        n_links="coalesce(n_links, 0) + coalesce(n_copies - 1, 0)",
        component_id="coalesce(head, vec_id)",
    )
    return with_columns(labelled, kept="vec_id <=> component_id")


def compute_principal_axes(vectors: DataFrame) -> PrincipalAxes:
    """Compute the principal axes from all normalized vectors of the most common dimension."""
    dim_counts = aggregate(
        project(vectors, n_dims="size(embedding)"), "n_dims", n="count(*)"
    )
    [n_dims] = dim_counts.selectExpr(
        "coalesce(max(struct(n, n_dims)).n_dims, 1)"
    ).first()

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            unit_vectors = project_onto_axes(scale_vectors(batch["embedding"]))
            yield unit_vectors.T @ unit_vectors

    embeddings = vectors.select("embedding").filter(size("embedding") == n_dims)
    eigvals, eigvecs = np.linalg.eigh(
        sum_arrays(embeddings, compute_gram_matrices, (n_dims, n_dims))
    )
    return PrincipalAxes(
        eigvecs[:, ::-1].copy(), np.sqrt(np.abs(eigvals[::-1]) / max(eigvals.sum(), 1))
    )


def assign_tiles(
    vectors: DataFrame, axes: PrincipalAxes, tile_values: int
) -> DataFrame:
    """Assign each ``node`` a ``tile`` within its ``n_dims`` group and a reduced ``point``."""

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths()
            for n_dims in lengths.unique():
                group = batch.filter(pc.equal(lengths, n_dims))
                points = _reduce_dimensions(
                    project_onto_axes(
                        scale_vectors(group["embedding"]), axes.directions
                    )
                )
                z_keys = _z_order_keys(points, axes.spreads)
                columns = [
                    group["node"],
                    pa.repeat(n_dims, len(points)),
                    z_keys,
                    list(points),
                ]
                yield pa.record_batch(
                    columns, names=["node", "n_dims", "curve", "point"]
                )

    schema = "node bigint, n_dims int, curve bigint, point array<double>"
    keyed = stored(
        vectors.select("node", "embedding").mapInArrow(add_z_order_keys, schema)
    )
    numbered = exclusive_prefix_sums(
        keyed, ["curve", "node"], within=["n_dims"], tile="1L"
    )
    # Size tiles as if vectors had at least 32 dimensions, since task cost is quadratic in rows.
    rows_per_tile = f"greatest({tile_values} div greatest(n_dims, 32), 1)"
    return stored(
        with_columns(numbered, tile=f"tile div {rows_per_tile}").drop("curve")
    )


def find_candidate_tile_pairs(assignments: DataFrame, threshold: float) -> DataFrame:
    """Return the (``low``, ``high``) tile pairs per ``n_dims`` whose bounding boxes allow a match.

    The box hierarchy is traversed level by level, so pairs under pruned boxes are never generated.
    """
    [max_tile] = assignments.selectExpr("coalesce(max(tile), 0)").first()
    spans = [1]
    while spans[0] * FAN_OUT <= max_tile:
        spans.insert(0, spans[0] * FAN_OUT)

    bounds = ", ".join(
        f"struct(min(point[{dim}]) AS least, max(point[{dim}]) AS most)"
        for dim in SIDES
    )
    gaps = "zip_with(low_box, high_box, (a, b) -> greatest(a.least - b.most, b.least - a.most, 0))"
    max_cosine = f"1 - aggregate({gaps}, 0D, (total, gap) -> total + gap * gap) / 2"
    pairs = project(
        assignments.select("n_dims").distinct(), "n_dims", low="0L", high="0L"
    )
    for span in spans:
        coarsened = with_columns(assignments, tile=f"tile div {span}")
        boxes = aggregate(coarsened, "n_dims", "tile", box=f"array({bounds})")
        for side in ("low", "high"):
            children = f"explode(sequence({side} * {FAN_OUT}, {side} * {FAN_OUT} + {FAN_OUT - 1}))"
            side_boxes = boxes.toDF("n_dims", side, f"{side}_box")
            pairs = with_columns(pairs, **{side: children}).join(
                side_boxes, ["n_dims", side]
            )
        candidates = pairs.filter(
            f"low <= high AND {max_cosine} >= {literal(threshold - TOLERANCE)}"
        )
        pairs = stored(candidates.select("n_dims", "low", "high"))
    return pairs


def _compare_tiles(vectors: DataFrame, threshold: float, tile_values: int) -> DataFrame:
    """Compare candidate tile pairs, returning ``root`` and ``n_links`` per pair and ``node``."""
    axes = compute_principal_axes(vectors)
    assignments = assign_tiles(vectors, axes, tile_values)
    pairs_by_tile = with_columns(
        find_candidate_tile_pairs(assignments, threshold),
        tile="explode(array_distinct(array(low, high)))",
    )
    tiled_vectors = assignments.drop("point").join(
        vectors.select("node", "n_copies", "embedding"), "node"
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        edges = link_tiles(tile_pair, axes.directions, threshold)
        release_memory()
        return edges

    grouped = tiled_vectors.join(pairs_by_tile, ["n_dims", "tile"]).groupBy(
        "n_dims", "low", "high"
    )
    return stored(
        grouped.applyInArrow(
            compare_tile_pair, "node bigint, root bigint, n_links bigint"
        )
    )


def _reduce_dimensions(unit_vectors: np.ndarray) -> np.ndarray:
    """Reduce vectors to their leading coordinates and residual norm. Distances never increase."""
    points = np.zeros((len(unit_vectors), len(SIDES)))
    points[:, : min(unit_vectors.shape[1], CURVE_AXES)] = unit_vectors[:, :CURVE_AXES]
    points[:, -1] = np.linalg.norm(unit_vectors[:, CURVE_AXES:], axis=1)
    return points


def _z_order_keys(points: np.ndarray, spreads: np.ndarray) -> np.ndarray:
    """Compute each point's Z-order key, where each bit bisects the axis with the widest cells."""
    widths = 4 * np.pad(spreads, (0, CURVE_AXES))[:CURVE_AXES] + TOLERANCE
    grid_coords = (points[:, :CURVE_AXES] / widths + 0.5).clip(0, 1) * (
        2**CURVE_BITS - 1
    )
    bits = grid_coords.astype(np.int64)[:, :, None] >> np.arange(CURVE_BITS) & 1
    bit_order = np.argsort(np.outer(widths, 1 << np.arange(CURVE_BITS)), axis=None)
    return bits.reshape(len(points), -1)[:, bit_order] @ (
        1 << np.arange(len(bit_order))
    )
