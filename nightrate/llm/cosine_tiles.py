"""Compare two tiles of vectors by cosine similarity within a task, leading principal axes first.

After a partial dot product, the remainder is bounded by the product of the two vectors' residual
norms (Cauchy-Schwarz). A pair is pruned as soon as its upper bound falls below the threshold.
"""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of axes in the first step. Each later step doubles the total number of axes processed.
INITIAL_AXES = 16
BLOCK_ROWS = 512

# While more than this fraction of a block's pairs remain, a dense matrix product is faster than
# indexing individual pairs.
DENSE_FRACTION = 1 / 32

# Rotation loses precision, so similarities this close to the threshold are recomputed from the
# unrotated vectors.
TOLERANCE = 1e-9

Pairs = tuple[np.ndarray, np.ndarray]


def scale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    vectors = np.asarray(pc.list_flatten(embeddings)).reshape(len(embeddings), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def project_onto_axes(
    vectors: np.ndarray, axes: np.ndarray | None = None
) -> np.ndarray:
    """L2-normalize ``vectors``, then project them onto ``axes`` if given and dimensions match."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        normalized @ axes
        if axes is not None and len(axes) == normalized.shape[1]
        else normalized
    )


class StagedVectors:
    """Vectors split into ``steps`` of axes. Each step's last column is the residual norm."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        self._vectors = vectors
        projected = project_onto_axes(vectors, axes)
        offsets = [0, INITIAL_AXES]
        while offsets[-1] < projected.shape[1]:
            offsets.append(2 * offsets[-1])
        self.steps = [
            np.column_stack(
                [projected[:, start:end], np.linalg.norm(projected[:, end:], axis=1)]
            )
            for start, end in pairwise(offsets)
        ]

    def links(self, rows: np.ndarray, columns: np.ndarray, threshold: float) -> Pairs:
        """Return the index pairs with row < column and cosine similarity >= ``threshold``."""
        steps, upper_bounds = iter(self.steps), None
        for step in steps:
            row_block, col_block = step[rows], step[columns]
            upper_bounds = (
                row_block @ col_block.T
                if upper_bounds is None
                else upper_bounds + row_block @ col_block.T
            )
            candidates = np.flatnonzero(upper_bounds >= threshold - TOLERANCE)
            if len(candidates) <= DENSE_FRACTION * upper_bounds.size:
                break
            upper_bounds -= np.outer(row_block[:, -1], col_block[:, -1])

        left = rows[candidates // len(columns)]
        right = columns[candidates % len(columns)]
        dot_products = upper_bounds.take(candidates) - step[left, -1] * step[right, -1]
        for step in steps:
            dot_products += np.einsum("pa,pa->p", step[left, :-1], step[right, :-1])
            candidates = (
                dot_products + step[left, -1] * step[right, -1] >= threshold - TOLERANCE
            )
            left = left[candidates]
            right = right[candidates]
            dot_products = dot_products[candidates]

        borderline = np.flatnonzero(dot_products < threshold + TOLERANCE)
        dot_products[borderline] = list(
            map(self._cosine, left[borderline], right[borderline])
        )
        is_match = (dot_products >= threshold) & (left < right)
        return left[is_match], right[is_match]

    def _cosine(self, left: int, right: int) -> float:
        u, v = self._vectors[left], self._vectors[right]
        return u @ v / np.sqrt((u @ u) * (v @ v))


def link_tiles(tile_pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Compare tiles ``low`` and ``high``, returning a spanning forest and per-node match counts."""
    tile_pair = tile_pair.sort_by("tile")
    nodes, tiles, n_copies = (
        tile_pair[name].to_numpy() for name in ("node", "tile", "n_copies")
    )
    vectors = StagedVectors(scale_vectors(tile_pair["embedding"]), axes)

    def split_into_blocks(side: str) -> list[np.ndarray]:
        indices = np.flatnonzero(tiles == tile_pair[side][0].as_py())
        return np.split(indices, range(BLOCK_ROWS, len(indices), BLOCK_ROWS))

    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for rows, columns in product(split_into_blocks("low"), split_into_blocks("high")):
        if rows[0] < columns[-1]:
            left, right = vectors.links(rows, columns, threshold)
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            roots = _union_roots(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges, attaching the larger root to the smaller one."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
