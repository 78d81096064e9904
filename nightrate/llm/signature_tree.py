"""Signature trees and dual-tree traversal for pruning candidate set pairs within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from nightrate.llm.tiles import Pairs, Sets

FANOUT = 2
BITS_PER_SHINGLE = 8
STEP_WORDS = 1 << 18


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of a tree, stored as parallel arrays.

    Attributes:
        bitmaps: The bitwise OR of the bitmaps of all sets in a node's subtree.
        smallest: The minimum set size in the subtree.
        largest: The maximum set size in the subtree.
        hidden: The maximum number of shingles lost to bit collisions within any one of those sets.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> TreeLevel:
        group_starts = np.arange(0, len(self.bitmaps), FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
            np.maximum.reduceat(self.hidden, group_starts),
        )


class SignatureTree:
    """A tree with ``height`` levels above one leaf per set. ``order`` sorts the sets by size."""

    def __init__(self, sets: Sets, n_bits: int, height: int):
        sizes = np.array([len(shingles) for shingles in sets])
        self.order = np.argsort(sizes, kind="stable")
        sizes = sizes[self.order]
        bitmaps = np.stack([_build_bitmap(sets[index], n_bits) for index in self.order])
        self.levels = [TreeLevel(bitmaps, sizes, sizes, sizes - _count_bits(bitmaps))]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())


def possible_pairs(left: Sets, right: Sets, percent: int) -> Pairs:
    """Return the indices of candidate pairs whose Jaccard upper bound is at least ``percent``."""
    mean_size = sum(map(len, [*left, *right])) // (len(left) + len(right))
    n_bits = max(64, 1 << (BITS_PER_SHINGLE * mean_size).bit_length())
    height = 0
    while FANOUT**height < max(len(left), len(right)):
        height += 1
    tree_a = SignatureTree(left, n_bits, height)
    tree_b = SignatureTree(right, n_bits, height)
    batch_size = max(1, STEP_WORDS * 64 // n_bits)
    offsets_a, offsets_b = np.divmod(np.arange(FANOUT**2), FANOUT)

    def traverse(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[Pairs]:
        """Traverse node pairs depth-first, in batches to bound memory usage."""
        exists = (a < len(tree_a.levels[level].bitmaps)) & (
            b < len(tree_b.levels[level].bitmaps)
        )
        a, b = a[exists], b[exists]
        may_match = _may_meet_threshold(
            tree_a.levels[level], a, tree_b.levels[level], b, percent
        )
        a, b = a[may_match], b[may_match]
        if level == 0 or not len(a):
            yield tree_a.order[a], tree_b.order[b]
            return
        a = (a[:, None] * FANOUT + offsets_a).ravel()
        b = (b[:, None] * FANOUT + offsets_b).ravel()
        for i in range(0, len(a), batch_size):
            yield from traverse(level - 1, a[i : i + batch_size], b[i : i + batch_size])

    root = np.zeros(1, np.int64)
    left_indices, right_indices = zip(*traverse(height, root, root))
    return np.concatenate(left_indices), np.concatenate(right_indices)


def _may_meet_threshold(
    x: TreeLevel, a: np.ndarray, y: TreeLevel, b: np.ndarray, percent: int
) -> np.ndarray:
    """Check whether each node pair's maximum overlap meets the threshold for its smallest sets.

    Each shared shingle contributes a shared bit, unless it is lost to a collision on both sides.
    """
    bitmap_bound = _count_bits(x.bitmaps[a] & y.bitmaps[b]) + np.minimum(
        x.hidden[a], y.hidden[b]
    )
    max_overlap = np.minimum(bitmap_bound, np.minimum(x.largest[a], y.largest[b]))
    return (100 + percent) * max_overlap >= percent * (x.smallest[a] + y.smallest[b])


def _build_bitmap(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    bits = np.zeros(n_bits, bool)
    bits[(shingles >> 16) & (n_bits - 1)] = True
    return np.packbits(bits).view(np.uint64)


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
