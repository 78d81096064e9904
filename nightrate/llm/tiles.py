"""Verify the Jaccard similarity of candidate pairs of sets in tasks of bounded size.

Sets are grouped into blocks, and any two linked (similar) sets share a block. Rows are sorted by
block and set size, then partitioned into tiles. Small blocks share a tile. A large block spans
several, and each pair of its tiles whose size ranges allow a link becomes a separate task. A task
returns a spanning forest and link counts, never the pairs themselves. In a large cluster of near
duplicates, most tile pairs can be skipped entirely.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from nightrate.llm.batches import release_memory
from nightrate.llm.components import connected_components, link_to_key_hubs
from nightrate.llm.ordering import exclusive_prefix_sums
from nightrate.llm.storage import stored
from nightrate.llm.summaries import join_summary
from nightrate.operators.columns import aggregate, with_columns, project

TILE_SHINGLES = 1 << 20
TILE_SETS = 1024
NEAR_TILES = 3

# Matches exactly one row per node in the output of ``candidate_blocks``.
IS_FIRST_BLOCK = "size(blocks) = 1"

Sets = Sequence[np.ndarray]
Pairs = tuple[np.ndarray, np.ndarray]


def candidate_blocks(postings: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``block``, so that nodes sharing a ``key`` share a block.

    A block is normally a connected component, so each set is shuffled to one place. However, shared
    sentences can chain a whole corpus into one component in which most pairs have no overlap. Such a
    component is split into one block per hub, so the work scales with the number of candidate pairs.
    ``blocks`` lists the node's blocks up to the current one. A pair belongs to its first shared block.
    """
    hub_edges = stored(link_to_key_hubs(postings))
    components = connected_components(hub_edges)
    hub_degrees = aggregate(project(hub_edges, node="hub"), "node", n_spokes="count(*)")
    is_loose = (
        f"count(*) > {TILE_SETS} AND 2 * sum(pow(n_spokes, 2)) < pow(count(*), 2)"
    )
    component_flags = aggregate(
        components.join(hub_degrees, "node", "left"), "component", is_loose=is_loose
    )
    if not component_flags.filter("is_loose").count():
        return project(components, "node", block="component", blocks="array(component)")

    flagged_edges = hub_edges.join(
        join_summary(components, component_flags, "component"), "node"
    )
    members = project(
        flagged_edges, "node", block="IF(is_loose, hub, component)"
    ).distinct()
    return with_columns(
        members, blocks="collect_list(block) OVER (PARTITION BY node ORDER BY block)"
    )


@dataclass(frozen=True)
class JaccardVerifier:
    """Links candidate pairs of sets whose exact Jaccard similarity is at least ``percent``.

    Both public methods take ``members``: the output of ``candidate_blocks`` with added ``size`` and
    ``n_copies`` columns.

    Attributes:
        sets: The ``shingles`` of each ``node``.
        propose: Takes two lists of sets and returns the indices of all candidate pairs.
        percent: The minimum similarity for a link, as a percentage.
        tile_shingles: The tile size in shingles. A task holds at most two tiles.
    """

    sets: DataFrame
    propose: Callable[[Sets, Sets], Pairs]
    percent: int
    tile_shingles: int = TILE_SHINGLES

    def count_links(self, members: DataFrame) -> DataFrame:
        """Return each linked ``node``, its ``component`` and its neighbours' total copies (``n_links``).

        A wide block's clique is sorted last. Within the clique, comparisons extend only to the next
        tile, which is enough to connect it, and link counts are derived from the clique's size.
        """
        tiled = self._place(with_columns(members, in_clique="false"), "size")
        wide_blocks = _find_wide_blocks(tiled)
        if wide_blocks.count():
            flagged = members.join(
                self._cliques(tiled, wide_blocks), ["node", "block"], "left"
            )
            tiled = self._place(
                flagged.fillna({"in_clique": False}), "in_clique", "size"
            )

        low_tiles = _build_join_side(tiled, "low", proven="every(in_clique)")
        high_tiles = _build_join_side(tiled, "high")
        tile_pairs = low_tiles.filter("NOT proven").join(high_tiles, "block")
        links = self._verify(
            tiled,
            tile_pairs.unionByName(
                _pair_nearby_tiles(low_tiles.filter("proven"), high_tiles, 1)
            ),
        )

        cliques = tiled.filter("in_clique")
        with_clique_size = join_summary(
            cliques, aggregate(cliques, "block", n="sum(n_copies)"), "block"
        )
        counts = links.drop("root").union(
            project(with_clique_size, "node", n_links="n - n_copies")
        )
        return _find_components(links).join(
            aggregate(counts, "node", n_links="sum(n_links)"), "node"
        )

    def components(self, members: DataFrame) -> DataFrame:
        """Return each linked ``node`` and its ``component``, at linear cost for duplicate clusters.

        The first pass compares only nearby tiles, which is enough to connect such a cluster. Wide
        blocks are then re-tiled by component, and tile pairs within a single component are skipped.
        """
        members = with_columns(members, in_clique="false")
        tiled = self._place(members, "size")
        links = self._verify(
            tiled,
            _pair_nearby_tiles(
                _build_join_side(tiled, "low"),
                _build_join_side(tiled, "high"),
                NEAR_TILES,
            ),
        )
        wide_blocks = _find_wide_blocks(tiled)
        if not wide_blocks.count():
            return _find_components(links)

        wide_members = join_summary(members, wide_blocks, "block").join(
            _find_components(links), "node", "left"
        )
        tiled = self._place(
            with_columns(wide_members, known="coalesce(component, node)"),
            "known",
            "size",
        )
        # ``kind`` is the tile's component id, or a unique negative number if it spans several.
        kind_expr = "IF(min(known) = max(known), min(known), -1 - tile)"
        low_tiles = _build_join_side(tiled, "low", own_kind=kind_expr)
        high_tiles = _build_join_side(tiled, "high", kind=kind_expr)
        tile_kind_pairs = low_tiles.join(
            high_tiles.select("block", "kind").distinct(), "block"
        )
        tile_pairs = tile_kind_pairs.filter("kind != own_kind OR kind < 0").join(
            high_tiles, ["block", "kind"]
        )
        return _find_components(links.union(self._verify(tiled, tile_pairs)))

    def _cliques(self, tiled: DataFrame, wide_blocks: DataFrame) -> DataFrame:
        """Return the nodes in each wide block that are guaranteed to link with each other.

        A block's pivot is the shingles found in a majority of the sets in its middle tile. Two sets
        containing ``a`` and ``b`` pivot shingles share at least ``a + b - size(pivot)``. A set is
        ``in_clique`` if its half of that bound covers its half of the overlap required for a link.
        This holds for any pivot; a poor one only makes the clique smaller.
        """
        wide_members = stored(
            join_summary(tiled, wide_blocks, "block").join(self.sets, "node")
        )
        sample = wide_members.filter("tile = middle")
        sample_shingles = project(sample, "block", shingle="explode(shingles)")
        sample_shingles = aggregate(sample_shingles, "block", "shingle", n="count(*)")
        sample_shingles = sample_shingles.join(
            aggregate(sample, "block", n_voters="count(*)"), "block"
        )
        pivots = aggregate(
            sample_shingles.filter("2 * n > n_voters"),
            "block",
            pivot="collect_list(shingle)",
        )

        # Replicate the pivot per tile so that a block does not become a hot join key.
        tile_pivots = (
            wide_members.select("block", "tile").distinct().join(pivots, "block")
        )
        overlap_bound = "2L * size(array_intersect(shingles, pivot)) - size(pivot)"
        is_near_pivot = (
            f"{100 + self.percent} * ({overlap_bound}) >= {2 * self.percent}L * size"
        )
        clique_members = wide_members.join(tile_pivots, ["block", "tile"]).filter(
            f"{is_near_pivot} AND {IS_FIRST_BLOCK}"
        )
        return stored(project(clique_members, "node", "block", in_clique="true"))

    def _place(self, members: DataFrame, *order: str) -> DataFrame:
        """Assign each member a ``tile``. Weights are capped at the tile size, so ids have no gaps."""
        min_weight = max(1, self.tile_shingles // TILE_SETS)
        weight = f"least(greatest(size, {min_weight}), {self.tile_shingles})"
        with_offsets = exclusive_prefix_sums(
            members, ["block", *order, "node"], tile=weight
        )
        return stored(with_columns(with_offsets, tile=f"tile div {self.tile_shingles}"))

    def _verify(self, tiled: DataFrame, tile_pairs: DataFrame) -> DataFrame:
        """Verify tile pairs, returning the local ``root`` and ``n_links`` per task and ``node``."""
        find_candidates = self.propose
        percent = self.percent
        max_intersection = "least(low_largest, high_largest)"
        min_union = "greatest(low_smallest, high_smallest)"
        tile_pairs = tile_pairs.filter(
            f"low <= high AND 100L * {max_intersection} >= {percent}L * {min_union}"
        )
        tile_expr = "explode(array_distinct(array(low, high)))"
        assignments = project(tile_pairs, "block", "low", "high", tile=tile_expr)
        assignments = tiled.join(assignments, ["block", "tile"])

        def verify_task(task: pa.Table) -> pa.Table:
            links = _link_task(task, find_candidates, percent)
            release_memory()
            return links

        tasks = assignments.join(self.sets, "node").groupBy("low", "high")
        return stored(
            tasks.applyInArrow(verify_task, "node bigint, root bigint, n_links bigint")
        )


def _build_join_side(tiled: DataFrame, name: str, **aggregations: str) -> DataFrame:
    """Aggregate the min and max set size per block and tile, renaming ``tile`` to ``name``."""
    size_bounds = {f"{name}_smallest": "min(size)", f"{name}_largest": "max(size)"}
    return aggregate(
        tiled, "block", "tile", **size_bounds, **aggregations
    ).withColumnRenamed("tile", name)


def _pair_nearby_tiles(
    low_tiles: DataFrame, high_tiles: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each tile with itself and the next ``max_distance`` tiles in its block."""
    tile_pairs = with_columns(
        low_tiles, high=f"explode(sequence(low, low + {max_distance}))"
    )
    return tile_pairs.join(high_tiles, ["block", "high"])


def _find_wide_blocks(tiled: DataFrame) -> DataFrame:
    """Return each ``block`` with tiles more than ``NEAR_TILES`` apart, and its ``middle`` tile."""
    tile_ranges = aggregate(tiled, "block", first="min(tile)", last="max(tile)")
    wide_blocks = tile_ranges.filter(f"last - first > {NEAR_TILES}")
    return project(wide_blocks, "block", middle="(first + last) div 2")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("node", "root"))


def _link_task(
    task: pa.Table, find_candidates: Callable[[Sets, Sets], Pairs], percent: int
) -> pa.Table:
    sets = [np.asarray(row.values) for row in task["shingles"]]
    nodes, tiles, n_copies = (
        task[name].to_numpy() for name in ("node", "tile", "n_copies")
    )
    low_rows, high_rows = (
        np.flatnonzero(tiles == task[side][0].as_py()) for side in ("low", "high")
    )

    def get_candidate_pairs(left_rows: np.ndarray, right_rows: np.ndarray) -> Pairs:
        if not len(left_rows) or not len(right_rows):
            return left_rows[:0], right_rows[:0]
        left_indices, right_indices = find_candidates(
            [sets[i] for i in left_rows], [sets[i] for i in right_rows]
        )
        return left_rows[left_indices], right_rows[right_indices]

    # A clique's first member connects it, so the rest are only compared with sets outside it.
    in_clique = task["in_clique"].to_numpy()
    clique_rows = low_rows[in_clique[low_rows]]
    clique_rows = np.delete(
        clique_rows,
        np.unique(task["block"].to_numpy()[clique_rows], return_index=True)[1],
    )
    left, right = np.hstack(
        [
            get_candidate_pairs(np.setdiff1d(low_rows, clique_rows), high_rows),
            get_candidate_pairs(clique_rows, high_rows[~in_clique[high_rows]]),
        ]
    )
    is_canonical_pair = (tiles[left] != tiles[right]) | (left < right)
    left, right = _filter_to_first_shared_block(
        task, left[is_canonical_pair], right[is_canonical_pair]
    )

    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _intersection_sizes(sets, left, right)
    is_match = 100 * overlaps >= percent * (sizes[left] + sizes[right] - overlaps)
    src = np.concatenate([left[is_match], right[is_match]])
    dst = np.concatenate([right[is_match], left[is_match]])

    should_count = ~(in_clique[src] & in_clique[dst])
    n_links = np.bincount(src, n_copies[dst] * should_count, len(sets)).astype(np.int64)
    roots = np.arange(len(sets))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    is_linked = np.bincount(src, minlength=len(sets)) > 0
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        is_linked
    )


def _filter_to_first_shared_block(
    task: pa.Table, left: np.ndarray, right: np.ndarray
) -> Pairs:
    blocks = task["block"].to_numpy()
    n_blocks = pc.list_value_length(task["blocks"]).to_numpy()
    keep_mask = blocks[left] == blocks[right]
    may_share_earlier = keep_mask & (n_blocks[left] > 1) & (n_blocks[right] > 1)
    if may_share_earlier.any():
        block_lists = [np.asarray(row.values) for row in task["blocks"]]
        keep_mask[may_share_earlier] = (
            _intersection_sizes(
                block_lists, left[may_share_earlier], right[may_share_earlier]
            )
            == 1
        )
    return left[keep_mask], right[keep_mask]


def _intersection_sizes(sets: Sets, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each pair's intersection size, building the membership mask once per left set."""
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(codes, np.cumsum(sizes)[:-1])
    in_left_set = np.zeros(len(vocabulary), bool)
    overlaps = np.zeros(len(left), np.int64)

    order = np.argsort(left, kind="stable")
    left_indices, starts = np.unique(left[order], return_index=True)
    for left_index, pair_indices in zip(left_indices, np.split(order, starts[1:])):
        right_indices = right[pair_indices]
        in_left_set[encoded_sets[left_index]] = True
        hits = in_left_set[
            np.concatenate([encoded_sets[right_index] for right_index in right_indices])
        ]
        offsets = np.cumsum(sizes[right_indices]) - sizes[right_indices]
        overlaps[pair_indices] = np.add.reduceat(hits, offsets, dtype=np.int64)
        in_left_set[encoded_sets[left_index]] = False
    return overlaps
