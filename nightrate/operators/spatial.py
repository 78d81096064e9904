"""Radius searches between query points (*sites*) and candidate points (*places*).

Points are indexed on an Earth-centred (ECEF) grid of cubic cells as wide as the search diameter,
so the poles and the antimeridian need no special handling. Each place is replicated to the eight
cells its radius can overlap, each site is assigned to its own cell, and the search becomes an
equi-join on the cell ID (the ``cube`` column).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from nightrate.functions.geo import arc_to_chord_km, to_ecef, squared_chord_to_arc_km
from nightrate.functions.sql import all_not_null, literal, quoted
from nightrate.operators.columns import aggregate, with_columns, project, union_all
from nightrate.operators.joins import SizedFrame, lookup_join, measure, tiled_join
from nightrate.runtime import materialize

AXES = ("x", "y", "z")
MAX_RADIUS_KM = 500.0

# A radius-wide cell with more than DENSITY_THRESHOLD distinct positions is indexed as a tree of
# blocks. Each level divides the block width by BRANCHING_FACTOR, down to LEAF_SIZE positions.
DENSITY_THRESHOLD = 1_024
BRANCHING_FACTOR = 4
LEAF_SIZE = 4

# Cell IDs use 21 bits per axis, enough to cover the Earth with cells of at least this size.
MIN_CELL_SIZE_KM = 0.0065
NO_CELL = -1

_PLACE_AXIS_NAMES = {axis: f"place_{axis}" for axis in AXES}
_SQUARED_CHORD = " + ".join(
    f"({axis} - place_{axis}) * ({axis} - place_{axis})" for axis in AXES
)

# A block's bounding sphere is centred on its places' bounding box, with half the diagonal as radius.
_SQUARED_DIAGONAL = " + ".join(
    f"pow(max({axis}) - min({axis}), 2)" for axis in _PLACE_AXIS_NAMES.values()
)
_BOUNDING_SPHERE = {
    axis: f"(min({axis}) + max({axis})) / 2" for axis in _PLACE_AXIS_NAMES.values()
}
_BOUNDING_SPHERE["spread"] = f"sqrt({_SQUARED_DIAGONAL}) / 2"


def add_ecef_coordinates(df: DataFrame, lat_col: str, lon_col: str) -> DataFrame:
    """Add the ECEF ``x``, ``y`` and ``z`` columns used by the spatial searches.

    A row with a missing coordinate gets a null ``x`` and never matches.
    """
    return with_columns(df, **to_ecef(quoted(lat_col), quoted(lon_col)))


def radius_join(sites: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Return all site-place pairs strictly less than ``radius_km`` apart, with the distance as ``km``."""
    chord_km = _reach(radius_km)
    place_index = measure(_explode_to_cells(_prepare_places(places), chord_km))
    probe_df = _build_probe_side(
        sites.filter("x IS NOT NULL"), sites.columns, place_index, chord_km
    )
    pairs_df = tiled_join(
        probe_df, place_index, "cube", f"{_SQUARED_CHORD} < {literal(chord_km**2)}"
    )
    output_cols = [name for name in sites.columns + places.columns if name not in AXES]
    return project(pairs_df, *output_cols, km=squared_chord_to_arc_km(_SQUARED_CHORD))


def nearest_join(
    sites: DataFrame,
    places: DataFrame,
    k: int,
    radius_km: float,
    keys: tuple[str, str],
    match_cols: Sequence[str] = (),
    crowd: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Return each site's ``k`` nearest places closer than ``radius_km``, with ``rank`` and ``km``.

    ``keys`` names the unique key columns of sites and places; pairs with equal keys are excluded.
    Both sides must have coordinates and equal, non-null values in ``match_cols``. Distances are
    ranked in whole metres, with ties broken by the smaller place key.

    If a cell holds more than ``crowd`` candidates, the search starts with a smaller radius and
    expands it only for sites that still have too few neighbours.
    """
    site_key, place_key = keys
    is_valid = all_not_null(["x", *match_cols])
    match_key = f"struct({', '.join(['0', *map(quoted, match_cols)])})"
    pending_df = with_columns(sites.filter(is_valid), _kind=match_key).drop(*match_cols)
    candidates_df = with_columns(
        _prepare_places(places.filter(is_valid)), _place_kind=match_key
    ).drop(*match_cols)

    # Among places with identical coordinates, only those with the smallest keys can be in the top k.
    partition_by = ", ".join(["_place_kind", *_PLACE_AXIS_NAMES.values()])
    row_number = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {quoted(place_key)})"
    )
    candidates_df = materialize(
        with_columns(candidates_df, _turn=row_number)
        .filter(f"_turn <= {k + 1}")
        .drop("_turn")
    )

    search_radii = [radius_km]
    while _get_cell_size(_reach(search_radii[0])) > MIN_CELL_SIZE_KM:
        cell_id = _cell_id_at(
            list(_PLACE_AXIS_NAMES.values()), _get_cell_size(_reach(search_radii[0]))
        )
        cell_counts_df = aggregate(
            with_columns(candidates_df, cube=cell_id),
            "cube",
            "_place_kind",
            n="count(*)",
        )
        if cell_counts_df.filter(f"n > {crowd}").isEmpty():
            break
        search_radii.insert(0, search_radii[0] / BRANCHING_FACTOR)

    distance_m, results = "round(1000 * km)", []
    distance_window = (
        f"PARTITION BY {quoted(site_key)} ORDER BY {distance_m}, {quoted(place_key)}"
    )
    is_match = f"_kind = _place_kind AND {quoted(site_key)} != {quoted(place_key)}"
    for search_radius in search_radii:
        chord_km = _reach(search_radius)
        pending_df = materialize(pending_df)
        place_index = measure(
            with_columns(
                _explode_to_cells(candidates_df, chord_km),
                cube="xxhash64(cube, _place_kind)",
            )
        )
        probe_df = with_columns(
            _build_probe_side(pending_df, [site_key], place_index, chord_km),
            cube="xxhash64(cube, _kind)",
        )
        join_condition = f"{is_match} AND {_SQUARED_CHORD} < {literal(chord_km**2)}"
        pairs_df = with_columns(
            tiled_join(probe_df, place_index, "cube", join_condition),
            km=squared_chord_to_arc_km(_SQUARED_CHORD),
        )
        nearest_df = with_columns(
            pairs_df, rank=f"row_number() OVER ({distance_window})"
        ).filter(f"rank <= {k}")
        if search_radius < radius_km:
            # A site is resolved only if no place outside this radius could tie with its k-th neighbour.
            nearest_df = materialize(nearest_df)
            resolved_df = nearest_df.filter(
                f"rank = {k} AND {distance_m} + 1 <= {1000 * search_radius}"
            )
            pending_df = pending_df.join(resolved_df.select(site_key), site_key, "anti")
            nearest_df = nearest_df.join(resolved_df.select(site_key), site_key, "semi")
        results.append(nearest_df)
    output_cols = [
        name
        for name in sites.columns + places.columns
        if name not in (*AXES, *match_cols)
    ]
    return project(union_all(results), *output_cols, "rank", "km")


class RadiusIndex:
    """Reusable spatial index for aggregating the places within a radius of each site.

    Places with identical coordinates are pre-aggregated. Dense areas are also aggregated into a
    tree of blocks: a block fully inside a site's radius contributes its precomputed totals, and
    only blocks crossing the boundary are expanded. Totals are exact, and the cost per site in a
    dense area grows with the square root of the number of places.
    """

    def __init__(
        self,
        places: DataFrame,
        radius_km: float,
        aggregations: Mapping[str, str],
        crowd: int = DENSITY_THRESHOLD,
    ):
        """``aggregations`` maps output names to counts or sums over the ``places`` with coordinates."""
        self._reach = _reach(radius_km)
        self._sums = {name: f"sum({quoted(name)})" for name in aggregations}
        positions = materialize(
            aggregate(
                _prepare_places(places), *_PLACE_AXIS_NAMES.values(), **aggregations
            )
        )
        leaves, blocks = self._levels(positions, crowd)
        leaves[0] = _explode_to_cells(leaves[0], self._reach)
        if blocks:
            blocks[0] = _explode_to_cells(blocks[0], self._reach, "spread")
        # Sort so that each cell's entries are contiguous in the join's hash table.
        self._loose = [measure(level.sortWithinPartitions("cube")) for level in leaves]
        self._blocks = [measure(level.sortWithinPartitions("cube")) for level in blocks]

    def totals(self, sites: DataFrame, key: str) -> DataFrame:
        """Return one row of totals per unique site ``key``; totals are null if no place is in range."""
        in_radius = f"{_SQUARED_CHORD} < {literal(self._reach**2)}"
        signed_distance = f"(sqrt({_SQUARED_CHORD}) - {literal(self._reach)})"
        is_contained = f"{signed_distance} < -spread"
        on_boundary = f"abs({signed_distance}) <= spread"

        def sum_by_site(matches_df: DataFrame) -> DataFrame:
            return aggregate(matches_df, key, **self._sums)

        probe_df = _build_probe_side(
            project(sites, key, *AXES), [key], self._loose[0], self._reach
        )
        partial_sums = [
            sum_by_site(tiled_join(probe_df, self._loose[0], "cube", in_radius, "left"))
        ]
        for blocks, leaves in zip(self._blocks, self._loose[1:]):
            partial_sums.append(
                sum_by_site(tiled_join(probe_df, blocks, "cube", is_contained))
            )
            probe_df = project(
                tiled_join(probe_df, blocks, "cube", on_boundary),
                key,
                *AXES,
                cube="block",
            )
            partial_sums.append(
                sum_by_site(tiled_join(probe_df, leaves, "cube", in_radius))
            )
        return sum_by_site(union_all(partial_sums)) if self._blocks else partial_sums[0]

    def _levels(
        self, positions: DataFrame, crowd: int
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Build the leaf positions and blocks of each tree level, with the parent block as ``cube``.

        The last level has no blocks. If there are no dense cells, it is the only level.
        """
        leaves, blocks = [], []
        pending_df = with_columns(positions, cube=f"bigint({NO_CELL})")
        cell_size, split_threshold = self._reach, crowd
        while cell_size >= MIN_CELL_SIZE_KM:
            assigned_df = with_columns(
                pending_df,
                block=_cell_id_at(list(_PLACE_AXIS_NAMES.values()), cell_size),
            )
            block_stats_df = aggregate(
                assigned_df,
                "cube",
                "block",
                **self._sums,
                **_BOUNDING_SPHERE,
                _n="count(*)",
            )
            dense_blocks_df = materialize(
                block_stats_df.filter(f"_n > {split_threshold}").drop("_n")
            )
            if dense_blocks_df.isEmpty():
                break
            dense_lookup = measure(project(dense_blocks_df, "block", _crowded="true"))
            flagged_df = materialize(lookup_join(assigned_df, dense_lookup, "block"))
            blocks.append(dense_blocks_df)
            leaves.append(
                project(flagged_df.filter("_crowded IS NULL"), *pending_df.columns)
            )
            pending_df = project(
                flagged_df.filter("_crowded"), *positions.columns, cube="block"
            )
            cell_size = cell_size / BRANCHING_FACTOR
            split_threshold = min(crowd, LEAF_SIZE)
        return [*leaves, pending_df], blocks


def approximate_radius_totals(
    sites: DataFrame,
    places: DataFrame,
    radius_km: float,
    tolerance_km: float,
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Add totals over nearby places to ``sites``, with the radius accurate to ``tolerance_km``.

    Both sides are snapped to grid cell centres, moving each point by less than half the tolerance.
    The search cost then scales with the area covered rather than the number of points.
    """
    cell_size = 0.99 * tolerance_km / math.sqrt(3)
    if cell_size < MIN_CELL_SIZE_KM:
        raise ValueError(
            f"A tolerance of {tolerance_km} km is too fine; use the exact search"
        )
    centres = {
        axis: f"(floor({axis} / {literal(cell_size)}) + 0.5D) * {literal(cell_size)}"
        for axis in AXES
    }
    index = RadiusIndex(with_columns(places, **centres), radius_km, aggregations)
    snapped_df = with_columns(sites, spot=_cell_id_at(AXES, cell_size), **centres)
    cells_df = snapped_df.filter("spot IS NOT NULL").select("spot", *AXES).distinct()
    return lookup_join(
        snapped_df.drop(*AXES), measure(index.totals(cells_df, "spot")), "spot"
    ).drop("spot")


def _reach(radius_km: float) -> float:
    if not 0 < radius_km <= MAX_RADIUS_KM:
        raise ValueError(f"The radius must be above 0 and at most {MAX_RADIUS_KM} km")
    return arc_to_chord_km(radius_km)


def _get_cell_size(chord_km: float) -> float:
    return max(2 * chord_km, MIN_CELL_SIZE_KM)


def _prepare_places(places: DataFrame) -> DataFrame:
    return places.filter("x IS NOT NULL").withColumnsRenamed(_PLACE_AXIS_NAMES)


def _build_probe_side(
    sites: DataFrame,
    partition_cols: Sequence[str],
    place_index: SizedFrame,
    chord_km: float,
) -> DataFrame:
    """Add each site's cell ID as ``cube``.

    A site is only a few bytes but joins to hundreds of places, so size-based partitioning gives too
    little parallelism. Sites are repartitioned by ``partition_cols`` unless the join shuffles anyway.
    """
    if place_index.fits_broadcast:
        n_partitions = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sites = sites.repartition(n_partitions, *partition_cols)
    return with_columns(
        sites,
        cube=f"coalesce({_cell_id_at(AXES, _get_cell_size(chord_km))}, {NO_CELL})",
    )


def _explode_to_cells(
    df: DataFrame, chord_km: float, bounding_radius: str = "0"
) -> DataFrame:
    """Replicate each row to every cell within ``chord_km`` plus ``bounding_radius`` on each axis."""
    cell_size = literal(_get_cell_size(chord_km))
    margin = f"({literal(chord_km)} + {bounding_radius})"
    index_cols = [f"_step_{axis}" for axis in AXES]
    for axis, index_col in zip(AXES, index_cols):
        min_index = f"floor((place_{axis} - {margin}) / {cell_size})"
        max_index = f"floor((place_{axis} + {margin}) / {cell_size})"
        df = df.selectExpr(
            "*", f"explode(sequence({min_index}, {max_index})) AS {index_col}"
        )
    return with_columns(df, cube=_encode_cell_id(index_cols)).drop(*index_cols)


def _cell_id_at(coordinate_cols: Sequence[str], cell_size: float) -> str:
    return _encode_cell_id(
        [f"floor({axis} / {literal(cell_size)})" for axis in coordinate_cols]
    )


def _encode_cell_id(cell_indices: Sequence[str]) -> str:
    bit_fields = (
        f"shiftleft({index} + {1 << 20}, {21 * axis})"
        for axis, index in enumerate(cell_indices)
    )
    return f"({' + '.join(bit_fields)})"
