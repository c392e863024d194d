"""Exact radius queries, implemented as equi-joins on a spatial grid.

Points have `x, y, z` columns (see `with_cartesian_position`). Space is divided into cubes twice as
wide as the radius, so all neighbours of a point lie in eight cubes. Points at the same position are
aggregated first. If any cube is still too dense, cubes are subdivided: a sub-cube entirely inside
or outside the radius is resolved as one row, and only those crossing the boundary are expanded.
This avoids generating every pair of points in a dense cluster.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import count, product
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from starmart.functions.geo import (
    AXES,
    chord_to_arc_km,
    arc_to_chord_km,
    is_valid_coordinate,
    to_cartesian,
)
from starmart.operators.graph import connected_components
from starmart.operators.joins import join_lookup
from starmart.operators.reshape import union_tables
from starmart.sources.scratch import materialize

# Cubes are subdivided until none holds more distinct positions than this.
POSITIONS_PER_CUBE = 256
# Per-task limits for `select_spaced_points`: tile width in radii, and candidates per level-1 cube.
TILE_RADII = 128
CONTENDERS_PER_CUBE = 16

# Each level divides a cube's side by four. From level 1 on, the diagonal is shorter than the radius.
_SUBDIVISION_FACTOR = 4
_MAX_LEVEL = 16
_SAFETY_FACTOR = 1 + 1e-9

Measures = Mapping[str, Callable[[str], Column]]


def with_cartesian_position(df: DataFrame) -> DataFrame:
    """Replace `latitude` and `longitude` with `x, y, z`, dropping rows with invalid coordinates."""
    latitude = col("latitude")
    longitude = col("longitude")
    valid_df = df.filter(is_valid_coordinate(latitude, longitude))
    return valid_df.withColumns(to_cartesian(latitude, longitude)).drop(
        "latitude", "longitude"
    )


def aggregate_within_radius(
    centres_df: DataFrame,
    key: str,
    points_df: DataFrame,
    radius_km: float,
    measures: Measures,
) -> DataFrame:
    """Return each centre's `key` and the measures aggregated over the points within the radius.

    Centres with no point in range are omitted. `measures` maps columns of `points_df` to aggregate
    functions that can be reapplied to their own partial results, such as `F.sum` or `F.min`.
    """
    partials_df = _partial_aggregates_within_radius(
        centres_df.select(key, *AXES), points_df, arc_to_chord_km(radius_km), measures
    )
    return partials_df.groupBy(key).agg(*_merge_measures(measures))


def find_nearest_within_radius(
    centres_df: DataFrame, key: str, points_df: DataFrame, radius_km: float
) -> DataFrame:
    """Return `key`, `nearest_id` and `distance_km` for each centre with a point within the radius.

    Both inputs are identified by `key`. Distances are compared in whole metres, and ties are broken
    by the smallest id.
    """
    radius = arc_to_chord_km(radius_km)
    targets_df = points_df.select(col(key).alias("nearest_id"), *AXES)
    *cube_levels, positions_df = _build_grid_levels(
        targets_df, radius, {"nearest_id": F.min}
    )
    probes_df = _build_probes(centres_df.select(key, *AXES), radius)
    for cubes_df in cube_levels:
        # The far corner of any bounding box bounds the nearest distance. Add 2 m to allow for ties.
        upper_bound = sqrt(F.min("_farthest").over(Window.partitionBy(key))) + 0.002
        matches_df = _join_probes_to_groups(probes_df, cubes_df, radius).withColumn(
            "_bound", upper_bound
        )
        probes_df = _expand_probes(
            matches_df.filter(sqrt("_nearest") <= col("_bound")), [key, *AXES]
        )
    distance = chord_to_arc_km(sqrt("_nearest"))
    candidate = struct(
        F.round(distance * 1000), "nearest_id", distance.alias("distance_km")
    )
    return (
        _join_probes_to_groups(probes_df, positions_df, radius)
        .groupBy(key)
        .agg(F.min(candidate).alias("_choice"))
        .select(key, "_choice.nearest_id", "_choice.distance_km")
    )


def with_cluster_label(points_df: DataFrame, radius_km: float, into: str) -> DataFrame:
    """Add a single-linkage cluster label, shared by points connected by hops of at most the radius.

    All points in a level-1 cube are within the radius of each other, so the graph uses cubes rather
    than points as its nodes.
    """
    radius = arc_to_chord_km(radius_km)
    nodes_df = points_df.withColumn("node", _cube(radius, level=1).cast("string"))
    edges_df = _partial_aggregates_within_radius(
        nodes_df.select(col("node").alias("source"), *AXES),
        nodes_df.select(col("node").alias("target"), *AXES),
        radius,
        {"target": F.min},
    )
    labelled_df = join_lookup(nodes_df, connected_components(edges_df), ["node"])
    return labelled_df.select(
        *points_df.columns, coalesce("component", "node").alias(into)
    )


def select_spaced_points(
    points_df: DataFrame, key: str, weight: str, radius_km: float
) -> DataFrame:
    """Greedily select points by descending weight, skipping any within the radius of a selected one.

    Ties are broken by ascending `key`. The result is identical to that of the sequential algorithm.
    Tiles are processed in parallel, and each selects only points that cannot be suppressed by a
    point it does not see. Points that are neither selected nor suppressed are retried in the next
    iteration, with shifted tile boundaries.
    """
    radius = arc_to_chord_km(radius_km)
    pending_df = points_df.select(key, weight, *AXES)
    schema = pending_df.schema
    cube_window = Window.partitionBy(_cube(radius, level=1)).orderBy(desc(weight), key)
    selected_dfs: list[DataFrame] = []
    for attempt in count():
        # Keep the top-ranked points of each cube, plus one that acts as a proxy for all the rest.
        candidates_df = (
            pending_df.withColumn("_place", row_number().over(cube_window))
            .filter(col("_place") <= CONTENDERS_PER_CUBE + 1)
            .withColumn("stands_in", col("_place") > CONTENDERS_PER_CUBE)
        )
        tiles = _in_tiles(candidates_df, radius, attempt).groupBy(
            *(f"tile_{axis}" for axis in AXES)
        )
        selected_df = materialize(
            tiles.applyInArrow(_make_tile_selector(key, weight, radius), schema)
        )
        selected_dfs.append(selected_df)

        # Selected points are more than a radius apart, so only a few spheres overlap any one cube.
        spheres_df = _build_probes(selected_df.select(*AXES), radius).select(
            "_cube", *_point_bounding_box()
        )
        indexed_df = pending_df.withColumn("_cube", _cube(radius, level=0))
        pending_df = materialize(
            pending_df.join(
                _join_probes_to_groups(indexed_df, spheres_df, radius), key, "left_anti"
            )
        )
        if pending_df.isEmpty():
            return union_tables(selected_dfs)


def _partial_aggregates_within_radius(
    centres_df: DataFrame, points_df: DataFrame, radius: float, measures: Measures
) -> DataFrame:
    """Return each centre's partial aggregates over disjoint groups covering all points in range."""
    *cube_levels, positions_df = _build_grid_levels(points_df, radius, measures)
    probes_df = _build_probes(centres_df, radius)
    partial_dfs = []
    is_inside = col("_farthest") <= radius * radius
    for cubes_df in cube_levels:
        matches_df = _join_probes_to_groups(probes_df, cubes_df, radius)
        partial_dfs.append(matches_df.filter(is_inside))
        probes_df = _expand_probes(matches_df.filter(~is_inside), centres_df.columns)
    partial_dfs.append(_join_probes_to_groups(probes_df, positions_df, radius))
    return union_tables(df.select(*centres_df.columns, *measures) for df in partial_dfs)


def _build_grid_levels(
    points_df: DataFrame, radius: float, measures: Measures
) -> list[DataFrame]:
    """Group the points at increasingly fine grid levels, ending with individual positions.

    Each group has its measures, its bounding box and its parent `_cube`. If no cube exceeds
    `POSITIONS_PER_CUBE`, the positions are the only level.
    """
    measure_aggs = _merge_measures(measures)
    positions_df = materialize(points_df.groupBy(*AXES).agg(*measure_aggs))
    bbox_aggs = [F.min(axis).alias(f"_low_{axis}") for axis in AXES]
    bbox_aggs += [F.max(axis).alias(f"_high_{axis}") for axis in AXES]
    levels = []
    for level in range(_MAX_LEVEL):
        cube = _cube(radius, level).alias("_cube")
        sub_cube = _cube(radius, level + 1).alias("_part")
        if (
            positions_df.groupBy(cube)
            .count()
            .filter(col("count") > POSITIONS_PER_CUBE)
            .isEmpty()
        ):
            break
        levels.append(
            materialize(
                positions_df.groupBy(cube, sub_cube).agg(*bbox_aggs, *measure_aggs)
            )
        )
    leaf_df = positions_df.select(
        _cube(radius, len(levels)).alias("_cube"), *_point_bounding_box(), *measures
    )
    return [*levels, leaf_df]


def _merge_measures(measures: Measures) -> list[Column]:
    return [aggregate(name).alias(name) for name, aggregate in measures.items()]


def _point_bounding_box() -> list[Column]:
    """Return the columns of a zero-size bounding box for a single position."""
    return [
        col(axis).alias(f"_{bound}_{axis}")
        for bound in ("low", "high")
        for axis in AXES
    ]


def _to_grid_units(axis: str, radius: float) -> Column:
    if radius <= 0:
        raise ValueError("the radius must be positive")
    return col(axis) / (2 * radius * _SAFETY_FACTOR)


def _cube(radius: float, level: int) -> Column:
    return struct(
        *(
            floor(_to_grid_units(axis, radius) * _SUBDIVISION_FACTOR**level).alias(axis)
            for axis in AXES
        )
    )


def _build_probes(centres_df: DataFrame, radius: float) -> DataFrame:
    """Replicate each centre to the eight top-level cubes that its search sphere can intersect."""
    corners_sql = ", ".join(
        f"array{corner}" for corner in product((0, 1), repeat=len(AXES))
    )
    cube_coords = [
        (floor(_to_grid_units(axis, radius) - 0.5) + col("_corner")[index]).alias(axis)
        for index, axis in enumerate(AXES)
    ]
    exploded_df = centres_df.selectExpr(
        "*", f"explode(array({corners_sql})) AS _corner"
    )
    return exploded_df.select(*centres_df.columns, struct(*cube_coords).alias("_cube"))


def _join_probes_to_groups(
    probes_df: DataFrame, groups_df: DataFrame, radius: float
) -> DataFrame:
    """Join probes to the in-range groups of their cube, adding min and max squared box distances."""
    min_deltas = [expr(f"greatest(_low_{a} - {a}, {a} - _high_{a}, 0D)") for a in AXES]
    max_deltas = [expr(f"greatest({a} - _low_{a}, _high_{a} - {a})") for a in AXES]
    squared_distances = {
        "_nearest": reduce(add, (delta * delta for delta in min_deltas)),
        "_farthest": reduce(add, (delta * delta for delta in max_deltas)),
    }
    joined_df = join_lookup(probes_df, groups_df, ["_cube"], "inner").withColumns(
        squared_distances
    )
    return joined_df.filter(col("_nearest") <= radius * radius)


def _expand_probes(unresolved_df: DataFrame, columns: list[str]) -> DataFrame:
    """Build the next grid level's probes from the unresolved groups."""
    return materialize(
        unresolved_df.select(*columns, col("_part").alias("_cube")).hint("rebalance")
    )


def _in_tiles(contenders: DataFrame, radius: float, attempt: int) -> DataFrame:
    """Replicate each candidate to every tile it could affect.

    `decides` is true only in the tile that contains the candidate, and never for a proxy.
    """
    # Shift by multiples of the golden ratio so that tile boundaries never repeat between attempts.
    width = TILE_RADII * radius
    shift = attempt * 0.618034

    def to_tile_index(coordinate: Column) -> Column:
        return floor(coordinate / width + shift)

    margin = when(col("stands_in"), 2 * radius).otherwise(radius * _SAFETY_FACTOR)
    for axis in AXES:
        tile_indices = sequence(
            to_tile_index(col(axis) - margin), to_tile_index(col(axis) + margin)
        )
        contenders = contenders.withColumn(f"tile_{axis}", explode(tile_indices))
    is_own_tile = reduce(
        and_, (col(f"tile_{axis}") == to_tile_index(col(axis)) for axis in AXES)
    )
    return contenders.withColumn("decides", is_own_tile & ~col("stands_in"))


def _make_tile_selector(key: str, weight: str, radius: float) -> Callable:
    """Build an `applyInArrow` function that returns a tile's points that are certain to be selected.

    Each point is compared only with those in the surrounding 27 cubes, whose number is bounded.
    """
    cube_size = 2 * radius * _SAFETY_FACTOR

    def select_points(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(weight, "descending"), (key, "ascending")])
        points = np.column_stack([tile[axis].to_numpy() for axis in AXES])
        cubes = (points // cube_size).astype(int).tolist()
        rows_by_cube = defaultdict(list)
        for row, cube in enumerate(cubes):
            rows_by_cube[tuple(cube)].append(row)

        candidates = zip(
            cubes, tile["decides"].to_pylist(), tile["stands_in"].to_pylist()
        )
        selected, suppressed, deferred = np.zeros((3, len(tile)), dtype=bool)
        for row, (cube, is_selectable, is_proxy) in enumerate(candidates):
            if suppressed[row] and not is_proxy:
                continue
            adjacent_cubes = product(*((coord - 1, coord, coord + 1) for coord in cube))
            neighbours = np.array(
                [
                    other
                    for adjacent in adjacent_cubes
                    for other in rows_by_cube.get(adjacent, ())
                ]
            )
            max_distance = 2 * radius if is_proxy else radius
            neighbours = neighbours[
                ((points[neighbours] - points[row]) ** 2).sum(axis=1)
                <= max_distance * max_distance
            ]
            if is_selectable and not deferred[row]:
                selected[row] = suppressed[neighbours] = True
            else:
                deferred[neighbours] = True
        return tile.select([key, weight, *AXES]).filter(selected)

    return select_points
