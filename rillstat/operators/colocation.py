"""Cluster sites that are within a short distance of each other, directly or transitively.

Coordinates are converted to 3D Cartesian points on a sphere, which avoids special handling of the
poles and the date line. Space is divided into cubic grid cells so small that all points in a cell
are neighbours. It only remains to check whether two nearby cells contain at least one close pair.
Their bounding boxes and a few sample points usually decide this; if not, both are split into octants
and the check is repeated on the child cells. Dense areas therefore never need an all-pairs comparison.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from rillstat.distributed.components import connected_components
from rillstat.distributed.joins import lookup_join, union_by_name
from rillstat.distributed.scratch import materialize
from rillstat.functions.places import AXES, EARTH_RADIUS_M, to_cartesian
from rillstat.operators.sites import has_valid_coordinates

# A cell's diagonal is just under the distance threshold, so neighbours are at most two cells apart on an axis.
_CELL_SIZE_RATIO = 0.577
_NEIGHBOR_RADIUS_CELLS = 2
# Width, in cells, of the tiles used as the join key when pairing nearby cells.
_TILE_WIDTH_CELLS = 16
# A cell with at most this many points is compared exhaustively; a denser one may need to be subdivided.
_MAX_SAMPLE_POINTS = 16


def group_colocated_sites(sites: DataFrame, distance_m: float = 100.0) -> DataFrame:
    """Return each site with its ``group_id`` (the group's smallest ``site_id``) and ``group_size``.

    Sites without valid coordinates form singleton groups.
    """
    if not 0 < distance_m <= math.pi * EARTH_RADIUS_M:
        raise ValueError(f"Not a distance on Earth: {distance_m} m")
    chord_m = 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))
    cell_size = chord_m * _CELL_SIZE_RATIO

    points = sites.select(
        "site_id", when(has_valid_coordinates(), to_cartesian()).alias("point")
    )
    points = materialize(
        points.withColumn("home", when(isnotnull("point"), _grid_cell(cell_size)))
    )
    edges = _find_connected_cells(
        points.filter(isnotnull("home")).select("home", "point").distinct(),
        chord_m,
        cell_size,
    )
    roots = connected_components(edges).withColumnRenamed("node", "home")

    keys = ["root", "alone"]
    members = lookup_join(points, roots, ["home"]).select(
        "site_id",
        coalesce("root", "home").alias("root"),
        when(isnull("home"), col("site_id")).alias("alone"),
    )
    groups = members.groupBy(*keys).agg(
        F.min("site_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, keys).drop(*keys)


def _grid_cell(cell_size: float) -> Column:
    return struct(*(floor(col("point")[axis] / cell_size).alias(axis) for axis in AXES))


def _find_connected_cells(
    points: DataFrame, chord_m: float, cell_size: float
) -> DataFrame:
    """Return edges ``a, b`` between top-level (``home``) cells with a pair of points at most ``chord_m`` apart."""
    pairs = _find_neighbor_cell_pairs(_summarize_cells(points, cell_size))
    edges = []
    while True:
        compared = materialize(_prune_and_link_pairs(pairs, chord_m))
        edges.append(compared.filter("linked").select("a", "b"))
        unresolved = lookup_join(
            compared.filter("NOT linked"), edges[-1].distinct(), ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return union_by_name(edges)

        parents = unresolved.select(
            explode(array("cube_a", "cube_b")).alias("parent")
        ).distinct()
        points = materialize(
            lookup_join(
                points.withColumn("parent", _grid_cell(cell_size)),
                parents,
                ["parent"],
                "left_semi",
            )
        )
        cell_size /= 2
        pairs = _expand_to_child_pairs(unresolved, _summarize_cells(points, cell_size))


def _summarize_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty cell (``cube``) with its ``home`` cell, bounding box, point count and sample points."""
    binned_points = points.withColumn("cube", _grid_cell(cell_size))
    bounding_boxes = binned_points.groupBy("home", "cube").agg(
        struct(*(F.min(f"point.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"point.{axis}").alias(axis) for axis in AXES)).alias("high"),
        count("*").alias("size"),
    )
    sample_window = Window.partitionBy("cube").orderBy(xxhash64("point"))
    samples = (
        binned_points.withColumn("position", row_number().over(sample_window))
        .filter(col("position") <= _MAX_SAMPLE_POINTS)
        .groupBy("cube")
        .agg(collect_list("point").alias("points"))
    )
    return materialize(bounding_boxes.join(samples, "cube"))


def _find_neighbor_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return each candidate pair ``first, second`` of nearby cells once. The tile width bounds the join fan-out."""

    def tile_index(axis: str, offset: int) -> Column:
        return floor((col("cube")[axis] + offset) / _TILE_WIDTH_CELLS)

    tile_keys = [f"tile_{axis}" for axis in AXES]
    cell_struct = struct(*cells.columns)
    tiled = cells.select(
        cell_struct.alias("first"),
        *(tile_index(axis, 0).alias(f"tile_{axis}") for axis in AXES),
    )
    replicated = cells
    for axis in AXES:
        replicated = replicated.withColumn(
            f"tile_{axis}",
            explode(
                sequence(
                    tile_index(axis, -_NEIGHBOR_RADIUS_CELLS),
                    tile_index(axis, _NEIGHBOR_RADIUS_CELLS),
                )
            ),
        )
    pairs = tiled.join(
        replicated.select(cell_struct.alias("second"), *tile_keys), tile_keys
    )
    return pairs.filter("first.cube < second.cube")


def _expand_to_child_pairs(unresolved: DataFrame, children: DataFrame) -> DataFrame:
    """Expand each unresolved pair into at most 64 pairs ``first, second`` of child cells."""
    parent = struct(*(shiftright(col("cube")[axis], 1).alias(axis) for axis in AXES))
    cell_struct = struct(*children.columns)
    children_a = children.select(parent.alias("cube_a"), cell_struct.alias("first"))
    children_b = children.select(parent.alias("cube_b"), cell_struct.alias("second"))
    return unresolved.join(children_a, "cube_a").join(children_b, "cube_b")


def _prune_and_link_pairs(pairs: DataFrame, chord_m: float) -> DataFrame:
    """Drop the cell pairs that cannot contain close points, and mark those known to contain some as ``linked``."""
    first, second = col("first"), col("second")

    def is_within_distance(gaps: list[Column]) -> Column:
        return sum(gap * gap for gap in gaps) <= chord_m * chord_m

    def has_neighbour(point: Column) -> Column:
        return exists(
            second.points,
            lambda other: is_within_distance(
                [point[axis] - other[axis] for axis in AXES]
            ),
        )

    box_gaps = [
        greatest(
            first.low[axis] - second.high[axis],
            second.low[axis] - first.high[axis],
            lit(0.0),
        )
        for axis in AXES
    ]
    return (
        pairs.filter(is_within_distance(box_gaps))
        .withColumn("linked", exists(first.points, has_neighbour))
        .filter(
            col("linked")
            | (greatest(first["size"], second["size"]) > _MAX_SAMPLE_POINTS)
        )
        .selectExpr(
            "first.home AS a",
            "second.home AS b",
            "first.cube AS cube_a",
            "second.cube AS cube_b",
            "linked",
        )
    )
