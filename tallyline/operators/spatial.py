"""Exact geospatial neighbour searches that scale near-linearly regardless of point density.

Both operators take a DataFrame with a unique ``id`` and a ``position`` from `tallyline.functions.geo`, and
use grids of cubic cells that are refined in dense regions.
"""

import math
from itertools import count as counting
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    greatest,
    lit,
    rint,
    shiftright,
    sqrt,
    struct,
    when,
)

from tallyline.functions.geo import AXES, EARTH_RADIUS_KM, chord_distance, arc_to_chord
from tallyline.operators.graph import connected_components
from tallyline.operators.ranking import top_n_per_group
from tallyline.operators.skew import salted_join
from tallyline.sources.scratch import checkpoint, materialize

_RADIUS_HALVINGS = 30
_POINTS_PER_BOX = 16
_BITS_PER_AXIS = 21


def nearest_neighbours(points: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return ``id`` and ``neighbour`` for each point's ``k`` nearest neighbours within ``max_km``.

    Ties go to the smaller id. Each position uses a search radius just large enough to guarantee enough
    neighbours. Positions with large radii are therefore sparse, and each point is compared with a bounded
    number of them per radius.
    """
    points = checkpoint(points)
    k_with_self = k + 1
    # Among points at the same position, only those with the smallest ids can be selected as neighbours.
    candidates = top_n_per_group(points, ["position"], ["id"], k_with_self).drop("pos")
    queries = checkpoint(
        _compute_search_radii(candidates, k_with_self, arc_to_chord(max_km))
    )
    radii = queries.agg(collect_set("radius")).scalar()

    # A search sphere overlaps at most two cells per axis when the cell side equals its diameter.
    side = col("radius") * 2
    position = col("position")
    other = col("other")
    min_corner = struct(
        *((position[axis] - col("radius")).alias(axis) for axis in AXES)
    )
    probes = _explode_cell_offsets(queries, _grid_cell(min_corner, side), range(2))
    targets = candidates.select(
        col("id").alias("neighbour"), position.alias("other"), radii.alias("radius")
    )
    targets = checkpoint(
        targets.withColumn("radius", explode("radius")).withColumn(
            "cube", _grid_cell(other, side)
        )
    )

    # Round distances to the micrometre so that floating-point error does not break ties.
    chord = chord_distance(position, other)
    within_radius = salted_join(targets, probes, ["radius", "cube"]).filter(
        chord <= col("radius")
    )
    distances = within_radius.select(
        "position", "neighbour", rint(chord * 1e9).alias("distance")
    )
    nearest = top_n_per_group(
        distances, ["position"], ["distance", "neighbour"], k_with_self
    )
    neighbours = salted_join(points, nearest, "position").filter(
        col("id") != col("neighbour")
    )
    return top_n_per_group(neighbours, ["id"], ["pos"], k).select("id", "neighbour")


def _compute_search_radii(
    candidates: DataFrame, min_points: int, max_radius: float
) -> DataFrame:
    """For each position, halve ``max_radius`` while a cell within that radius still contains ``min_points`` points."""
    radii = [max_radius / 2**halvings for halvings in range(_RADIUS_HALVINGS)]
    cells = candidates.select("position", explode(lit(radii)).alias("radius"))
    cells = checkpoint(
        cells.withColumn(
            "cube", _grid_cell(col("position"), _cell_side_for_diagonal(col("radius")))
        )
    )
    with_counts = salted_join(
        cells, cells.groupBy("radius", "cube").count(), ["radius", "cube"]
    )
    sufficient_radius = when(col("count") >= min_points, col("radius")).otherwise(
        max_radius
    )
    return with_counts.groupBy("position").agg(F.min(sufficient_radius).alias("radius"))


def cluster_by_distance(points: DataFrame, max_km: float) -> DataFrame:
    """Return ``id`` and an opaque ``group`` shared by points connected through hops of at most ``max_km``.

    Cells are small enough that all points in a cell are linked without being compared. The problem reduces
    to finding which nearby cells are linked and computing the connected components of that much smaller graph.
    """
    max_chord = arc_to_chord(max_km)
    side = _cell_side_for_diagonal(max_chord)
    if side * 2 ** (_BITS_PER_AXIS - 1) <= EARTH_RADIUS_KM:
        raise ValueError("max_km must be at least 0.011")
    indexed = checkpoint(
        points.withColumn("node", _cell_node_id(_grid_cell(col("position"), side)))
    )
    components = connected_components(
        _find_linked_cells(
            indexed.select("position", "node").distinct(), side, max_chord
        )
    )
    cluster_id = struct(
        "component", when(col("component").isNull(), col("node")).alias("lone_cube")
    )
    return salted_join(indexed, components, "node", "left").select(
        "id", cluster_id.alias("group")
    )


def _find_linked_cells(
    positions: DataFrame, side: float, max_chord: float
) -> DataFrame:
    """Return the node pairs ``a``, ``b`` whose cells contain points within ``max_chord`` of each other.

    A few points from each cell are compared. If no link is found, but more points remain and the bounding
    boxes are close enough, both cells are split into octants and the check is repeated on those.
    """
    boxes = _compute_bounding_boxes(positions, side)
    # max_chord is less than two cell sides, so linked cells have the same or adjacent parents.
    adjacent = _explode_cell_offsets(
        boxes.toDF("parent", "one"), col("parent"), range(-1, 2)
    )
    pairs = adjacent.join(boxes.toDF("cube", "two"), "cube").filter(
        col("one.node") < col("two.node")
    )

    box_a, box_b = col("one"), col("two")
    is_close = _box_distance(box_a, box_b) <= max_chord
    is_linked = exists(
        box_a.points,
        lambda p: exists(box_b.points, lambda q: chord_distance(p, q) <= max_chord),
    )
    has_more = greatest(box_a.size, box_b.size) > _POINTS_PER_BOX
    edges = None
    for depth in counting(1):
        comparisons = pairs.filter(is_close).select(
            box_a.node, box_b.node, box_a.cube, box_b.cube, is_linked, has_more
        )
        comparisons = materialize(
            comparisons.toDF("a", "b", "cube_a", "cube_b", "linked", "has_more")
        )
        new_edges = comparisons.filter("linked").select("a", "b")
        edges = new_edges if edges is None else edges.union(new_edges)
        unresolved = comparisons.filter("has_more").join(new_edges, ["a", "b"], "anti")
        if unresolved.isEmpty():
            return edges
        boxes = _compute_bounding_boxes(positions, side / 2**depth)
        pairs = unresolved.join(boxes.toDF("cube_a", "one"), "cube_a").join(
            boxes.toDF("cube_b", "two"), "cube_b"
        )


def _compute_bounding_boxes(positions: DataFrame, side: float) -> DataFrame:
    """Return each non-empty cell's ``parent`` cell (twice the side length) and a ``box`` summarising its points."""
    cells = positions.withColumn("cube", _grid_cell(col("position"), side))
    bounds = cells.groupBy("cube").agg(
        F.min("node").alias("node"),
        F.count("*").alias("size"),
        struct(*(F.min(f"position.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"position.{axis}").alias(axis) for axis in AXES)).alias("high"),
    )
    sample_points = top_n_per_group(cells, ["cube"], ["position"], _POINTS_PER_BOX)
    boxes = bounds.join(
        sample_points.groupBy("cube").agg(collect_list("position").alias("points")),
        "cube",
    )
    parent = struct(*(shiftright(f"cube.{axis}", 1).alias(axis) for axis in AXES))
    return checkpoint(
        boxes.select(parent.alias("parent"), struct(*boxes.columns).alias("box"))
    )


def _box_distance(left: Column, right: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    gaps = [
        greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            lit(0.0),
        )
        for axis in AXES
    ]
    return sqrt(sum(gap * gap for gap in gaps))


def _cell_side_for_diagonal(diagonal: float | Column) -> float | Column:
    """Return a side length that keeps all points in a cell less than ``diagonal`` apart, with a safety margin."""
    return diagonal * (0.999 / math.sqrt(3))


def _grid_cell(position: Column, side: float | Column) -> Column:
    return struct(*(floor(position[axis] / side).alias(axis) for axis in AXES))


def _cell_node_id(cell: Column) -> Column:
    return sum(cell[axis] * 2 ** (_BITS_PER_AXIS * i) for i, axis in enumerate(AXES))


def _explode_cell_offsets(
    df: DataFrame, cell: Column, axis_offsets: range
) -> DataFrame:
    """Emit one row per cell obtained by shifting ``cell`` by one of ``axis_offsets`` along each axis."""
    offsets = lit([list(offset) for offset in product(axis_offsets, repeat=len(AXES))])
    shifted_cell = struct(
        *((cell[axis] + col("shift")[i]).alias(axis) for i, axis in enumerate(AXES))
    )
    return (
        df.withColumn("shift", explode(offsets))
        .withColumn("cube", shifted_cell)
        .drop("shift")
    )
