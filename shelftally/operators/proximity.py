"""Single-linkage clustering of geographic locations by great-circle distance.

Locations are converted to 3D Cartesian points, so the date line and the poles need no special
handling. Points are bucketed into cubic cells whose diagonal equals the distance threshold, so all
points in a cell are linked without pairwise comparison. Two nearby cells are linked by any one pair
within the threshold. The search for that pair uses bounding boxes, subdividing only unresolved ones.
"""

import math
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sin,
    struct,
)

from shelftally.operators.components import connected_components
from shelftally.operators.joins import join_summary, union_all
from shelftally.sinks.scratch import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Distances are in units of the cell edge length, so the threshold is a unit cube's diagonal.
_SQUARED_LINK_DISTANCE = 3.0
_SPLIT_FACTOR = 4
_BITS_PER_AXIS = 21
_AXIS_WEIGHTS = (1 << 2 * _BITS_PER_AXIS, 1 << _BITS_PER_AXIS, 1)


def with_cluster(locations: DataFrame, max_distance_km: float) -> DataFrame:
    """Add a `cluster` id identifying each group of rows connected by hops of at most `max_distance_km`.

    `locations` must have valid `lat` and `lon` columns. The result is exact.
    """
    with_cells = locations.withColumn(
        "_point", _to_cartesian(max_distance_km)
    ).withColumn("_cell", _cell_id("_point"))
    points = with_cells.select(col("_cell").alias("cell"), col("_point").alias("point"))
    cells = materialize(_build_bounding_boxes(points, depth=0))
    components = connected_components(_find_linked_cells(points, cells)).toDF(
        "cell", "component"
    )
    clusters = cells.join(components, "cell", "left").select(
        col("cell").alias("_cell"),
        col("points").alias("_points"),
        coalesce("component", "cell").alias("cluster"),
    )
    return join_summary(with_cells, clusters, ["_cell"], weight="_points").select(
        *locations.columns, "cluster"
    )


def _to_cartesian(max_distance_km: float) -> Column:
    if not 0.02 <= max_distance_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(
            "the reach must lie between 20 metres and half the way round the globe"
        )
    chord = 2 * math.sin(max_distance_km / EARTH_RADIUS_KM / 2)
    radius = math.sqrt(_SQUARED_LINK_DISTANCE) / chord
    lat, lon = radians("lat"), radians("lon")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        *[(radius * coord).alias(axis) for axis, coord in zip(_AXES, unit_vector)]
    )


def _cell_id(point_col: str) -> Column:
    return sum(
        floor(col(point_col)[axis]) * weight
        for axis, weight in zip(_AXES, _AXIS_WEIGHTS)
    )


def _box_id(point_col: str, depth: int) -> Column:
    return struct(
        *[
            floor(col(point_col)[axis] * float(_SPLIT_FACTOR**depth)).alias(axis)
            for axis in _AXES
        ]
    )


def _build_bounding_boxes(points: DataFrame, depth: int) -> DataFrame:
    """Return the non-empty boxes after `depth` subdivisions, each with its `extent` and an `example` point."""
    extent = struct(
        struct(*[F.min(f"point.{axis}").alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(f"point.{axis}").alias(axis) for axis in _AXES]).alias("high"),
        F.min("point").alias("example"),
    )
    return points.groupBy("cell", _box_id("point", depth).alias("box")).agg(
        extent.alias("extent"), F.count("*").alias("points")
    )


def _suffix_columns(boxes: DataFrame, suffix: str) -> DataFrame:
    return boxes.toDF(*[f"{name}_{suffix}" for name in boxes.columns])


def _find_linked_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cell pairs `(a, b)` with at least one pair of points within the distance threshold."""
    offsets = (
        sum(map(math.prod, zip(delta, _AXIS_WEIGHTS)))
        for delta in product(range(-2, 3), repeat=3)
    )
    positive_offsets = explode(
        array(*[lit(offset).cast("long") for offset in offsets if offset > 0])
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
    pairs = (
        _suffix_columns(cells, "a")
        .withColumn("offset", positive_offsets)
        .withColumn("cell_b", col("cell_a") + col("offset"))
        .join(_suffix_columns(cells, "b").hint("merge"), "cell_b")
    )
    edges = []
    for depth in count(1):
        candidates = materialize(_prune_and_link_pairs(pairs))
        edges.append(candidates.filter("linked").select("cell_a", "cell_b"))
        unresolved = candidates.join(edges[-1], ["cell_a", "cell_b"], "left_anti")
        if unresolved.isEmpty():
            break
        child_boxes = _build_bounding_boxes(points, depth).withColumn(
            "parent", _box_id("extent.example", depth - 1)
        )
        pairs = (
            unresolved.select(
                col("box_a").alias("parent_a"), col("box_b").alias("parent_b")
            )
            .join(_suffix_columns(child_boxes, "a"), "parent_a")
            .join(_suffix_columns(child_boxes, "b"), "parent_b")
        )
    return union_all(edges).toDF("a", "b")


def _prune_and_link_pairs(pairs: DataFrame) -> DataFrame:
    """Drop box pairs beyond the distance threshold and set `linked` where the example points are within it.

    The two checks are equivalent for single-point boxes, which guarantees that subdivision terminates.
    """
    a, b = col("extent_a"), col("extent_b")
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in _AXES
    ]
    deltas = [a["example"][axis] - b["example"][axis] for axis in _AXES]
    is_linked = sum(delta * delta for delta in deltas) <= _SQUARED_LINK_DISTANCE
    candidates = pairs.filter(sum(gap * gap for gap in gaps) <= _SQUARED_LINK_DISTANCE)
    return candidates.select(
        "cell_a", "cell_b", "box_a", "box_b", is_linked.alias("linked")
    )
