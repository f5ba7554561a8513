"""Exact nearest-neighbour search on the globe, with no distance limit and no cross join.

Sites are indexed in a hierarchical 3D grid over the unit sphere. Each query location traverses it
level by level, pruning bounding boxes that cannot contain a site as close as the best found so far.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    expr,
    floor,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from shelftally.operators.joins import materialize_lookup, repartition_across_tasks
from shelftally.operators.proximity import EARTH_RADIUS_KM
from shelftally.sinks.scratch import materialize, materialize_with_metrics

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_SITES_PER_LEAF = 16
# Boxes are smaller than a millimetre at this depth.
_MAX_DEPTH = 18


def with_nearest_site(
    locations: DataFrame, sites: DataFrame, id_col: str, tolerance_km: float = 1e-6
) -> DataFrame:
    """Add the nearest site's `id_col` and great-circle distance (`km`) to each location.

    Locations must be distinct, and both inputs need valid `lat` and `lon` columns. Sites within
    `tolerance_km` of the minimum distance are tied, and ties are broken by lowest ID. Returns no
    rows if `sites` is empty.
    """
    sites = materialize(
        sites.groupBy(_unit_vector().alias("site")).agg(F.min(id_col).alias(id_col))
    )
    window = Window.partitionBy("lat", "lon")
    frontier = repartition_across_tasks(locations, "lat", "lon").withColumns(
        {"point": _unit_vector(), "box": _box_id(depth=0)}
    )
    for depth in range(1, _MAX_DEPTH + 1):
        boxes, metrics = materialize_with_metrics(
            _build_bounding_boxes(sites, depth), sites=F.max("sites")
        )
        children = frontier.withColumnRenamed("box", "parent").join(
            materialize_lookup(boxes), "parent"
        )
        radius = (
            F.min(_vector_norm("point.{0} - example.{0}")).over(window)
            + 2 * tolerance_km / EARTH_RADIUS_KM
        )
        box_distance = _vector_norm(
            "greatest(low.{0} - point.{0}, point.{0} - high.{0}, 0)"
        )
        frontier = (
            children.withColumn("reach", radius)
            .filter(box_distance <= col("reach"))
            .select(frontier.columns)
        )
        if (metrics["sites"] or 0) <= _SITES_PER_LEAF:
            break

    km = (
        2
        * EARTH_RADIUS_KM
        * atan2(
            _vector_norm("point.{0} - site.{0}"), _vector_norm("point.{0} + site.{0}")
        )
    )
    candidates = frontier.join(
        materialize_lookup(sites.withColumn("box", _box_id(depth))), "box"
    ).withColumn("km", km)
    tied = candidates.withColumn("least", F.min("km").over(window)).filter(
        col("km") <= col("least") + tolerance_km
    )
    nearest = tied.withColumn("winner", F.min(id_col).over(window)).filter(
        col(id_col) == col("winner")
    )
    return nearest.select(*locations.columns, id_col, "km")


def _build_bounding_boxes(sites: DataFrame, depth: int) -> DataFrame:
    return sites.groupBy(
        _box_id(depth - 1).alias("parent"), _box_id(depth).alias("box")
    ).agg(
        struct(*[F.min(f"site.{axis}").alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(f"site.{axis}").alias(axis) for axis in _AXES]).alias("high"),
        F.min("site").alias("example"),
        count("*").alias("sites"),
    )


def _box_id(depth: int) -> Column:
    """Return the ID of the box containing `site` at the given depth. Depth 0 has a single root box."""
    indices = [
        (
            floor(col("site")[axis] * float(_SPLIT_FACTOR ** (depth - 1)))
            if depth
            else lit(0)
        )
        for axis in _AXES
    ]
    return struct(
        *[index.cast("long").alias(axis) for index, axis in zip(indices, _AXES)]
    )


def _unit_vector() -> Column:
    lat, lon = radians("lat"), radians("lon")
    components = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return struct(
        *[component.alias(axis) for component, axis in zip(components, _AXES)]
    )


def _vector_norm(component: str) -> Column:
    """Return the Euclidean norm of a vector, given a SQL template for its component along each axis."""
    return sqrt(
        expr(
            " + ".join(f"({component}) * ({component})".format(axis) for axis in _AXES)
        )
    )
