"""User hotspot detection with exact DBSCAN, without enumerating all pairs in dense regions.

Space is partitioned into voxels small enough that all users in a voxel are neighbours. A voxel
with enough users therefore contains only core points and is treated as one group; elsewhere, each
distinct position (``spot``) is its own group. A group is counted in bulk if its bounding box lies
entirely within a point's radius. Only boxes that cross the radius boundary are refined further.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    collect_set,
    count,
    degrees,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from geomarts.functions.geo import EARTH_RADIUS_KM, distance_km, cartesian_coordinates
from geomarts.operators.components import connected_components
from geomarts.operators.proximity import as_other, join_within, user_positions
from geomarts.operators.skew import dimension_join, lookup_join
from geomarts.sources.scratch import materialize

# Boxes are split four ways along each axis until they hold about this many distinct positions.
SPOTS_PER_BOX = 64
_AXES = ("x", "y", "z")
_EPSILON_KM = 1e-9


def _voxel_columns(side_km: float) -> list[Column]:
    return [floor(col(axis) / side_km).alias(f"cube_{axis}") for axis in _AXES]


def _aggregate_positions(
    users: DataFrame, side_km: float, min_neighbours: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct position, with its user count and group.

    Positions and groups are each identified by their smallest user id.
    """
    points = (
        users.groupBy(*keys, "lat", "lon")
        .agg(count("*").alias("users"), F.min("user_id").alias("spot"))
        .withColumns(cartesian_coordinates("lat", "lon"))
        .withColumn("cube", struct(*keys, *_voxel_columns(side_km)))
    )
    dense_voxels = (
        points.groupBy("cube")
        .agg(F.sum("users").alias("inside"), F.min("spot").alias("first_spot"))
        .filter(col("inside") > min_neighbours)
    )
    group = coalesce("first_spot", "spot").alias("group")
    return lookup_join(points, dense_voxels, ["cube"], "left").select(
        *keys, "spot", "lat", "lon", *_AXES, "users", group
    )


def _compute_bounding_boxes(points: DataFrame, *keys: Column | str) -> DataFrame:
    low = [F.min(axis).alias(f"low_{axis}") for axis in _AXES]
    high = [F.max(axis).alias(f"high_{axis}") for axis in _AXES]
    return points.groupBy(*keys).agg(F.sum("users").alias("users"), *low, *high)


def _with_box_centre(boxes: DataFrame) -> DataFrame:
    x, y, z = ((col(f"low_{axis}") + col(f"high_{axis}")) / 2 for axis in _AXES)
    return boxes.withColumns(
        {"lat": degrees(atan2(z, hypot(x, y))), "lon": degrees(atan2(y, x))}
    )


def _classify_boxes(candidates: DataFrame, chord_km: float) -> DataFrame:
    """Drop boxes entirely outside a point's radius, and flag those entirely inside as ``whole``."""
    gaps = [
        (col(f"other_low_{axis}") - col(axis), col(axis) - col(f"other_high_{axis}"))
        for axis in _AXES
    ]
    min_distance = sqrt(
        sum(greatest(below, above, lit(0.0)) ** 2 for below, above in gaps)
    )
    max_distance = sqrt(sum(least(below, above) ** 2 for below, above in gaps))
    classified = candidates.filter(min_distance <= chord_km + _EPSILON_KM).select(
        "spot",
        "lat",
        "lon",
        *_AXES,
        "other_group",
        "other_users",
        col("other_box").alias("parent"),
        (max_distance <= chord_km - _EPSILON_KM).alias("whole"),
    )
    return materialize(classified, "boxes-in-reach")


def _count_users_within_radius(
    points: DataFrame, radius_km: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Return partial user counts as rows of ``spot``, ``other_group`` and ``other_users``.

    Each user within a point's radius is counted exactly once for that point.
    """
    chord_km = _chord_km(radius_km)

    def box_key(depth: int) -> Column:
        return struct("group", *_voxel_columns(_voxel_side_km(chord_km) / 4**depth))

    def filter_partial(classified: DataFrame) -> DataFrame:
        return classified.filter(~col("whole")).drop(
            "other_group", "other_users", "whole"
        )

    max_group_size = points.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    max_depth = max(0, math.ceil(math.log(max_group_size / SPOTS_PER_BOX, 16)))

    # A group spans at most one radius, so its centre is within half a radius of all its points.
    groups = _with_box_centre(
        _compute_bounding_boxes(points, *keys, "group", box_key(0).alias("box"))
    )
    levels = [
        _classify_boxes(join_within(points, groups, 1.6 * radius_km, keys), chord_km)
    ]
    for depth in range(max_depth):
        children = _compute_bounding_boxes(
            points,
            "group",
            box_key(depth).alias("parent"),
            box_key(depth + 1).alias("box"),
        )
        candidates = lookup_join(
            filter_partial(levels[-1]), as_other(children, ["parent"]), ["parent"]
        )
        levels.append(_classify_boxes(candidates, chord_km))
    leaf_points = as_other(points.withColumn("parent", box_key(max_depth)), ["parent"])
    point_matches = lookup_join(
        filter_partial(levels[-1]), leaf_points, ["parent"]
    ).filter(distance_km("lat", "lon", "other_lat", "other_lon") <= radius_km)
    matches = [point_matches, *(level.filter("whole") for level in levels)]
    columns = ("spot", "other_group", "other_users")
    return functools.reduce(
        DataFrame.unionByName, (df.select(*columns) for df in matches)
    )


def _voxel_side_km(chord_km: float) -> float:
    return (chord_km - _EPSILON_KM) / math.sqrt(3)


def _chord_km(radius_km: float) -> float:
    if not 0 < radius_km <= 1000:
        raise ValueError(f"the radius must be above 0 and at most 1000 km: {radius_km}")
    return 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))


def count_near_pairs(
    users: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Count the ``pairs`` of users within ``radius_km`` of each other, grouped by ``keys``."""
    points = materialize(
        _aggregate_positions(users, _voxel_side_km(_chord_km(radius_km)), 0, keys),
        "spots",
    )
    by_point = _count_users_within_radius(points, radius_km, keys).groupBy("spot")
    counts = by_point.agg(F.sum("other_users").alias("near")).join(points, "spot")
    return counts.groupBy(*keys).agg(
        expr("sum(users * (near - 1)) div 2").alias("pairs")
    )


def user_hotspots(
    latest_locations: DataFrame, radius_km: float = 1.0, min_neighbours: int = 4
) -> DataFrame:
    """Return each user's neighbour count, DBSCAN ``role`` and ``hotspot_id``.

    A ``core`` user has at least ``min_neighbours`` other users within the radius. Each connected
    component of core users is a hotspot, identified by its smallest core user id. A ``border``
    user gets the smallest hotspot id among its core neighbours; all other users are ``noise``.
    ``latest_locations`` is scanned several times.
    """
    users = user_positions(latest_locations)
    points = materialize(
        _aggregate_positions(
            users, _voxel_side_km(_chord_km(radius_km)), min_neighbours
        ),
        "spots",
    )

    # A point's radius covers a limited number of voxels, which bounds the size of near_groups.
    neighbourhoods = materialize(
        _count_users_within_radius(points, radius_km)
        .groupBy("spot")
        .agg(
            (F.sum("other_users") - 1).alias("near_users"),
            collect_set("other_group").alias("near_groups"),
        )
        .join(points.select("spot", "lat", "lon", "group"), "spot"),
        "surroundings",
    )
    is_core = col("near_users") >= min_neighbours
    core_groups = neighbourhoods.filter(is_core & (col("spot") == col("group")))
    nearby_groups = neighbourhoods.withColumn("node", explode("near_groups")).drop(
        "near_groups"
    )
    core_nodes = core_groups.select(col("group").alias("node"))
    nearby_cores = dimension_join(nearby_groups, core_nodes, ["node"], "left_semi")
    components = connected_components(
        nearby_cores.filter(is_core).select("group", "node")
    )
    hotspots = (
        dimension_join(nearby_cores, components, ["node"], "left")
        .groupBy("spot")
        .agg(F.min(coalesce("component", "node")).alias("hotspot_id"))
    )
    role = (
        when(is_core, "core")
        .when(col("hotspot_id").isNull(), "noise")
        .otherwise("border")
    )
    point_labels = neighbourhoods.join(hotspots, "spot", "left").select(
        "lat", "lon", "near_users", role.alias("role"), "hotspot_id"
    )
    return lookup_join(users, point_labels, ["lat", "lon"]).drop("lat", "lon")
