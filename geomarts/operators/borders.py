"""Point-in-polygon join for looking up time zones from their boundaries.

Uses ray casting: a point is inside a polygon if an eastward ray from it crosses the boundary an
odd number of times. Only edges at the point's latitude can be crossed, so edges are bucketed into
narrow latitude bands and each point is tested only against the edges in its own band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from geomarts.functions.geo import is_valid_position
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

# About 50 bytes per edge, so the broadcast stays near 50 MB.
MAX_BROADCAST_EDGES = 1_000_000

_BAND_DEGREES = 1 / 8
_STRIP_DEGREES = 2


def _band(lat: Column) -> Column:
    return floor(lat / _BAND_DEGREES)


def _strip(lon: Column) -> Column:
    return floor(lon / _STRIP_DEGREES)


def _extract_edges(borders: DataFrame) -> DataFrame:
    """Extract edges oriented south to north, so adjacent areas treat a shared edge identically."""
    ring = col("ring")
    edge_count = size(ring) - 1

    def build_edge(start: Column, end: Column) -> Column:
        endpoints = [
            struct(vertex["lat"].alias("y"), vertex["lon"].alias("x"))
            for vertex in (start, end)
        ]
        south = least(*endpoints)
        north = greatest(*endpoints)
        return struct(
            south["x"].alias("x0"),
            south["y"].alias("y0"),
            north["x"].alias("x1"),
            north["y"].alias("y1"),
        )

    edges = zip_with(
        F.slice(ring, 1, edge_count), F.slice(ring, 2, edge_count), build_edge
    )
    return borders.select("area_id", "timezone", explode(edges).alias("edge"))


def _areas_by_cell(borders: DataFrame) -> DataFrame:
    """Index areas by grid cell (latitude band, longitude strip), with their edges in that band."""
    edge = col("edge")
    return (
        _extract_edges(borders)
        .withColumn("_band", explode(sequence(_band(edge["y0"]), _band(edge["y1"]))))
        .groupBy("_band", "area_id", "timezone")
        .agg(
            collect_list(edge).alias("edges"),
            F.min(least(edge["x0"], edge["x1"])).alias("west"),
            F.max(greatest(edge["x0"], edge["x1"])).alias("east"),
        )
        .withColumn(
            "_strip", explode(sequence(_strip(col("west")), _strip(col("east"))))
        )
        .groupBy("_band", "_strip")
        .agg(
            sort_array(
                collect_list(struct("area_id", "timezone", "west", "east", "edges"))
            ).alias("_areas"),
            F.sum(size("edges")).alias("_edge_count"),
        )
    )


def _contains(area: Column, x: Column, y: Column) -> Column:
    def cross_product(edge: Column) -> Column:
        """Return a positive value if the point lies west of the edge's line, or zero if on it."""
        first_term = (edge["x1"] - edge["x0"]) * (y - edge["y0"])
        return first_term - (edge["y1"] - edge["y0"]) * (x - edge["x0"])

    def crosses_ray(edge: Column) -> Column:
        return (edge["y0"] <= y) & (y < edge["y1"]) & (cross_product(edge) > 0)

    def is_on_edge(edge: Column) -> Column:
        in_x_range = x.between(
            least(edge["x0"], edge["x1"]), greatest(edge["x0"], edge["x1"])
        )
        return (
            y.between(edge["y0"], edge["y1"]) & in_x_range & (cross_product(edge) == 0)
        )

    is_inside = size(F.filter(area["edges"], crosses_ray)) % 2 == 1
    return x.between(area["west"], area["east"]) & (
        is_inside | exists(area["edges"], is_on_edge)
    )


def timezone_by_border(
    points: DataFrame, borders: DataFrame, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Add ``area_id`` and ``timezone`` of the area containing each point, or null if there is none.

    Edges are straight lines in longitude and latitude, and points on an edge count as inside.
    Where areas overlap, the one with the smallest ``area_id`` is used.
    """
    cells = materialize(_areas_by_cell(borders), "border-cells")
    x = col(lon)
    y = col(lat)
    is_valid = is_valid_position(lat, lon)
    indexed_points = points.withColumns(
        {"_band": when(is_valid, _band(y)), "_strip": when(is_valid, _strip(x))}
    )
    join_keys = ["_band", "_strip"]
    if (cells.agg(F.sum("_edge_count")).first()[0] or 0) <= MAX_BROADCAST_EDGES:
        joined = indexed_points.join(broadcast(cells), join_keys, "left")
    else:
        joined = lookup_join(indexed_points, cells, join_keys, "left")
    containing_area = get(F.filter("_areas", lambda area: _contains(area, x, y)), 0)
    return joined.withColumn("_area", containing_area).select(
        *points.columns, "_area.area_id", "_area.timezone"
    )
