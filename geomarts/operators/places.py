"""Reverse geocoding: nearest city, second-nearest city and time zone lookups."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    sort_array,
    struct,
    transform,
)

from geomarts.operators.nearest import Sites, with_candidates, with_nearest
from geomarts.schemas import CITY_FIELDS


@functools.lru_cache(maxsize=8)
def _city_sites(cities: DataFrame) -> Sites:
    """Return ``Sites`` cached per DataFrame, so a streaming query builds the index only once."""
    return Sites(cities.select(*CITY_FIELDS), "city", "city_lat", "city_lon")


def nearest_city(
    points: DataFrame,
    cities: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    how: str = "left",
) -> DataFrame:
    """Add the nearest city's columns and ``distance_km``, with no distance limit.

    Cities without a name or a valid centre are ignored, and ties are broken by name, ascending.
    A point without a valid position gets nulls, or is dropped with ``how="inner"``.
    """
    return with_nearest(points, _city_sites(cities), lat, lon, how)


def city_distances(
    points: DataFrame, cities: DataFrame, k: int, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Add ``cities``: the ``k`` nearest cities as ``(distance_km, city)``, sorted by distance.

    Cities are deduplicated by name, keeping the nearest centre.
    """

    def to_city_distance(candidate: Column) -> Column:
        distance = candidate["distance_km"]
        city = candidate["site"]["city"]
        return struct(distance.alias("distance_km"), city.alias("city"))

    def is_first_occurrence(entry: Column, index: Column) -> Column:
        return array_position(col("_ranked.city"), entry["city"]) == index + 1

    return (
        with_candidates(points, _city_sites(cities), lat, lon, k)
        .withColumn("_ranked", sort_array(transform("candidates", to_city_distance)))
        .withColumn("cities", F.slice(F.filter("_ranked", is_first_occurrence), 1, k))
        .drop("candidates", "_ranked")
    )


def nearest_two_cities(points: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the two nearest cities and their distances, which show how ambiguous the match is."""
    first, second = col("_first"), col("_second")
    other_cities = F.filter(
        "candidates", lambda x: x["site"]["city"] != first["site"]["city"]
    )
    return (
        with_candidates(points, _city_sites(cities), "lat", "lon", k=2)
        .withColumn("_first", array_min("candidates"))
        .withColumn("_second", array_min(other_cities))
        .select(
            *points.columns,
            first["site"]["city"].alias("city"),
            first["distance_km"].alias("distance_km"),
            second["site"]["city"].alias("second_city"),
            second["distance_km"].alias("second_km"),
        )
    )


def assign_timezone(
    points: DataFrame, anchors: DataFrame, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Add ``anchor_id`` and ``timezone`` from the nearest anchor with a known time zone.

    Every valid position gets a time zone, even at sea, but it can be wrong near a zone boundary.
    ``borders.timezone_by_border`` is exact wherever boundary polygons are available.
    """
    valid_anchors = anchors.filter(col("timezone").isNotNull()).select(
        "anchor_id",
        "timezone",
        col("lat").alias("anchor_lat"),
        col("lon").alias("anchor_lon"),
    )
    matched = with_nearest(
        points, Sites(valid_anchors, "anchor_id", "anchor_lat", "anchor_lon"), lat, lon
    )
    return matched.select(*points.columns, "anchor_id", "timezone")
