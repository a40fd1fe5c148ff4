"""Geometry on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asin, cos, floor, lit, nanvl, radians, sin, sqrt, when

from geomarts.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both coordinates are non-null and in range. Never returns null; NaN is invalid."""
    lat, lon = as_column(lat), as_column(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90, 90)
        & lon.between(-180, 180)
    )


def half_chord(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return half the chord length between two positions on the unit sphere."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    return sqrt(
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )


def distance_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance between two valid positions, or null if either is null."""
    half_angle = asin(half_chord(lat1, lon1, lat2, lon2))
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(half_angle, lit(math.pi / 2))


def km_to_rounded_metres(km: ColumnOrName) -> Column:
    """Convert kilometres to whole metres, rounding half up."""
    return floor(as_column(km) * 1000 + 0.5)


def with_distance_km(
    df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str
) -> DataFrame:
    """Add ``distance_km`` between two positions; null unless both are valid."""
    both_valid = is_valid_position(lat1, lon1) & is_valid_position(lat2, lon2)
    return df.withColumn(
        "distance_km", when(both_valid, distance_km(lat1, lon1, lat2, lon2))
    )


def cartesian_coordinates(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in kilometres."""
    lat, lon = radians(lat), radians(lon)
    axis_distance = EARTH_RADIUS_KM * cos(lat)
    return {
        "x": axis_distance * cos(lon),
        "y": axis_distance * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert positions to a matrix with one 3D unit vector per row."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
