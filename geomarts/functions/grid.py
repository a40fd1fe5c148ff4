"""A global spatial grid of roughly square cells that turns distance joins into equi-joins.

Rows are latitude bands. Each band is split into as many columns as fit at its latitude, so cells
keep their size towards the poles. Columns wrap at the antimeridian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    when,
)

from geomarts.functions.geo import KM_PER_DEGREE

CELL_COLUMNS = ("cell_row", "cell_col")

# Pad the search radius by a millimetre so that no cell is missed due to floating-point error.
_TOLERANCE_KM = 1e-6


def _row_index(lat: Column, size_deg: Column) -> Column:
    return floor((lat + 90) / size_deg)


def _columns_in_row(size_deg: Column) -> Column:
    centre_lat = (col("cell_row") + 0.5) * size_deg - 90
    return greatest(lit(1), floor(360 * cos(radians(centre_lat)) / size_deg))


def _unwrapped_column(lon: Column, num_cols: Column) -> Column:
    return floor((lon + 180) / 360 * num_cols)


def with_cell(
    points: DataFrame, lat: str, lon: str, size_km: Column | float
) -> DataFrame:
    """Add the grid cell containing each point. Positions must be valid."""
    size_deg = lit(size_km / KM_PER_DEGREE)
    num_cols = _columns_in_row(size_deg)
    return points.withColumn("cell_row", _row_index(col(lat), size_deg)).withColumn(
        "cell_col", pmod(_unwrapped_column(col(lon), num_cols), num_cols)
    )


def with_cells_in_radius(
    points: DataFrame,
    lat: str,
    lon: str,
    size_km: Column | float,
    radius_km: Column | float,
) -> DataFrame:
    """Explode each point into one row per cell that may contain a position within ``radius_km``.

    Cells are unique per point. A cell size of twice the radius yields about four rows per point.
    """
    size_deg = lit(size_km / KM_PER_DEGREE)
    radius_deg = lit((radius_km + _TOLERANCE_KM) / KM_PER_DEGREE)
    latitude = col(lat)
    longitude = col(lon)
    num_cols = col("_columns")

    south = greatest(latitude - radius_deg, lit(-90))
    north = least(latitude + radius_deg, lit(90))
    sin_half_width = least(sin(radians(radius_deg)) / cos(radians(latitude)), lit(1))
    contains_pole = F.abs(latitude) + radius_deg >= 90
    half_width = when(contains_pole, 180.0).otherwise(F.degrees(asin(sin_half_width)))
    west = _unwrapped_column(longitude - col("_half_width"), num_cols)
    east = _unwrapped_column(longitude + col("_half_width"), num_cols)
    return (
        points.withColumn("_half_width", half_width)
        .withColumn(
            "cell_row",
            explode(sequence(_row_index(south, size_deg), _row_index(north, size_deg))),
        )
        .withColumn("_columns", _columns_in_row(size_deg))
        .withColumn(
            "cell_col", explode(sequence(west, least(east, west + num_cols - 1)))
        )
        .withColumn("cell_col", pmod("cell_col", num_cols))
        .drop("_half_width", "_columns")
    )


def z_order(lat: str, lon: str) -> Column:
    """Return a position's Z-order (Morton) code. Close codes usually mean nearby positions."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return conv(F.bin(floor(degrees / 360 * 2**29)), 4, 10).cast("bigint")

    return 2 * spread_bits(col(lat) + 90) + spread_bits(col(lon) + 180)
