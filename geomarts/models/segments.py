"""Segment users by their messaging and travel activity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from geomarts.models.kmeans import (
    cluster_means,
    fit_centres,
    squared_distances_sql,
    with_cluster,
)
from geomarts.models.storage import read_parameters, write_parameters

SEGMENTS = 5
FEATURES = ("messages", "active_days", "city_count", "total_km")
_RESTARTS = 6
_MIN_STDDEV = 1e-12


def _standardise_features(profiles: DataFrame, scaling: list[Row]) -> DataFrame:
    return profiles.withColumns(
        {
            name: (log1p(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
            for name, mean, stddev in scaling
        }
    )


def train_segments(
    profiles: DataFrame, path: str, num_segments: int = SEGMENTS, seed: int = 0
) -> None:
    """Fit and store the feature scaling parameters and each segment's centre and mean.

    ``profiles`` is the result of ``travel.mobility_profile``, and is read several times.
    """
    spark = profiles.sparkSession
    means, stddevs = profiles.agg(
        array(*(coalesce(avg(log1p(name)), lit(0.0)) for name in FEATURES)),
        array(*(coalesce(stddev_pop(log1p(name)), lit(0.0)) for name in FEATURES)),
    ).first()
    scaling = {"feature": FEATURES, "mean": means, "deviation": stddevs}
    points = _standardise_features(
        profiles, write_parameters(spark, f"{path}/scaling", scaling).collect()
    )

    centres = fit_centres(
        points, FEATURES, num_segments, 0.01, range(seed, seed + _RESTARTS)
    )
    centres = centres[np.argsort(centres.sum(axis=1))]
    segment_means, _, _ = cluster_means(points, FEATURES, centres)
    parameters = {"segment": np.arange(1, len(centres) + 1, dtype=np.int32)}
    for prefix, matrix in (("centre", centres), ("mean", segment_means)):
        parameters |= {
            f"{prefix}_{name}": values for name, values in zip(FEATURES, matrix.T)
        }
    write_parameters(spark, f"{path}/segments", parameters)


def assign_segments(profiles: DataFrame, path: str) -> DataFrame:
    """Return each user's segment (1 is the least active) and distance from the segment mean."""
    spark = profiles.sparkSession
    segments = read_parameters(spark, f"{path}/segments")

    def build_matrix(prefix: str) -> np.ndarray:
        return np.array(
            [[row[f"{prefix}_{name}"] for name in FEATURES] for row in segments]
        )

    points = _standardise_features(profiles, read_parameters(spark, f"{path}/scaling"))
    squared_distance = element_at(
        expr(squared_distances_sql(FEATURES, build_matrix("mean"))), col("cluster")
    )
    return with_cluster(points, FEATURES, build_matrix("centre")).select(
        "user_id",
        col("cluster").alias("segment"),
        sqrt(squared_distance).alias("distance"),
    )
