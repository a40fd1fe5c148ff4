"""Learn zone centres from user locations, as an alternative to the manually curated directory."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, desc

from geomarts.functions.geo import EARTH_RADIUS_KM, cartesian_coordinates
from geomarts.models.kmeans import cluster_means, fit_centres
from geomarts.models.storage import write_parameters
from geomarts.operators.nearest import Sites, with_nearest
from geomarts.sources.marts import read_mart

ZONES = 24
_AXES = ("x", "y", "z")
# Convergence threshold: stop when an update would lower the cost by less than this fraction.
_MIN_IMPROVEMENT = 0.005
_EPSILON_KM2 = 1e-9


def _project_onto_sphere(means: np.ndarray) -> np.ndarray:
    """Project cluster means onto the Earth's surface, giving the lowest-cost centres on it."""
    # A mean at the Earth's centre has the same cost for every surface point, so pick any.
    means = np.where(means.any(axis=1, keepdims=True), means, [1.0, 0.0, 0.0])
    return EARTH_RADIUS_KM * means / np.linalg.norm(means, axis=1, keepdims=True)


def _run_spherical_kmeans(
    points: DataFrame, initial_centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm with centres constrained to the sphere. Return the cost and centres."""
    centres = _project_onto_sphere(initial_centres)
    while True:
        means, sizes, cost = cluster_means(points, _AXES, centres)
        new_centres = _project_onto_sphere(means)
        improvement = sizes @ ((centres - means) ** 2 - (new_centres - means) ** 2).sum(
            axis=1
        )
        if improvement <= _MIN_IMPROVEMENT * cost + _EPSILON_KM2:
            return cost, centres[sizes > 0]
        centres = new_centres


def train_zones(
    latest_locations: DataFrame, path: str, num_zones: int = ZONES, seed: int = 0
) -> None:
    """Fit and store zone centres by minimising users' squared Euclidean distances to them.

    Tries two initialisations, k-means centres and the user centroids of the largest cities, and
    keeps the lower-cost result, so the zones never fit worse than those cities.
    ``latest_locations`` is read several times.
    """
    points = latest_locations.withColumns(cartesian_coordinates("user_lat", "user_lon"))
    largest_cities = (
        points.groupBy("act_city")
        .agg(count("*").alias("users"), *(avg(axis).alias(axis) for axis in _AXES))
        .orderBy(desc("users"), "act_city")
        .limit(num_zones)
    )
    initialisations = [
        np.array(largest_cities.select(*_AXES).collect()).reshape(-1, 3),
        fit_centres(points, _AXES, num_zones, tolerance=1.0, seeds=[seed]),
    ]
    _, centres = min(
        (_run_spherical_kmeans(points, init) for init in initialisations),
        key=lambda result: result[0],
    )
    x, y, z = centres[np.lexsort(centres.T)].T
    parameters = {
        "zone_no": np.arange(1, len(centres) + 1, dtype=np.int32),
        "centre_lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
        "centre_lon": np.degrees(np.arctan2(y, x)),
    }
    write_parameters(latest_locations.sparkSession, path, parameters)


def assign_zones(latest_locations: DataFrame, path: str) -> DataFrame:
    """Assign each user to the nearest stored centre. Zones are numbered from south to north."""
    centres = Sites(
        read_mart(latest_locations.sparkSession, path),
        "zone_no",
        "centre_lat",
        "centre_lon",
    )
    assignments = with_nearest(latest_locations, centres, "user_lat", "user_lon")
    return assignments.select("user_id", "zone_no", "centre_lat", "centre_lon")
