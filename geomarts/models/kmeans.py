"""K-means helpers shared by the zone and segment models."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
)


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float,
    seeds: Sequence[int],
) -> np.ndarray:
    """Run k-means once per seed and return the lowest-cost run's centres, as up to ``k`` rows."""
    if points.isEmpty():
        return np.empty((0, len(features)))
    vectors = points.select(array_to_vector(array(*features)).alias("features"))

    def fit_with_seed(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=k, seed=seed, tol=tolerance, maxIter=100).fit(vectors)
        return model.summary.trainingCost, [
            centre.tolist() for centre in model.clusterCenters()
        ]

    # Each fit is a long series of short jobs, so concurrent fits improve cluster utilisation.
    with ThreadPoolExecutor(len(seeds)) as pool:
        spark = points.sparkSession
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_with_seed), seed)
            for seed in seeds
        ]
    _, centres = min(future.result() for future in futures)
    return np.array(centres)


def squared_distances_sql(features: Sequence[str], centres: np.ndarray) -> str:
    """Build a SQL expression for the array of a row's squared distances to the centres."""
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value:.17e}, 2)" for name, value in zip(features, centre)
        )
        for centre in centres
    ]
    return f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)"


def with_cluster(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> DataFrame:
    """Add the nearest centre's 1-based index as ``cluster`` and squared distance as ``cost``."""
    return (
        points.withColumn("_costs", expr(squared_distances_sql(features, centres)))
        .withColumn("cost", array_min("_costs"))
        .withColumn("cluster", array_position("_costs", col("cost")).cast("int"))
        .drop("_costs")
    )


def cluster_means(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each cluster's mean and size, and the total squared distance to the centres.

    An empty cluster keeps its centre as its mean.
    """
    cluster_stats = (
        with_cluster(points, features, centres)
        .groupBy("cluster")
        .agg(count("*"), F.sum("cost"), *map(avg, features))
    )
    means = centres.copy()
    sizes = np.zeros(len(centres))
    total_cost = 0.0
    for cluster, size, cost, *mean in cluster_stats.collect():
        means[cluster - 1], sizes[cluster - 1] = mean, size
        total_cost += cost
    return means, sizes, total_cost
