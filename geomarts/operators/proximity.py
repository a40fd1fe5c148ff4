"""Spatial joins: radius search, k-nearest neighbours and spatiotemporal co-presence."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from geomarts.functions.clock import minutes_interval, time_bucket
from geomarts.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    distance_km,
    km_to_rounded_metres,
)
from geomarts.functions.grid import (
    CELL_COLUMNS,
    with_cell,
    with_cells_in_radius,
    z_order,
)
from geomarts.operators.sequences import top_rows
from geomarts.operators.skew import lookup_join, pair_join
from geomarts.sources.scratch import materialize

_ONE_METRE = 0.001


def user_positions(latest: DataFrame) -> DataFrame:
    """Select ``user_id``, ``lat`` and ``lon`` from users' latest locations."""
    return latest.select(
        "user_id", col("user_lat").alias("lat"), col("user_lon").alias("lon")
    )


def as_other(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix all columns but the join keys with ``other_``, for the second side of a self-join."""
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))


def cell_size_km(radius_km: float) -> float:
    """Return the grid cell size to use for a search radius."""
    if not radius_km >= 0:
        raise ValueError(f"the radius must not be negative: {radius_km}")
    return max(2 * radius_km, _ONE_METRE)


def _within(candidates: DataFrame, radius_km: Column | float) -> DataFrame:
    # Pre-filter on latitude to skip the trigonometry for most candidates.
    lat_diff_km = F.abs(col("lat") - col("other_lat")) * KM_PER_DEGREE
    return (
        candidates.filter(lat_diff_km <= radius_km + _ONE_METRE)
        .withColumn("distance_km", distance_km("lat", "lon", "other_lat", "other_lon"))
        .filter(col("distance_km") <= radius_km)
    )


def join_within(
    points: DataFrame,
    others: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Join ``points`` to ``others`` on ``keys``, keeping pairs within the radius (inclusive).

    Both sides need a valid ``lat`` and ``lon``. The result includes ``distance_km`` and the columns
    of ``others`` prefixed with ``other_``. ``condition`` is applied before the distance filter.
    Only neighbouring grid cells are compared, and dense cells are salted. ``others`` is read twice.
    """
    cell_size = cell_size_km(radius_km)
    keys = [*keys, *CELL_COLUMNS]
    indexed = as_other(with_cell(others, "lat", "lon", cell_size), keys)
    candidates = pair_join(
        indexed, with_cells_in_radius(points, "lat", "lon", cell_size, radius_km), keys
    )
    return _within(
        candidates if condition is None else candidates.filter(condition), radius_km
    )


def _with_search_radius(users: DataFrame, k: int) -> DataFrame:
    """Add a search radius guaranteed to contain ``k`` other users, and a matching cell size.

    Any ``k`` other users give an upper bound. Neighbours on the Z-order curve give a tight one.
    """
    z_window = Window.partitionBy("stretch").orderBy("z", "user_id").rowsBetween(-k, k)
    distances = transform(
        "around", lambda point: distance_km("lat", "lon", point["lat"], point["lon"])
    )
    kth_distance = coalesce(
        get(sort_array(distances), k), lit(math.pi * EARTH_RADIUS_KM)
    )
    return (
        users.withColumn("z", z_order("lat", "lon"))
        .repartitionByRange("z")
        .withColumn("stretch", spark_partition_id())
        .withColumn("around", collect_list(struct("lat", "lon")).over(z_window))
        # Add one metre to include users who tie with the k-th neighbour after rounding to metres.
        .select(*users.columns, (kth_distance + _ONE_METRE).alias("radius_km"))
        .withColumn("size_km", F.pow(4.0, ceil(log(4.0, "radius_km"))))
    )


def nearest_users(latest: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's exact ``k`` nearest neighbours, ranked by rounded metres and then id.

    There is no distance limit. Each distinct position is searched once, using a coarser grid in
    sparser areas. When users share a position, only the ``k + 1`` smallest ids can be anyone's
    neighbour, so only those are candidates. ``latest`` is read several times.
    """
    users = user_positions(latest)
    coord_cols = ["lat", "lon"]
    keys = ["size_km", *CELL_COLUMNS]
    eligible_users = top_rows(users, coord_cols, ["user_id"], k + 1)
    eligible_users = materialize(_with_search_radius(eligible_users, k), "search-radii")

    query_points = eligible_users.filter(col("rank") == 1).select(
        *coord_cols, "radius_km", "size_km"
    )
    # Collects at most 14 values: the powers of four between a metre and the size of the Earth.
    cell_sizes = [
        cell_size
        for (cell_size,) in query_points.select("size_km").distinct().collect()
    ]
    users_per_grid = eligible_users.select(
        "user_id",
        *coord_cols,
        explode(lit(cell_sizes).cast("array<double>")).alias("size_km"),
    )
    cell_size = col("size_km")
    radius = col("radius_km")
    candidates = pair_join(
        as_other(with_cell(users_per_grid, *coord_cols, cell_size), keys),
        with_cells_in_radius(query_points, *coord_cols, cell_size, radius),
        keys,
    )
    distances = _within(candidates, radius).select(
        *coord_cols,
        km_to_rounded_metres("distance_km").alias("distance_m"),
        col("other_user_id").alias("id"),
    )
    nearest = (
        top_rows(distances, coord_cols, ["distance_m", "id"], k + 1)
        .groupBy(*coord_cols)
        .agg(sort_array(collect_list(struct("distance_m", "id"))).alias("nearest"))
    )
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["id"] != col("user_id")), 1, k
    )
    return (
        lookup_join(users, nearest, coord_cols)
        .select("user_id", posexplode(neighbours).alias("place", "other"))
        .select(
            "user_id",
            (col("place") + 1).alias("rank"),
            col("other.id").alias("neighbour_id"),
            "other.distance_m",
        )
    )


def co_presence(
    located_messages: DataFrame, radius_km: float = 1.0, minutes: int = 60
) -> DataFrame:
    """Count encounters for each pair of users who sent messages close in space and time.

    Messages are joined first to the distinct other users in each cell and time bucket, and then
    to those users' messages. This avoids a quadratic self-join for an account that posts
    continuously from one location.
    """
    observations = materialize(
        located_messages.filter(col("message_ts").isNotNull())
        .groupBy("user_id", "message_ts", "event_lat", "event_lon")
        .count()
        .toDF("user_id", "ts", "lat", "lon", "messages"),
        "sightings",
    )
    user, other_user, ts, other_ts = map(
        col, ("user_id", "other_user_id", "ts", "other_ts")
    )
    cell_size = cell_size_km(radius_km)
    keys = ["slot", *CELL_COLUMNS]
    end_ts = ts + minutes_interval(minutes)
    bucket_minutes = max(2 * minutes, 1)
    start_bucket = time_bucket(ts, bucket_minutes)

    indexed = as_other(
        with_cell(
            observations.withColumn("slot", start_bucket), "lat", "lon", cell_size
        ),
        keys,
    )
    search_buckets = explode(
        sequence(start_bucket, time_bucket(end_ts, bucket_minutes))
    )
    query_points = with_cells_in_radius(
        observations.withColumn("slot", search_buckets),
        "lat",
        "lon",
        cell_size,
        radius_km,
    )
    cell_users = indexed.select(*keys, other_user).distinct()
    user_matches = pair_join(cell_users, query_points, keys, lopsided=True).filter(
        user != other_user
    )
    user_matches = materialize(user_matches, "in-company")
    in_forward_window = other_ts.between(ts, end_ts) & (
        (ts < other_ts) | (user < other_user)
    )
    candidates = pair_join(
        indexed, user_matches, [*keys, "other_user_id"], lopsided=True
    )
    return (
        _within(candidates.filter(in_forward_window), radius_km)
        .groupBy(
            least(user, other_user).alias("user_a"),
            greatest(user, other_user).alias("user_b"),
        )
        .agg(
            F.sum(col("messages") * col("other_messages")).alias("encounters"),
            count_distinct(ts.cast("date")).alias("days"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
    )
