"""User mobility metrics derived from each user's ordered, geolocated messages.

Messages are heavily skewed by user, so no task ever sorts a hot user's full history. It is split
into one-minute blocks, and only the block boundaries are combined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from geomarts.functions.clock import hours_between
from geomarts.functions.geo import distance_km, cartesian_coordinates
from geomarts.operators.messages import (
    MESSAGE_BLOCK_KEYS,
    MESSAGE_ORDER,
    with_block_keys,
)
from geomarts.operators.sequences import with_previous, with_running_total
from geomarts.operators.skew import SaltedRows, lookup_join
from geomarts.sources.scratch import materialize

LONGEST_ROUTE = 4
STAYS_PER_BLOCK = 10_000
_POSITION = ("event_lat", "event_lon")
_SMALLEST_GYRATION_KM = 0.001


def _hop_km() -> Column:
    return distance_km("previous.event_lat", "previous.event_lon", *_POSITION)


def _filter_arrivals(messages: DataFrame, *block: str) -> DataFrame:
    window = Window.partitionBy("user_id", *block).orderBy(*MESSAGE_ORDER)
    lagged = messages.withColumn("previous_city", lag("city").over(window))
    return lagged.filter(~col("city").eqNullSafe(col("previous_city")))


def _filter_arrivals_and_last(messages: DataFrame, *block: str) -> DataFrame:
    window = Window.partitionBy("user_id", *block).orderBy(*MESSAGE_ORDER)
    is_arrival = ~col("city").eqNullSafe(lag("city").over(window))
    is_last = lead(lit(1)).over(window).isNull()
    return (
        messages.withColumn("_kept", is_arrival | is_last).filter("_kept").drop("_kept")
    )


def _prune_skewed_users(
    located: DataFrame, filter_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Apply ``filter_fn`` to each block of a hot user's messages, leaving other users unchanged."""
    salted = SaltedRows(located, ["user_id"])
    if not salted.has_hot_keys:
        return located
    pruned = filter_fn(
        with_block_keys(located.filter(salted.is_hot)), *MESSAGE_BLOCK_KEYS
    )
    return located.filter(~salted.is_hot).union(pruned.select(*located.columns))


def city_changes(located: DataFrame, *partition_cols: str) -> DataFrame:
    """Return each user's first message and those whose city differs from ``previous_city``.

    Pass ``"date"`` in ``partition_cols`` to treat each day independently. Messages are shuffled
    once, after hot users' messages are reduced to the changes within each block. ``located`` is
    read several times.
    """
    return _filter_arrivals(
        _prune_skewed_users(located, _filter_arrivals), *partition_cols
    )


def waypoints(located: DataFrame) -> DataFrame:
    """Return the first message, the last message and all city changes per user and day.

    This subset yields the same daily cities, travel history and latest location as the full input.
    Messages are shuffled and sorted once, as in ``city_changes``.
    """
    return _filter_arrivals_and_last(
        _prune_skewed_users(located, _filter_arrivals_and_last), "date"
    )


def _runs_in_blocks(located: DataFrame) -> DataFrame:
    """Group each block's consecutive same-city messages into runs, numbered from 0 in ``run``.

    Users who are not hot keys have a single block, so their runs are already complete stays.
    """
    is_hot = SaltedRows(located, ["user_id"]).is_hot
    block_window = Window.partitionBy("user_id", "block").orderBy(*MESSAGE_ORDER)
    return (
        with_block_keys(located)
        .withColumn(
            "block",
            struct(*(when(is_hot, col(c)).alias(c) for c in MESSAGE_BLOCK_KEYS)),
        )
        .withColumn("moved", col("city") != lag("city").over(block_window))
        .withColumn("run", count_if("moved").over(block_window))
        .groupBy("user_id", "block", "run", "city")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("copies").alias("messages"),
        )
    )


def city_stays(located: DataFrame) -> DataFrame:
    """Return one row per stay: a user's consecutive messages from one city, of any duration.

    Runs are numbered across blocks using only each block's preceding city and stay count.
    ``located`` is read several times.
    """
    runs = materialize(_runs_in_blocks(located), "runs")
    user_window = Window.partitionBy("user_id").orderBy("block")
    is_new_stay = ~col("first_city").eqNullSafe(col("city_before"))
    cumulative_stays = F.sum(col("moves") + is_new_stay.cast("int")).over(user_window)
    block_offsets = (
        runs.groupBy("user_id", "block")
        .agg(
            min_by("city", "run").alias("first_city"),
            max_by("city", "run").alias("last_city"),
            F.max("run").alias("moves"),
        )
        .withColumn("city_before", lag("last_city").over(user_window))
        .select(
            "user_id",
            "block",
            "city_before",
            (cumulative_stays - col("moves")).alias("stay_no"),
        )
    )
    block_window = Window.partitionBy("user_id", "block").orderBy("run")
    previous_city = col("city_before")
    return (
        runs.join(block_offsets, ["user_id", "block"])
        .withColumn(
            "city_before", coalesce(lag("city").over(block_window), previous_city)
        )
        .groupBy("user_id", (col("stay_no") + col("run")).alias("stay_no"), "city")
        .agg(
            F.max(when(previous_city != col("city"), previous_city)).alias(
                "previous_city"
            ),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("messages").alias("messages"),
        )
    )


def travel_history(located: DataFrame) -> DataFrame:
    """Return each user's cities in visit order as ``travel_array``, with its ``travel_count``.

    Includes the first city and repeat visits. Only city changes are collected, not all messages.
    """
    arrivals = sort_array(collect_list(struct(*MESSAGE_ORDER, "city")))
    return (
        city_changes(located)
        .groupBy("user_id")
        .agg(arrivals["city"].alias("travel_array"), count("*").alias("travel_count"))
    )


def city_flows(located: DataFrame) -> DataFrame:
    """Build the monthly origin-destination matrix. ``net_moves`` subtracts the reverse flow."""
    endpoint_cols = ("from_city", "to_city")
    city_pair_window = Window.partitionBy(
        "month_start", least(*endpoint_cols), greatest(*endpoint_cols)
    )
    return (
        city_changes(located)
        .filter(col("previous_city").isNotNull())
        .groupBy(
            trunc("date", "month").alias("month_start"),
            col("previous_city").alias("from_city"),
            col("city").alias("to_city"),
        )
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("travellers"))
        .withColumn(
            "net_moves", 2 * col("moves") - F.sum("moves").over(city_pair_window)
        )
    )


def trips_from_home(stays: DataFrame, homes: DataFrame) -> DataFrame:
    """Return one row per trip (consecutive stays away from home), with its route and return date.

    ``stays`` is read several times.
    """
    home = col("home_city")
    is_away = col("city") != home
    trip_start_flag = (is_away & (coalesce("previous_city", home) == home)).cast("int")
    resident_stays = lookup_join(
        stays, homes.select("user_id", "home_city"), ["user_id"]
    )
    block = floor(col("stay_no") / STAYS_PER_BLOCK)
    route = sort_array(collect_list(when(is_away, struct("stay_no", "city"))))["city"]
    # The home stay that ends a trip shares its trip_no and provides the return date.
    return (
        with_running_total(
            resident_stays, "user_id", block, ["stay_no"], trip_start_flag, "trip_no"
        )
        .filter(col("trip_no") > 0)
        .groupBy("user_id", "trip_no", "home_city")
        .agg(
            route.alias("route"),
            F.min("first_date").alias("first_date"),
            F.max(when(is_away, col("last_date"))).alias("last_date"),
            F.sum(when(is_away, col("messages"))).alias("messages"),
            F.min(when(~is_away, col("first_date"))).alias("return_date"),
        )
    )


def frequent_routes(
    stays: DataFrame, min_users: int = 2, support_denominator: int = 1000
) -> DataFrame:
    """Find frequently travelled sequences of two to four cities.

    A route needs at least ``min_users`` users and a support (share of all users) of at least
    ``1 / support_denominator``. ``stays`` is read twice.
    """
    total_users = stays.filter(col("stay_no") == 1).count()
    stop_cols = {stop: f"city_{stop}" for stop in range(1, LONGEST_ROUTE + 1)}
    pivot_aggs = [
        F.max(when(col("stop") == n, col("city"))).alias(c)
        for n, c in stop_cols.items()
    ]
    prefix_cols = [
        when(col("length") >= n, col(c)).alias(c) for n, c in stop_cols.items()
    ]
    users = col("users")
    # Explode each stay into the routes that start at it or up to three stays earlier.
    return (
        stays.withColumn("stop", explode(sequence(lit(1), lit(LONGEST_ROUTE))))
        .filter(col("stop") <= col("stay_no"))
        .groupBy("user_id", (col("stay_no") - col("stop")).alias("start"))
        .agg(*pivot_aggs, F.max("stop").alias("stops"))
        .filter(col("stops") >= 2)
        .withColumn("length", explode(sequence(lit(2), "stops")))
        .groupBy(*prefix_cols)
        .agg(count_distinct("user_id").alias("users"), count("*").alias("occurrences"))
        .filter((users >= min_users) & (users * support_denominator >= total_users))
    )


def mobility_profile(located: DataFrame) -> DataFrame:
    """Compute each user's message activity, distance travelled, city count and city entropy.

    ``gyration_km`` is the radius of gyration: the root mean square straight-line distance from the
    user's mean position. It combines within-group and between-group variance, because a naive sum
    of squares over Earth-scale coordinates would lose metre-level precision.
    """
    axes = cartesian_coordinates(*_POSITION)
    group_stats = (
        with_previous(
            with_block_keys(located),
            "user_id",
            MESSAGE_BLOCK_KEYS,
            MESSAGE_ORDER,
            _POSITION,
        )
        .withColumns({"hop": coalesce(_hop_km(), lit(0.0)), **axes})
        .groupBy("user_id", "city", "copies")
        .agg(
            F.sum("copies").alias("messages"),
            collect_set("date").alias("days"),
            F.sum("hop").alias("total_km"),
            F.max("hop").alias("longest_hop_km"),
            sum(var_pop(axis) for axis in axes).alias("spread"),
            *(avg(axis).alias(axis) for axis in axes),
        )
    )
    user_window = Window.partitionBy("user_id")
    share = col("share")
    squared_deviation = sum(
        (col(axis) - F.sum(share * col(axis)).over(user_window)) ** 2 for axis in axes
    )
    gyration = sqrt(F.sum(share * col("spread")))
    city_message_count = F.sum("messages").over(
        user_window.orderBy("city").rangeBetween(0, 0)
    )
    return (
        group_stats.withColumn(
            "share", col("messages") / F.sum("messages").over(user_window)
        )
        .withColumn("spread", col("spread") + squared_deviation)
        .withColumn(
            "surprise", log(F.sum("messages").over(user_window) / city_message_count)
        )
        .groupBy("user_id")
        .agg(
            F.sum("messages").alias("messages"),
            size(array_distinct(flatten(collect_list("days"))))
            .cast("bigint")
            .alias("active_days"),
            count_distinct("city").alias("city_count"),
            F.sum("total_km").alias("total_km"),
            F.max("longest_hop_km").alias("longest_hop_km"),
            when(gyration < _SMALLEST_GYRATION_KM, 0.0)
            .otherwise(gyration)
            .alias("gyration_km"),
            F.sum(share * col("surprise")).alias("city_entropy"),
        )
    )


def impossible_travel(
    located: DataFrame, min_km: float = 100.0, max_speed_kmh: float = 1000.0
) -> DataFrame:
    """Find consecutive messages of a user, by send time, that imply an impossible travel speed.

    These indicate incorrect locations or shared accounts. ``speed_kmh`` is null if no time elapsed.
    """
    timestamped = located.filter(col("message_ts").isNotNull())
    order_cols = ["message_ts", "message_id", *_POSITION]
    lag_cols = ["message_ts", "city", *_POSITION]
    speed = col("speed_kmh")
    return (
        with_previous(
            with_block_keys(timestamped), "user_id", ["minute"], order_cols, lag_cols
        )
        .select(
            "user_id",
            col("previous.message_ts").alias("from_ts"),
            col("message_ts").alias("to_ts"),
            col("previous.city").alias("from_city"),
            col("city").alias("to_city"),
            _hop_km().alias("distance_km"),
        )
        .filter(col("distance_km") > min_km)
        .withColumn(
            "speed_kmh", try_divide("distance_km", hours_between("from_ts", "to_ts"))
        )
        .filter(speed.isNull() | (speed > max_speed_kmh))
    )
