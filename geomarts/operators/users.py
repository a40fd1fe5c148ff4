"""Transformations that build the user mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    datediff,
    inline,
    lag,
    lead,
    struct,
)

from geomarts.functions.clock import with_local_time
from geomarts.operators.homes import HOME_STREAK_DAYS, city_streaks, home_city
from geomarts.operators.messages import MESSAGE_ORDER
from geomarts.operators.skew import fits_broadcast
from geomarts.operators.travel import travel_history
from geomarts.sources.scratch import materialize

USER_ACTIVITY_COLUMNS = (
    "user_id",
    "act_city",
    "home_city",
    "message_ts",
    "timezone",
    "last_event_date",
    "home_last_day",
    "travel_array",
    "travel_count",
    "local_time",
)


def assemble_user_activity(
    latest: DataFrame, homes: DataFrame, travel: DataFrame
) -> DataFrame:
    """Join each user's latest location, home city and travel history."""
    return (
        with_local_time(latest)
        .withColumnRenamed("date", "last_event_date")
        .join(travel, "user_id", "left")
        .join(homes, "user_id", "left")
        .select(*USER_ACTIVITY_COLUMNS)
    )


def _build_daily_visits(located: DataFrame) -> DataFrame:
    """Return one row per user, day and city.

    ``moved`` flags days with multiple cities. ``arrived`` flags single-city days on which the
    user's previous city may have been different.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    city = col("city")
    same_day_window = user_window.rangeBetween(Window.currentRow, Window.currentRow)
    city_may_differ = lag("moved", 1, True).over(user_window) | ~city.eqNullSafe(
        lag(city).over(user_window)
    )
    return (
        located.groupBy("user_id")
        .agg(collect_set(struct("date", "city")).alias("visits"))
        .select("user_id", inline("visits"))
        .withColumn("moved", count("*").over(same_day_window) > 1)
        .withColumn("arrived", ~col("moved") & city_may_differ)
    )


def _candidate_home_days(visits: DataFrame, streak_days: int) -> DataFrame:
    """Keep visits preceded or followed by half a streak of consecutive days in the same city.

    Every day of a full streak meets this condition, so it is a safe pre-filter.
    """
    half_streak = max(streak_days // 2, 0)
    user_city_window = Window.partitionBy("user_id", "city").orderBy("date")
    lag_days = datediff("date", lag("date", half_streak).over(user_city_window))
    lead_days = datediff(lead("date", half_streak).over(user_city_window), "date")
    return (
        visits.withColumn(
            "_kept", (lag_days == half_streak) | (lead_days == half_streak)
        )
        .filter("_kept")
        .drop("_kept")
    )


def _compute_homes_and_transitions(
    located: DataFrame, streak_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return users' home cities and the visits flagged ``moved`` or ``arrived``.

    Both are small relative to all visits. They are materialized in a single write so that they
    share one scan of the messages and one shuffle by user.
    """
    visits = _build_daily_visits(located)
    homes = home_city(
        city_streaks(_candidate_home_days(visits, streak_days)), streak_days
    )
    is_transition = col("moved") | col("arrived")
    combined = homes.unionByName(visits.filter(is_transition), allowMissingColumns=True)
    combined = materialize(combined, "homes-and-turns")
    return (
        combined.filter(col("streak_days").isNotNull()).select(*homes.columns),
        combined.filter(is_transition).select(*visits.columns),
    )


def _extract_transition_points(located: DataFrame, visits: DataFrame) -> DataFrame:
    """Materialize a reduced set of rows that yields the same travel history as all messages.

    Intraday order only matters on days when the user changed city. Falls back to all messages if
    there are too many such days to broadcast.
    """
    user_day_key = struct("user_id", "date")
    messages = located.select("user_id", "city", *MESSAGE_ORDER)
    travel_days = visits.filter("moved").select(user_day_key.alias("day"))
    if not fits_broadcast(travel_days):
        return messages
    travel_day_messages = messages.join(
        broadcast(travel_days), user_day_key == col("day"), "left_semi"
    )
    arrivals = visits.filter("arrived").select("user_id", "city", "date")
    points = travel_day_messages.unionByName(arrivals, allowMissingColumns=True)
    return materialize(points, "turning-points")


def user_activity(
    located: DataFrame, latest: DataFrame, streak_days: int = HOME_STREAK_DAYS
) -> DataFrame:
    """Return each user's current city, home city, travel history and last message's local time.

    ``latest`` is the result of ``messages.latest_location(located)``. ``located`` is read several
    times.
    """
    homes, transitions = _compute_homes_and_transitions(located, streak_days)
    return assemble_user_activity(
        latest, homes, travel_history(_extract_transition_points(located, transitions))
    )
