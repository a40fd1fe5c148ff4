"""Incremental updates of the user mart.

Alongside the mart, only the open streaks (those ending on a user's last day) are stored. They let
new messages extend a user's row without reading the user's history. A re-sent message or an
out-of-order day can change that history, in which case the row is rebuilt from the user's
waypoints, a few rows per day.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    size,
    struct,
    try_element_at,
)

from geomarts.incremental.deliveries import ingest_new_batches
from geomarts.incremental.messages import (
    WAYPOINTS_TABLE,
    HISTORY_COLUMNS,
    merge_waypoints,
    upsert_messages,
)
from geomarts.operators import homes, travel
from geomarts.operators.homes import HOME_STREAK_DAYS
from geomarts.operators.messages import latest_location
from geomarts.operators.skew import dimension_join
from geomarts.operators.users import USER_ACTIVITY_COLUMNS, assemble_user_activity
from geomarts.sources.lake import Lake
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import TableUpdate, VersionedTables

MART_TABLE = "user_activity"
OPEN_STREAKS_TABLE = "open_streaks"


def _find_users_to_rebuild(update: TableUpdate, changes: DataFrame) -> DataFrame:
    """Return users with a replaced message, or a new one on or before their last event date."""
    earliest = changes.groupBy("user_id").agg(F.min("date").alias("earliest"))
    backdated = update.lookup(MART_TABLE, earliest.select("user_id")).join(
        earliest, "user_id"
    )
    backdated = backdated.filter(col("earliest") <= col("last_event_date")).select(
        "user_id"
    )
    return changes.select("replaces.user_id").dropna().union(backdated).distinct()


def _summarise_activity(
    messages: DataFrame, open_streaks: DataFrame | None, streak_days: int
) -> tuple[DataFrame, DataFrame]:
    """Compute mart rows and open streaks from messages and any previously open streaks."""
    spans = homes.as_day_spans(homes.user_city_days(messages))
    if open_streaks is not None:
        spans = spans.unionByName(open_streaks)
    streaks = materialize(homes.merge_streaks(spans), "streaks")
    mart_rows = assemble_user_activity(
        latest_location(messages),
        homes.home_city(streaks, streak_days),
        travel.travel_history(messages),
    )
    is_open = col("last_day") == F.max("last_day").over(Window.partitionBy("user_id"))
    return mart_rows, streaks.withColumn("is_open", is_open).filter("is_open").select(
        *spans.columns
    )


def _merge_with_stored_rows(new_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Append new travel to each stored route, keeping the stored home unless there is a new one."""
    carried_columns = ("home_city", "home_last_day", "travel_array")
    previous = stored_rows.select("user_id", struct(*carried_columns).alias("earlier"))
    old_route = coalesce("earlier.travel_array", array())
    new_route = col("travel_array")
    overlap = try_element_at(old_route, lit(-1)).eqNullSafe(new_route[0]).cast("int")
    route = concat(old_route, F.slice(new_route, overlap + 1, size(new_route)))
    return (
        new_rows.join(previous, "user_id", "left")
        .withColumns(
            {
                "home_city": coalesce("home_city", "earlier.home_city"),
                "home_last_day": coalesce("home_last_day", "earlier.home_last_day"),
                "travel_array": route,
            }
        )
        .withColumn("travel_count", size("travel_array").cast("bigint"))
        .select(*USER_ACTIVITY_COLUMNS)
    )


def fold_user_activity(
    update: TableUpdate,
    events: DataFrame,
    cities: DataFrame,
    streak_days: int = HOME_STREAK_DAYS,
) -> None:
    """Merge events into the user mart. ``streak_days`` must stay the same for a set of tables."""
    changes = upsert_messages(update, events, cities)
    waypoints = merge_waypoints(update, changes)
    if MART_TABLE not in update.tables:
        mart_rows, open_streaks = _summarise_activity(waypoints, None, streak_days)
        users_to_rebuild = None
    else:
        users_to_rebuild = materialize(
            _find_users_to_rebuild(update, changes), "rebuilt-users"
        )
        appended = dimension_join(changes, users_to_rebuild, ["user_id"], "left_anti")
        histories = update.lookup(WAYPOINTS_TABLE, users_to_rebuild, hot_keys=True)
        messages = materialize(
            appended.select(*HISTORY_COLUMNS).unionByName(histories), "messages"
        )
        users_to_extend = materialize(
            appended.select("user_id").distinct(), "extended-users"
        )
        new_rows, open_streaks = _summarise_activity(
            messages, update.lookup(OPEN_STREAKS_TABLE, users_to_extend), streak_days
        )
        mart_rows = _merge_with_stored_rows(
            new_rows, update.lookup(MART_TABLE, users_to_extend)
        )
    update.upsert(MART_TABLE, mart_rows, "user_id", users_to_rebuild, layout="user_id")
    update.upsert(
        OPEN_STREAKS_TABLE, open_streaks, "user_id", users_to_rebuild, layout="user_id"
    )


def add_days(
    tables: VersionedTables,
    lake: Lake,
    start: dt.date | None,
    end: dt.date,
    streak_days: int = HOME_STREAK_DAYS,
) -> bool:
    """Ingest an inclusive date range from the lake into the user mart, reading no other days.

    A ``start`` of None means from the beginning. Days already ingested are skipped, and a day
    that hasn't landed yet is ingested by the first call that finds it.
    """
    merge_fn = functools.partial(fold_user_activity, streak_days=streak_days)
    return ingest_new_batches(tables, lake, merge_fn, start, end)


def add_day(
    tables: VersionedTables,
    lake: Lake,
    day: dt.date,
    streak_days: int = HOME_STREAK_DAYS,
) -> bool:
    """Ingest one day into the user mart. This is the daily run, and it is idempotent."""
    return add_days(tables, lake, day, day, streak_days)
