"""Upserts into the geocoded messages and users' latest locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from geomarts.operators import messages
from geomarts.operators.messages import LOCATED_COLUMNS
from geomarts.operators.quality import event_fingerprint
from geomarts.operators.travel import waypoints
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import TableUpdate, VersionedTables

CLOSEST_CITY_TABLE = "events_closest_city"
LAST_CITY_TABLE = "user_last_city"
# A narrow projection of the geocoded messages, clustered by date and sender instead of by id.
DAY_MESSAGES_TABLE = "day_messages"
# Each user's waypoints, used in place of their full message history.
WAYPOINTS_TABLE = "waypoints"

# Maps latest-location columns to their message columns. Storing the message id allows comparing a
# new message with the stored one without reading the user's history.
_LATEST_COLUMNS = {
    "user_id": "user_id",
    "act_city": "city",
    "date": "date",
    "message_ts": "message_ts",
    "timezone": "timezone",
    "user_lat": "event_lat",
    "user_lon": "event_lon",
    "_message_id": "message_id",
}
HISTORY_COLUMNS = tuple(_LATEST_COLUMNS.values())
_DAY_USER_LAYOUT = "shiftleft(bigint(unix_date(date)), 40) + hash(user_id)"


def compute_batch_fingerprint(events: DataFrame) -> str:
    """Return a content-based batch label, used to detect replayed batches.

    Messages without an id cannot be deduplicated by key and would otherwise be inserted twice.
    """
    checksum = F.sum(xxhash64(event_fingerprint(events)).cast("decimal(38, 0)"))
    row_count, hash_sum = events.agg(count("*"), checksum).first()
    return f"delivery-{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def upsert_messages(
    update: TableUpdate, events: DataFrame, cities: DataFrame
) -> DataFrame:
    """Upsert messages by id. Return the rows written, with any previous version in ``replaces``."""
    incoming = messages.events_closest_city(
        events, cities, bulk=CLOSEST_CITY_TABLE not in update.tables
    )
    if CLOSEST_CITY_TABLE not in update.tables:
        initial_load = update.upsert(
            CLOSEST_CITY_TABLE, incoming, "message_id", layout="message_id"
        )
        return initial_load.withColumn("replaces", lit(None).cast(initial_load.schema))
    incoming = materialize(incoming, "arrivals")
    existing = update.lookup(CLOSEST_CITY_TABLE, incoming.select("message_id").dropna())
    changes = materialize(
        messages.message_changes(incoming, existing), "message-changes"
    )
    update.upsert(
        CLOSEST_CITY_TABLE,
        changes.select(*LOCATED_COLUMNS),
        "message_id",
        layout="message_id",
    )
    return changes


def _get_replaced_messages(changes: DataFrame) -> DataFrame:
    return changes.select(
        "replaces.user_id", "replaces.date", "replaces.message_id"
    ).dropna()


def merge_waypoints(update: TableUpdate, changes: DataFrame) -> DataFrame:
    """Merge the output of ``upsert_messages`` into the waypoints, rereading only the changed days.

    Return the waypoints for those days.
    """
    merge_key = (
        "CASE WHEN message_id IS NOT NULL THEN struct(user_id, date, message_id) END"
    )
    table_exists = DAY_MESSAGES_TABLE in update.tables
    replaced = _get_replaced_messages(changes)
    incoming = changes.select(*HISTORY_COLUMNS)
    day_messages = update.upsert(
        DAY_MESSAGES_TABLE, incoming, merge_key, replaced, _DAY_USER_LAYOUT
    )
    changed_days = (
        day_messages.select("user_id", "date")
        .union(replaced.select("user_id", "date"))
        .distinct()
    )
    if table_exists:
        day_messages = materialize(
            update.lookup(DAY_MESSAGES_TABLE, changed_days, hot_keys=True),
            "changed-days",
        )
    new_waypoints = waypoints(day_messages)
    return update.upsert(
        WAYPOINTS_TABLE,
        new_waypoints,
        "struct(user_id, date)",
        changed_days,
        layout="user_id",
    )


def merge_latest_locations(update: TableUpdate, changes: DataFrame) -> DataFrame:
    """Merge the output of ``upsert_messages`` into users' latest locations.

    Waypoints are read only for users whose latest message was replaced; those with none left are
    deleted. Return the ``user_id`` of every affected user.
    """
    merge_waypoints(update, changes)
    affected_users = changes.select(
        explode(array("user_id", "replaces.user_id")).alias("user_id")
    )
    affected_users = affected_users.dropna().distinct()
    candidates = changes.select(*HISTORY_COLUMNS)
    stale_users = None
    if LAST_CITY_TABLE in update.tables:
        existing = update.lookup(LAST_CITY_TABLE, affected_users).toDF(*HISTORY_COLUMNS)
        replaced = _get_replaced_messages(changes)
        existing = existing.join(
            replaced.withColumn("lost", lit(True)), replaced.columns, "left"
        )
        existing = materialize(existing, "last-messages")
        stale_users = existing.filter("lost").select("user_id")
        user_waypoints = update.lookup(WAYPOINTS_TABLE, stale_users, hot_keys=True)
        for df in (existing.filter("lost IS NULL"), user_waypoints):
            candidates = candidates.union(df.select(*HISTORY_COLUMNS))
    latest_locations = messages.last_messages(candidates).toDF(*_LATEST_COLUMNS)
    update.upsert(
        LAST_CITY_TABLE, latest_locations, "user_id", stale_users, layout="user_id"
    )
    return affected_users


def fold_last_city(
    update: TableUpdate, events: DataFrame, cities: DataFrame
) -> DataFrame:
    """Merge a batch into the geocoded messages and latest locations. Return affected user ids."""
    return merge_latest_locations(update, upsert_messages(update, events, cities))


def upsert_closest_city(
    tables: VersionedTables,
    events: DataFrame,
    cities: DataFrame,
    label: str | None = None,
) -> bool:
    """Upsert a batch into the geocoded messages, unless its label or fingerprint was applied."""
    return tables.apply(
        label or compute_batch_fingerprint(events),
        lambda update: upsert_messages(update, events, cities),
    )


def upsert_last_city(
    tables: VersionedTables,
    events: DataFrame,
    cities: DataFrame,
    label: str | None = None,
) -> bool:
    """Like ``upsert_closest_city``, for a table root that also stores users' latest locations."""
    return tables.apply(
        label or compute_batch_fingerprint(events),
        lambda update: fold_last_city(update, events, cities),
    )


def with_message_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Mark each geocoded message ``inserted``, ``updated`` or ``unchanged`` since ``before``."""
    has_id = col("message_id").isNotNull()
    row = struct(*LOCATED_COLUMNS)
    previous = before.filter(has_id).select("message_id", row.alias("earlier"))
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(row == col("earlier"), "unchanged")
        .otherwise("updated")
    )
    rows_with_id = after.filter(has_id).join(previous, "message_id", "left")
    # Rows without an id are append-only, so inserts can only be detected by occurrence count.
    unchanged_without_id = before.filter(~has_id)
    inserted_without_id = after.filter(~has_id).exceptAll(unchanged_without_id)
    return (
        rows_with_id.select(*LOCATED_COLUMNS, change_type.alias("change"))
        .unionByName(unchanged_without_id.withColumn("change", lit("unchanged")))
        .unionByName(inserted_without_id.withColumn("change", lit("inserted")))
    )
