"""Streaming jobs that incrementally maintain the data marts.

Only the located messages table is deduplicated by message ID, since that requires a lookup against
all earlier messages. The other jobs process every message, including duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from geomarts.functions.clock import with_local_time
from geomarts.incremental.messages import LAST_CITY_TABLE, upsert_messages
from geomarts.incremental.recommendations import merge_recommendations
from geomarts.incremental.zones import merge_zone_counts
from geomarts.operators import homes, messages
from geomarts.operators.events import flatten_events, with_actor
from geomarts.operators.messages import MESSAGE_ORDER
from geomarts.operators.recommendations import RADIUS_KM
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import TableUpdate
from geomarts.streaming.runtime import Stream

LAST_MESSAGES = "last_messages"
STREAKS = "city_streaks"
HOMES = "home_city"


def start_closest_city(stream: Stream, cities: DataFrame) -> StreamingQuery:
    """Maintain ``events_closest_city``, resolving duplicates the same way as a full rebuild."""
    message_events = stream.events().filter(col("event_type") == "message")
    return stream.start(
        message_events, lambda update, batch: upsert_messages(update, batch, cities)
    )


def start_user_last_city(stream: Stream, cities: DataFrame) -> StreamingQuery:
    """Maintain ``user_last_city``, including each user's ``local_time``.

    A streaming aggregation tracks each user's latest message, and only those are assigned a city.
    """
    latest_messages = (
        messages.filter_locatable_messages(stream.events())
        .groupBy("user_id")
        .agg(F.max(struct(*MESSAGE_ORDER)).alias("last"))
        .select("user_id", "last.*")
    )

    def process_batch(update: TableUpdate, batch: DataFrame) -> None:
        latest_locations = messages.as_latest_location(
            messages.assign_message_cities(batch, cities)
        )
        update.upsert(LAST_CITY_TABLE, with_local_time(latest_locations), key="user_id")

    return stream.start(latest_messages, process_batch, mode="update")


def start_home_city(
    stream: Stream, cities: DataFrame, streak_days: int = homes.HOME_STREAK_DAYS
) -> StreamingQuery:
    """Maintain ``city_streaks`` and ``home_city``. Late-arriving data can merge two streaks."""

    def process_batch(update: TableUpdate, batch: DataFrame) -> None:
        day_spans = homes.as_day_spans(
            homes.user_city_days(messages.locate_messages(batch, cities))
        )
        senders = messages.filter_locatable_messages(batch).select("user_id").distinct()
        existing_streaks = update.lookup(STREAKS, senders, like=day_spans).select(
            *day_spans.columns
        )
        merged_streaks = homes.merge_streaks(day_spans.union(existing_streaks))
        streaks = update.upsert(STREAKS, merged_streaks, "user_id", layout="user_id")
        update.upsert(HOMES, homes.home_city(streaks, streak_days), key="user_id")

    return stream.start(
        stream.events().filter(col("event_type") == "message"), process_batch
    )


def _upsert_last_messages(
    update: TableUpdate, batch: DataFrame, cities: DataFrame
) -> DataFrame:
    """Upsert and return the batch's messages that are now their sender's latest."""
    latest_messages = materialize(
        messages.last_messages(messages.filter_locatable_messages(batch)), "newest"
    )
    sort_key = struct(*MESSAGE_ORDER)
    existing_messages = update.lookup(
        LAST_MESSAGES, latest_messages.select("user_id"), like=latest_messages
    )
    newer_messages = latest_messages.join(
        existing_messages.select("user_id", sort_key.alias("stored")), "user_id", "left"
    ).filter(col("stored").isNull() | (sort_key > col("stored")))
    located_messages = messages.assign_message_cities(newer_messages, cities)
    return update.upsert(LAST_MESSAGES, located_messages, "user_id", layout="user_id")


def start_geo_zones(stream: Stream, cities: DataFrame) -> StreamingQuery:
    """Maintain ``geo_zones``, reattributing counts when a user moves to another city."""

    def process_batch(update: TableUpdate, batch: DataFrame) -> None:
        def lookup_user_cities(users: DataFrame) -> DataFrame:
            return update.lookup(LAST_MESSAGES, users).select("user_id", "city")

        updated_locations = _upsert_last_messages(update, batch, cities)
        merge_zone_counts(
            update,
            with_actor(flatten_events(batch)),
            updated_locations,
            lookup_user_cities,
        )

    return stream.start(stream.events(), process_batch)


def start_friend_recommend(
    stream: Stream, cities: DataFrame, radius_km: float = RADIUS_KM
) -> StreamingQuery:
    """Maintain ``friend_recommend``, removing pairs that move apart or start messaging."""

    def process_batch(update: TableUpdate, batch: DataFrame) -> None:
        updated_locations = messages.as_latest_location(
            _upsert_last_messages(update, batch, cities)
        )
        merge_recommendations(
            update, with_actor(flatten_events(batch)), updated_locations, radius_km
        )

    return stream.start(stream.events(), process_batch)
