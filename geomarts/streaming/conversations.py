"""Streaming jobs based on message send time: sliding windows, sessions and replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from geomarts.functions.clock import minutes_interval, time_bucket
from geomarts.operators.messages import locate_messages
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import TableUpdate
from geomarts.streaming.runtime import Stream

WINDOWS = "city_windows"
WINDOW_SENDERS = "window_senders"
SESSIONS = "message_sessions"
REPLIES = "message_replies"

_WINDOW_DAY_LAYOUT = "unix_date(CAST(window_start AS date))"
_MESSAGE_KEY = ["message_from", "message_to", "message_ts"]


def _filter_timestamped_messages(events: DataFrame) -> DataFrame:
    has_sender_and_ts = (
        col("event.message_from").isNotNull() & col("event.message_ts").isNotNull()
    )
    return events.filter((col("event_type") == "message") & has_sender_and_ts)


def update_city_windows(
    update: TableUpdate,
    located_messages: DataFrame,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> None:
    """Update per-city sliding window counts. Senders are persisted for exact distinct counts."""
    window_key = ["city", "window_start"]
    sender_key = ["city", "window_start", "user_id"]
    batch_counts = materialize(
        located_messages.withColumn(
            "window_start", window("message_ts", length, slide)["start"]
        )
        .groupBy(*sender_key)
        .agg(count("*").alias("messages")),
        "window-senders",
    )
    senders = batch_counts.select(*sender_key)
    existing_senders = update.lookup(WINDOW_SENDERS, senders, like=senders)
    new_senders = senders.join(existing_senders, sender_key, "left_anti")
    new_senders = update.append(WINDOW_SENDERS, new_senders, _WINDOW_DAY_LAYOUT)

    increments = batch_counts.drop("user_id").unionByName(
        new_senders.select(*window_key, lit(1).cast("bigint").alias("senders")),
        allowMissingColumns=True,
    )
    existing_counts = update.lookup(
        WINDOWS, batch_counts.select(*window_key).distinct(), like=increments
    )
    sum_exprs = [F.sum(metric).alias(metric) for metric in ("messages", "senders")]
    updated_counts = (
        increments.unionByName(existing_counts).groupBy(*window_key).agg(*sum_exprs)
    )
    update.upsert(
        WINDOWS, updated_counts, "struct(city, window_start)", layout=_WINDOW_DAY_LAYOUT
    )


def start_city_windows(
    stream: Stream, cities: DataFrame, length: str = "24 hours", slide: str = "6 hours"
) -> StreamingQuery:
    """Maintain ``city_windows``: message and sender counts per city and send-time window."""

    def process_batch(update: TableUpdate, batch: DataFrame) -> None:
        update_city_windows(update, locate_messages(batch, cities), length, slide)

    return stream.start(_filter_timestamped_messages(stream.events()), process_batch)


def _session_aggregates(
    start_col: str, end_col: str, message_count: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
        message_count.alias("messages"),
    ]


def merge_sessions(
    update: TableUpdate, messages: DataFrame, gap_minutes: int = 30
) -> None:
    """Merge rows of ``user_id`` and ``message_ts`` into the stored sessions.

    Messages in the same gap-sized time bucket always share a session. They are pre-aggregated, so
    the per-user sort sees at most one new row per bucket, regardless of the user's message rate.
    """
    gap = minutes_interval(gap_minutes)
    start = col("session_start")
    end = col("session_end")
    partial_sessions = (
        messages.groupBy(
            "user_id", time_bucket("message_ts", gap_minutes).alias("slot")
        )
        .agg(*_session_aggregates("message_ts", "message_ts", count("*")))
        .drop("slot")
    )
    lookup_ranges = messages.groupBy("user_id").agg(
        (F.min("message_ts") - gap).alias("since"),
        (F.max("message_ts") + gap).alias("until"),
    )
    existing_sessions = (
        update.lookup(SESSIONS, lookup_ranges.select("user_id"), like=partial_sessions)
        .join(lookup_ranges, "user_id")
        .filter((end >= col("since")) & (start <= col("until")))
        .select(*partial_sessions.columns, start.alias("stored_start"))
    )

    user_window = Window.partitionBy("user_id").orderBy(start, end)
    max_previous_end = F.max(end).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    changed_sessions = materialize(
        partial_sessions.unionByName(existing_sessions, allowMissingColumns=True)
        .withColumn("after_pause", start > max_previous_end + gap)
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            *_session_aggregates("session_start", "session_end", F.sum("messages")),
            collect_list("stored_start").alias("absorbed"),
            bool_or(col("stored_start").isNull()).alias("has_news"),
        )
        .filter("has_news"),
        "sessions",
    )
    superseded_keys = changed_sessions.select(
        "user_id", explode(array_remove("absorbed", start))
    )
    update.upsert(
        SESSIONS,
        changed_sessions.select(*partial_sessions.columns),
        key="struct(user_id, session_start)",
        deletes=superseded_keys.toDF("user_id", "session_start"),
        layout="user_id",
    )


def start_message_sessions(stream: Stream, gap_minutes: int = 30) -> StreamingQuery:
    """Maintain ``message_sessions``, splitting sessions on inactivity longer than the gap."""
    messages = _filter_timestamped_messages(stream.events()).select(
        col("event.message_from").alias("user_id"), "event.message_ts"
    )
    return stream.start(
        messages, lambda update, batch: merge_sessions(update, batch, gap_minutes)
    )


def _with_first_reply(messages: DataFrame, within_minutes: int) -> DataFrame:
    """Add ``first_reply``: the time of the earliest reply in ``messages`` within the time limit.

    Each conversation is sorted per time bucket. Every message is also emitted as a candidate reply
    in its own bucket and the previous one.
    """
    bucket = col("_slot")
    ts = col("message_ts")
    is_reply = col("is_reply")
    candidate_replies = messages.select(
        col("message_to").alias("message_from"),
        col("message_from").alias("message_to"),
        ts,
        explode(array(bucket, bucket - 1)).alias("_slot"),
        lit(True).alias("is_reply"),
    )
    # On timestamp ties a message sorts before the replies, so only strictly later replies match.
    descending_window = Window.partitionBy(
        "message_from", "message_to", bucket
    ).orderBy(ts.desc(), is_reply)
    is_within_limit = col("next_reply") <= ts + minutes_interval(within_minutes)
    return (
        messages.unionByName(candidate_replies, allowMissingColumns=True)
        .withColumn("next_reply", F.min(when(is_reply, ts)).over(descending_window))
        .filter(is_reply.isNull())
        .select(
            *messages.columns,
            when(is_within_limit, col("next_reply")).alias("first_reply"),
        )
    )


def update_replies(
    update: TableUpdate, messages: DataFrame, within_minutes: int = 60
) -> None:
    """Insert new messages with their first reply; update stored ones if an earlier reply arrives.

    Only stored messages from the same conversations in the same or adjacent time buckets are read.
    """
    bucket = col("_slot")
    new_messages = messages.distinct().withColumns(
        {
            "_slot": time_bucket("message_ts", within_minutes),
            "reply_ts": lit(None).cast("timestamp_ntz"),
        }
    )
    new_messages = materialize(new_messages, "recent-messages")
    reverse_keys = new_messages.select(
        "message_to", "message_from", explode(sequence(bucket - 1, bucket + 1))
    )
    lookup_keys = (
        new_messages.select("message_from", "message_to", bucket)
        .union(reverse_keys)
        .distinct()
    )
    existing_messages = update.lookup(REPLIES, lookup_keys, like=new_messages)
    merged_messages = (
        new_messages.unionByName(
            existing_messages.withColumn("stored", lit(True)), allowMissingColumns=True
        )
        .groupBy(*_MESSAGE_KEY, bucket)
        .agg(F.min("reply_ts").alias("reply_ts"), F.max("stored").alias("stored"))
    )
    earliest_reply = least("reply_ts", "first_reply")
    changed_messages = (
        _with_first_reply(merged_messages, within_minutes)
        .filter(col("stored").isNull() | ~earliest_reply.eqNullSafe(col("reply_ts")))
        .select(*_MESSAGE_KEY, bucket, earliest_reply.alias("reply_ts"))
    )
    update.upsert(
        REPLIES, changed_messages, f"struct({', '.join(_MESSAGE_KEY)})", layout="_slot"
    )


def start_message_replies(stream: Stream, within_minutes: int = 60) -> StreamingQuery:
    """Maintain ``message_replies``. ``reply_ts`` is null while a message is unanswered."""
    messages = _filter_timestamped_messages(stream.events()).select(
        *(f"event.{name}" for name in _MESSAGE_KEY)
    )
    messages = messages.filter(col("message_from") != col("message_to"))
    return stream.start(
        messages, lambda update, batch: update_replies(update, batch, within_minutes)
    )
