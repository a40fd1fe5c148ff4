"""Data quality for events: row-level validation, deduplication and daily profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from geomarts.functions.geo import is_valid_position
from geomarts.operators.events import EVENT_TYPES, event_actor
from geomarts.operators.sequences import first_row
from geomarts.schemas import require_event_fields

OK = "ok"

_EXACT_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def event_fingerprint(events: DataFrame) -> Column:
    """Return a SHA-256 digest of the whole event, to compare events without shuffling message text.

    Null equals null and NaN equals NaN. A null payload differs from a payload of nulls. Payload
    field order is ignored, and a field missing from the schema is treated as null.
    """
    event = col("event")
    field_names = sorted(events.schema["event"].dataType.names)
    payload = when(
        event.isNotNull(), struct(*(event[name].alias(name) for name in field_names))
    )
    # Adding zero normalizes -0.0 to 0.0, so that equal positions have the same hash.
    position = [(col(axis) + 0.0).alias(axis) for axis in ("lat", "lon")]
    event_json = to_json(
        struct(payload.alias("event"), "event_type", *position, "date"), _EXACT_JSON
    )
    return unhex(sha2(event_json, 256)).alias("fingerprint")


def deduplicate_new_events(events: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate ``events`` and drop those whose ``fingerprint`` is already in ``seen``.

    ``seen`` may be far larger than ``events``, so it is first reduced by a semi join on the
    incoming fingerprints. ``events`` is read twice.
    """
    fingerprinted = events.select("*", event_fingerprint(events))
    existing = seen.join(
        fingerprinted.select("fingerprint").distinct(), "fingerprint", "left_semi"
    )
    deduplicated = first_row(fingerprinted, ["fingerprint"], ["date"])
    new_events = deduplicated.join(
        existing.select("fingerprint").distinct(), "fingerprint", "left_anti"
    )
    return new_events.select(*events.columns, "fingerprint")


def with_validation_status(events: DataFrame) -> DataFrame:
    """Add ``verdict``: the first failed check, or ``ok`` if the marts can fully use the row.

    A missing position is allowed; a partial or out-of-range position is not.
    """
    require_event_fields(events.schema)
    payload = col("event")
    event_type = col("event_type")
    missing_channel = payload["subscription_channel"].isNull()
    status = (
        when(payload.isNull(), "no_payload")
        .when(event_type.isNull() | ~event_type.isin(*EVENT_TYPES), "unknown_type")
        .when(event_actor().isNull(), "no_actor")
        .when((event_type == "message") & payload["message_from"].isNull(), "no_sender")
        .when((event_type == "subscription") & missing_channel, "no_channel")
        .when(coalesce("lat", "lon").isNotNull() & ~is_valid_position(), "bad_position")
        .otherwise(OK)
    )
    return events.withColumn("verdict", status)


def daily_event_profile(events: DataFrame) -> DataFrame:
    """Count rows, duplicates, and unlocated, late or re-sent messages per calendar day.

    Days without rows are zero-filled. ``events`` is read three times, once with all columns.
    """
    is_message = col("event_type") == "message"
    flags = {
        "messages": is_message,
        "unplaced_messages": is_message & ~is_valid_position(),
        "late_messages": is_message
        & (col("event.message_ts").cast("date") < col("date")),
    }
    distinct_rows = (
        events.groupBy("date", event_fingerprint(events))
        .agg(
            count("*").alias("row_count"),
            *(count_if(flag).alias(name) for name, flag in flags.items()),
        )
        .select(
            "date", "row_count", (col("row_count") - 1).alias("repeated_rows"), *flags
        )
    )
    resend_dates = explode(array_remove("days", array_min("days")))
    resent = (
        events.filter(is_message & col("event.message_id").isNotNull())
        .groupBy("event.message_id")
        .agg(collect_set("date").alias("days"))
        .select(resend_dates.alias("date"), lit(1).alias("resent_ids"))
    )
    date_range = events.agg(sequence(F.min("date"), F.max("date")).alias("days"))
    date_spine = date_range.select(explode("days").alias("date"))
    count_cols = ["row_count", "repeated_rows", *flags, "resent_ids"]
    return (
        distinct_rows.unionByName(resent, allowMissingColumns=True)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("date")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
    )


def load_report(events: DataFrame, *fields_to_count: str) -> DataFrame:
    """Report row counts and send times per day and event type, to reconcile a load with its source.

    Adds a non-null count for each payload field in ``fields_to_count``.
    """
    payload_fields = events.schema["event"].dataType.names
    non_null_counts = [
        count(f"event.{name}" if name in payload_fields else lit(None)).alias(
            f"{name}_rows"
        )
        for name in fields_to_count
    ]
    return events.groupBy("date", "event_type").agg(
        count("*").alias("row_count"),
        count("event.message_ts").alias("timed_rows"),
        *non_null_counts,
        F.min("event.message_ts").alias("min_ts"),
        F.max("event.message_ts").alias("max_ts"),
    )
