"""Flatten nested events and enrich them with a unified actor id and city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit, struct, unix_micros
from pyspark.sql.types import StringType, TimestampType

from geomarts.functions.parsing import parse_utc_timestamp
from geomarts.operators.skew import dimension_join, lookup_join
from geomarts.schemas import (
    ENVELOPE_FIELDS,
    PAYLOAD_FIELDS,
    require_event_fields,
    require_fields,
)

ACTOR_COLUMN = "user_id_unified"
# Payload fields that can identify the actor, in order of precedence.
IDENTITY_FIELDS = ("user", "message_from", "reaction_from", "subscription_user")
# The event types that the marts count.
EVENT_TYPES = ("message", "reaction", "subscription")


def conform_events(raw: DataFrame) -> DataFrame:
    """Cast raw events to the working layer's schema, preserving all rows and extra fields.

    String timestamps are parsed strictly, and malformed values become null.
    """
    require_event_fields(raw.schema, "the raw events")
    payload = col("event")
    for name, dtype in PAYLOAD_FIELDS.items():
        value = col("event")[name]
        source_type = raw.schema["event"].dataType[name].dataType
        if source_type.simpleString() == dtype:
            continue
        if dtype == "timestamp_ntz" and isinstance(source_type, StringType):
            value = parse_utc_timestamp(value)
        elif isinstance(source_type, TimestampType):
            since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(value)
            value = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
        payload = payload.withField(name, value.try_cast(dtype))
    envelope = {
        name: col(name).try_cast(dtype) for name, dtype in ENVELOPE_FIELDS.items()
    }
    # Fail on a malformed date, since the row could not be assigned to a partition.
    return raw.withColumns(
        {"event": payload, **envelope, "date": col("date").cast("date")}
    )


def date_span(events: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Return the earliest and latest event dates, or ``(None, None)`` if there are no events."""
    start_date, end_date = events.agg(F.min("date"), F.max("date")).first()
    return start_date, end_date


def message_events(events: DataFrame) -> DataFrame:
    """Return message events with the sender, timestamp and id extracted from the payload."""
    return events.filter(col("event_type") == "message").select(
        "event.message_from",
        "event.message_ts",
        "event.message_id",
        "date",
        "lat",
        "lon",
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten all payload fields, including unknown ones, into top-level columns.

    Fields that collide with a reserved column name are prefixed with ``payload_``.
    """
    envelope = ("event_type", "date", "lat", "lon")
    reserved_names = {*envelope, ACTOR_COLUMN, "user_id", "city"}
    fields = events.schema["event"].dataType.names
    names = [
        f"payload_{name}" if name.lower() in reserved_names else name for name in fields
    ]
    return events.select(*envelope, "event.*").toDF(*envelope, *names)


def event_actor(prefix: str = "event.") -> Column:
    """Return the actor id: the payload's first non-null identity field, as an untrimmed string."""
    return coalesce(*(col(prefix + name).cast("string") for name in IDENTITY_FIELDS))


def with_actor(events: DataFrame) -> DataFrame:
    """Add each flattened event's actor id as ``user_id_unified``."""
    require_fields(events.schema, IDENTITY_FIELDS, "the event payload")
    return events.withColumn(ACTOR_COLUMN, event_actor(prefix=""))


def actor_cities(locations: DataFrame) -> DataFrame:
    """Return each actor's latest city. Ids are compared as strings, so ``0012`` is not user 12."""
    actor = col("user_id").cast("string").alias(ACTOR_COLUMN)
    return locations.select(actor, "user_id", col("act_city").alias("city"))


def attach_user_city(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each actor's ``user_id`` and latest ``city``; both are null if the location is unknown.

    The events are only shuffled if there are too many users to broadcast.
    """
    joined = dimension_join(events, actor_cities(locations), [ACTOR_COLUMN], "left")
    return joined.select(
        *(col(f"`{name}`") for name in events.columns), "user_id", "city"
    )


def attach_city_as_of(events: DataFrame, daily_cities: DataFrame) -> DataFrame:
    """Add the ``city`` and ``city_date`` of the actor's latest message as of each event's date.

    ``daily_cities`` has one row per user and day, as returned by ``messages.day_end_cities``. The
    as-of join is resolved once per actor and day, so the window scales with days, not events.
    ``events`` is read several times.
    """
    city_history = daily_cities.select(
        col("user_id").cast("string").alias(ACTOR_COLUMN),
        "date",
        struct("city", col("date").alias("city_date")).alias("seen"),
    )
    actor_dates = events.select(ACTOR_COLUMN, "date").dropna().distinct()
    as_of_window = Window.partitionBy(ACTOR_COLUMN).orderBy("date")
    city_lookup = (
        city_history.unionByName(actor_dates, allowMissingColumns=True)
        .withColumn("match", last("seen", ignorenulls=True).over(as_of_window))
        .filter(col("seen").isNull() & col("match").isNotNull())
        .select(ACTOR_COLUMN, "date", "match.*")
    )
    joined = lookup_join(events, city_lookup, [ACTOR_COLUMN, "date"], "left")
    return joined.select(*events.columns, "city", "city_date")


def registrations(city_events: DataFrame) -> DataFrame:
    """Return the date of each actor's first event of any type, with their city on that date.

    If that date has several cities, the lexicographically smallest is used.
    """
    sort_key = struct("date", col("city").isNull().alias("unplaced"), "city")
    return (
        city_events.filter(col(ACTOR_COLUMN).isNotNull())
        .groupBy(ACTOR_COLUMN, "city")
        .agg(F.min("date").alias("date"))
        .groupBy(ACTOR_COLUMN)
        .agg(F.min(sort_key).alias("first"))
        .select(ACTOR_COLUMN, "first.date", "first.city")
    )


def with_registrations(city_events: DataFrame) -> DataFrame:
    """Return each event's actor, date, city and type, plus one ``registration`` row per actor.

    An actor's first event therefore counts both under its own type and as a registration.
    """
    registration_events = registrations(city_events).withColumn(
        "event_type", lit("registration")
    )
    return city_events.select(*registration_events.columns).unionByName(
        registration_events
    )
