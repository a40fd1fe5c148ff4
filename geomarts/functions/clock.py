"""Date, time and time zone helpers.

Timestamps are ``timestamp_ntz`` values in UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    explode,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    sequence,
    unix_date,
    weekofyear,
    when,
    year,
)

from geomarts.functions.columns import ColumnOrName, as_column


@functools.cache
def _known_timezones_sql() -> str:
    """Return the time zone ids available in Spark's JVM as comma-separated SQL literals."""
    java = SparkSession.active()._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return ", ".join(f"'{zone_id}'" for zone_id in sorted(zone_ids))


def with_local_time(
    df: DataFrame, ts_col: str = "message_ts", tz_col: str = "timezone"
) -> DataFrame:
    """Add ``local_time`` by converting ``ts_col`` from UTC to each row's time zone.

    A null or unknown time zone yields null, so a typo in the city directory does not fail the job.
    """
    is_known_timezone = expr(f"`{tz_col}` IN ({_known_timezones_sql()})")
    local_time = convert_timezone(lit("UTC"), col(tz_col), ts_col)
    return df.withColumn("local_time", when(is_known_timezone, local_time))


def utc_instant(instant: dt.datetime | None = None) -> dt.datetime:
    """Return ``instant`` (default: now) as a naive UTC datetime. Naive input is treated as UTC."""
    instant = instant or dt.datetime.now(dt.timezone.utc)
    if instant.tzinfo is None:
        return instant
    return instant.astimezone(dt.timezone.utc).replace(tzinfo=None)


def with_processing_time(
    df: DataFrame, tz_col: str = "timezone", as_of: dt.datetime | None = None
) -> DataFrame:
    """Add the run timestamp as ``processed_dttm`` (UTC) and ``local_time`` (row's time zone)."""
    run_ts = lit(utc_instant(as_of).isoformat()).cast("timestamp_ntz")
    return with_local_time(
        df.withColumn("processed_dttm", run_ts), "processed_dttm", tz_col
    )


def with_calendar(df: DataFrame, date: str = "date") -> DataFrame:
    """Add the calendar ``year`` and ``month`` and the ISO ``week`` number of a date."""
    return df.withColumns(
        {"year": year(date), "month": month(date), "week": weekofyear(date)}
    )


def time_bucket(ts: ColumnOrName, minutes: int) -> Column:
    """Return the index of the fixed-width bucket containing ``ts``, counted from the Unix epoch."""
    ts = as_column(ts)
    epoch_day = unix_date(ts.cast("date")).cast("bigint")
    return floor((epoch_day * 1440 + hour(ts) * 60 + minute(ts)) / minutes)


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from ``start`` to ``end``, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20, 6)")
    return seconds.cast("double") / 3600


def explode_date_range(start: dt.date | None, end: dt.date | None) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive; no rows if either is None."""
    return explode(sequence(lit(start).cast("date"), lit(end).cast("date")))
