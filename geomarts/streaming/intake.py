"""Streaming ingestion: stage raw events into date partitions and handle late-arriving events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from geomarts.operators.events import conform_events
from geomarts.operators.quality import deduplicate_new_events
from geomarts.schemas import LATE_EVENT_SCHEMA, RAW_EVENT_SCHEMA
from geomarts.sources.events import (
    require_no_stream_log,
    recover_date_partitions,
    list_partition_dates,
    write_date_partitions,
)
from geomarts.sources.files import Location
from geomarts.sources.versioned import TableUpdate, VersionedTables
from geomarts.streaming.runtime import Stream

ALLOWED_LATENESS_DAYS = 7
ACCEPTED = "accepted"
TOO_LATE = "too_late"
ARRIVALS = "arrivals"
ACTIVE_FINGERPRINTS = "open_fingerprints"


def _append_exactly_once(
    batch: DataFrame, batch_id: int, table_dir: Location, staging_dir: Location
) -> None:
    """Stage a batch in a hidden folder, mark it complete, and move its files into date partitions.

    If Spark retries the batch, only the files still in the staging folder are moved.
    """
    completion_marker = staging_dir / f"_batch-{batch_id}.json"
    if not completion_marker.exists():
        write_date_partitions(batch, staging_dir.path)
        completion_marker.create_json(batch_id)
    recover_date_partitions(table_dir.spark, table_dir.path)
    for partition in (
        f"date={day}" for day in list_partition_dates(table_dir.spark, staging_dir.path)
    ):
        (table_dir / partition).make_folder()
        for name in (staging_dir / partition).names():
            (staging_dir / partition / name).move_to(table_dir / partition / name)


def start_staging(
    stream: Stream, events_path: str, schema: StructType | str = RAW_EVENT_SCHEMA
) -> StreamingQuery:
    """Conform raw events and append them exactly once to the date partitions of ``events_path``.

    The target remains a plain table, so it can hold historical partitions and accept batch loads.
    """
    require_no_stream_log(stream.spark, events_path)
    table_dir = Location(stream.spark, events_path)
    table_dir.make_folder()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _append_exactly_once(
            batch, batch_id, table_dir, table_dir / f"_incoming-{stream.query_id()}"
        )

    return (
        stream.writer(conform_events(stream.events(schema)))
        .foreachBatch(process_batch)
        .start()
    )


def ingest_late_events(
    update: TableUpdate,
    late_events: DataFrame,
    allowance_days: int = ALLOWED_LATENESS_DAYS,
) -> None:
    """Deduplicate and accept events within the allowed lateness; route the rest to ``too_late``.

    Fingerprints of accepted rows are retained until the allowed lateness for their date expires,
    which is safe as long as batches arrive in ``received_at`` order.
    """
    arrival_date = col("received_at").cast("date")
    is_too_late = datediff(arrival_date, "date") > allowance_days
    update.append(TOO_LATE, late_events.filter(is_too_late))
    arrivals = update.append(
        ARRIVALS,
        late_events.groupBy("date").agg(
            count("*").alias("rows"), F.max(arrival_date).alias("day")
        ),
    )

    schema_template = late_events.select("date", lit(b"").alias("fingerprint"))
    fingerprints = update.read(ACTIVE_FINGERPRINTS, like=schema_template)
    new_events = deduplicate_new_events(late_events.filter(~is_too_late), fingerprints)
    accepted = update.append(
        ACCEPTED, new_events.withColumnRenamed("fingerprint", "_fingerprint")
    )
    update.append(
        ACTIVE_FINGERPRINTS,
        accepted.select("date", "_fingerprint").toDF(*schema_template.columns),
    )

    latest_arrival_date = arrivals.agg(F.max("day")).first()[0]
    if latest_arrival_date is not None:
        is_active = col("date") >= latest_arrival_date - dt.timedelta(
            days=allowance_days
        )
        fingerprints = update.read(ACTIVE_FINGERPRINTS)
        if not fingerprints.filter(~is_active).isEmpty():
            update.overwrite(ACTIVE_FINGERPRINTS, fingerprints.filter(is_active))


def start_late_intake(
    stream: Stream,
    allowance_days: int = ALLOWED_LATENESS_DAYS,
    schema: StructType | str = LATE_EVENT_SCHEMA,
) -> StreamingQuery:
    """Route late events to the ``accepted`` (deduplicated) and ``too_late`` tables."""
    return stream.start(
        stream.events(schema),
        lambda update, batch: ingest_late_events(update, batch, allowance_days),
    )


def late_intake_report(tables: VersionedTables) -> DataFrame:
    """Count the late events per date that were accepted, dropped as duplicates or too late."""
    snapshot = tables.current()
    outcomes = snapshot.read(ARRIVALS).select("date", "rows")
    for table_name in (ACCEPTED, TOO_LATE):
        flagged_df = snapshot.read(table_name).select("date", lit(1).alias(table_name))
        outcomes = outcomes.unionByName(flagged_df, allowMissingColumns=True)
    accepted_count = count(ACCEPTED)
    too_late_count = count(TOO_LATE)
    return outcomes.groupBy("date").agg(
        accepted_count.alias("accepted"),
        (F.sum("rows") - accepted_count - too_late_count).alias("repeats"),
        too_late_count.alias("too_late"),
    )
