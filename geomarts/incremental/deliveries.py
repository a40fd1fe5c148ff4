"""Idempotent ingestion of date partitions and late-arriving events for incremental jobs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from geomarts.incremental.messages import compute_batch_fingerprint
from geomarts.jobs.marts import load_cities
from geomarts.operators.events import conform_events
from geomarts.schemas import EVENT_COLUMNS
from geomarts.sources.events import read_event_days, list_partition_dates
from geomarts.sources.lake import Lake
from geomarts.sources.versioned import TableUpdate, VersionedTables

log = logging.getLogger(__name__)

MergeFunction = Callable[[TableUpdate, DataFrame, DataFrame], object]


def ingest_new_batches(
    tables: VersionedTables,
    lake: Lake,
    merge_fn: MergeFunction,
    start: dt.date | None = None,
    end: dt.date | None = None,
    late: DataFrame | None = None,
) -> bool:
    """Call ``merge_fn(update, events, cities)`` on unprocessed partitions and late events.

    Each date partition and late batch is tracked separately, so date ranges may overlap or be
    open-ended. A partition is marked as processed only once it exists, and is then never reread:
    rows added to it afterwards must be passed as ``late``. Return whether anything was applied.
    """
    if not (start or end or late is not None):
        raise ValueError("a delivery needs a date range, late rows or both")
    spark, snapshot = lake.spark, tables.current()
    applied_labels = set(snapshot.notes.get("applied", []))
    available_days = (
        list_partition_dates(spark, lake.events_path, start, end)
        if start or end
        else []
    )
    new_days = [day for day in available_days if str(day) not in applied_labels]
    log.info(
        "%d of the %d days in the range are new", len(new_days), len(available_days)
    )
    new_labels = [str(day) for day in new_days]
    events = conform_events(read_event_days(spark, lake.events_path, new_days)).select(
        *EVENT_COLUMNS
    )
    if late is not None:
        late = conform_events(late).select(*EVENT_COLUMNS)
        if (label := compute_batch_fingerprint(late)) not in applied_labels:
            new_labels.append(label)
            events = events.unionByName(late, allowMissingColumns=True)
    if snapshot.tables and not new_labels:
        return False

    def apply_batch(update: TableUpdate) -> None:
        merge_fn(update, events, load_cities(lake))
        update.notes["applied"] = sorted(applied_labels.union(new_labels))

    return tables.apply(
        f"{new_labels[0]}_{new_labels[-1]}" if new_labels else "empty", apply_batch
    )
