"""Replay a stored table through a streaming job for a backfill or a dry run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from geomarts.functions.clock import time_bucket
from geomarts.sources.files import Location
from geomarts.sources.scratch import scratch_path
from geomarts.streaming.runtime import Stream

NUM_DELIVERIES = 3


def assign_deliveries_by_hash(num_deliveries: int = NUM_DELIVERIES) -> Column:
    """Assign events to deliveries by hash so that dates arrive out of order."""
    return pmod(xxhash64("date", "lat", "lon", "event.message_id"), lit(num_deliveries))


def assign_deliveries_by_arrival(
    events: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Assign events to deliveries of roughly equal size by ``received_at`` quantile."""
    arrival_minute = time_bucket("received_at", 1)
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    boundaries = (
        events.agg(percentile_approx(arrival_minute, quantiles)).first()[0] or []
    )
    return sum(
        ((arrival_minute > boundary).cast("int") for boundary in boundaries), lit(0)
    )


def replay(
    events: DataFrame,
    start_query: Callable[[Stream], StreamingQuery],
    delivery_col: Column | None = None,
) -> Stream:
    """Replay all events, unchanged, through a job in scratch space and return its stream config.

    ``delivery_col`` assigns each row a delivery ID. The job stops after each delivery and resumes
    from its checkpoint for the next.
    """
    spark = events.sparkSession
    replay_dir = Location(spark, scratch_path(spark, "replay"))
    staging_dir = replay_dir / "waiting"
    inbox = replay_dir / "inbox"
    assigned_events = events.withColumn(
        "_delivery",
        assign_deliveries_by_hash() if delivery_col is None else delivery_col,
    )
    assigned_events.write.partitionBy("_delivery").parquet(staging_dir.path)
    delivery_ids = sorted(
        int(name.partition("=")[2]) for name in staging_dir.names() if "=" in name
    )
    if not delivery_ids:
        events.write.parquet((staging_dir / "_delivery=0").path)
        delivery_ids = [0]

    inbox.make_folder()
    stream = Stream(spark, inbox.path, (replay_dir / "job").path)
    for delivery_id in delivery_ids:
        (staging_dir / f"_delivery={delivery_id}").move_to(inbox / str(delivery_id))
        start_query(stream).awaitTermination()
    return stream
