"""Compaction of the small files that late and streaming batches leave in date partitions."""

from __future__ import annotations

import datetime as dt
import itertools

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod

from geomarts.sources.events import (
    read_event_days,
    overwrite_date_partitions,
    recover_date_partitions,
    list_partition_dates,
)
from geomarts.sources.scratch import empty_table

TARGET_FILE_BYTES = 128 * 2**20


def get_partition_file_stats(
    spark: SparkSession,
    base: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Return ``date``, ``bytes`` and ``files`` per partition in a range, without opening files."""
    paths = [
        f"{base}/date={day}" for day in list_partition_dates(spark, base, start, end)
    ]
    if not paths:
        return empty_table(spark, "date date, bytes long, files long")
    files = spark.read.format("binaryFile").option("basePath", base).load(paths)
    return files.groupBy("date").agg(
        F.sum("length").alias("bytes"), count("*").alias("files")
    )


def compact_partitions(
    spark: SparkSession,
    base: str,
    target_bytes: int = TARGET_FILE_BYTES,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> list[dt.date]:
    """Rewrite the date partitions that exceed their target file count, and return their dates.

    The target count is the partition size divided by ``target_bytes``, rounded up. Rows and other
    partitions are unchanged, and an interrupted compaction is safe to rerun. Concurrent writes to
    the range are not allowed.
    """
    if target_bytes < 1:
        raise ValueError(f"the target size must be positive: {target_bytes}")
    recover_date_partitions(spark, base)
    max_files = ceil(col("bytes") / target_bytes)
    fragmented = get_partition_file_stats(spark, base, start, end).filter(
        col("files") > max_files
    )
    file_counts = dict(sorted(fragmented.select("date", max_files).collect()))
    if not file_counts:
        return []

    # Use one Spark partition per output file, and distribute each input file's rows round-robin.
    *offsets, n_files = itertools.accumulate(file_counts.values(), initial=0)
    plan = pa.table(
        {"date": list(file_counts), "_first": offsets, "_n": list(file_counts.values())}
    )
    events = read_event_days(spark, base, file_counts)
    round_robin_index = F.hash("_metadata.file_name") + col("_metadata.row_index")
    indexed = events.withColumn("_turn", round_robin_index).join(
        broadcast(spark.createDataFrame(plan)), "date"
    )
    partition_id = (col("_first") + pmod("_turn", "_n")).cast("int")
    repartitioned = indexed.repartitionById(n_files, partition_id).select(
        *events.columns
    )
    overwrite_date_partitions(repartitioned, base, rebalance=False)
    return list(file_counts)
