"""Plans for ingesting, reading, validating and maintaining events in the lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from geomarts.jobs import compaction, erasure, loading
from geomarts.operators import events, quality
from geomarts.plans.snapshot import (
    read_history,
    read_table,
    create_scratch_lake,
    table_path,
)
from geomarts.sources.events import (
    append_to_date_partitions,
    read_core_events,
    read_events,
)
from geomarts.sources.scratch import materialize, scratch_path


def _count_per_day(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("date").agg(count("*").alias(name))


def read_event_window(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2022, 5, 1),
    end: dt.date = dt.date(2022, 6, 2),
) -> DataFrame:
    """Read messages in a date range from a lake, scanning only the matching partitions."""
    lake = create_scratch_lake(spark, read_history(spark, data_dir).events)
    return events.message_events(read_core_events(spark, lake.events_path, start, end))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw events into a lake and return a load report for the entire lake."""
    lake = create_scratch_lake(spark, read_history(spark, data_dir).events)
    loading.stage_events(spark, table_path(data_dir, "raw_events"), lake.events_path)
    return quality.load_report(read_events(spark, lake.events_path), "client")


def late_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving events into a lake and report daily row counts before and after."""
    before = read_history(spark, data_dir).events
    lake = create_scratch_lake(spark, before)
    added = loading.merge_late_events(
        read_table(spark, data_dir, "late_events"), lake.events_path
    )
    return (
        _count_per_day(before, "rows_before")
        .join(_count_per_day(added, "rows_added"), "date", "full")
        .join(
            _count_per_day(read_core_events(spark, lake.events_path), "rows_after"),
            "date",
            "full",
        )
        .fillna(0)
    )


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events into clean and quarantine tables and count the validation results per day."""
    output_dir = scratch_path(spark, "validation")
    history = read_history(spark, data_dir)
    return loading.validate_events(
        history.events, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )


def daily_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily data quality: gaps, duplicates, missing positions, late and re-sent messages."""
    return quality.daily_event_profile(read_history(spark, data_dir).events)


def user_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a user sample, stratified by city, to a small lake and return the sampled users."""
    history = read_history(spark, data_dir)
    sample_path = create_scratch_lake(spark).events_path
    return loading.sample_users(
        history.events, history.latest, sample_path, fraction, seed
    )


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one batch per arrival date, compact the lake and report file stats per partition."""
    history = read_history(spark, data_dir)
    late_events = read_table(spark, data_dir, "late_events")
    path = create_scratch_lake(spark, history.events).events_path
    arrival_date = col("received_at").cast("date")
    for day in sorted(late_events.agg(collect_set(arrival_date)).first()[0]):
        append_to_date_partitions(
            late_events.filter(arrival_date == day).drop("received_at"), path
        )
    before = materialize(compaction.get_partition_file_stats(spark, path), "files")
    compaction.compact_partitions(spark, path)

    arrivals = history.events.select("date", lit(None)).union(
        late_events.select("date", arrival_date)
    )
    after = compaction.get_partition_file_stats(spark, path).select(
        "date", col("files").alias("files_after")
    )
    return (
        _count_per_day(arrivals.distinct(), "deliveries")
        .join(_count_per_day(read_core_events(spark, path), "row_count"), "date")
        .join(before.toDF("date", "bytes_before", "files_before"), "date")
        .join(after, "date")
    )


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts closed by moderators from a lake and report the deletions per day."""
    history = read_history(spark, data_dir)
    all_events = history.events.unionByName(
        read_table(spark, data_dir, "unverified_events")
    )
    lake = create_scratch_lake(spark, all_events, history.cities)
    closed_accounts = erasure.find_closed_accounts(
        read_table(spark, data_dir, "account_reviews")
    )
    report = erasure.erase_accounts(lake, closed_accounts)
    after = _count_per_day(read_core_events(spark, lake.events_path), "rows_after")
    return report.join(after, "date", "left").fillna(0)
