"""Read and write Parquet event tables partitioned by date (``date=YYYY-MM-DD``)."""

from __future__ import annotations

import contextlib
import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, col, current_date, input_file_name
from pyspark.sql.types import StructType

from geomarts.schemas import CORE_EVENT_SCHEMA, EVENT_SCHEMA, require_event_fields
from geomarts.sources.files import Location
from geomarts.sources.footers import file_per_schema
from geomarts.sources.scratch import empty_table, materialize, session_setting

_DATE_PARTITION_PATTERN = re.compile(r"date=(\d{4}-\d\d-\d\d)")
# Below this row count, the overhead of opening a file is a large part of the read cost.
_SMALL_FILE_ROWS = 10_000


def list_partition_dates(
    spark: SparkSession,
    base: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> list[dt.date]:
    """List the partition dates under ``base`` from ``start`` to ``end``, inclusive.

    An invalid path raises, since treating it as an empty lake would truncate the marts.
    """
    table_dir = Location(spark, base)
    if not table_dir.exists():
        raise FileNotFoundError(f"no event table at {base}")
    names = [name for name in table_dir.names() if not name.startswith(("_", "."))]
    days = [
        dt.date.fromisoformat(m[1])
        for m in map(_DATE_PARTITION_PATTERN.fullmatch, names)
        if m
    ]
    if names and not days:
        raise FileNotFoundError(f"{base} holds no folders date=YYYY-MM-DD")
    return [day for day in days if (start or day) <= day <= (end or day)]


def _has_stream_log(spark: SparkSession, base: str) -> bool:
    """Check for a streaming file sink's metadata log, which limits readers to the logged files."""
    return (Location(spark, base) / "_spark_metadata").exists()


def _scan_partitions(
    spark: SparkSession, schema: StructType | str, base: str, days: list[dt.date]
) -> DataFrame:
    reader = spark.read.schema(schema)
    if _has_stream_log(spark, base):
        return reader.parquet(base).filter(col("date").isin(days))
    return reader.option("basePath", base).parquet(
        *(f"{base}/date={day}" for day in days)
    )


def _validate_file_schemas(spark: SparkSession, files: list[str]) -> None:
    """Raise if a file is missing a required field. The reported path identifies the partition."""
    for file in files:
        schema = spark.read.parquet(file).schema
        match = _DATE_PARTITION_PATTERN.search(file)
        require_event_fields(
            StructType([*schema]).add("date", "date") if match else schema, file
        )


def _merged_schema(spark: SparkSession, files: list[str]) -> StructType:
    return (
        spark.read.parquet(*files, mergeSchema=True)
        .withColumn("date", current_date())
        .schema
    )


def _read_all_fields(spark: SparkSession, base: str, days: list[dt.date]) -> DataFrame:
    """Read with the latest partition's schema, merging and relisting only if schemas differ."""
    if not days:
        return empty_table(spark, EVENT_SCHEMA)
    latest_files = file_per_schema(
        _scan_partitions(spark, CORE_EVENT_SCHEMA, base, days[-1:])
    )
    schema = _merged_schema(spark, latest_files) if latest_files else EVENT_SCHEMA
    events = _scan_partitions(spark, schema, base, days)
    files = file_per_schema(events)
    if not files:
        return empty_table(spark, EVENT_SCHEMA)
    if latest_files and len(files) == 1:
        require_event_fields(schema, files[0])
        return events
    _validate_file_schemas(spark, files)
    return _scan_partitions(spark, _merged_schema(spark, files), base, days)


def read_events(
    spark: SparkSession,
    base: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read events in an inclusive date range, merging payload schemas across partitions.

    Partitions outside the range are neither listed nor opened. Missing partitions are skipped,
    but a partition that lacks a required field raises an error.
    """
    return _read_all_fields(spark, base, list_partition_dates(spark, base, start, end))


def read_raw_events(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read events like ``read_events``, also accepting unpartitioned Parquet with a date column."""
    if any(map(_DATE_PARTITION_PATTERN.fullmatch, Location(spark, path).names())):
        return read_events(spark, path, start, end)
    raw = spark.read.parquet(path, mergeSchema=True)
    date = col("date")
    _validate_file_schemas(spark, file_per_schema(raw))
    if start is not None:
        raw = raw.filter(date >= start)
    return raw if end is None else raw.filter(date <= end)


def read_event_days(
    spark: SparkSession, base: str, days: Iterable[dt.date]
) -> DataFrame:
    """Read events like ``read_events``, for dates that need not be consecutive."""
    requested_days = set(days)
    existing_days = list_partition_dates(spark, base) if requested_days else []
    return _read_all_fields(
        spark, base, [day for day in existing_days if day in requested_days]
    )


def read_core_events(
    spark: SparkSession,
    base: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read events like ``read_events``, keeping only the fields in ``CORE_EVENT_SCHEMA``."""
    days = list_partition_dates(spark, base, start, end)
    if not days:
        return empty_table(spark, CORE_EVENT_SCHEMA)
    events = _scan_partitions(spark, CORE_EVENT_SCHEMA, base, days)
    _validate_file_schemas(spark, file_per_schema(events))
    return events


def require_no_stream_log(spark: SparkSession, base: str) -> None:
    """Raise if ``base`` has a file sink metadata log, which would hide new files from readers."""
    if _has_stream_log(spark, base):
        raise FileExistsError(
            f"{base} belongs to a streaming file sink; copy it to a new folder"
        )


def limit_scan_partition_size(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[None]:
    """Temporarily cap input partition size so each task can sort its events by date in memory."""
    return session_setting(spark, "spark.sql.files.maxPartitionBytes", "32m")


def _date_partitioned_writer(
    df: DataFrame, base: str, rebalance: bool = True
) -> DataFrameWriter:
    require_no_stream_log(df.sparkSession, base)
    recover_date_partitions(df.sparkSession, base)
    # Rebalancing writes small date partitions as one file and splits large ones across tasks.
    writer = (df.hint("rebalance", "date") if rebalance else df).write
    return writer.partitionBy("date").option("compression", "zstd")


def write_date_partitions(df: DataFrame, base: str, rebalance: bool = True) -> None:
    """Overwrite the entire table at ``base`` with ``df``, partitioned by date."""
    writer = _date_partitioned_writer(df, base, rebalance).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(base, mode="overwrite")


def copy_date_partitions(source_df: DataFrame, base: str) -> None:
    """Write a direct file scan with ``write_date_partitions``, reading the files several times.

    Rows are grouped by source file and date. Groups large enough for their own output file are
    not shuffled.
    """
    group_keys = ["_file", "date"]
    df = source_df.withColumn("_file", input_file_name())
    large_groups = (
        df.groupBy(*group_keys).count().filter(col("count") >= _SMALL_FILE_ROWS)
    )
    large_groups = broadcast(materialize(large_groups, "day-pieces"))
    large_df, small_df = (
        df.join(large_groups, group_keys, how).select(*source_df.columns)
        for how in ("left_semi", "left_anti")
    )
    with limit_scan_partition_size(source_df.sparkSession):
        write_date_partitions(
            large_df.union(small_df.hint("rebalance", "date")), base, rebalance=False
        )


def overwrite_date_partitions(
    df: DataFrame,
    base: str,
    days_to_truncate: Iterable[dt.date] = (),
    rebalance: bool = True,
) -> None:
    """Overwrite the date partitions present in ``df``, which may be derived from those partitions.

    Existing partitions in ``days_to_truncate`` are emptied. Other partitions are left untouched.
    Without ``rebalance``, each Spark partition of ``df`` writes one file per date it contains.
    """
    writer = _date_partitioned_writer(df, base, rebalance).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(base, mode="overwrite")
    for day in set(days_to_truncate) & set(list_partition_dates(df.sparkSession, base)):
        empty_df = empty_table(df.sparkSession, df.drop("date").schema)
        empty_df.write.parquet(f"{base}/date={day}", mode="overwrite")


def recover_date_partitions(spark: SparkSession, base: str) -> None:
    """Recover partitions that an interrupted overwrite deleted but did not replace.

    Spark writes all new partitions to a staging directory and adds a ``_SUCCESS`` marker before
    swapping them in one at a time, so a partition missing from the table is complete in staging.
    """
    table_dir = Location(spark, base)
    names = table_dir.names()
    for staging_dir in (
        table_dir / name for name in names if name.startswith(".spark-staging-")
    ):
        staged = staging_dir.names()
        for partition in filter(
            _DATE_PARTITION_PATTERN.fullmatch, staged if "_SUCCESS" in staged else []
        ):
            if not (table_dir / partition).exists():
                (staging_dir / partition).move_to(table_dir / partition)


def append_to_date_partitions(df: DataFrame, base: str) -> None:
    """Append ``df`` to its date partitions as new files, leaving existing files untouched."""
    _date_partitioned_writer(df, base).parquet(base, mode="append")
