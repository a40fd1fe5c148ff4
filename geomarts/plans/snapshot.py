"""Input readers, shared derived tables and scratch storage for the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.history import EventHistory
from geomarts.sources.cities import write_cities
from geomarts.sources.events import write_date_partitions
from geomarts.sources.lake import Lake
from geomarts.sources.scratch import scratch_path
from geomarts.sources.versioned import VersionedTables


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an exported table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_history(spark: SparkSession, data_dir: str) -> EventHistory:
    """Read the event history from an export, loading its city directory lazily."""
    events = read_table(spark, data_dir, "geo_events")
    return EventHistory(events, lambda: read_table(spark, data_dir, "cities"))


def create_scratch_lake(
    spark: SparkSession,
    events: DataFrame | None = None,
    cities: DataFrame | None = None,
) -> Lake:
    """Create a scratch lake, optionally seeded with date-partitioned events and cities."""
    lake = Lake(spark, scratch_path(spark, "lake"))
    if events is not None:
        write_date_partitions(events, lake.events_path)
    if cities is not None:
        write_cities(cities, lake.cities_path)
    return lake


def create_scratch_tables(spark: SparkSession) -> VersionedTables:
    """Create a scratch root for the versioned tables of an incremental job."""
    return VersionedTables(spark, scratch_path(spark, "tables"))
