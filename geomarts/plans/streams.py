"""Plans that run each streaming job to completion by replaying a table in several batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geomarts.incremental.messages import LAST_CITY_TABLE, CLOSEST_CITY_TABLE
from geomarts.incremental.recommendations import PAIRS_TABLE
from geomarts.incremental.zones import MART as ZONE_MART
from geomarts.operators.events import conform_events
from geomarts.operators.quality import load_report
from geomarts.operators.zones import MONTH_COUNTS
from geomarts.plans.snapshot import read_history, read_table, create_scratch_lake
from geomarts.sources.versioned import VersionedTables
from geomarts.streaming import conversations, intake, marts
from geomarts.streaming.replay import assign_deliveries_by_arrival, replay
from geomarts.streaming.runtime import Stream


def _replay_with_cities(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[Stream, DataFrame], StreamingQuery],
) -> VersionedTables:
    history = read_history(spark, data_dir)
    return replay(history.events, lambda config: start(config, history.cities)).tables


def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw events into the date partitions of an empty lake and return a load report."""
    raw = read_table(spark, data_dir, "raw_events")
    path = create_scratch_lake(spark).events_path
    replay(raw, lambda config: intake.start_staging(config, path, raw.schema))
    return load_report(spark.read.schema(conform_events(raw).schema).parquet(path))


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream late-arriving events and count accepted, duplicate and too-late rows per day."""
    late = read_table(spark, data_dir, "late_events")

    def start(config: Stream) -> StreamingQuery:
        return intake.start_late_intake(config, schema=late.schema)

    return intake.late_intake_report(
        replay(late, start, assign_deliveries_by_arrival(late)).tables
    )


def stream_closest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return the messages with their nearest city."""
    return _replay_with_cities(spark, data_dir, marts.start_closest_city).read(
        CLOSEST_CITY_TABLE
    )


def stream_user_last_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return each user's latest city, position and local time."""
    return _replay_with_cities(spark, data_dir, marts.start_user_last_city).read(
        LAST_CITY_TABLE
    )


def stream_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events with out-of-order dates and return each user's home city."""
    return _replay_with_cities(spark, data_dir, marts.start_home_city).read(marts.HOMES)


def stream_geo_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return the zone mart's weekly counts."""
    tables = _replay_with_cities(spark, data_dir, marts.start_geo_zones)
    return tables.read(ZONE_MART).drop(*MONTH_COUNTS)


def stream_friend_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return the friend recommendations."""
    return _replay_with_cities(spark, data_dir, marts.start_friend_recommend).read(
        PAIRS_TABLE
    )


def stream_city_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and senders per city in 24-hour windows that slide every six hours."""
    tables = _replay_with_cities(spark, data_dir, conversations.start_city_windows)
    return tables.read(conversations.WINDOWS)


def stream_message_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return each user's activity sessions."""
    config = replay(
        read_history(spark, data_dir).events, conversations.start_message_sessions
    )
    return config.tables.read(conversations.SESSIONS)


def stream_message_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and return each message with its first reply within an hour."""
    config = replay(
        read_history(spark, data_dir).events, conversations.start_message_replies
    )
    return config.tables.read(conversations.REPLIES)
