"""Plans for the three marts, their upstream tables and the daily run."""

from __future__ import annotations

import contextlib
import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from geomarts.jobs import loading, marts, refresh
from geomarts.plans.snapshot import read_history, create_scratch_lake, table_path
from geomarts.sources.events import copy_date_partitions, read_core_events
from geomarts.sources.files import Location
from geomarts.sources.lake import Lake
from geomarts.sources.scratch import empty_table, materialize

# A fixed run timestamp keeps the plans' output deterministic.
RUN_INSTANT = dt.datetime(2022, 6, 22, 3, 0)


def events_closest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated messages with their nearest city and time zone."""
    history = read_history(spark, data_dir)
    lake = create_scratch_lake(spark, cities=history.cities)
    return marts.write_closest_city(lake, history.events, marts.load_cities(lake))


def user_last_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's latest city and position."""
    return marts.write_last_city(
        create_scratch_lake(spark), read_history(spark, data_dir).located
    )


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user job on a lake: current city, home city, travel history and local time."""
    history = read_history(spark, data_dir)
    return marts.run_user_activity(
        create_scratch_lake(spark, history.events, history.cities)
    )


def events_geo_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write flattened events enriched with their actor and the actor's latest city."""
    history = read_history(spark, data_dir)
    lake = create_scratch_lake(spark)
    marts.write_last_city(lake, history.located)
    return marts.write_zoned_events(lake, history.events)


def geo_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the zone job on a lake: weekly and monthly activity per city."""
    history = read_history(spark, data_dir)
    lake = create_scratch_lake(spark, history.events)
    marts.write_last_city(lake, history.located)
    return marts.run_geo_zones(lake)


def friend_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend nearby users with a shared channel and no prior contact, using stored tables."""
    history = read_history(spark, data_dir)
    lake = create_scratch_lake(spark)
    marts.write_last_city(lake, history.located)
    marts.write_zoned_events(lake, history.events)
    return marts.build_friend_recommend(lake, RUN_INSTANT)


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh on a lake and report row and city counts for its six tables."""
    history = read_history(spark, data_dir)
    run = refresh.DailyRun(RUN_INSTANT)
    lake = create_scratch_lake(spark, history.events, history.cities)
    refresh.refresh_marts(lake, run)
    return refresh.build_run_report(lake, run).drop("attempt")


def publish_marts_on_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarise the marts as of eight days ago, yesterday and today (zones weekly)."""
    history = read_history(spark, data_dir)
    reports = []
    lake = create_scratch_lake(spark, cities=history.cities)
    copy_date_partitions(history.events, lake.events_path)
    for day in map(history.days_before_end, (8, 1, 0) if history.span[1] else ()):
        refresh.publish_marts(lake, day)
        summaries = [
            refresh.summarise_table(lake, name).select(
                lit(day).alias("run_day"),
                "*",
                lit(lake.published_for(name)).alias("as_of"),
            )
            for name in refresh.MARTS
        ]
        reports.append(
            materialize(functools.reduce(DataFrame.union, summaries), "published")
        )
    schema = (
        "run_day date, table_name string, row_count long, city_count long, as_of date"
    )
    return functools.reduce(DataFrame.union, reports, empty_table(spark, schema))


def raw_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw events through a cleaned lake into the marts and report row counts per layer."""
    history = read_history(spark, data_dir)
    lake = create_scratch_lake(spark, cities=history.cities)
    loading.stage_clean_events(lake, history.events)
    run = refresh.DailyRun(RUN_INSTANT + dt.timedelta(weeks=1))
    refresh.run_daily_pipeline(lake, table_path(data_dir, "raw_events"), run)

    report = refresh.build_run_report(lake, run).drop("attempt")
    for name, path in {
        "events": lake.events_path,
        "quarantine": lake.quarantine_path,
    }.items():
        summary = read_core_events(spark, path).agg(lit(name), count("*"), lit(None))
        report = report.union(summary)
    return report


class _SimulatedFailure(Exception):
    """Failure injected to test restart recovery."""


class _FaultInjectingLake(Lake):
    """A lake that fails during the zone job, leaving the job's first table incomplete."""

    def write(self, name: str, df: DataFrame) -> DataFrame:
        if name == "events_geo_full":
            Location(self.spark, self.mart_path(name)).make_folder()
            raise _SimulatedFailure(name)
        return super().write(name, df)


def refresh_marts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the daily run midway, resume it and report which attempt wrote each table."""
    history = read_history(spark, data_dir)
    run = refresh.DailyRun(RUN_INSTANT)
    lake = create_scratch_lake(spark, history.events, history.cities)
    with contextlib.suppress(_SimulatedFailure):
        refresh.refresh_marts(_FaultInjectingLake(spark, lake.root), run)
    refresh.refresh_marts(lake, run)
    return refresh.build_run_report(lake, run).drop("city_count")
