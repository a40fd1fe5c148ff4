"""Plans that run each incremental job through its initial load and subsequent batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geomarts.incremental import messages, recommendations, users, zones
from geomarts.plans.snapshot import (
    read_history,
    read_table,
    create_scratch_lake,
    create_scratch_tables,
)
from geomarts.schemas import EVENT_COLUMNS


def _read_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "late_events").select(*EVENT_COLUMNS)


def closest_city_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late messages into the closest-city table and add each row's change type."""
    history = read_history(spark, data_dir)
    tables = create_scratch_tables(spark)
    messages.upsert_closest_city(
        tables, history.events, history.cities, label="history"
    )
    before = tables.read(messages.CLOSEST_CITY_TABLE)
    messages.upsert_closest_city(
        tables, _read_late_events(spark, data_dir), history.cities
    )
    return messages.with_message_change_type(
        tables.read(messages.CLOSEST_CITY_TABLE), before
    )


def user_last_city_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert latest locations from late messages and add each user's city before the upsert."""
    history = read_history(spark, data_dir)
    tables = create_scratch_tables(spark)
    messages.upsert_last_city(tables, history.events, history.cities, label="history")
    previous_city = col("act_city").alias("previous_city")
    before = tables.read(messages.LAST_CITY_TABLE).select("user_id", previous_city)
    messages.upsert_last_city(
        tables, _read_late_events(spark, data_dir), history.cities
    )
    return tables.read(messages.LAST_CITY_TABLE).join(before, "user_id", "left")


def user_activity_incremental(
    spark: SparkSession, data_dir: str, days: int = 3
) -> DataFrame:
    """Backfill the user mart except for the last ``days`` days, then load those one at a time."""
    history = read_history(spark, data_dir)
    tables = create_scratch_tables(spark)
    lake = create_scratch_lake(spark, history.events, history.cities)
    users.add_days(tables, lake, None, history.days_before_end(days))
    for days_left in reversed(range(days)):
        users.add_day(tables, lake, history.days_before_end(days_left))
    return tables.read(users.MART_TABLE)


def geo_zones_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week and late events into the zone mart and add each row's change type."""
    history = read_history(spark, data_dir)
    tables = create_scratch_tables(spark)
    in_initial_load = col("date") <= history.days_before_end(7)
    zones.refresh_zone_mart(
        tables, history.events.filter(in_initial_load), history.cities, label="history"
    )
    before = tables.read(zones.MART)
    batch = history.events.filter(~in_initial_load).unionByName(
        _read_late_events(spark, data_dir), allowMissingColumns=True
    )
    zones.refresh_zone_mart(tables, batch, history.cities)
    return zones.with_zone_change_type(tables.read(zones.MART), before)


def friend_recommend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recommendations added and removed during the last week."""
    history = read_history(spark, data_dir)
    tables = create_scratch_tables(spark)
    today = history.days_before_end(0)
    week_ago = today - dt.timedelta(days=7)
    prior_history = history.until(week_ago)
    recommendations.publish_snapshot(
        tables, str(week_ago), prior_history.recommended, prior_history.links
    )
    return recommendations.publish_snapshot(
        tables, str(today), history.recommended, history.links
    )
