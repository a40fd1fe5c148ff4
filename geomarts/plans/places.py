"""Plans that assign cities and time zones to events and rebuild the city directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.functions.clock import with_local_time
from geomarts.jobs import directory, marts
from geomarts.operators import borders, places
from geomarts.plans.snapshot import read_history, read_table, create_scratch_lake


def _read_event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_history(spark, data_dir).events.select(
        "date", "lat", "lon", "event.message_ts"
    )


def event_nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest and second-nearest city for each event."""
    history = read_history(spark, data_dir)
    points = history.events.select("date", "event_type", "lat", "lon")
    return places.nearest_two_cities(points, history.cities)


def assign_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a time zone and local time to each event, using the nearest anchor point."""
    anchors = read_table(spark, data_dir, "zone_anchors")
    return with_local_time(
        places.assign_timezone(_read_event_positions(spark, data_dir), anchors)
    )


def timezone_by_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a time zone and local time to each event, using a point-in-polygon lookup."""
    polygons = read_table(spark, data_dir, "zone_borders")
    return with_local_time(
        borders.timezone_by_border(_read_event_positions(spark, data_dir), polygons)
    )


def city_directory_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a city directory with time zones from the raw city file."""
    lake = create_scratch_lake(spark)
    raw_path = f"{lake.root}/raw_cities"
    read_table(spark, data_dir, "city_lines").select("line").write.text(raw_path)
    polygons = read_table(spark, data_dir, "zone_borders")
    return directory.build_city_directory(raw_path, polygons, lake.cities_path)


def city_directory_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign stored messages to cities using the new directory and report the changes."""
    history = read_history(spark, data_dir)
    lake = create_scratch_lake(spark)
    marts.write_closest_city(lake, history.events, history.cities)
    return directory.restate_messages(lake, city_directory_build(spark, data_dir))
