"""Jobs that load and apply a new version of the city directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from geomarts.operators.borders import timezone_by_border
from geomarts.operators.messages import relocate_messages
from geomarts.sources.cities import ingest_raw_cities, read_cities, write_cities
from geomarts.sources.lake import Lake
from geomarts.sources.scratch import materialize


def build_city_directory(
    raw_path: str, borders: DataFrame, cities_path: str
) -> DataFrame:
    """Overwrite the city directory from a raw file, adding the time zone each city lies in."""
    spark = borders.sparkSession
    cities = timezone_by_border(
        ingest_raw_cities(spark, raw_path), borders, "city_lat", "city_lon"
    )
    write_cities(cities, cities_path)
    return read_cities(spark, cities_path)


def restate_messages(lake: Lake, cities: DataFrame) -> DataFrame:
    """Reassign stored messages using a new directory, and return counts by old and new city.

    Downstream tables are updated by the next daily run.
    """
    restated = materialize(
        relocate_messages(lake.read("events_closest_city"), cities), "restated"
    )
    lake.write("events_closest_city", restated.drop("old_city"))
    return restated.groupBy("old_city", col("city").alias("new_city")).agg(
        count("*").alias("messages"), count_distinct("user_id").alias("users")
    )
