"""Intermediate steps of the three marts, exposed for debugging their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from geomarts.operators import (
    events,
    graph,
    homes,
    places,
    recommendations,
    travel,
    zones,
)
from geomarts.plans.snapshot import read_history


def message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages, with sender, timestamp and ID extracted from the payload."""
    return events.message_events(read_history(spark, data_dir).events)


def acted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, flattened and with an actor column."""
    return read_history(spark, data_dir).acted


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages with their nearest city, including duplicates and unmatched rows."""
    history = read_history(spark, data_dir)
    return places.nearest_city(events.message_events(history.events), history.cities)


def city_distances(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Compute distances to the ``k`` nearest cities for each message with valid coordinates."""
    history = read_history(spark, data_dir)
    messages = events.message_events(history.events)
    return (
        places.city_distances(messages, history.cities, k)
        .select("*", posexplode("cities").alias("place", "near"))
        .withColumn("rank", col("place") + 1)
        .select(*messages.columns, "rank", "near.city", "near.distance_km")
    )


def user_city_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates on which each user sent messages from each city."""
    return homes.user_city_days(read_history(spark, data_dir).located)


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home city under the 10-day rule, with the qualifying streak."""
    return homes.home_city(homes.city_streaks(read_history(spark, data_dir).located))


def city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that mark a user's arrival in a city."""
    return travel.city_changes(read_history(spark, data_dir).located)


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visited cities in chronological order."""
    return travel.travel_history(read_history(spark, data_dir).located)


def with_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart's input rows: all events plus one registration per actor."""
    return events.with_registrations(read_history(spark, data_dir).zoned)


def weekly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, reactions, subscriptions and registrations per city and week."""
    return zones.weekly_zone_counts(read_history(spark, data_dir).zoned)


def monthly_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, reactions, subscriptions and registrations per city and month."""
    return zones.monthly_zone_counts(read_history(spark, data_dir).zoned)


def co_subscriber_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearby user pairs and their shared channels, including existing contacts."""
    history = read_history(spark, data_dir)
    pairs = recommendations.co_subscriber_pairs(history.subscriptions, history.latest)
    return pairs.drop("timezone")


def exclude_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearby users who have never messaged each other, regardless of shared channels."""
    history = read_history(spark, data_dir)
    nearby_pairs = recommendations.nearby_pairs(history.latest)
    return recommendations.exclude_contacts(nearby_pairs, history.links)


def same_city_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend-of-friend pairs in the same city, with the distance between them."""
    history = read_history(spark, data_dir)
    candidates = graph.friends_of_friends(history.links).select(
        *recommendations.as_pair("user_a", "user_b"), "common_friends"
    )
    return recommendations.same_city_pairs(candidates, history.latest)
