"""Plans for activity and engagement metrics per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators import engagement, sketches, zones
from geomarts.operators.events import ACTOR_COLUMN
from geomarts.operators.places import nearest_city
from geomarts.plans.snapshot import read_history, create_scratch_lake


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's first activity date and latest city."""
    history = read_history(spark, data_dir)
    return engagement.registered_actors(history.acted, history.latest)


def geo_zones_by_event_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart by event location, so user travel doesn't change historical counts."""
    history = read_history(spark, data_dir)
    events = history.acted.select(ACTOR_COLUMN, "event_type", "date", "lat", "lon")
    return zones.geo_zones(nearest_city(events, history.cities))


def zone_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 30-day active users per city."""
    history = read_history(spark, data_dir)
    return engagement.active_users(history.acted, history.latest, *history.span)


def zone_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users for every combination of city, month and event type."""
    return zones.zone_cube(read_history(spark, data_dir).zoned)


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users per spatial grid cell at three resolutions."""
    return zones.activity_heatmap(read_history(spark, data_dir).acted)


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message activity by city, local weekday and hour."""
    return zones.local_hour_activity(read_history(spark, data_dir).located)


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each city's weekly registration cohorts."""
    history = read_history(spark, data_dir)
    return engagement.registration_cohorts(
        history.acted, history.latest, history.span[1]
    )


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users per city who subscribe, react and send a message within 30 days."""
    history = read_history(spark, data_dir)
    return engagement.activation_funnel(history.acted, history.latest)


def zone_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily activity spikes per city relative to the preceding four weeks."""
    history = read_history(spark, data_dir)
    return zones.activity_spikes(history.located, *history.span)


def zone_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per city and day, and estimate distinct senders from the sketches alone."""
    daily = sketches.daily_sender_sketches(read_history(spark, data_dir).located)
    return sketches.senders_by_period(
        create_scratch_lake(spark).write("zone_sender_sketches", daily)
    )


def distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the distance between messages and their assigned city."""
    return sketches.distance_quantiles(read_history(spark, data_dir).located)
