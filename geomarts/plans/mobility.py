"""Plans for users' home cities and travel patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators import homes, travel
from geomarts.operators.events import ACTOR_COLUMN, attach_city_as_of
from geomarts.operators.messages import day_end_cities
from geomarts.plans.snapshot import read_history
from geomarts.sources.scratch import materialize


def city_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive days on which a user sent messages from one city."""
    return homes.city_streaks(read_history(spark, data_dir).located)


def home_city_27_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare home cities under the strict 27-day rule and the 10-day rule."""
    return homes.compare_home_rules(city_streaks(spark, data_dir))


def home_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home cities with their validity periods."""
    return homes.home_city_history(city_streaks(spark, data_dir))


def resident_visitor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly residents and visitors per city, with the visitors' most common home city."""
    days = materialize(
        homes.user_city_days(read_history(spark, data_dir).located), "days"
    )
    streaks = homes.merge_streaks(homes.as_day_spans(days))
    return homes.resident_visitor_mix(days, homes.home_city(streaks))


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's travel history as one row per stay."""
    return travel.city_stays(read_history(spark, data_dir).tracks)


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly origin-destination matrix of travel between cities."""
    return travel.city_flows(read_history(spark, data_dir).located)


def trips_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residents' trips away from their home city."""
    history = read_history(spark, data_dir)
    residents = materialize(
        homes.home_city(homes.city_streaks(history.tracks)), "homes"
    )
    return travel.trips_from_home(history.stays, residents)


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently travelled sequences of two to four cities."""
    return travel.frequent_routes(read_history(spark, data_dir).stays)


def user_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mobility metrics per user, including distance travelled and radius of gyration."""
    return travel.mobility_profile(read_history(spark, data_dir).located)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive messages that imply an impossible travel speed."""
    return travel.impossible_travel(read_history(spark, data_dir).located)


def events_city_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its actor's city as of the event date."""
    history = read_history(spark, data_dir)
    actor_events = history.acted.select("date", "event_type", ACTOR_COLUMN)
    return attach_city_as_of(actor_events, day_end_cities(history.located))
