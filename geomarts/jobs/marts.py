"""The three mart jobs. Each writes its intermediate tables once and reads them back for reuse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from geomarts.operators import messages, recommendations, users, zones
from geomarts.operators.events import (
    attach_user_city,
    conform_events,
    flatten_events,
    with_actor,
)
from geomarts.operators.homes import HOME_STREAK_DAYS
from geomarts.sources.cities import read_cities
from geomarts.sources.events import read_events
from geomarts.sources.lake import Lake


def load_events(
    lake: Lake, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Read the lake's events for an inclusive date range, validated and conformed to the schema."""
    return conform_events(read_events(lake.spark, lake.events_path, start, end))


def load_cities(lake: Lake) -> DataFrame:
    """Read and validate the lake's city directory."""
    return read_cities(lake.spark, lake.cities_path)


def write_closest_city(lake: Lake, events: DataFrame, cities: DataFrame) -> DataFrame:
    """Overwrite ``events_closest_city`` with deduplicated messages and their nearest city."""
    geocoded = messages.events_closest_city(events, cities, bulk=True)
    return lake.write("events_closest_city", geocoded)


def write_last_city(lake: Lake, geocoded: DataFrame) -> DataFrame:
    """Overwrite ``user_last_city`` with the location of each user's latest message."""
    return lake.write("user_last_city", messages.latest_location(geocoded))


def write_zoned_events(lake: Lake, events: DataFrame) -> DataFrame:
    """Overwrite ``events_geo_full`` with all events flattened, plus actor and actor's city."""
    zoned_events = attach_user_city(
        with_actor(flatten_events(events)), lake.read("user_last_city")
    )
    return lake.write("events_geo_full", zoned_events)


def build_user_activity(
    lake: Lake,
    events: DataFrame,
    cities: DataFrame,
    streak_days: int = HOME_STREAK_DAYS,
) -> DataFrame:
    """Overwrite ``events_closest_city``, ``user_last_city`` and the ``user_activity`` mart."""
    geocoded = write_closest_city(lake, events, cities)
    locations = write_last_city(lake, geocoded)
    return lake.write(
        "user_activity", users.user_activity(geocoded, locations, streak_days)
    )


def build_geo_zones(lake: Lake, events: DataFrame) -> DataFrame:
    """Overwrite ``events_geo_full`` and the ``geo_zones`` mart. Requires ``user_last_city``."""
    return lake.write("geo_zones", zones.geo_zones(write_zoned_events(lake, events)))


def build_friend_recommend(
    lake: Lake,
    as_of: dt.datetime | None = None,
    radius_km: float = recommendations.RADIUS_KM,
) -> DataFrame:
    """Overwrite the ``friend_recommend`` mart. Requires ``events_geo_full`` and ``user_last_city``.

    Rows are timestamped with ``as_of``, which defaults to the current time.
    """
    zoned_events = lake.read("events_geo_full")
    locations = lake.read("user_last_city")
    pairs = recommendations.friend_recommend(
        zoned_events, locations, radius_km, as_of=as_of
    )
    return lake.write("friend_recommend", pairs)


def run_user_activity(
    lake: Lake,
    streak_days: int = HOME_STREAK_DAYS,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Run the user mart job end to end, reading events and the city directory from the lake."""
    return build_user_activity(
        lake, load_events(lake, start, end), load_cities(lake), streak_days
    )


def run_geo_zones(
    lake: Lake, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Run the zone mart job end to end, reading events from the lake."""
    return build_geo_zones(lake, load_events(lake, start, end))
