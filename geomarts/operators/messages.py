"""Located messages: each message once, with its nearest city. Most marts start from these."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    shiftright,
    struct,
    when,
)

from geomarts.functions.clock import time_bucket
from geomarts.functions.geo import is_valid_position
from geomarts.operators.events import message_events
from geomarts.operators.places import nearest_city
from geomarts.operators.sequences import first_row
from geomarts.operators.skew import fits_broadcast
from geomarts.schemas import CITY_FIELDS
from geomarts.sources.scratch import materialize

LOCATED_COLUMNS = (
    "message_id",
    "message_ts",
    "user_id",
    "event_lat",
    "event_lon",
    "city",
    "city_lat",
    "city_lon",
    "distance_km",
    "date",
    "timezone",
)
# The order of a user's messages, nulls first. The filing day outranks the sender's clock, which
# can be years off; id and position only settle ties.
MESSAGE_ORDER = ("date", "message_ts", "message_id", "event_lat", "event_lon")
# Stretches of that order: a minute of one day, or a range of the ids of messages without a time.
MESSAGE_BLOCK_KEYS = ("date", "minute", "id_range")
# Of the copies of one message, the first in this order is kept.
DEDUP_ORDER = ("distance_km", "date", "message_ts", "event_lat", "event_lon", "user_id")


def with_block_keys(located: DataFrame) -> DataFrame:
    """Prepare messages for ordered work, so that no block of a user's history is large.

    This adds the columns of ``MESSAGE_BLOCK``. Equal rows, which no block boundary could separate,
    become one row with their number in ``copies``; only rows without an id can be equal.
    """
    has_id = col("message_id").isNotNull()
    anonymous = (
        located.filter(~has_id)
        .groupBy(*located.columns)
        .agg(count("*").alias("copies"))
    )
    untimed_ids = when(col("message_ts").isNull(), shiftright("message_id", 20))
    return (
        located.filter(has_id)
        .withColumn("copies", lit(1))
        .unionByName(anonymous)
        .withColumns({"minute": time_bucket("message_ts", 1), "id_range": untimed_ids})
    )


def filter_locatable_messages(events: DataFrame) -> DataFrame:
    """The messages that have a sender (``user_id``) and a valid position."""
    return (
        message_events(events)
        .filter(col("message_from").isNotNull() & is_valid_position())
        .withColumnsRenamed(
            {"message_from": "user_id", "lat": "event_lat", "lon": "event_lon"}
        )
    )


def assign_message_cities(placeable: DataFrame, cities: DataFrame) -> DataFrame:
    """Give messages their nearest city. If the directory has no usable city, none are left."""
    located = nearest_city(placeable, cities, "event_lat", "event_lon", how="inner")
    return located.select(*LOCATED_COLUMNS)


def locate_messages(events: DataFrame, cities: DataFrame) -> DataFrame:
    """All placeable messages with their nearest city, copies included."""
    return assign_message_cities(filter_locatable_messages(events), cities)


def one_row_per_message(located: DataFrame) -> DataFrame:
    """Keep, of the rows that share a ``message_id``, the one nearest to a city centre.

    Rows without an id cannot be told to be copies. They all stay, and skip the shuffle.
    """
    has_id = col("message_id").isNotNull()
    kept = first_row(located.filter(has_id), ["message_id"], DEDUP_ORDER)
    # Neither expression changes a value. They show the optimizer which half has the ids, so that a
    # later filter on that reads only one half.
    kept = kept.withColumn("message_id", coalesce("message_id", lit(0)))
    anonymous = located.filter(~has_id).withColumn(
        "message_id", lit(None).cast("bigint")
    )
    return kept.unionByName(anonymous)


def _find_duplicate_ids(events: DataFrame) -> DataFrame:
    copies = (
        message_events(events).dropna(subset="message_id").groupBy("message_id").count()
    )
    return copies.filter(col("count") > 1).select(col("message_id").alias("_repeated"))


def events_closest_city(
    events: DataFrame, cities: DataFrame, *, bulk: bool = False
) -> DataFrame:
    """The table of located messages.

    ``bulk`` gives the same rows and suits a whole history: the ids that repeat are found first, so
    that only their messages are shuffled, unless they are too many to broadcast.
    """
    if bulk and fits_broadcast(
        repeated := materialize(_find_duplicate_ids(events), "repeated-ids")
    ):
        same_id = col("event.message_id") == col("_repeated")
        single, copies = (
            locate_messages(events.join(broadcast(repeated), same_id, how), cities)
            for how in ("left_anti", "left_semi")
        )
        # All copies have an id. Saying so spares the scan for those without one.
        kept = one_row_per_message(copies).filter(col("message_id").isNotNull())
        return single.unionByName(kept)
    return one_row_per_message(locate_messages(events, cities))


def last_messages(located: DataFrame, *within: str) -> DataFrame:
    """Each user's last message, or their last for each value of the columns ``within``."""
    return first_row(
        located, ["user_id", *within], [desc(name) for name in MESSAGE_ORDER]
    )


def as_latest_location(last: DataFrame) -> DataFrame:
    """Last messages under the column names of the table ``user_last_city``."""
    renamed = last.withColumnsRenamed(
        {"city": "act_city", "event_lat": "user_lat", "event_lon": "user_lon"}
    )
    return renamed.select(
        "user_id", "act_city", "date", "message_ts", "timezone", "user_lat", "user_lon"
    )


def latest_location(located: DataFrame) -> DataFrame:
    """Each user's city, time zone and own position, all from their last message."""
    return as_latest_location(last_messages(located))


def day_end_cities(located: DataFrame) -> DataFrame:
    """The city of each user's last message of each day."""
    return last_messages(located, "date").select("user_id", "date", "city")


def relocate_messages(located: DataFrame, cities: DataFrame) -> DataFrame:
    """Place the same messages under another directory, keeping the former name as ``old_city``."""
    bare = located.withColumn("old_city", col("city")).drop(*CITY_FIELDS, "distance_km")
    return nearest_city(bare, cities, "event_lat", "event_lon").select(
        *LOCATED_COLUMNS, "old_city"
    )


def message_changes(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """The arriving messages that are new, or that beat the stored copy of their id.

    Both inputs have one row per id. The beaten row comes as the struct ``replaces``.
    """
    rivals = stored.select("message_id", struct(*LOCATED_COLUMNS).alias("replaces"))
    replaces = col("replaces")
    wins = struct(*DEDUP_ORDER) < struct(
        *(replaces[name].alias(name) for name in DEDUP_ORDER)
    )
    has_id = col("message_id").isNotNull()
    contested = arrivals.filter(has_id).join(rivals, "message_id", "left")
    return contested.filter(replaces.isNull() | wins).unionByName(
        arrivals.filter(~has_id), allowMissingColumns=True
    )
