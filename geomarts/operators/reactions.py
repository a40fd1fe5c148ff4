"""Message engagement metrics: reacting users, time to first reaction and geographic reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from geomarts.functions.geo import with_distance_km
from geomarts.operators.events import ACTOR_COLUMN, attach_user_city
from geomarts.operators.proximity import as_other
from geomarts.operators.skew import lookup_join


def message_engagement(
    located_messages: DataFrame, events: DataFrame, latest: DataFrame
) -> DataFrame:
    """Aggregate reactions for each located message that has an id, excluding self-reactions.

    ``local_reactors`` counts reacting users whose latest city matches the message's city.
    ``days_to_first`` is null if there are no reactions, and ``reach_km`` is null if none has a
    valid position. The join is salted to handle viral messages. ``located_messages`` is read twice.
    """
    has_message_id = col("message_id").isNotNull()
    reactions = events.filter(
        (col("event_type") == "reaction")
        & has_message_id
        & col(ACTOR_COLUMN).isNotNull()
    )
    reactions = reactions.select("message_id", ACTOR_COLUMN, "date", "lat", "lon")
    reactions = attach_user_city(reactions, latest)
    messages = located_messages.filter(has_message_id)
    matched = lookup_join(as_other(reactions, ["message_id"]), messages, ["message_id"])

    reactor = col(f"other_{ACTOR_COLUMN}")
    local_reactor = when(col("other_city") == col("city"), reactor)
    delay_days = datediff("other_date", "date")
    reaction_stats = (
        with_distance_km(matched, "event_lat", "event_lon", "other_lat", "other_lon")
        .filter(reactor != col("user_id").cast("string"))
        .groupBy("message_id", reactor, local_reactor.alias("local_reactor"))
        .agg(F.min(delay_days).alias("days"), F.max("distance_km").alias("km"))
        .groupBy("message_id")
        .agg(
            count("*").alias("reactors"),
            count("local_reactor").alias("local_reactors"),
            F.min("days").alias("days_to_first"),
            F.max("km").alias("reach_km"),
        )
    )
    message_attrs = messages.select("message_id", "user_id", "city", "date")
    joined = message_attrs.join(reaction_stats, "message_id", "left")
    return joined.fillna(0, ["reactors", "local_reactors"])
