"""Friend recommendations: nearby users who share a channel and have never messaged each other.

A self-join on channel alone would be quadratic in the subscriber count, and one channel can hold
a large share of all users. Channel, city and grid cell form a composite join key instead, so
candidate pairs are only generated for nearby users.

A pair is ``user_left`` and ``user_right``: ids as decimal strings, in lexicographic order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from geomarts.functions.clock import with_processing_time
from geomarts.functions.geo import distance_km
from geomarts.operators.channels import channel_subscriptions
from geomarts.operators.contacts import contact_links
from geomarts.operators.proximity import as_other, join_within
from geomarts.sources.scratch import materialize

RADIUS_KM = 1.0
PAIR_COLUMNS = ["user_left", "user_right"]


def as_pair(first_col: str, second_col: str) -> list[Column]:
    """Cast two id columns to strings and order them as ``user_left`` and ``user_right``."""
    ids = col(first_col).cast("string"), col(second_col).cast("string")
    return [least(*ids).alias("user_left"), greatest(*ids).alias("user_right")]


def located_users(latest: DataFrame) -> DataFrame:
    """Select users' latest locations, with ``user_id`` cast to string."""
    return latest.select(
        col("user_id").cast("string"), "act_city", "user_lat", "user_lon", "timezone"
    ).toDF("user_id", "zone_id", "lat", "lon", "timezone")


def _pairs_within_radius(
    users: DataFrame, radius_km: float, keys: list[str]
) -> DataFrame:
    is_ordered = col("user_id") < col("other_user_id")
    pairs = join_within(users, users, radius_km, keys, is_ordered)
    return pairs.withColumnsRenamed(
        {"user_id": "user_left", "other_user_id": "user_right"}
    )


def nearby_pairs(latest: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Return same-city user pairs within the radius. ``latest`` is read three times."""
    pairs = _pairs_within_radius(located_users(latest), radius_km, ["zone_id"])
    return pairs.select(*PAIR_COLUMNS, "zone_id", "distance_km")


def co_subscriber_pairs(
    subscriptions: DataFrame, latest: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Return one row per nearby pair and shared channel. ``timezone`` is the left user's."""
    subscribers = subscriptions.select("channel_id", "user_id").join(
        located_users(latest), "user_id"
    )
    pairs = _pairs_within_radius(
        materialize(subscribers, "placed"), radius_km, ["channel_id", "zone_id"]
    )
    return pairs.select(
        *PAIR_COLUMNS, "channel_id", "zone_id", "timezone", "distance_km"
    )


def sharing_pairs(
    subscriptions: DataFrame, latest: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Aggregate ``co_subscriber_pairs`` to one row per pair, with a ``shared_channels`` count."""
    channel_pairs = co_subscriber_pairs(subscriptions, latest, radius_km)
    grouped = channel_pairs.groupBy(*PAIR_COLUMNS, "zone_id", "timezone", "distance_km")
    return grouped.agg(count("*").alias("shared_channels"))


def same_city_pairs(pairs: DataFrame, latest: DataFrame) -> DataFrame:
    """Filter candidate pairs to users in the same city, adding ``zone_id`` and ``distance_km``."""
    users = located_users(latest)
    left = users.withColumnRenamed("user_id", "user_left")
    right = as_other(users, ["zone_id"]).withColumnRenamed(
        "other_user_id", "user_right"
    )
    distance = distance_km("lat", "lon", "other_lat", "other_lon")
    return (
        pairs.join(left, "user_left")
        .join(right, ["user_right", "zone_id"])
        .select(*pairs.columns, "zone_id", distance.alias("distance_km"))
    )


def exclude_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Drop pairs in which either user has messaged the other."""
    return pairs.join(
        contacts.select(*as_pair("user_a", "user_b")), PAIR_COLUMNS, "left_anti"
    )


def recommended_pairs(
    subscriptions: DataFrame,
    contacts: DataFrame,
    latest: DataFrame,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Return one row per recommended pair, with its city, distance and shared channel count."""
    return exclude_contacts(sharing_pairs(subscriptions, latest, radius_km), contacts)


def friend_recommend(
    events: DataFrame,
    latest: DataFrame,
    radius_km: float = RADIUS_KM,
    per_channel: bool = False,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Build the recommendation mart, with ``as_of`` (default: now) as the processing time.

    With ``per_channel``, return one row per pair and shared channel, and add ``channel_id``.
    """
    subscriptions = channel_subscriptions(events)
    contacts = contact_links(events)
    if per_channel:
        pairs = exclude_contacts(
            co_subscriber_pairs(subscriptions, latest, radius_km), contacts
        )
    else:
        pairs = recommended_pairs(subscriptions, contacts, latest, radius_km)
    channel_cols = ["channel_id"] if per_channel else []
    timestamped = with_processing_time(pairs, as_of=as_of)
    return timestamped.select(
        *PAIR_COLUMNS, *channel_cols, "zone_id", "local_time", "processed_dttm"
    )


def recommendation_changes(
    old: DataFrame, new: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Diff two recommendation snapshots, labelling each changed pair in ``change``.

    New pairs are ``added``. Removed pairs are ``wrote`` if either user messaged the other, and
    ``apart`` otherwise. Pairs in both snapshots whose city changed are ``relocated``.
    """
    old_zone = col("old_zone")
    new_zone = col("new_zone")
    contact_pairs = contacts.select(
        *as_pair("user_a", "user_b"), lit(True).alias("wrote")
    )
    change_type = (
        when(old_zone.isNull(), "added")
        .when(new_zone.isNotNull(), "relocated")
        .when(col("wrote"), "wrote")
        .otherwise("apart")
    )
    return (
        old.select(*PAIR_COLUMNS, col("zone_id").alias("old_zone"))
        .join(
            new.select(*PAIR_COLUMNS, col("zone_id").alias("new_zone")),
            PAIR_COLUMNS,
            "full",
        )
        .filter(~old_zone.eqNullSafe(new_zone))
        .join(contact_pairs, PAIR_COLUMNS, "left")
        .select(
            *PAIR_COLUMNS,
            coalesce(new_zone, old_zone).alias("zone_id"),
            change_type.alias("change"),
        )
    )
