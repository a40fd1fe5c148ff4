"""Rank and backtest recommendations without enumerating every user pair in dense locations.

Users with the same city, coordinates and channel set are interchangeable. They form a group,
identified by its smallest user id (``party``), and pairs are generated only at group level.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from geomarts.functions.geo import distance_km, km_to_rounded_metres
from geomarts.operators.channels import channel_set_hashes
from geomarts.operators.contacts import symmetrise_pairs, first_contact_date
from geomarts.operators.hotspots import count_near_pairs
from geomarts.operators.proximity import as_other
from geomarts.operators.recommendations import (
    PAIR_COLUMNS,
    RADIUS_KM,
    located_users,
    sharing_pairs,
)
from geomarts.operators.sequences import top_rows, with_global_row_number
from geomarts.operators.skew import dimension_join, lookup_join
from geomarts.sources.scratch import materialize

_GROUP_PAIR_KEYS = ["party", "other_party"]


def _build_group_members(subscriptions: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each located user with a numeric id, group id (``party``) and group ``size``."""
    users = located_users(locations).join(
        channel_set_hashes(subscriptions), "user_id", "left"
    )
    group_key = struct("zone_id", "lat", "lon", "set")
    users = users.withColumns(
        {"user_id": col("user_id").cast("bigint"), "alike": group_key}
    )
    users = materialize(users, "users")
    group_id = F.min("user_id").alias("party")
    size = count("*").alias("size")
    groups = users.groupBy("alike").agg(group_id, size)
    members = lookup_join(users, groups, ["alike"]).drop("alike", "set", "timezone")
    return materialize(members, "members")


def _build_group_pairs(
    members: DataFrame, subscriptions: DataFrame, locations: DataFrame, radius_km: float
) -> DataFrame:
    """Return nearby group pairs that share a channel, in both directions, including self-pairs."""
    representatives = members.filter(col("user_id") == col("party"))
    cross_pairs = sharing_pairs(
        subscriptions,
        locations.join(representatives, "user_id", "left_semi"),
        radius_km,
    )
    numeric_pairs = cross_pairs.withColumns(
        {name: col(name).cast("bigint") for name in PAIR_COLUMNS}
    )
    attributes = ("zone_id", "shared_channels", "distance_km")
    self_pairs = representatives.filter("size > 1 AND channels > 0")
    self_pairs = self_pairs.select("party", "user_id", "zone_id", "channels", lit(0.0))
    pairs = (
        symmetrise_pairs(numeric_pairs, *PAIR_COLUMNS)
        .select("user_id", "other_id", *attributes)
        .union(self_pairs)
    )
    return pairs.toDF(*_GROUP_PAIR_KEYS, *attributes)


def _join_pair_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Join member attributes to each pair on both ``user_id`` and ``other_user_id``."""
    joined = dimension_join(pairs, members, ["user_id"])
    return dimension_join(joined, as_other(members, []), ["other_user_id"])


def ranked_suggestions(
    subscriptions: DataFrame,
    links: DataFrame,
    locations: DataFrame,
    k: int = 10,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Return each user's top ``k`` recommendations, ranked by shared channels, then distance.

    The user and their existing contacts are excluded. Only the top ``k`` groups without exclusions
    and all groups with exclusions need to be considered. Each group contributes its ``k`` smallest
    user ids, plus one more per excluded member.
    """
    members = _build_group_members(subscriptions, locations)
    pairs = _build_group_pairs(members, subscriptions, locations, radius_km)
    distance_m = km_to_rounded_metres("distance_km").cast("int").alias("distance_m")
    indexed = with_global_row_number(
        members.select("user_id", "party", "size"), ["party", "user_id"]
    )
    indexed = materialize(indexed, "seats")

    contacts = symmetrise_pairs(links).select(
        "user_id", col("other_id").alias("other_user_id")
    )
    excluded = contacts.union(
        indexed.select("user_id", col("user_id").alias("other_user_id"))
    )
    excluded_by_group = _join_pair_members(excluded, indexed).groupBy(
        "user_id", "other_party"
    )
    candidate_groups = lookup_join(
        indexed.select("user_id", "party"),
        pairs.select(*_GROUP_PAIR_KEYS, "shared_channels", distance_m),
        ["party"],
    ).join(
        excluded_by_group.agg(count("*").alias("barred")),
        ["user_id", "other_party"],
        "left",
    )
    order = [desc("shared_channels"), "distance_m"]
    keyed = candidate_groups.withColumn(
        "queue", when(col("barred") > 0, col("other_party"))
    )
    shortlist = top_rows(keyed, ["user_id", "queue"], [*order, "other_party"], k).drop(
        "rank"
    )

    group_offsets = indexed.filter("user_id = party").select(
        "party", "size", "position"
    )
    shortlist = dimension_join(
        materialize(shortlist), as_other(group_offsets, []), ["other_party"]
    )
    start = col("other_position")
    limit = least("other_size", k + zeroifnull("barred"))
    exploded = shortlist.withColumn(
        "position", explode(sequence(start, start + limit - 1))
    )
    user_lookup = indexed.select("position", col("user_id").alias("other_user_id"))
    candidates = dimension_join(exploded, user_lookup, ["position"]).join(
        excluded, excluded.columns, "anti"
    )
    top_k = top_rows(candidates, ["user_id"], [*order, "other_user_id"], k)
    candidate_id = col("other_user_id").alias("candidate_id")
    return top_k.select(
        "user_id", "rank", candidate_id, "shared_channels", "distance_m"
    )


def backtest(
    subscriptions: DataFrame,
    links: DataFrame,
    locations: DataFrame,
    cutoff: dt.date,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Compare conversions per city for pairs recommended at ``cutoff`` against a control group.

    ``subscriptions`` and ``locations`` are as of the cutoff, while ``links`` is current. Among
    nearby pairs with no messages by then, those sharing a channel are recommended and the rest are
    the control. A pair converts if its first message is after the cutoff.

    Nearby pairs are counted by bounding box and channel-sharing pairs by group. Only pairs with
    messages are evaluated individually.
    """
    members = _build_group_members(subscriptions, locations)
    pairs = materialize(
        _build_group_pairs(members, subscriptions, locations, radius_km), "party-pairs"
    )
    renamed = pairs.withColumnsRenamed(
        {"party": "user_id", "other_party": "other_user_id"}
    )
    peer_count = col("other_size") - (col("user_id") == col("other_user_id")).cast(
        "int"
    )
    sharing_counts = _join_pair_members(
        renamed, members.select("user_id", "size")
    ).groupBy("zone_id")
    sharing_counts = sharing_counts.agg(
        shiftright(F.sum(col("size") * peer_count), 1).alias("sharing")
    )

    conversion_flag = (first_contact_date() > lit(cutoff)).alias("since")
    contacts = links.select("user_a", "user_b", conversion_flag).toDF(
        "user_id", "other_user_id", "since"
    )
    within_radius = distance_km("lat", "lon", "other_lat", "other_lon") <= radius_km
    shares_channel = col("shared_channels").isNotNull()
    after_cutoff = col("since")
    contact_counts = (
        _join_pair_members(contacts, members)
        .filter((col("zone_id") == col("other_zone_id")) & within_radius)
        .groupBy("zone_id", *_GROUP_PAIR_KEYS, after_cutoff)
        .count()
        .join(pairs, ["zone_id", *_GROUP_PAIR_KEYS], "left")
        .groupBy("zone_id")
    )
    segments = {
        "recommended_converted": shares_channel & after_cutoff,
        "control_converted": ~shares_channel & after_cutoff,
        "sharing_before": shares_channel & ~after_cutoff,
        "control_before": ~shares_channel & ~after_cutoff,
    }
    contact_counts = contact_counts.agg(
        *(F.sum(when(segments[n], col("count"))).alias(n) for n in segments)
    )
    return (
        count_near_pairs(members, radius_km, ["zone_id"])
        .join(sharing_counts, "zone_id", "left")
        .join(contact_counts, "zone_id", "left")
        .fillna(0)
        .selectExpr(
            "zone_id",
            "sharing - sharing_before AS recommended",
            "recommended_converted",
            "pairs - sharing - control_before AS control",
            "control_converted",
        )
        .filter("recommended + control > 0")
        .withColumn(
            "conversion_rate", try_divide("recommended_converted", "recommended")
        )
    )
