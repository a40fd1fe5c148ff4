"""Channel subscriptions, popularity rankings and audience similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from geomarts.operators.events import ACTOR_COLUMN
from geomarts.operators.proximity import as_other
from geomarts.operators.sequences import limit_per_group, top_rows
from geomarts.operators.skew import dimension_join, lookup_join, pair_join, parallelism
from geomarts.sources.scratch import materialize

TRIAL_SUBSCRIPTIONS = 2_000_000
# Users with more channels than this are heavy subscribers, whose channels are not paired directly.
AVID_FOLLOWER_CHANNELS = 128


def channel_subscriptions(events: DataFrame) -> DataFrame:
    """Return one row per channel and subscriber (string ``user_id``) with the earliest date."""
    channel = col("subscription_channel")
    actor = col(ACTOR_COLUMN)
    return (
        events.filter(col("event_type") == "subscription")
        .filter(channel.isNotNull() & actor.isNotNull())
        .groupBy(channel.alias("channel_id"), actor.alias("user_id"))
        .agg(F.min("date").alias("first_date"))
    )


def cap_subscriptions(
    subscriptions: DataFrame, n: int = TRIAL_SUBSCRIPTIONS
) -> DataFrame:
    """Return the first ``n`` subscriptions by channel and user, for reproducible trial runs.

    No job applies this limit by default. Unlike ``orderBy().limit()``, it never collects the rows
    into a single partition.
    """
    order = ["channel_id", "user_id"]
    return limit_per_group(subscriptions.select(*order), [], order, lambda _: lit(n))


def top_channels_per_city(
    subscriptions: DataFrame, locations: DataFrame, k: int = 10
) -> DataFrame:
    """Return each city's top ``k`` channels by subscribers, with their local audience share."""
    cities = locations.select(
        col("user_id").cast("string"), col("act_city").alias("city")
    )
    audience = F.sum("subscribers").over(Window.partitionBy("channel_id"))
    city_counts = (
        subscriptions.join(cities, "user_id", "left")
        .groupBy("city", "channel_id")
        .agg(count("*").alias("subscribers"))
        .withColumn("local_share", col("subscribers") / audience)
        .filter(col("city").isNotNull())
    )
    return top_rows(
        city_counts, ["city"], [desc("subscribers"), "channel_id"], k
    ).select("city", "rank", "channel_id", "subscribers", "local_share")


def with_channel_count(subscriptions: DataFrame) -> DataFrame:
    """Add each user's subscription count as ``channels``. The input is read three times."""
    counts = subscriptions.groupBy("user_id").agg(count("*").alias("channels"))
    return lookup_join(subscriptions, counts, ["user_id"])


def channel_set_hashes(subscriptions: DataFrame) -> DataFrame:
    """Return each user's channel count (``channels``) and 128-bit channel set hash (``set``)."""
    hash_parts = [
        bit_xor(xxhash64(lit(name), "channel_id")).alias(name) for name in "ab"
    ]
    set_hash = struct(*hash_parts).alias("set")
    return subscriptions.groupBy("user_id").agg(count("*").alias("channels"), set_hash)


def audience_overlap(subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """Return each channel's ``k`` most similar channels by exact Jaccard index of their audiences.

    Channel pairs are generated directly for regular users. A heavy subscriber could generate
    nearly every pair, so these users are instead stored in an array per channel and counted by
    array intersection. ``subscriptions`` is read three times.
    """
    is_heavy = col("channels") > AVID_FOLLOWER_CHANNELS
    user_channels = with_channel_count(subscriptions.select("channel_id", "user_id"))
    user_channels = materialize(user_channels, "follows")
    subscriber = struct("channels", xxhash64("user_id").alias("id"))
    sorted_heavy_ids = sort_array(collect_list(when(is_heavy, subscriber)))["id"]
    channels = user_channels.groupBy("channel_id").agg(
        count("*").alias("audience"), sorted_heavy_ids.alias("avid")
    )
    channels = materialize(channels, "channels")

    pairs = (
        user_channels.filter(~is_heavy)
        .repartition(parallelism(user_channels.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(collect_list("channel_id").alias("followed"))
        .select(explode("followed").alias("channel_id"), "followed")
        .select("channel_id", explode("followed").alias("other_channel_id"))
        .withColumn("users", lit(1))
    )
    if user_channels.filter(is_heavy).isEmpty():
        top_k = _top_k_by_jaccard(_score_channel_pairs(pairs, channels), k)
    else:
        top_k = _top_k_with_heavy_subscribers(pairs, channels, k)
    return top_k.select(
        "channel_id", "rank", "other_channel_id", "common_users", "jaccard"
    )


def _with_jaccard(pairs: DataFrame, regular_overlap: Column) -> DataFrame:
    overlap = (regular_overlap + size(array_intersect("avid", "other_avid"))).cast(
        "bigint"
    )
    union_size = col("audience") + col("other_audience") - col("common_users")
    non_self_pairs = pairs.filter(col("channel_id") != col("other_channel_id"))
    return non_self_pairs.withColumn("common_users", overlap).withColumn(
        "jaccard", col("common_users") / union_size
    )


def _score_channel_pairs(pairs: DataFrame, channels: DataFrame) -> DataFrame:
    pair_counts = pairs.groupBy("channel_id", "other_channel_id").agg(
        F.sum("users").alias("users")
    )
    joined = dimension_join(pair_counts, as_other(channels, []), ["other_channel_id"])
    return _with_jaccard(dimension_join(joined, channels, ["channel_id"]), col("users"))


def _top_k_by_jaccard(scored_pairs: DataFrame, k: int) -> DataFrame:
    scores = scored_pairs.select(
        "channel_id", "other_channel_id", "common_users", "jaccard"
    )
    return top_rows(scores, ["channel_id"], [desc("jaccard"), "other_channel_id"], k)


def _top_k_with_heavy_subscribers(
    pairs: DataFrame, channels: DataFrame, k: int
) -> DataFrame:
    """Compute the top ``k``, pruning heavy-subscriber pairs with a per-channel Jaccard threshold.

    The threshold comes from scoring ``pairs`` plus cheap candidates: neighbouring channels when
    sorted by heavy subscribers. Among channels with identical heavy subscribers, only the
    ``k + 1`` smallest can reach a top ``k`` through those subscribers alone.
    """
    with_heavy = channels.filter(size("avid") > 0)
    candidates = top_rows(with_heavy, ["avid"], ["audience", "channel_id"], k + 1).drop(
        "rank"
    )
    partitioned = candidates.repartitionByRange("avid").withColumn(
        "stretch", spark_partition_id()
    )
    partitioned = materialize(partitioned, "offered")
    window = (
        Window.partitionBy("stretch")
        .orderBy("avid", "channel_id")
        .rowsBetween(-2 * k, 2 * k)
    )
    neighbours = partitioned.withColumn(
        "around", collect_list("channel_id").over(window)
    )
    neighbours = neighbours.select("channel_id", explode("around"), lit(0))
    initial = materialize(
        _top_k_by_jaccard(_score_channel_pairs(pairs.union(neighbours), channels), k),
        "best-so-far",
    )

    thresholds = initial.filter(col("rank") == k).select(
        "channel_id", col("jaccard").alias("bar")
    )
    probes = with_heavy.join(thresholds, "channel_id", "left").fillna({"bar": 0.0})
    combined = initial.unionByName(
        _top_k_by_jaccard(_over_the_bar(probes, partitioned.drop("stretch")), k)
    )
    # Omitting regular users can only lower a score, and pairs that share any were fully scored above.
    max_scores = [F.max(name).alias(name) for name in ("common_users", "jaccard")]
    return _top_k_by_jaccard(
        combined.groupBy("channel_id", "other_channel_id").agg(*max_scores), k
    )


def _over_the_bar(seekers: DataFrame, offered: DataFrame) -> DataFrame:
    """Return distinct pairs that meet the Jaccard threshold ``bar`` on heavy subscribers alone.

    Uses prefix filtering: a match needs at least ``bar * audience`` shared heavy subscribers, so
    one must appear in the prefix of the array on the probe side (``seekers``).
    """
    min_overlap = greatest(lit(1), ceil(col("bar") * col("audience") - 1e-9))
    prefix = F.slice(
        "avid", 1, greatest(lit(0), size("avid") - min_overlap + 1).cast("int")
    )
    inverted_index = as_other(
        offered.withColumn("follower", explode("avid")), ["follower"]
    )
    joined = pair_join(
        seekers.withColumn("follower", explode(prefix)), inverted_index, ["follower"]
    )
    is_first_match = array_intersect("avid", "other_avid")[0] == col("follower")
    return _with_jaccard(joined.filter(is_first_match), lit(0)).filter(
        col("jaccard") >= col("bar")
    )
