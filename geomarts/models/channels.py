"""Recommend the channels each user is likely to follow next.

A channel's score is its popularity plus a lift from each channel that the user already follows.
Lifts are learned from channel co-occurrence and fitted with an L1 penalty, which drops those that
the data does not support. The model is stored as two tables.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from geomarts.operators.channels import AVID_FOLLOWER_CHANNELS, with_channel_count
from geomarts.operators.proximity import as_other
from geomarts.operators.sequences import top_rows, with_global_row_number
from geomarts.operators.skew import dimension_join, lookup_join, pair_join, parallelism
from geomarts.sources.marts import read_mart, write_mart
from geomarts.sources.scratch import materialize

PENALTY = 0.002
# Added to each channel's pair count, so that a few subscribers cannot produce a large lift.
_SHRINKAGE_STRENGTH = 10
# Target number of (user, channel) candidate rows per scoring task.
OFFERS_PER_TASK = 500_000
# Lifts are summed as fixed-point integers, so that summation order cannot affect tie-breaking.
_LIFT_SCALE = 10**7


def _is_heavy_follower() -> Column:
    return col("channels") > AVID_FOLLOWER_CHANNELS


def _compute_channel_totals(follows: DataFrame) -> DataFrame:
    """Return each channel's pair count (``total``) and list of heavy followers (``avid``)."""
    follower = struct("channels", "user_id")
    sorted_heavy_ids = sort_array(collect_list(when(_is_heavy_follower(), follower)))[
        "user_id"
    ]
    return follows.groupBy("channel_id").agg(
        F.sum(col("channels") - 1).alias("total"), sorted_heavy_ids.alias("avid")
    )


def _candidates(follows: DataFrame, totals: DataFrame, penalty: float) -> DataFrame:
    """Return every ordered channel pair whose lift may exceed the penalty.

    Pairs from non-heavy followers are generated in full and counted in ``ordinary``. To get a lift
    from heavy followers alone, a pair needs more than ``penalty * (total + _SHRINKAGE_STRENGTH)``
    of them, so one must be in a prefix of the channel's sorted list (prefix filtering). A user
    with more than ``1 / penalty`` other channels is never in that prefix and can be skipped.
    """
    pairs = (
        follows.filter(~_is_heavy_follower())
        .repartition(parallelism(follows.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(collect_list("channel_id").alias("followed"))
        .select(explode("followed").alias("channel_id"), "followed")
        .select("channel_id", explode("followed").alias("other_channel_id"))
        .withColumn("ordinary", lit(1))
    )
    heavy_follows = follows.filter(_is_heavy_follower()).select("user_id", "channel_id")
    if not heavy_follows.isEmpty():
        min_overlap = greatest(
            lit(1), ceil(penalty * (col("total") + _SHRINKAGE_STRENGTH))
        )
        prefix = F.slice(
            "avid", 1, greatest(lit(0), size("avid") - min_overlap + 1).cast("int")
        )
        prefix_follows = totals.select("channel_id", explode(prefix).alias("user_id"))
        heavy_pairs = pair_join(
            prefix_follows,
            as_other(heavy_follows, ["user_id"]),
            ["user_id"],
            lopsided=True,
        )
        pairs = pairs.union(
            heavy_pairs.select("channel_id", "other_channel_id", lit(0))
        )
    return (
        pairs.filter(col("channel_id") != col("other_channel_id"))
        .groupBy("channel_id", "other_channel_id")
        .agg(F.sum("ordinary").alias("ordinary"))
    )


def train_channels(
    subscriptions: DataFrame, path: str, penalty: float = PENALTY
) -> None:
    """Train and store the model from ``channel_subscriptions`` rows, which are read several times.

    Common followers are counted exactly. A heavy follower could generate nearly every channel pair,
    so heavy followers are stored as an array per channel and counted by array intersection.
    """
    user_count = max(subscriptions.select("user_id").distinct().count(), 1)
    audiences = subscriptions.groupBy("channel_id").agg(count("*").alias("audience"))
    ranked = with_global_row_number(audiences, [desc("audience"), "channel_id"])
    write_mart(
        ranked.withColumn("popularity", col("audience") / user_count),
        f"{path}/channels",
    )

    follows = materialize(
        with_channel_count(subscriptions.select("channel_id", "user_id")), "follows"
    )
    totals = materialize(_compute_channel_totals(follows), "totals")
    total_pairs = totals.agg(F.sum("total")).first()[0] or 1
    pairs = materialize(_candidates(follows, totals, penalty), "pairs")
    pair_stats = dimension_join(pairs, totals, ["channel_id"])
    pair_stats = dimension_join(pair_stats, as_other(totals, []), ["other_channel_id"])
    overlap = col("ordinary") + size(array_intersect("avid", "other_avid"))
    excess_overlap = overlap - col("total") * (col("other_total") / total_pairs)
    # Multiply the share of a channel's pairs by subscriptions per user to match popularity's scale.
    lift = (excess_overlap / (col("total") + _SHRINKAGE_STRENGTH) - penalty) * (
        subscriptions.count() / user_count
    )
    lifts = pair_stats.select("channel_id", "other_channel_id", lift.alias("lift"))
    write_mart(lifts.filter(col("lift") > 0), f"{path}/lifts")


def _estimate_scoring_tasks(follows: DataFrame, lifts: DataFrame, k: int) -> int:
    """Estimate the task count from the number of candidate rows, without generating them."""
    lift_counts = lifts.groupBy("channel_id").agg(count("*").alias("lifts"))
    audiences = follows.groupBy("channel_id").agg(
        count("*").alias("audience"), F.sum(2 + k / col("channels")).alias("unlifted")
    )
    candidate_count = F.sum(col("audience") * zeroifnull("lifts") + col("unlifted"))
    total = (
        audiences.join(lift_counts, "channel_id", "left")
        .agg(candidate_count)
        .first()[0]
        or 0
    )
    return max(parallelism(follows.sparkSession), math.ceil(total / OFFERS_PER_TASK))


def _generate_candidates(
    follows: DataFrame, channels: DataFrame, lifts: DataFrame, k: int, tasks: int
) -> DataFrame:
    """Return each user's lift and popularity candidates, plus existing follows flagged ``own``."""
    user_cols = ["user_id", "channels"]
    targets = channels.select(col("channel_id").alias("other_channel_id"), "popularity")
    scaled_lift = (col("lift").cast("decimal(18, 7)") * _LIFT_SCALE).cast("long")
    lifts = dimension_join(
        lifts.withColumn("lift", scaled_lift), targets, ["other_channel_id"]
    )
    lift_candidates = pair_join(follows, lifts, ["channel_id"], tasks=tasks).select(
        *user_cols, col("other_channel_id").alias("channel_id"), "popularity", "lift"
    )
    top_positions = explode(sequence(lit(1), col("channels") + k))
    user_positions = (
        follows.select(*user_cols).distinct().withColumn("position", top_positions)
    )
    popular_candidates = dimension_join(
        user_positions, channels.dropna(subset="channel_id"), ["position"]
    )
    return lift_candidates.unionByName(
        popular_candidates.select(*user_cols, "channel_id", "popularity"),
        allowMissingColumns=True,
    ).unionByName(follows.withColumn("own", lit(True)), allowMissingColumns=True)


def recommend_channels(subscriptions: DataFrame, path: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` channels that each user does not follow, with rank and score.

    A channel with no lift is scored on popularity alone, so only the most popular of those need to
    be considered: ``k``, plus one for each channel that the user already follows.

    Candidates far outnumber subscriptions, so they are shuffled once into fixed-size partitions
    for both aggregation and ranking. A heavy follower's rows are salted by channel to avoid skew.
    """
    spark = subscriptions.sparkSession
    channels = read_mart(spark, f"{path}/channels")
    lifts = read_mart(spark, f"{path}/lifts")
    follows = materialize(
        with_channel_count(subscriptions.select("user_id", "channel_id")), "follows"
    )
    tasks = _estimate_scoring_tasks(follows, lifts, k)

    salt_buckets = ceil(col("channels") / AVID_FOLLOWER_CHANNELS)
    lift = zeroifnull(F.sum("lift")) / _LIFT_SCALE
    score = F.max("popularity") + lift / sqrt(F.max("channels"))
    scored = (
        _generate_candidates(follows, channels, lifts, k, tasks)
        .withColumn("part", pmod(xxhash64("channel_id"), salt_buckets))
        .repartition(tasks, "user_id", "part")
        .groupBy("user_id", "part", "channel_id")
        .agg(score.alias("score"), bool_or("own").alias("own"))
        .filter(col("own").isNull())
    )
    order = [desc("score"), "channel_id"]
    top_k = top_rows(
        top_rows(scored, ["user_id", "part"], order, k), ["user_id"], order, k
    )
    return top_k.select("user_id", "rank", "channel_id", "score")
