"""Exact Jaccard similarity join on users' channel sets, regardless of location or set size.

Each set is hashed into buckets (``part``) of a few dozen channels; most sets have just one. If two
sets are similar, so is at least one pair of corresponding buckets, since a ratio of sums can't
exceed every individual ratio. Buckets are matched by prefix filtering (Bayardo, Ma and Srikant,
2007): with channels sorted by ascending frequency, two similar buckets must share two channels in
their prefixes. Popular channels, which would pair all users, therefore rarely generate candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from geomarts.operators.channels import channel_set_hashes
from geomarts.operators.proximity import as_other
from geomarts.operators.recommendations import as_pair
from geomarts.operators.skew import lookup_join, pair_join
from geomarts.sources.scratch import materialize

CHANNELS_PER_PART = 32
_BUCKET_KEYS = ["parts", "part"]


def similar_subscribers(
    subscriptions: DataFrame, min_shared: int = 3, min_jaccard: float = 0.5
) -> DataFrame:
    """Return all user pairs with similar channel sets, with ``shared_channels`` and ``jaccard``.

    Identical sets are deduplicated before comparison. ``subscriptions`` is read several
    times.
    """
    if min_shared < 2 or not 0 < min_jaccard < 1:
        raise ValueError(
            "min_shared must be at least 2, and min_jaccard between 0 and 1"
        )
    user_channels = subscriptions.select("channel_id", "user_id")
    user_sets = materialize(
        channel_set_hashes(user_channels).filter(col("channels") >= min_shared), "sets"
    )
    buckets = materialize(
        _bucket_channel_sets(user_channels, user_sets, min_jaccard), "set-parts"
    )
    candidates = materialize(
        _candidates(buckets, min_shared, min_jaccard), "candidates"
    )

    other_buckets = as_other(buckets, _BUCKET_KEYS)
    overlaps = (
        pair_join(candidates, buckets, ["set", "parts"])
        .join(other_buckets, ["other_set", *_BUCKET_KEYS])
        .groupBy("set", "other_set", "channels", "other_channels")
        .agg(
            F.sum(size(array_intersect("listed", "other_listed"))).alias(
                "shared_channels"
            )
        )
    )
    user_matches = pair_join(
        user_sets,
        _filter_similar_pairs(overlaps, min_shared, min_jaccard),
        ["set", "channels"],
    )
    pairs = pair_join(
        as_other(user_sets, []), user_matches, ["other_set", "other_channels"]
    )
    unique_pairs = pairs.filter(col("user_id") < col("other_user_id"))
    return unique_pairs.select(
        *as_pair("user_id", "other_user_id"), "shared_channels", "jaccard"
    )


def _filter_similar_pairs(
    overlaps: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    shared = col("shared_channels")
    scored = overlaps.withColumn(
        "jaccard", shared / (col("channels") + col("other_channels") - shared)
    )
    return scored.filter((shared >= min_shared) & (col("jaccard") >= min_jaccard))


def _split_depth(set_size: Column) -> Column:
    return greatest(lit(0), ceil(log2(set_size / CHANNELS_PER_PART))).cast("int")


def _bucket_channel_sets(
    user_channels: DataFrame, user_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Hash each distinct set into buckets, with channels sorted by ascending subscriber count.

    Two sets are compared using the smaller set's bucket count, so each set is also bucketed at
    every lower count that a matching set could have.
    """
    representatives = user_sets.groupBy("set", "channels").agg(
        F.min("user_id").alias("user_id")
    )
    channel_sizes = user_channels.groupBy("channel_id").agg(
        count("*").alias("audience")
    )
    set_channels = lookup_join(
        lookup_join(user_channels, channel_sizes, ["channel_id"]),
        representatives,
        ["user_id"],
    )
    set_size = col("channels")
    split_depths = sequence(
        _split_depth(set_size * min_jaccard - 1e-9), _split_depth(set_size)
    )
    sorted_channels = sort_array(collect_list(struct("audience", "channel_id")))[
        "channel_id"
    ]
    return (
        set_channels.withColumn("halvings", explode(split_depths))
        .withColumn("parts", F.pow(2, "halvings").cast("int"))
        .groupBy(
            "set", set_size, "parts", pmod(F.hash("channel_id"), "parts").alias("part")
        )
        .agg(sorted_channels.alias("listed"))
    )


def _candidates(buckets: DataFrame, min_shared: int, min_jaccard: float) -> DataFrame:
    """Return prefix-matched set pairs that would be similar given full overlap in other buckets."""
    bucket_size = size("listed")
    remaining_size = col("channels") - bucket_size
    min_overlap = greatest(
        min_shared - remaining_size, ceil(bucket_size * min_jaccard - 1e-9)
    ).cast("int")
    prefix = F.slice("listed", 1, bucket_size - min_overlap + 2)
    # If an overlap of one channel is enough, also pair each channel with itself.
    next_channels = F.slice(
        prefix, col("place") + least(min_overlap, lit(2)), bucket_size
    )
    keys = [*_BUCKET_KEYS, "rarest", "next_rarest"]
    signatures = (
        buckets.select("*", posexplode(prefix).alias("place", "rarest"))
        .withColumn("next_rarest", explode(next_channels))
        .withColumn("elsewhere", remaining_size)
        .drop("place")
    )
    bucket_overlap = size(array_intersect("listed", "other_listed"))
    upper_bounds = pair_join(signatures, as_other(signatures, keys), keys).withColumn(
        "shared_channels", bucket_overlap + least("elsewhere", "other_elsewhere")
    )
    at_smaller_set_depth = col("parts") == F.pow(
        2, _split_depth(least("channels", "other_channels"))
    )
    candidates = _filter_similar_pairs(
        upper_bounds.filter(at_smaller_set_depth), min_shared, min_jaccard
    )
    return candidates.select("set", "other_set", "parts").distinct()
