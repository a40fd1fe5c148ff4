"""Bounded-size sketches and summaries for metrics that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    struct,
    trunc,
    when,
    xxhash64,
)

from geomarts.operators.skew import SaltedRows, parallelism
from geomarts.sources.scratch import materialize

# HyperLogLog precision: 2**bits registers, for standard errors of 0.8% and 1.2%.
_ZONE_SKETCH_BITS = 14
_CHANNEL_SKETCH_BITS = 13
# A channel sketch takes at most 8 KB, so this caps the broadcast at 32 MB.
MAX_BROADCAST_SKETCHES = 4000
# Maximum rank error of quantile estimates, as a fraction of the row count.
_QUANTILE_ERROR = 0.0005


def daily_sender_sketches(located_messages: DataFrame) -> DataFrame:
    """Return the message count and a mergeable HLL sketch of senders for each city and day."""
    return located_messages.groupBy("city", "date").agg(
        count("*").alias("messages"),
        hll_sketch_agg("user_id", _ZONE_SKETCH_BITS).alias("senders"),
    )


def senders_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up message counts and estimated distinct senders per city by week, month and all time."""
    period_starts = {
        "week": trunc("date", "week"),
        "month": trunc("date", "month"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("city", "period", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("users"),
        )
    )


def distance_quantiles(located_messages: DataFrame) -> DataFrame:
    """Estimate message-to-city distance quantiles; high values indicate gaps in the city list."""
    quantiles = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}
    estimates = percentile_approx(
        "distance_km", list(quantiles.values()), int(1 / _QUANTILE_ERROR)
    )
    return located_messages.groupBy("city").agg(
        count("*").alias("messages"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max("distance_km").alias("max_km"),
    )


def heavy_hitters(flat_events: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Find senders and channels with at least ``1 / share_denominator`` of messages or subscriptions.

    Map-side partial aggregation makes a count per id nearly as cheap as a sketch, so
    ``estimate`` is an exact count.
    """
    event_type = col("event_type")

    def select_by_type(
        message_value: Column | str, subscription_value: Column | str
    ) -> Column:
        return when(event_type == "message", message_value).otherwise(
            subscription_value
        )

    counts = materialize(
        flat_events.filter(event_type.isin("message", "subscription"))
        .select(
            select_by_type("sender", "channel").alias("kind"),
            select_by_type(col("message_from"), col("subscription_channel")).alias(
                "id"
            ),
        )
        .filter(col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(count("*").alias("estimate")),
        "id-counts",
    )
    totals_by_kind = counts.groupBy("kind").agg(F.sum("estimate").alias("total"))
    with_totals = counts.join(broadcast(totals_by_kind), "kind")
    return with_totals.filter(col("estimate") * share_denominator >= col("total"))


def co_subscriber_reach(subscriptions: DataFrame) -> DataFrame:
    """Estimate each user's distinct co-subscriber count by merging per-channel HLL sketches.

    ``pair_rows`` is the number of rows needed to list those pairs per channel. The largest
    channels' sketches are broadcast and joined after the shuffle, since they are both the biggest
    and the most frequently joined. Users with very many channels are salted and aggregated in two
    stages, and only their sketches enter the final shuffle. ``subscriptions`` is read three times.
    """
    sketches = subscriptions.groupBy("channel_id").agg(
        (count("*") - 1).alias("others"),
        hll_sketch_agg(xxhash64("user_id"), _CHANNEL_SKETCH_BITS).alias("sketch"),
    )
    sketches = materialize(sketches, "channel-sketches")
    channels_by_size = sketches.select("channel_id", "others").orderBy(
        desc("others"), "channel_id"
    )
    top_channels = broadcast(
        channels_by_size.limit(MAX_BROADCAST_SKETCHES).select("channel_id")
    )
    large_sketches = sketches.join(
        top_channels, "channel_id", "left_semi"
    ).withColumnsRenamed({"others": "large_others", "sketch": "large_sketch"})
    co_subscriber_count = coalesce("others", "large_others")
    sketch = coalesce("sketch", "large_sketch")
    is_hot_user = SaltedRows(subscriptions, ["user_id"]).is_hot
    num_salts = lit(4 * parallelism(subscriptions.sparkSession))
    partial_aggs = (
        subscriptions.join(
            sketches.join(top_channels, "channel_id", "left_anti"), "channel_id", "left"
        )
        .withColumn("slice", when(is_hot_user, pmod(F.hash("channel_id"), num_salts)))
        .repartition("user_id", "slice")
        .join(broadcast(large_sketches), "channel_id", "left")
        .groupBy("user_id", "slice")
        .agg(
            count("*").alias("channels"),
            F.sum(co_subscriber_count).alias("pair_rows"),
            F.max(co_subscriber_count).alias("at_least"),
            hll_union_agg(sketch).alias("merged"),
        )
        .withColumn("estimate", hll_sketch_estimate("merged"))
        .withColumn("merged", when(is_hot_user, col("merged")))
    )
    estimate = (
        greatest(F.max("estimate"), hll_sketch_estimate(hll_union_agg("merged"))) - 1
    )
    return partial_aggs.groupBy("user_id").agg(
        F.sum("channels").alias("channels"),
        F.sum("pair_rows").alias("pair_rows"),
        least(greatest(estimate, F.max("at_least")), F.sum("pair_rows")).alias("reach"),
    )
