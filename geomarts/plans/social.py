"""Plans for channel subscriptions, user proximity and friend recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.operators import (
    channels,
    crowds,
    hotspots,
    proximity,
    reactions,
    recommendations,
    similarity,
    sketches,
)
from geomarts.plans.snapshot import read_history


def channel_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-to-channel edge list."""
    return channels.channel_subscriptions(read_history(spark, data_dir).acted)


def cap_subscriptions(
    spark: SparkSession, data_dir: str, n: int = channels.TRIAL_SUBSCRIPTIONS
) -> DataFrame:
    """Return a deterministic subset of ``n`` subscriptions for trial runs."""
    return channels.cap_subscriptions(channel_subscriptions(spark, data_dir), n)


def top_channels_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top ten channels by subscriber count."""
    history = read_history(spark, data_dir)
    subscriptions = channels.channel_subscriptions(history.acted)
    return channels.top_channels_per_city(subscriptions, history.latest)


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each channel, find the ten channels with the most similar audience."""
    return channels.audience_overlap(read_history(spark, data_dir).subscriptions)


def similar_subscribers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with similar channel subscriptions, regardless of location."""
    return similarity.similar_subscribers(read_history(spark, data_dir).subscriptions)


def co_subscriber_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other users share a channel with each user."""
    return sketches.co_subscriber_reach(read_history(spark, data_dir).subscriptions)


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders and channels with a disproportionately large share of events."""
    return sketches.heavy_hitters(read_history(spark, data_dir).acted)


def nearby_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users in the same city who are at most 1 km apart."""
    return recommendations.nearby_pairs(read_history(spark, data_dir).latest)


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five nearest neighbours, with no distance limit."""
    return proximity.nearest_users(read_history(spark, data_dir).latest)


def co_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who sent messages within 1 km and one hour of each other."""
    return proximity.co_presence(read_history(spark, data_dir).located)


def user_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense, arbitrarily shaped spatial clusters of users."""
    return hotspots.user_hotspots(read_history(spark, data_dir).latest)


def friend_recommend_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recommended pair and shared channel, to explain each recommendation."""
    history = read_history(spark, data_dir)
    pairs = recommendations.friend_recommend(
        history.acted, history.latest, per_channel=True
    )
    return pairs.select(*recommendations.PAIR_COLUMNS, "channel_id", "zone_id")


def friend_recommend_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten friend recommendations."""
    history = read_history(spark, data_dir)
    return crowds.ranked_suggestions(
        history.subscriptions, history.links, history.latest
    )


def recommendation_backtest(
    spark: SparkSession, data_dir: str, days_back: int = 56
) -> DataFrame:
    """Count the pairs recommended ``days_back`` days ago that have since started messaging."""
    history = read_history(spark, data_dir)
    cutoff = history.days_before_end(days_back)
    snapshot = history.until(cutoff)
    return crowds.backtest(
        snapshot.subscriptions, history.links, snapshot.latest, cutoff
    )


def message_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of reacting users, reaction delay and distance for each message."""
    history = read_history(spark, data_dir)
    return reactions.message_engagement(history.tracks, history.acted, history.latest)
