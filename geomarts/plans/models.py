"""Plans that train, save and score each model. Predictions are compared with later holdout data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geomarts.models import (
    channels,
    churn,
    embeddings,
    forecast,
    friend_links,
    next_city,
    segments,
    suspicion,
    zones,
)
from geomarts.operators import travel
from geomarts.plans.snapshot import read_history
from geomarts.sources.marts import write_mart
from geomarts.sources.scratch import materialize, scratch_path


def friend_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messaging probability and actual outcome for pairs recommended eight weeks ago."""
    history = read_history(spark, data_dir)
    model_path = scratch_path(spark, "model")
    cutoff = history.days_before_end(friend_links.HORIZON_DAYS)
    friend_links.train_friend_links(history, cutoff, model_path)
    scores = friend_links.score_friend_links(history, cutoff, model_path)
    return friend_links.with_outcome_label(scores, history.links)


def channel_recommend_model(
    spark: SparkSession, data_dir: str, days_back: int = 28
) -> DataFrame:
    """Recommend ten channels per user as of ``days_back`` days ago and flag later subscriptions."""
    history = read_history(spark, data_dir)
    model_path = scratch_path(spark, "model")
    is_train = col("first_date") <= history.days_before_end(days_back)
    train = history.subscriptions.filter(is_train)
    holdout = history.subscriptions.filter(~is_train)
    channels.train_channels(train, model_path)
    recommendations = channels.recommend_channels(train, model_path)
    return recommendations.join(holdout, ["user_id", "channel_id"], "left").select(
        *recommendations.columns,
        col("first_date").isNotNull().alias("subscribed_later"),
    )


def next_city_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each traveller's last stay and return its predicted and actual city."""
    stays = read_history(spark, data_dir).stays
    model_path = scratch_path(spark, "model")
    train, holdout = next_city.hold_out_last_stays(stays)
    next_city.train_next_city(train, model_path)
    actual = holdout.select("user_id", col("city").alias("actual_city"))
    return next_city.predict_next_city(train, model_path).join(actual, "user_id")


def user_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's churn probability as of four weeks ago, with the actual outcome."""
    history = read_history(spark, data_dir)
    model_path = scratch_path(spark, "model")
    cutoff = history.days_before_end(churn.HORIZON_DAYS)
    active_days = materialize(churn.get_actor_active_days(history.acted), "actor-days")
    churn.train_churn(active_days, cutoff, model_path)
    return churn.score_churn(active_days, cutoff, model_path)


def zone_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily message counts per city for the last two weeks."""
    history = read_history(spark, data_dir)
    cutoff = history.days_before_end(forecast.HORIZON_DAYS)
    daily = materialize(forecast.count_daily_messages(history.located), "daily")
    return forecast.with_actuals_and_baseline(
        forecast.forecast_messages(daily, cutoff), daily, cutoff
    )


def learned_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user positions into 24 zones and assign each user to the nearest centroid."""
    latest = read_history(spark, data_dir).latest
    model_path = scratch_path(spark, "model")
    zones.train_zones(latest, model_path)
    return zones.assign_zones(latest, model_path)


def mobility_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments based on messaging and travel activity."""
    located = read_history(spark, data_dir).located
    model_path = scratch_path(spark, "model")
    profiles = materialize(travel.mobility_profile(located), "profiles")
    segments.train_segments(profiles, model_path)
    return segments.assign_segments(profiles, model_path)


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a unit-length embedding per user, learned from their channels, contacts and cities."""
    history = read_history(spark, data_dir)
    features = embeddings.extract_user_features(
        history.subscriptions, history.links, history.located
    )
    return write_mart(embeddings.embed_users(features), scratch_path(spark, "model"))


def suspicious_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's bot and location-spoofing signals, with a model score."""
    history = read_history(spark, data_dir)
    model_path = scratch_path(spark, "model")
    signals = suspicion.account_signals(history.acted, history.links, history.located)
    signals = materialize(signals, "signals")
    suspicion.train_suspicion(signals, model_path)
    return suspicion.score_suspicion(signals, model_path)
