"""Link prediction: estimate which recommended user pairs will start messaging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log, log1p, sqrt

from geomarts.history import EventHistory
from geomarts.models.logistic import logistic_score, train_logistic
from geomarts.operators.contacts import symmetrise_pairs, reaction_links
from geomarts.operators.events import ACTOR_COLUMN
from geomarts.operators.graph import common_neighbours
from geomarts.operators.recommendations import (
    PAIR_COLUMNS,
    as_pair,
    co_subscriber_pairs,
    exclude_contacts,
)
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

HORIZON_DAYS = 56
# Each feature is summed over both users, so it is independent of their order in the pair.
_USER_FEATURES = ("idle", "age", "messages", "recent_events", "candidates")
FEATURES = ("reacted", "common_contacts", "rarest_channel", *_USER_FEATURES)


def _build_candidate_pairs(history: EventHistory) -> DataFrame:
    audiences = history.subscriptions.groupBy("channel_id").count()
    pairs = co_subscriber_pairs(history.subscriptions, history.latest)
    pairs = materialize(
        exclude_contacts(pairs, history.links).select(*PAIR_COLUMNS, "channel_id")
    )
    return (
        lookup_join(pairs, audiences, ["channel_id"])
        .groupBy(*PAIR_COLUMNS)
        .agg((-log(F.min("count"))).alias("rarest_channel"))
    )


def _build_user_features(
    history: EventHistory, pairs: DataFrame, as_of: dt.date
) -> DataFrame:
    days_ago = datediff(lit(as_of), "date")
    activity = history.acted.groupBy(col(ACTOR_COLUMN).alias("user_id")).agg(
        log1p(F.min(days_ago)).alias("idle"),
        log1p(F.max(days_ago)).alias("age"),
        log1p(count_if(col("event_type") == "message")).alias("messages"),
        log1p(count_if(days_ago < 28)).alias("recent_events"),
    )
    directed_pairs = symmetrise_pairs(pairs, *PAIR_COLUMNS)
    candidate_counts = directed_pairs.groupBy("user_id").agg(
        log(count("*")).alias("candidates")
    )
    return (
        directed_pairs.join(activity.join(candidate_counts, "user_id"), "user_id")
        .groupBy(*as_pair("user_id", "other_id"), "rarest_channel")
        .agg(*(F.sum(name).alias(name) for name in _USER_FEATURES))
    )


def _build_pair_features(history: EventHistory, as_of: dt.date) -> DataFrame:
    """Build point-in-time features for the pairs recommended at the end of ``as_of``."""
    snapshot = history.until(as_of)
    pairs = materialize(_build_candidate_pairs(snapshot), "pairs")
    edges = snapshot.links.select("user_a", "user_b").union(
        reaction_links(snapshot.acted)
    )
    edges = materialize(edges.select(*as_pair("user_a", "user_b")).distinct(), "ties")
    # Weight by inverse degree: a highly connected common contact is a weaker signal.
    common_contacts = (
        common_neighbours(pairs.select(*PAIR_COLUMNS), edges)
        .groupBy(*PAIR_COLUMNS)
        .agg(sqrt(F.sum(1 / col("degree"))).alias("common_contacts"))
    )
    # Candidate pairs have never messaged each other, so any edge between them is a reaction.
    return (
        _build_user_features(snapshot, pairs, as_of)
        .join(edges.withColumn("reacted", lit(1.0)), PAIR_COLUMNS, "left")
        .join(common_contacts, PAIR_COLUMNS, "left")
        .fillna(0.0, ["reacted", "common_contacts"])
    )


def with_outcome_label(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``wrote_later`` label, which is true if the pair appears in ``links``."""
    positives = links.select(
        *as_pair("user_a", "user_b"), lit(True).alias("wrote_later")
    )
    return pairs.join(positives, PAIR_COLUMNS, "left").fillna(False, ["wrote_later"])


def train_friend_links(
    history: EventHistory, cutoff: dt.date, path: str, horizon_days: int = HORIZON_DAYS
) -> None:
    """Train on pairs recommended one horizon before ``cutoff``, with labels as of ``cutoff``."""
    snapshot = history.until(cutoff)
    examples = _build_pair_features(snapshot, cutoff - dt.timedelta(days=horizon_days))
    train_logistic(
        with_outcome_label(examples, snapshot.links), FEATURES, "wrote_later", path
    )


def score_friend_links(history: EventHistory, cutoff: dt.date, path: str) -> DataFrame:
    """Score each pair recommended at ``cutoff`` with the probability that they start messaging."""
    score = logistic_score(history.events.sparkSession, path)
    return _build_pair_features(history, cutoff).select(
        *PAIR_COLUMNS, score.alias("score")
    )
