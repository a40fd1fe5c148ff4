"""Unsupervised anomaly detection for senders that behave like bots or spoof their location.

All signals are one-sided: only high values are suspicious. The model stores each signal's median
and spread across senders, and an account's score measures how far it lies above those medians.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log,
    log1p,
    nullifzero,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from geomarts.functions.geo import is_valid_position
from geomarts.models.storage import read_parameters, write_parameters
from geomarts.operators.contacts import message_contacts
from geomarts.operators.travel import impossible_travel

SIGNALS = (
    "messages_per_day",
    "unanswered_contacts",
    "sleepless_days",
    "impossible_jumps",
    "false_positions",
)
SUSPICIOUS_SCORE = 6.0
# Minimum number of distinct hours with a sent message for a day to count in ``sleepless_days``.
_SLEEPLESS_HOURS = 18
# Pseudo-count of normal messages or days added to each rate's denominator, so that a single
# glitch does not flag a low-volume account.
_SMOOTHING_COUNT = 50
# Z-score of the 99th percentile of a normal distribution.
_P99_Z_SCORE = 2.326


def account_signals(
    events: DataFrame, links: DataFrame, geocoded: DataFrame
) -> DataFrame:
    """Return one row per sender, with their ``messages`` count and each of ``SIGNALS``."""
    lat, lon = col("lat"), col("lon")
    is_spoofed = coalesce(lat, lon).isNotNull() & (
        ~is_valid_position() | ((lat == 0) & (lon == 0))
    )
    active_hours = bit_count(bit_or(expr("shiftleft(1, hour(message_ts))")))
    sender_stats = (
        events.filter(
            (col("event_type") == "message") & col("message_from").isNotNull()
        )
        .groupBy(col("message_from").alias("user_id"), "date")
        .agg(
            count("*").alias("sent"),
            count_if(is_spoofed).alias("made_up"),
            active_hours.alias("hours"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("sent").alias("messages"),
            count("*").alias("days"),
            F.sum("made_up").alias("made_up"),
            count_if(col("hours") >= _SLEEPLESS_HOURS).alias("sleepless"),
        )
    )
    unanswered = (
        message_contacts(links)
        .groupBy(col("message_from").alias("user_id"))
        .agg(count_if(~col("two_way")).alias("unanswered"))
    )
    jumps = (
        impossible_travel(geocoded).groupBy("user_id").agg(count("*").alias("jumps"))
    )

    def smoothed_rate(count_col: str, total_col: str) -> Column:
        return zeroifnull(count_col) / (col(total_col) + _SMOOTHING_COUNT)

    return (
        sender_stats.join(unanswered, "user_id", "left")
        .join(jumps, "user_id", "left")
        .select(
            "user_id",
            "messages",
            log(col("messages") / col("days")).alias("messages_per_day"),
            log1p(zeroifnull("unanswered")).alias("unanswered_contacts"),
            smoothed_rate("sleepless", "days").alias("sleepless_days"),
            smoothed_rate("jumps", "messages").alias("impossible_jumps"),
            smoothed_rate("made_up", "messages").alias("false_positions"),
        )
    )


def train_suspicion(signals: DataFrame, path: str) -> None:
    """Compute and store each signal's median and spread.

    The spread is estimated from the 99th percentile, so that rare outliers don't inflate it. If
    that estimate is zero, it falls back to the standard deviation.
    """

    def median(name: str) -> Column:
        return coalesce(percentile_approx(name, 0.5), lit(0.0))

    def spread(name: str) -> Column:
        robust_stddev = (percentile_approx(name, 0.99) - median(name)) / _P99_Z_SCORE
        return coalesce(
            nullifzero(robust_stddev), nullifzero(stddev_pop(name)), lit(1.0)
        )

    stats = signals.agg(
        array(*map(median, SIGNALS)), array(*map(spread, SIGNALS))
    ).first()
    parameters = {"signal": SIGNALS, "median": stats[0], "spread": stats[1]}
    write_parameters(signals.sparkSession, path, parameters)


def score_suspicion(
    signals: DataFrame, path: str, threshold: float = SUSPICIOUS_SCORE
) -> DataFrame:
    """Add the anomaly ``score``, a ``suspicious`` flag, and the strongest signal as ``reason``.

    The score is the L2 norm of the signals' robust z-scores, with negative values clipped to zero.
    """
    z_scores = {
        name: greatest((col(name) - median) / spread, lit(0.0))
        for name, median, spread in read_parameters(signals.sparkSession, path)
    }
    reasons = [
        struct(z_score, lit(name).alias("name")) for name, z_score in z_scores.items()
    ]
    score = col("score")
    scored = signals.withColumn(
        "score", sqrt(sum(z_score**2 for z_score in z_scores.values()))
    )
    return scored.withColumns(
        {
            "suspicious": score >= threshold,
            "reason": when(score > 0, greatest(*reasons)["name"]),
        }
    )
