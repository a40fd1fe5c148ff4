"""Predict which users will be inactive over the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lit,
    log1p,
    when,
)

from geomarts.models.logistic import logistic_score, train_logistic
from geomarts.operators.events import ACTOR_COLUMN

HORIZON_DAYS = 28
FEATURES = (
    "idle",
    "age",
    "active_days",
    "days_last_week",
    "days_last_month",
    "missed_visits",
)


def get_actor_active_days(events: DataFrame) -> DataFrame:
    """Return each actor's distinct active dates, the model's only input."""
    return events.select(ACTOR_COLUMN, "date").dropna().distinct()


def _build_examples(active_days: DataFrame, as_of: dt.date) -> DataFrame:
    """Build features from activity up to ``as_of`` and the ``churned`` label from later dates."""
    days_ago = datediff(lit(as_of), "date")
    past_days_ago = when(days_ago >= 0, days_ago)
    idle_days = F.min(past_days_ago)
    age_days = F.max(past_days_ago)
    visits = count(past_days_ago)
    visits_per_day = visits / (age_days - idle_days + 7)
    return (
        active_days.groupBy(ACTOR_COLUMN)
        .agg(
            date_sub(lit(as_of), idle_days).alias("last_date"),
            log1p(idle_days).alias("idle"),
            log1p(age_days).alias("age"),
            log1p(visits).alias("active_days"),
            log1p(count_if(past_days_ago < 7)).alias("days_last_week"),
            log1p(count_if(past_days_ago < 28)).alias("days_last_month"),
            log1p(idle_days * visits_per_day).alias("missed_visits"),
            (F.min(days_ago) >= 0).alias("churned"),
        )
        .filter(col("last_date").isNotNull())
    )


def train_churn(
    active_days: DataFrame, cutoff: dt.date, path: str, horizon_days: int = HORIZON_DAYS
) -> None:
    """Train the model, using the last full horizon up to ``cutoff`` as the label window."""
    history = active_days.filter(col("date") <= cutoff)
    examples = _build_examples(history, cutoff - dt.timedelta(days=horizon_days))
    train_logistic(examples, FEATURES, "churned", path)


def score_churn(active_days: DataFrame, cutoff: dt.date, path: str) -> DataFrame:
    """Score the actors seen by ``cutoff``. ``churned`` is true if they have no later activity."""
    score = logistic_score(active_days.sparkSession, path).alias("score")
    return _build_examples(active_days, cutoff).select(
        ACTOR_COLUMN, "last_date", score, "churned"
    )
