"""Predict the next city a user will visit.

Candidates are the cities the user has visited before, plus every destination that any user has
travelled to from the user's current city. A logistic regression model ranks them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, max_by

from geomarts.models.logistic import logistic_score, train_logistic
from geomarts.operators.sequences import first_row
from geomarts.operators.skew import dimension_join
from geomarts.sources.marts import read_mart, write_mart
from geomarts.sources.scratch import materialize

FEATURES = ("came_from", "stay_share", "message_share", "transition_share")


def last_stays(stays: DataFrame) -> DataFrame:
    """Return each user's last stay."""
    return first_row(stays, ["user_id"], [desc("stay_no")])


def hold_out_last_stays(
    stays: DataFrame, min_stays: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return (train, holdout), holding out the last stay of users with at least ``min_stays``."""
    holdout = materialize(
        last_stays(stays).filter(col("stay_no") >= min_stays), "last-stays"
    )
    return stays.join(holdout, ["user_id", "stay_no"], "left_anti"), holdout


def _compute_transitions(stays: DataFrame) -> DataFrame:
    origin_window = Window.partitionBy("current_city")
    return (
        stays.filter(col("previous_city").isNotNull())
        .groupBy(col("previous_city").alias("current_city"), "city")
        .count()
        .withColumn(
            "transition_share", col("count") / F.sum("count").over(origin_window)
        )
        .drop("count")
    )


def _build_candidate_cities(stays: DataFrame, transitions: DataFrame) -> DataFrame:
    """Build one feature row per user and candidate next city."""
    user_window = Window.partitionBy("user_id")
    stay_count = F.max("last_stay").over(user_window)
    visited = (
        stays.groupBy("user_id", "city")
        .agg(
            count("*").alias("stays"),
            F.sum("messages").alias("messages"),
            F.max("stay_no").alias("last_stay"),
        )
        .select(
            "user_id",
            "city",
            max_by("city", "last_stay").over(user_window).alias("current_city"),
            (col("last_stay") == stay_count - 1).cast("double").alias("came_from"),
            (col("stays") / stay_count).alias("stay_share"),
            (col("messages") / F.sum("messages").over(user_window)).alias(
                "message_share"
            ),
        )
    )
    is_current_city = col("city") == col("current_city")
    visited = materialize(visited, "visited")
    current_cities = visited.filter(is_current_city).select("user_id", "current_city")
    destinations = dimension_join(current_cities, transitions, ["current_city"])
    return (
        visited.filter(~is_current_city)
        .unionByName(destinations, allowMissingColumns=True)
        .groupBy("user_id", "current_city", "city")
        .agg(*(coalesce(F.max(name), lit(0.0)).alias(name) for name in FEATURES))
    )


def train_next_city(stays: DataFrame, path: str) -> None:
    """Train to predict each user's last stay from earlier ones. ``stays`` is read several times."""
    train_stays, holdout = hold_out_last_stays(stays)
    examples = (
        _build_candidate_cities(
            train_stays, materialize(_compute_transitions(train_stays), "transitions")
        )
        .join(holdout.select("user_id", col("city").alias("went_to")), "user_id")
        .withColumn("chosen", col("city") == col("went_to"))
    )
    train_logistic(examples, FEATURES, "chosen", f"{path}/weights")
    write_mart(_compute_transitions(stays), f"{path}/transitions")


def predict_next_city(stays: DataFrame, path: str) -> DataFrame:
    """Return ``current_city`` and ``predicted_city`` for each user with at least one candidate."""
    spark = stays.sparkSession
    candidates = _build_candidate_cities(stays, read_mart(spark, f"{path}/transitions"))
    order = [desc(logistic_score(spark, f"{path}/weights")), "city"]
    predictions = first_row(candidates, ["user_id"], order)
    return predictions.select(
        "user_id", "current_city", col("city").alias("predicted_city")
    )
