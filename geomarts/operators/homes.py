"""Home city inference from streaks of consecutive days with a message from the same city.

Messages are first deduplicated to one row per user, city and day, so window partition sizes are
bounded by the date range rather than by a user's message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    min_by,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from geomarts.operators.sequences import first_row

# Minimum streak length for a home city under the default and strict rules.
HOME_STREAK_DAYS = 10
STRICT_HOME_STREAK_DAYS = 27


def user_city_days(located: DataFrame) -> DataFrame:
    """Return the distinct dates on which each user sent a message from each city."""
    return located.select("user_id", "city", "date").distinct()


def as_day_spans(active_days: DataFrame) -> DataFrame:
    """Convert each date to a one-day span for ``merge_streaks``."""
    day = col("date")
    return active_days.select(
        "user_id", "city", day.alias("first_day"), day.alias("last_day")
    )


def merge_streaks(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans (``first_day``, ``last_day``) per user and city."""
    window = Window.partitionBy("user_id", "city").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = datediff("first_day", max_previous_end) > 1
    return (
        spans.repartition("user_id")
        .withColumn("after_gap", after_gap)
        .withColumn("streak", count_if("after_gap").over(window))
        .groupBy("user_id", "city", "streak")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .withColumn("streak_days", datediff("last_day", "first_day").cast("bigint") + 1)
        .drop("streak")
    )


def city_streaks(located: DataFrame) -> DataFrame:
    """Return every streak of consecutive days on which a user sent a message from the same city.

    A day without a message from that city ends the streak; messages from other cities do not.
    """
    return merge_streaks(as_day_spans(user_city_days(located)))


def _home_priority_order() -> list[Column]:
    return [desc("last_day"), desc("streak_days"), asc("city")]


def home_city(streaks: DataFrame, min_days: int = HOME_STREAK_DAYS) -> DataFrame:
    """Return each user's home city, from their latest-ending streak of at least ``min_days``."""
    eligible_streaks = streaks.filter(col("streak_days") >= min_days)
    return first_row(eligible_streaks, ["user_id"], _home_priority_order()).select(
        "user_id",
        col("city").alias("home_city"),
        col("last_day").alias("home_last_day"),
        "streak_days",
    )


def compare_home_rules(
    streaks: DataFrame,
    strict_days: int = STRICT_HOME_STREAK_DAYS,
    default_days: int = HOME_STREAK_DAYS,
) -> DataFrame:
    """Return the strict-rule home city, if any, alongside each default-rule home city."""
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(*_home_priority_order())
    )
    strict_rank = when(col("streak_days") >= strict_days, col("preference"))
    return (
        streaks.filter(col("streak_days") >= default_days)
        .withColumn("preference", rank)
        .groupBy("user_id")
        .agg(
            min_by("city", strict_rank).alias("home_city"),
            min_by("last_day", strict_rank).alias("home_last_day"),
            min_by("streak_days", strict_rank).alias("streak_days"),
            min_by("city", "preference").alias(f"home_city_{default_days}"),
        )
    )


def home_city_history(
    streaks: DataFrame, min_days: int = HOME_STREAK_DAYS
) -> DataFrame:
    """Build an SCD Type 2 history of home cities, equivalent to evaluating ``home_city`` daily.

    The home city can only change on a day covered by an eligible streak. The earliest-starting
    such streak takes precedence, and its city is carried forward through any later inactivity.
    """
    eligible_days = sequence(date_add("first_day", min_days - 1), "last_day")
    candidates = (
        streaks.filter(col("streak_days") >= min_days)
        .withColumn("valid_from", explode(eligible_days))
        .withColumnRenamed("city", "home_city")
    )
    window = Window.partitionBy("user_id").orderBy("valid_from")
    return (
        first_row(candidates, ["user_id", "valid_from"], ["first_day", "home_city"])
        .withColumn("previous_home", lag("home_city").over(window))
        .filter(~col("home_city").eqNullSafe(col("previous_home")))
        .withColumn("valid_to", lead("valid_from").over(window))
        .select("user_id", "valid_from", "valid_to", "home_city", "previous_home")
    )


def resident_visitor_mix(active_days: DataFrame, homes: DataFrame) -> DataFrame:
    """Count residents, visitors and users without a known home city, per city and month.

    ``active_days`` is the output of ``user_city_days``. ``top_origin`` is the most common home
    city among visitors.
    """
    home = col("home_city")
    user_count = col("users")
    is_visitor = home != col("city")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return (
        active_days.groupBy(
            "user_id", "city", trunc("date", "month").alias("month_start")
        )
        .agg(count("*").alias("days"))
        .join(homes.select("user_id", "home_city"), "user_id", "left")
        .groupBy("city", "month_start", "home_city")
        .agg(count("*").alias("users"), F.sum("days").alias("days"))
        .groupBy("city", "month_start")
        .agg(
            sum_if(~is_visitor, user_count).alias("residents"),
            sum_if(is_visitor, user_count).alias("visitors"),
            sum_if(home.isNull(), user_count).alias("no_home"),
            sum_if(is_visitor, col("days")).alias("visitor_days"),
            min_by(home, when(is_visitor, struct(-user_count, home))).alias(
                "top_origin"
            ),
        )
    )
