"""Forecast daily message counts per city as a level multiplied by a weekday profile.

Small cities have too few messages to estimate their own profile, so profiles are shrunk towards
the global profile. The level is a median, which is robust to outliers such as festivals or outages.
All historical days contribute, with exponentially decaying weights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_sub,
    datediff,
    lit,
    percentile,
    weekday,
)

from geomarts.functions.clock import explode_date_range
from geomarts.operators.zones import fill_missing_dates

HORIZON_DAYS = 14
PROFILE_HALF_LIFE_DAYS = 364
LEVEL_HALF_LIFE_DAYS = 14
# Prior weight of the global profile, as a pseudo-count of messages per city and weekday.
_PRIOR_MESSAGES = 100


def count_daily_messages(geocoded: DataFrame) -> DataFrame:
    """Count ``messages`` per city and date to build the time series to forecast."""
    return geocoded.groupBy("city", "date").agg(count("*").alias("messages"))


def _decay_weight(half_life_days: int) -> Column:
    return F.pow(0.5, col("age") / half_life_days)


def _compute_weekday_profiles(series: DataFrame) -> DataFrame:
    city_window = Window.partitionBy("city")
    weekday_window = Window.partitionBy("weekday")
    daily_mean = F.sum("seen").over(city_window) / F.sum("days").over(city_window)
    prior = (F.sum("seen").over(weekday_window) + 1) / (
        F.sum("if_even").over(weekday_window) + 1
    )
    factor = (col("seen") + _PRIOR_MESSAGES * prior) / (
        col("if_even") + _PRIOR_MESSAGES
    )
    weight = _decay_weight(PROFILE_HALF_LIFE_DAYS)
    return (
        series.groupBy("city", "weekday")
        .agg(F.sum(weight * col("messages")).alias("seen"), F.sum(weight).alias("days"))
        .withColumn("if_even", col("days") * daily_mean)
        .select("city", "weekday", factor.alias("factor"))
    )


def forecast_messages(
    daily_counts: DataFrame, cutoff: dt.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a ``forecast`` per city and day after ``cutoff``, using only data up to that date."""
    history = daily_counts.filter(col("date") <= cutoff)
    start_date = history.agg(F.min("date")).first()[0] or cutoff
    series = fill_missing_dates(history, ["messages"], start_date, cutoff)
    age_days = datediff(lit(cutoff), "date")
    series = series.withColumns({"weekday": weekday("date"), "age": age_days})
    profiles = _compute_weekday_profiles(series)
    weight = ceil(_decay_weight(LEVEL_HALF_LIFE_DAYS) * 2**40)

    forecast_dates = explode_date_range(
        cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=horizon_days)
    )
    return (
        series.join(profiles, ["city", "weekday"])
        .groupBy("city")
        .agg(percentile(col("messages") / col("factor"), 0.5, weight).alias("level"))
        .withColumn("date", forecast_dates)
        .withColumn("weekday", weekday("date"))
        .join(profiles, ["city", "weekday"])
        .select("city", "date", (col("level") * col("factor")).alias("forecast"))
    )


def with_actuals_and_baseline(
    forecast: DataFrame, daily_counts: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Add ``actual`` counts and a seasonal ``naive`` baseline repeating the last training week."""
    weeks_ahead = ceil(datediff("date", lit(cutoff)) / 7).cast("int")
    return (
        forecast.withColumn("same_weekday", date_sub("date", 7 * weeks_ahead))
        .join(
            daily_counts.toDF("city", "same_weekday", "naive"),
            ["city", "same_weekday"],
            "left",
        )
        .join(daily_counts.toDF("city", "date", "actual"), ["city", "date"], "left")
        .select(*forecast.columns, "naive", "actual")
        .fillna(0, ["naive", "actual"])
    )
