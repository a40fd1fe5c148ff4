"""Activity per city: the zone mart and related dashboard aggregates.

``zoned`` holds events with ``user_id_unified`` and ``city``. Null cities form their own group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping_id,
    hour,
    inline,
    lit,
    map_from_entries,
    row_number,
    sqrt,
    struct,
    trunc,
    try_element_at,
    weekday,
    when,
)

from geomarts.functions.clock import explode_date_range, with_calendar, with_local_time
from geomarts.functions.geo import is_valid_position
from geomarts.operators.events import ACTOR_COLUMN

ZONE_MONTH = ("city", "year", "month")
ZONE_WEEK = (*ZONE_MONTH, "week")
# Maps each count column's suffix to the event type it counts.
COUNTED_TYPES = {
    "message": "message",
    "reaction": "reaction",
    "subscription": "subscription",
    "user": "registration",
}
WEEK_COUNTS = tuple(f"week_{name}" for name in COUNTED_TYPES)
MONTH_COUNTS = tuple(f"month_{name}" for name in COUNTED_TYPES)


def week_counts() -> list[Column]:
    """Return one count aggregation for each event type in ``COUNTED_TYPES``."""
    return [
        count_if(col("event_type") == event_type).alias(f"week_{name}")
        for name, event_type in COUNTED_TYPES.items()
    ]


def actor_weeks(actor_events: DataFrame, *keys: str) -> DataFrame:
    """Compute ``first_date``, counts by type and the ``_events`` total per actor and week."""
    grouped = with_calendar(actor_events).groupBy(
        ACTOR_COLUMN, *keys, "year", "month", "week"
    )
    aggregates = (
        F.min("date").alias("first_date"),
        *week_counts(),
        count("*").alias("_events"),
    )
    return grouped.agg(*aggregates)


def weekly_zone_counts(zoned: DataFrame) -> DataFrame:
    """Count messages, reactions, subscriptions and registrations per city and week.

    A week spanning two months produces a row in each. Registrations are defined as in
    ``events.registrations``. To read ``zoned`` only once, each event is exploded into a null-actor
    row for counting and a row with its actor for finding their first active date.
    """
    actor, date = col(ACTOR_COLUMN), col("date")
    is_count_row = actor.isNull()
    null_actor = lit(None)
    actor_keys = when(is_count_row, array(actor)).otherwise(array(null_actor, actor))
    partial_counts = (
        zoned.select(
            explode(actor_keys).alias(ACTOR_COLUMN), "city", "date", "event_type"
        )
        .withColumn("event_type", when(is_count_row, col("event_type")))
        .groupBy(ACTOR_COLUMN, "city", when(is_count_row, date), date.isNull())
        .agg(F.min(date).alias("date"), *week_counts())
    )
    actor_window = Window.partitionBy(actor, when(is_count_row, date)).orderBy(
        date, asc_nulls_last("city")
    )
    daily_counts = (
        partial_counts.withColumn(
            "registers", ~is_count_row & (row_number().over(actor_window) == 1)
        )
        .filter(is_count_row | col("registers"))
        .withColumn("week_user", col("week_user") + col("registers").cast("int"))
    )
    totals = [F.sum(name).alias(name) for name in WEEK_COUNTS]
    return with_calendar(daily_counts).groupBy(*ZONE_WEEK).agg(*totals)


def monthly_zone_counts(zoned: DataFrame) -> DataFrame:
    """Roll up the weekly zone counts by city and calendar month."""
    totals = [
        F.sum(week).alias(month) for week, month in zip(WEEK_COUNTS, MONTH_COUNTS)
    ]
    return weekly_zone_counts(zoned).groupBy(*ZONE_MONTH).agg(*totals)


def with_month_totals(weekly: DataFrame) -> DataFrame:
    """Add the city's monthly totals to each weekly row."""
    month_window = Window.partitionBy(*ZONE_MONTH)
    return weekly.withColumns(
        {
            month: F.sum(week).over(month_window)
            for week, month in zip(WEEK_COUNTS, MONTH_COUNTS)
        }
    )


def geo_zones(zoned: DataFrame) -> DataFrame:
    """Build the zone mart: weekly counts and monthly totals per city."""
    return with_month_totals(weekly_zone_counts(zoned))


def zone_cube(zoned: DataFrame) -> DataFrame:
    """Count events and distinct users over a cube of city, month and event type.

    ``totalled`` is the grouping ID, which distinguishes subtotals from actual nulls. Its bit
    values are 4 for city, 2 for month and 1 for event type.
    """
    dimensions = ["city", "month_start", "event_type"]
    return (
        zoned.withColumn("month_start", trunc("date", "month"))
        .groupBy(ACTOR_COLUMN, *dimensions)
        .count()
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("totalled"),
            F.sum("count").alias("event_count"),
            count_distinct(ACTOR_COLUMN).alias("users"),
        )
        .select("totalled", *dimensions, "event_count", "users")
    )


def activity_heatmap(
    actor_events: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Count events and distinct users per map grid cell at several resolutions."""
    cells = [
        struct(
            lit(zoom).alias("cells_per_degree"),
            col(f"lat_{zoom}").alias("cell_y"),
            col(f"lon_{zoom}").alias("cell_x"),
        )
        for zoom in cells_per_degree
    ]
    cell_index_cols = [
        floor(col(axis) * zoom).cast("int").alias(f"{axis}_{zoom}")
        for zoom in cells_per_degree
        for axis in ("lat", "lon")
    ]
    # Pre-aggregate by user and finest cell before exploding to one row per resolution.
    return (
        actor_events.filter(is_valid_position())
        .groupBy(ACTOR_COLUMN, *cell_index_cols)
        .count()
        .select(ACTOR_COLUMN, "count", inline(array(*cells)))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            F.sum("count").alias("event_count"),
            count_distinct(ACTOR_COLUMN).alias("users"),
        )
    )


def local_hour_activity(located: DataFrame) -> DataFrame:
    """Aggregate message activity by city, local weekday (Monday is 1) and local hour."""
    return (
        with_local_time(located)
        .groupBy(
            "city",
            (weekday("local_time") + 1).alias("weekday"),
            hour("local_time").alias("hour"),
        )
        .agg(count("*").alias("messages"), count_distinct("user_id").alias("users"))
        .filter(col("hour").isNotNull())
        .withColumn(
            "share",
            col("messages") / F.sum("messages").over(Window.partitionBy("city")),
        )
    )


def fill_missing_dates(
    daily: DataFrame,
    count_cols: Sequence[str],
    first: dt.date | None,
    last: dt.date | None,
) -> DataFrame:
    """Return a row for each city in ``daily`` and date in the range, zero-filling missing counts."""
    counts_by_date = map_from_entries(collect_list(struct("date", struct(*count_cols))))
    day_counts = try_element_at("by_date", "date")
    return (
        daily.groupBy("city")
        .agg(counts_by_date.alias("by_date"))
        .withColumn("date", explode_date_range(first, last))
        .select(
            "city",
            "date",
            *(coalesce(day_counts[c], lit(0)).alias(c) for c in count_cols),
        )
    )


def activity_spikes(
    located: DataFrame,
    first: dt.date | None,
    last: dt.date | None,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_users: int = 3,
) -> DataFrame:
    """Detect spikes in each city's daily active users against a trailing baseline.

    A spike is strictly more than ``z_threshold`` standard deviations above the baseline mean. The
    comparison uses exact integer arithmetic, so a day exactly at the threshold is never a spike.
    """
    daily = located.groupBy("city", "date").agg(
        count_distinct("user_id").alias("users")
    )
    baseline_window = (
        Window.partitionBy("city").orderBy("date").rowsBetween(-baseline_days, -1)
    )
    users = col("users").cast("decimal(12, 0)")
    total = col("total")
    scaled_deviation = baseline_days * users - total
    scaled_variance = baseline_days * col("squares") - total * total
    return (
        fill_missing_dates(daily, ["users"], first, last)
        .withColumns(
            {
                "days": count("*").over(baseline_window),
                "total": F.sum(users).over(baseline_window),
                "squares": F.sum(users * users).over(baseline_window),
            }
        )
        .filter((col("days") == baseline_days) & (users >= min_users))
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > z_threshold**2 * scaled_variance)
        )
        .select(
            "city",
            "date",
            "users",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )
