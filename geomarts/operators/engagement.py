"""Active user, retention and activation metrics per city.

Events are aggregated per actor before the join to the actor's city. Each actor's aggregate is a
set of dates, so its size is bounded by the date range. Actors with no location have a null city.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    trunc,
    try_element_at,
    when,
)

from geomarts.operators.events import ACTOR_COLUMN, actor_cities
from geomarts.operators.zones import fill_missing_dates


def _aggregate_per_actor(
    events: DataFrame, locations: DataFrame, *agg_exprs: Column
) -> DataFrame:
    actors = (
        events.filter(col(ACTOR_COLUMN).isNotNull())
        .groupBy(ACTOR_COLUMN)
        .agg(*agg_exprs)
    )
    return actors.join(actor_cities(locations), ACTOR_COLUMN, "left")


def registered_actors(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each actor's first event date and latest city, avoiding an event-level join."""
    return _aggregate_per_actor(events, locations, F.min("date").alias("date")).select(
        ACTOR_COLUMN, "date", "city"
    )


def active_users(
    events: DataFrame,
    locations: DataFrame,
    start_date: dt.date | None,
    end_date: dt.date | None,
    windows: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Count exact distinct users per city over rolling windows ending on each date in the range.

    Each active day emits a +1 delta, and a -1 when it leaves the window or on the user's next
    active day, whichever is earlier. The counts are the cumulative sums of these deltas.
    """
    count_columns = {days: f"users_{days}d" for days in windows}
    day = col("day")
    next_day = get("days", col("place") + 1)

    def build_delta(days: int, date: Column, delta: int) -> Column:
        return struct(
            lit(days).alias("window"), date.alias("date"), lit(delta).alias("step")
        )

    deltas = [build_delta(days, day, 1) for days in windows]
    deltas += [
        build_delta(days, least(date_add(day, days), next_day), -1) for days in windows
    ]
    net_deltas = [
        F.sum(when(col("window") == days, col("step"))).alias(name)
        for days, name in count_columns.items()
    ]
    daily_deltas = (
        _aggregate_per_actor(
            events, locations, sort_array(collect_set("date")).alias("days")
        )
        .select("city", "days", posexplode("days").alias("place", "day"))
        .select("city", inline(array(*deltas)))
        .groupBy("city", greatest("date", lit(start_date)).alias("date"))
        .agg(*net_deltas)
    )
    cumulative_window = Window.partitionBy("city").orderBy("date")
    return fill_missing_dates(
        daily_deltas, list(count_columns.values()), start_date, end_date
    ).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in count_columns.values()}
    )


def registration_cohorts(
    events: DataFrame, locations: DataFrame, end_date: dt.date | None
) -> DataFrame:
    """Compute weekly retention for each city's weekly registration cohorts through ``end_date``."""

    def weeks_after_cohort(date: Column) -> Column:
        return floor(datediff(date, "cohort_week") / 7).cast("int")

    active_count = coalesce(try_element_at("by_week", "week_no"), lit(0))
    week_numbers = sequence(lit(0), weeks_after_cohort(lit(end_date)))
    return (
        _aggregate_per_actor(
            events, locations, collect_set(trunc("date", "week")).alias("weeks")
        )
        .select(
            "city",
            array_min("weeks").alias("cohort_week"),
            explode("weeks").alias("week"),
        )
        .filter(col("week") <= lit(end_date))
        .groupBy(
            "city", "cohort_week", weeks_after_cohort(col("week")).alias("week_no")
        )
        .count()
        .groupBy("city", "cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week_no", "count"))).alias("by_week"),
            min_by("count", "week_no").alias("cohort_size"),
        )
        .withColumn("week_no", explode(week_numbers))
        .select(
            "city",
            "cohort_week",
            "week_no",
            "cohort_size",
            active_count.alias("active_users"),
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def activation_funnel(
    events: DataFrame, locations: DataFrame, within_days: int = 30
) -> DataFrame:
    """Count new users per city who subscribe, react and send a message, in that order.

    Steps completed on the same day are treated as in order.
    """
    steps = {"subscribed": "subscription", "reacted": "reaction", "wrote": "message"}
    days_by_step = [
        collect_set(when(col("event_type") == event_type, col("date"))).alias(step)
        for step, event_type in steps.items()
    ]
    actors = _aggregate_per_actor(
        events, locations, F.min("date").alias("registered"), *days_by_step
    )
    deadline = date_add("registered", within_days)

    def get_completion_date(step: str, previous_step: str) -> Column:
        return array_min(
            F.filter(step, lambda day: day.between(col(previous_step), deadline))
        )

    stages = ["registered", *steps]
    for previous_step, step in zip(stages, steps):
        actors = actors.withColumn(step, get_completion_date(step, previous_step))
    return actors.groupBy("city").agg(*(count(stage).alias(stage) for stage in stages))
