"""Incremental updates of the zone mart.

All of an actor's events are attributed to their latest city, so a move restates their past weeks.
Weekly counts are therefore stored per actor. Each batch subtracts the affected actors' old counts
from the mart and adds their new counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from geomarts.incremental.messages import (
    LAST_CITY_TABLE,
    compute_batch_fingerprint,
    fold_last_city,
)
from geomarts.operators.events import ACTOR_COLUMN, flatten_events, with_actor
from geomarts.operators.zones import (
    MONTH_COUNTS,
    WEEK_COUNTS,
    ZONE_WEEK,
    actor_weeks,
    with_month_totals,
)
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import TableUpdate, VersionedTables

MART = "geo_zones"
ACTOR_WEEKS_TABLE = "actor_weeks"

# Maps ``user_id`` values to ``user_id`` and current city, omitting users who have no city.
CityLookup = Callable[[DataFrame], DataFrame]

_WEEK_COLUMNS = ("year", "month", "week")
# ``_events`` also counts other event types, which keep a row of zeros in the mart.
_COUNT_COLUMNS = (*WEEK_COUNTS, "_events")
_ZONE_KEY = f"struct({', '.join(ZONE_WEEK)})"


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _upsert_actor_weeks(
    update: TableUpdate,
    actor_events: DataFrame,
    moved_users: DataFrame,
    lookup_cities: CityLookup,
) -> tuple[DataFrame, DataFrame]:
    """Upsert all weekly rows of the affected actors, and return the old and new rows."""
    as_actor = col("user_id").cast("string").alias(ACTOR_COLUMN)
    batch_weeks = materialize(actor_weeks(actor_events), "recent-weeks")
    template = batch_weeks.withColumns({"city": lit(""), "registers": lit(False)})
    affected = (
        batch_weeks.select(ACTOR_COLUMN).union(moved_users.select(as_actor)).distinct()
    )
    before = update.lookup(ACTOR_WEEKS_TABLE, affected, like=template)
    # An actor may have a city long before their first event, so their weekly rows can't supply it.
    users = affected.select(
        col(ACTOR_COLUMN).try_cast("bigint").alias("user_id")
    ).dropna()
    actor_cities = lookup_cities(users).toDF("user_id", "city").select(as_actor, "city")

    first_week = col("first_date") == F.min("first_date").over(
        Window.partitionBy(ACTOR_COLUMN)
    )
    after = (
        before.unionByName(batch_weeks, allowMissingColumns=True)
        .repartition(ACTOR_COLUMN)
        .groupBy(ACTOR_COLUMN, *_WEEK_COLUMNS)
        .agg(F.min("first_date").alias("first_date"), *_summed_counts())
        .join(actor_cities, ACTOR_COLUMN, "left")
        .withColumn("registers", first_week & col(ACTOR_COLUMN).isNotNull())
        .select(*template.columns)
    )
    key = f"struct({ACTOR_COLUMN})"
    layout = f"xxhash64({ACTOR_COLUMN})"
    return before, update.upsert(ACTOR_WEEKS_TABLE, after, key, layout=layout)


def _compute_signed_counts(weeks: DataFrame, sign: int) -> DataFrame:
    registrations = col("week_user") + col("registers").cast("int")
    counts = weeks.withColumn("week_user", registrations)
    return counts.select(
        *ZONE_WEEK, *((sign * col(name)).alias(name) for name in _COUNT_COLUMNS)
    )


def merge_zone_counts(
    update: TableUpdate,
    actor_events: DataFrame,
    moved_users: DataFrame,
    lookup_cities: CityLookup,
) -> None:
    """Merge flattened events into the mart, inserting, updating and deleting only changed rows.

    ``moved_users`` has the ``user_id`` of every user whose city may have changed.
    """
    old_weeks, new_weeks = _upsert_actor_weeks(
        update, actor_events, moved_users, lookup_cities
    )
    deltas = _compute_signed_counts(new_weeks, 1).unionByName(
        _compute_signed_counts(old_weeks, -1)
    )
    before = update.read(MART, like=with_month_totals(deltas))
    weekly = deltas.unionByName(before.select(*deltas.columns)).groupBy(*ZONE_WEEK)
    after = materialize(with_month_totals(weekly.agg(*_summed_counts())), "zone-weeks")
    is_empty = col("_events") == 0
    update.upsert(
        MART,
        after.filter(~is_empty).subtract(before),
        _ZONE_KEY,
        after.filter(is_empty),
    )


def fold_zone_mart(update: TableUpdate, events: DataFrame, cities: DataFrame) -> None:
    """Merge a batch into the zone mart and the latest user locations that it depends on."""

    def lookup_cities(users: DataFrame) -> DataFrame:
        return update.lookup(LAST_CITY_TABLE, users).select("user_id", "act_city")

    moved_users = fold_last_city(update, events, cities)
    merge_zone_counts(
        update, with_actor(flatten_events(events)), moved_users, lookup_cities
    )


def refresh_zone_mart(
    tables: VersionedTables,
    events: DataFrame,
    cities: DataFrame,
    label: str | None = None,
) -> bool:
    """Merge a batch into the zone mart, unless its label or fingerprint was already applied.

    All its rows are treated as new. For a lake's date partitions, use
    ``deliveries.ingest_new_batches``, which tracks each one.
    """
    return tables.apply(
        label or compute_batch_fingerprint(events),
        lambda update: fold_zone_mart(update, events, cities),
    )


def with_zone_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Mark each row of the mart ``inserted``, ``updated`` or ``unchanged`` since ``before``."""
    counts = struct(*WEEK_COUNTS, *MONTH_COUNTS)
    previous = before.select(expr(_ZONE_KEY).alias("key"), counts.alias("earlier"))
    change_type = (
        when(col("earlier").isNull(), "inserted")
        .when(counts == col("earlier"), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous, expr(_ZONE_KEY) == col("key"), "left")
    return joined.select(*after.columns, change_type.alias("change"))
