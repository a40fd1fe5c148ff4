"""Jobs that maintain the event layer: daily load, late-arriving data, validation and sampling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from geomarts.operators.engagement import registered_actors
from geomarts.operators.events import (
    ACTOR_COLUMN,
    conform_events,
    event_actor,
    flatten_events,
    with_actor,
)
from geomarts.operators.quality import (
    OK,
    event_fingerprint,
    deduplicate_new_events,
    with_validation_status,
)
from geomarts.operators.sequences import limit_per_group
from geomarts.operators.skew import lookup_join
from geomarts.schemas import EVENT_COLUMNS
from geomarts.sources.events import (
    append_to_date_partitions,
    read_event_days,
    read_raw_events,
    overwrite_date_partitions,
    write_date_partitions,
)
from geomarts.sources.lake import Lake
from geomarts.sources.scratch import materialize


def stage_events(
    spark: SparkSession,
    raw_path: str,
    events_path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> None:
    """Load raw events for an inclusive date range into the staging layer.

    Each date in the input overwrites its whole partition, so the load is idempotent.
    """
    overwrite_date_partitions(
        conform_events(read_raw_events(spark, raw_path, start, end)), events_path
    )


def stage_clean_events(lake: Lake, raw_events: DataFrame) -> None:
    """Load raw events, writing valid rows to the staging layer and quarantining the rest.

    Each date in the input replaces its partition in both tables, even if it has no rows for one.
    """
    validated = with_validation_status(conform_events(raw_events))
    is_valid = col("verdict") == OK
    date_sets = [collect_set(when(cond, col("date"))) for cond in (is_valid, ~is_valid)]
    valid_dates, invalid_dates = map(set, validated.agg(*date_sets).first())
    overwrite_date_partitions(
        validated.filter(~is_valid), lake.quarantine_path, valid_dates - invalid_dates
    )
    overwrite_date_partitions(
        validated.filter(is_valid).drop("verdict"),
        lake.events_path,
        invalid_dates - valid_dates,
    )


def merge_late_events(late_events: DataFrame, events_path: str) -> DataFrame:
    """Append the late-arriving events that aren't in the staging layer yet, and return them.

    Only the batch's date partitions are read, and writes are append-only. An interrupted merge is
    therefore safe to rerun: it deduplicates against the rows it already wrote and adds the rest.
    """
    late_events = conform_events(late_events).select(*EVENT_COLUMNS)
    dates = late_events.agg(collect_set("date")).first()[0]
    stored = conform_events(
        read_event_days(late_events.sparkSession, events_path, dates)
    )
    new_events = deduplicate_new_events(
        late_events, stored.select(event_fingerprint(stored))
    )
    new_events = materialize(new_events.drop("fingerprint"), "late-rows")
    append_to_date_partitions(new_events, events_path)
    return new_events


def validate_events(
    events: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the clean and quarantine tables, and return row counts by date and verdict."""
    validated = with_validation_status(events)
    write_date_partitions(
        validated.filter(col("verdict") == OK).drop("verdict"), clean_path
    )
    validated.filter(col("verdict") != OK).write.parquet(
        quarantine_path, mode="overwrite"
    )

    reader = events.sparkSession.read.schema(validated.schema)
    clean = reader.parquet(clean_path).withColumn("verdict", lit(OK))
    stored = clean.unionByName(reader.parquet(quarantine_path))
    return stored.groupBy("date", "verdict").agg(count("*").alias("row_count"))


def sample_users(
    events: DataFrame,
    locations: DataFrame,
    sample_path: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write the full event histories of a sample of actors, stratified by city.

    A city with ``n`` actors contributes exactly ``ceil(n * fraction)``, those with the smallest
    seeded hash. Returns the sampled actors with their city, its actor count and their event count
    in the stored sample.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1: {fraction}")
    # As a double, 0.1 * 30 is slightly above 3 and would sample four actors.
    exact_fraction = lit(Decimal(str(fraction)))
    actors = registered_actors(with_actor(flatten_events(events)), locations)
    actors = materialize(
        actors.withColumn("lot", xxhash64(lit(seed), ACTOR_COLUMN)), "actors"
    )
    sampled = limit_per_group(
        actors, ["city"], ["lot", ACTOR_COLUMN], lambda n: ceil(n * exact_fraction)
    )
    sampled = materialize(
        sampled.select(ACTOR_COLUMN, struct("city").alias("stratum")), "drawn"
    )

    actor_events = events.withColumn(ACTOR_COLUMN, event_actor())
    write_date_partitions(
        lookup_join(actor_events, sampled, [ACTOR_COLUMN], "left_semi").drop(
            ACTOR_COLUMN
        ),
        sample_path,
    )

    stored = events.sparkSession.read.schema(events.schema).parquet(sample_path)
    event_counts = stored.groupBy(event_actor().alias(ACTOR_COLUMN)).agg(
        count("*").alias("event_count")
    )
    city_sizes = actors.groupBy(struct("city").alias("stratum")).agg(
        count("*").alias("city_users")
    )
    return (
        lookup_join(sampled, city_sizes, ["stratum"])
        .join(event_counts, ACTOR_COLUMN)
        .select(ACTOR_COLUMN, "stratum.city", "city_users", "event_count")
    )
