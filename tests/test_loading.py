"""Tests for the jobs that load and maintain the event layer."""

import collections
import math

import pytest
from pyspark.sql.functions import col, expr, lit

from geomarts.jobs import directory, loading, marts
from geomarts.operators.events import conform_events
from geomarts.operators.quality import event_fingerprint
from geomarts.schemas import RAW_EVENT_SCHEMA
from geomarts.sources.events import read_events, write_date_partitions
from geomarts.sources.lake import Lake
from tests.support import (
    CITY_SCHEMA,
    assert_rows,
    timestamp_at,
    cities,
    data_files,
    day,
    make_event,
    events,
    make_dataframe,
    latest,
    make_message,
    collect_sorted_rows,
)


def test_staging_overwrites_only_incoming_partitions_within_date_range(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    lake_path = str(tmp_path / "events")
    write_date_partitions(events(make_message(1, 1), make_message(2, 2)), lake_path)
    out_of_range_files = data_files(f"{lake_path}/date={day(1)}")
    raw_rows = [make_message(3, 2, message_ts="2022-05-02T12:00:00Z", client="1.0")] * 2
    raw_rows += [
        make_message(4, 3, message_ts="n/a"),
        make_message(5, 1),
        make_message(6, 4),
    ]
    make_dataframe(RAW_EVENT_SCHEMA, raw_rows).write.partitionBy("date").parquet(
        raw_path
    )

    for _ in range(2):
        loading.stage_events(spark, raw_path, lake_path, day(2), day(3))
        staged_df = read_events(spark, lake_path).select("event.*")
        assert_rows(
            staged_df.select("message_from", "message_ts", "client"),
            [
                (1, None, None),
                (3, timestamp_at(2), "1.0"),
                (3, timestamp_at(2), "1.0"),
                (4, None, None),
            ],
        )
    assert data_files(f"{lake_path}/date={day(1)}") == out_of_range_files


def test_conform_events_preserves_null_payloads_and_converts_timestamps_to_utc():
    expected_df = events(
        make_message(1, 1, message_ts=timestamp_at(1)),
        {**make_event("message", 1), "event": None},
    )
    zoned_ts = expr("TIMESTAMP '2022-05-01 12:00:00Z'")
    mistyped_payload = (
        col("event")
        .withField("message_ts", zoned_ts)
        .withField("message_from", lit("1"))
    )
    conformed_df = conform_events(expected_df.withColumn("event", mistyped_payload))
    assert conformed_df.dtypes == expected_df.dtypes
    assert_rows(conformed_df, collect_sorted_rows(expected_df))


def test_fingerprints_are_unique_per_distinct_row():
    distinct_rows = [
        {**make_event("message", 1), "event": None},
        make_event("message", 1),
        make_event("message", 1, (math.nan, None)),
        make_event("message", 1, message=""),
        make_event("message", 1, tags=[]),
        make_event("message", 1, tags=[None]),
        make_event("message", 1, message_from=1),
        make_event("message", 1, message_to=1),
        make_event("message", 1, message_ts=timestamp_at(1)),
        make_event("message", 1, message_ts=timestamp_at(1).replace(microsecond=1)),
        make_event("message", 1, (0.0, 0.0)),
    ]
    events_df = events(
        *distinct_rows, *distinct_rows, make_event("message", 1, (-0.0, 0.0))
    )
    assert events_df.select(event_fingerprint(events_df)).distinct().count() == len(
        distinct_rows
    )


def test_fingerprints_ignore_field_order_and_missing_fields():
    row = make_message(1, 1, message_id=7)
    payload_schema = "event struct<message_from: long, extra: string, message_id: long>"
    reordered_df = make_dataframe(
        f"{payload_schema}, event_type string, lat double, lon double, date date", [row]
    )
    fingerprints = [
        collect_sorted_rows(df.select(event_fingerprint(df)))
        for df in (events(row), reordered_df)
    ]
    assert fingerprints[0] == fingerprints[1]


def test_merge_late_events_is_idempotent_after_partial_merge(spark, tmp_path):
    initial_rows = [
        make_message(1, 1),
        make_message(1, 1),
        make_message(2, 2, message_id=5),
    ]
    path = str(tmp_path)
    late_rows = [make_message(2, 2, "B", message_id=5), make_message(3, 3)]
    write_date_partitions(events(*initial_rows), path)
    files_before = data_files(path)

    loading.merge_late_events(events(late_rows[0]), path)
    batch_df = events(initial_rows[0], *late_rows, *late_rows)
    assert_rows(
        loading.merge_late_events(batch_df, path),
        collect_sorted_rows(events(late_rows[1])),
    )
    files_after = data_files(path)
    assert loading.merge_late_events(batch_df, path).isEmpty()

    assert_rows(
        read_events(spark, path), collect_sorted_rows(events(*initial_rows, *late_rows))
    )
    assert (
        data_files(path) == files_after and files_before.items() <= files_after.items()
    )
    assert not any(
        name.startswith(f"date={day(1)}") for name in files_after.keys() - files_before
    )


def test_validation_routes_each_row_unchanged_to_clean_or_quarantine(spark, tmp_path):
    valid_rows = [make_message(1, 1), make_event("reaction", 2, reaction_from="")]
    invalid_by_reason = {
        "no_payload": {**make_event("invite", 1), "event": None},
        "unknown_type": make_event("message ", 1),
        "no_actor": make_event("message", 1),
        "no_sender": make_event("message", 1, user="1"),
        "no_channel": make_event("subscription", 1, user="1"),
        "bad_position": make_message(1, 1, (None, 5.0)),
    }
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    loading.validate_events(
        events(*valid_rows, *invalid_by_reason.values()), clean_path, quarantine_path
    )
    assert_rows(
        read_events(spark, clean_path), collect_sorted_rows(events(*valid_rows))
    )
    expected = [
        (*collect_sorted_rows(events(row))[0], reason)
        for reason, row in invalid_by_reason.items()
    ]
    assert_rows(spark.read.parquet(quarantine_path), expected)


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(
    spark, tmp_path
):
    events_df = events(
        *(make_message(user, day_num) for user in range(41) for day_num in (1, 2)),
        make_event(None, 1),
    )
    locations_df = latest({user: (0.0, 0.0) for user in range(30)})

    def collect_sample(df, seed):
        return collect_sorted_rows(
            loading.sample_users(df, locations_df, str(tmp_path), 0.1, seed)
        )

    sample = collect_sample(events_df, seed=1)
    assert collections.Counter(row[1:] for row in sample) == {
        ("A", 30, 2): 3,
        (None, 11, 2): 2,
    }
    is_sampled_user = col("event.message_from").isin([int(row[0]) for row in sample])
    assert_rows(
        read_events(spark, str(tmp_path)),
        collect_sorted_rows(events_df.filter(is_sampled_user)),
    )
    assert (
        collect_sample(events_df.repartition(7), seed=1)
        == sample
        != collect_sample(events_df, seed=2)
    )
    with pytest.raises(ValueError, match="fraction"):
        loading.sample_users(events_df, locations_df, str(tmp_path), fraction=10)


def test_restate_messages_reassigns_stored_messages_to_new_city(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    marts.write_closest_city(
        lake, events(make_message(1, 1, (-34.0, 151.0), message_id=7)), cities()
    )
    new_city = ("New", -34.0, 151.0, "UTC")
    report_df = directory.restate_messages(
        lake, make_dataframe(CITY_SCHEMA, [new_city])
    )
    assert collect_sorted_rows(report_df) == [("A", "New", 1, 1)]
    assert collect_sorted_rows(lake.read("events_closest_city")) == [
        (7, None, 1, -34.0, 151.0, "New", -34.0, 151.0, 0.0, day(1), "UTC")
    ]
