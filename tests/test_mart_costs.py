"""Test that mart jobs write each row once, shuffle few rows and match unoptimised results."""

import random

import pytest

from geomarts.jobs import marts
from geomarts.operators import homes, messages, skew, travel, users, zones
from geomarts.plans.snapshot import create_scratch_lake
from geomarts.sources import events as event_tables
from geomarts.sources.marts import read_mart, write_mart
from geomarts.sources.scratch import materialize
from tests.support import (
    assert_rows,
    timestamp_at,
    cities,
    day,
    events,
    make_dataframe,
    make_message,
    count_shuffled_and_written_rows,
    collect_sorted_rows,
    count_input_rows,
)


def test_mart_overwrite_writes_each_row_once_and_leaves_no_temp_files(spark, tmp_path):
    path = str(tmp_path / "a mart")
    mart_df = write_mart(spark.range(100), path)
    assert count_shuffled_and_written_rows(
        lambda: write_mart(mart_df.selectExpr("id + 1 AS id"), path)
    ) == (0, 100)
    assert_rows(read_mart(spark, path), zip(range(1, 101)))
    assert [entry.name for entry in tmp_path.iterdir()] == ["a mart"]


def test_partition_copy_shuffles_only_rows_that_would_create_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(event_tables, "_SMALL_FILE_ROWS", 100)
    rows = [make_message(n, 1) for n in range(500)] + [
        make_message(1, day_num) for day_num in (2, 2, 3)
    ]
    source_df = materialize(events(*rows).coalesce(1))
    shuffled_rows, _ = count_shuffled_and_written_rows(
        lambda: event_tables.copy_date_partitions(source_df, str(tmp_path))
    )
    assert 3 <= shuffled_rows < 10
    assert_rows(
        event_tables.read_events(spark, str(tmp_path)), collect_sorted_rows(source_df)
    )


def test_deduplication_processes_only_messages_with_duplicate_ids(spark, monkeypatch):
    rows = [make_message(1, 1, (-33.1, 151.0), message_id=n) for n in range(200)]
    events_df = events(
        *rows, make_message(2, 2, "B", message_id=7), *[make_message(3, 1)] * 2
    )
    expected = collect_sorted_rows(messages.events_closest_city(events_df, cities()))
    lake = create_scratch_lake(spark)

    def spy_on_deduplication(located_df):
        input_counts.append(located_df.count())
        return deduplicate(located_df)

    input_counts = []
    deduplicate = messages.one_row_per_message
    monkeypatch.setattr(messages, "one_row_per_message", spy_on_deduplication)
    assert_rows(marts.write_closest_city(lake, events_df, cities()), expected)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_rows(marts.write_closest_city(lake, events_df, cities()), expected)
    assert input_counts == [2, 203]


def test_user_mart_sorts_messages_only_for_days_with_city_change(monkeypatch):
    rng = random.Random(5)
    rows = [make_message(0, n % 3, message_id=n) for n in range(3000)]
    rows += [
        make_message(
            n % 4,
            rng.randint(1, 20),
            rng.choice("AAAB"),
            message_ts=timestamp_at(1, n % 23),
        )
        for n in range(120)
    ]
    located_df = materialize(messages.locate_messages(events(*rows), cities()))
    latest_df = materialize(messages.latest_location(located_df))
    homes_df = homes.home_city(homes.city_streaks(located_df), 3)
    expected = collect_sorted_rows(
        users.assemble_user_activity(
            latest_df, homes_df, travel.travel_history(located_df)
        )
    )
    shuffled_rows, _ = count_shuffled_and_written_rows(
        lambda: assert_rows(users.user_activity(located_df, latest_df, 3), expected)
    )
    assert 0 < shuffled_rows < 1000
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    assert_rows(users.user_activity(located_df, latest_df, 3), expected)


def test_user_mart_scans_messages_twice_without_materializing_user_day_rows():
    rows = [
        make_message(user, day_num, "AB"[day_num > 60])
        for user in range(20)
        for day_num in range(1, 101)
    ]
    located_df = materialize(
        messages.locate_messages(events(*rows, make_message(0, 5, "C")), cities())
    )
    latest_df = materialize(messages.latest_location(located_df))

    def build_and_check_mart():
        assert (
            collect_sorted_rows(users.user_activity(located_df, latest_df), "home_city")
            == [("B",)] * 20
        )

    assert 2 * len(rows) <= count_input_rows(build_and_check_mart) < 2.5 * len(rows)
    _, written_rows = count_shuffled_and_written_rows(build_and_check_mart)
    assert written_rows < len(rows) / 10


@pytest.mark.parametrize("slice_rows", [skew.LOOKUP_SLICE_ROWS, 2])
def test_user_mart_handles_duplicate_rows_and_nulls(
    monkeypatch, as_on_a_cluster, slice_rows
):
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", slice_rows)
    rows = [make_message(1, day_num) for day_num in (1, 2, 3)] * 2
    rows += [
        make_message(1, 3, "B", message_ts=timestamp_at(3)),
        make_message(2, 1, "C"),
        make_message(None, 1),
    ]
    located_df = materialize(messages.locate_messages(events(*rows), cities()))
    latest_df = messages.latest_location(located_df)
    mart_df = users.user_activity(located_df, latest_df, 3)
    assert_rows(
        mart_df.select("user_id", "home_city", "home_last_day", "travel_array"),
        [(1, "A", day(3), ["A", "B"]), (2, None, None, ["C"])],
    )
    assert_rows(users.user_activity(located_df.limit(0), latest_df.limit(0), 3), [])


@pytest.mark.parametrize("streak_days, kept", [(1, 21), (4, 17), (5, 17)])
def test_short_visits_are_filtered_before_computing_streaks(
    monkeypatch, streak_days, kept
):
    def spy_on_city_streaks(days_df):
        input_counts.append(days_df.count())
        return homes.city_streaks(days_df)

    rows = [
        make_message(visit_days, day_num)
        for visit_days in range(1, 7)
        for day_num in range(visit_days)
    ]
    input_counts = []
    located_df = materialize(messages.locate_messages(events(*rows), cities()))
    expected_df = homes.home_city(homes.city_streaks(located_df), streak_days)
    monkeypatch.setattr(users, "city_streaks", spy_on_city_streaks)
    mart_df = users.user_activity(
        located_df, messages.latest_location(located_df), streak_days
    )
    columns = "user_id", "home_city", "home_last_day"
    assert_rows(
        mart_df.select(*columns).dropna(), collect_sorted_rows(expected_df, *columns)
    )
    assert input_counts == [kept]


def test_zone_counts_avoid_shuffling_one_row_per_actor_and_week():
    rows = [
        (str(user), "A", day(7 * n), "message")
        for user in range(100)
        for n in range(20)
    ]
    zoned_df = make_dataframe(
        "user_id_unified string, city string, date date, event_type string", rows
    )
    counts_df = zones.weekly_zone_counts(materialize(zoned_df.coalesce(1)))
    counts_df = counts_df.select("week_message", "week_user")
    shuffled_rows, _ = count_shuffled_and_written_rows(
        lambda: assert_rows(counts_df, [(100, 100), *[(100, 0)] * 19])
    )
    assert 0 < shuffled_rows < 500
