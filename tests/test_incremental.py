"""Test that incremental loads match a full rebuild after every batch and are idempotent."""

import random

import pytest

from geomarts.history import EventHistory
from geomarts.incremental import deliveries, messages, recommendations, users, zones
from geomarts.operators import skew, travel
from geomarts.operators.events import attach_user_city
from geomarts.operators.messages import latest_location, locate_messages
from geomarts.operators.recommendations import friend_recommend
from geomarts.operators.users import user_activity
from geomarts.operators.zones import geo_zones
from geomarts.plans.snapshot import create_scratch_lake
from geomarts.sources.events import append_to_date_partitions
from geomarts.sources.scratch import materialize
from geomarts.sources.versioned import VersionedTables
from geomarts.streaming.marts import start_friend_recommend, start_geo_zones
from geomarts.streaming.runtime import Stream
from tests.support import (
    assert_rows,
    timestamp_at,
    cities,
    data_files,
    day,
    make_event,
    events,
    make_dataframe,
    make_message,
    count_shuffled_and_written_rows,
    collect_sorted_rows,
    make_subscription,
)

NEAR_A, NEAR_B = (-33.1, 151.0), (-35.1, 138.0)


@pytest.fixture
def tables(spark, tmp_path):
    return VersionedTables(spark, str(tmp_path))


def test_late_duplicate_can_revert_or_remove_last_city(tables):
    initial_rows = [
        make_message(1, 1, "C", message_id=1),
        make_message(1, 5, NEAR_A, message_id=2),
        make_message(2, 5, NEAR_A, message_id=3),
        make_message(3, 5, "A", message_id=4),
    ]
    late_rows = [
        make_message(4, 2, "B", message_id=2),
        make_message(4, 3, "B", message_id=3),
        make_message(3, 9, NEAR_B, message_id=4),
        *[make_message(3, 1, "C")] * 2,
    ]
    messages.upsert_last_city(tables, events(*initial_rows), cities())
    assert messages.upsert_last_city(tables, events(*late_rows), cities())
    files_before_replay = data_files(tables.root.path)
    assert not messages.upsert_last_city(tables, events(*reversed(late_rows)), cities())

    assert data_files(tables.root.path) == files_before_replay
    latest_df = tables.read(messages.LAST_CITY_TABLE)
    assert collect_sorted_rows(latest_df, "user_id", "act_city") == [
        (1, "C"),
        (3, "A"),
        (4, "B"),
    ]
    rebuilt_df = EventHistory(events(*initial_rows, *late_rows), cities()).located
    assert_rows(
        tables.read(messages.CLOSEST_CITY_TABLE), collect_sorted_rows(rebuilt_df)
    )


def test_batch_fingerprint_depends_on_which_field_is_null():
    null_lon_df = events(make_message(1, 1, (5.0, None)))
    null_lat_df = events(make_message(1, 1, (None, 5.0)))
    assert messages.compute_batch_fingerprint(
        null_lon_df
    ) != messages.compute_batch_fingerprint(null_lat_df)


def test_incremental_user_mart_matches_rebuild_with_out_of_order_days(spark, tables):
    rows = [make_message(1, day_num, "A") for day_num in (1, 2, 3)] + [
        make_message(1, 5, "B")
    ]
    rows += [
        make_message(2, day_num, NEAR_B, message_id=day_num) for day_num in (0, 1, 2)
    ]
    rows += [
        make_message(3, 3, "C", message_id=1),
        make_message(3, 4, "C"),
        make_message(3, 5, "C"),
    ]
    rows += [
        make_message(4, 1, NEAR_A, message_id=9),
        make_message(5, 5, "A", message_id=9),
    ]
    lake = create_scratch_lake(spark, events(*rows), cities())

    users.add_days(tables, lake, None, day(2), streak_days=3)
    loaded_dates = {day(0), day(1), day(2)}
    for day_num in (3, 5, 4):
        assert users.add_day(tables, lake, day(day_num), streak_days=3)
        loaded_dates.add(day(day_num))
        history = EventHistory(
            events(*(row for row in rows if row["date"] in loaded_dates)), cities()
        )
        rebuilt_df = user_activity(history.located, history.latest, streak_days=3)
        assert_rows(tables.read(users.MART_TABLE), collect_sorted_rows(rebuilt_df))

    assert not users.add_day(tables, lake, day(4), streak_days=3)
    assert not users.add_day(tables, lake, day(1), streak_days=3)
    assert not users.add_days(tables, lake, day(5), day(6), streak_days=3)


def test_high_volume_user_history_is_rebuilt_from_few_waypoints_per_day(spark, tables):
    rows = [
        make_message(1, n // 100, NEAR_B if n == 150 else "A", message_id=n)
        for n in range(300)
    ]
    lake = create_scratch_lake(
        spark, events(*rows, make_message(1, 3, "C", message_id=150)), cities()
    )
    users.add_days(tables, lake, None, day(2))
    assert collect_sorted_rows(tables.read(users.MART_TABLE), "travel_array") == [
        (["A", "B", "A"],)
    ]
    users.add_day(tables, lake, day(3))
    assert collect_sorted_rows(tables.read(users.MART_TABLE), "travel_array") == [
        (["A", "C"],)
    ]
    assert tables.read(messages.WAYPOINTS_TABLE).count() == 3 * 2 + 1


def test_waypoints_use_one_shuffle_and_are_unchanged_by_skew_handling(monkeypatch):
    rows = [make_message(n // 9, n % 9, message_id=-n) for n in range(9, 270)]
    rows += [
        make_message(
            0,
            1,
            "B" if n == 20 else "A",
            message_id=n,
            message_ts=timestamp_at(1, n / 600),
        )
        for n in range(40)
    ]
    located_df = materialize(locate_messages(events(*rows), cities()).coalesce(1))
    expected = list(zip([*range(-269, -8), 0, 20, 21, 39]))

    def assert_waypoints():
        assert (
            sorted(collect_sorted_rows(travel.waypoints(located_df), "message_id"))
            == expected
        )

    shuffled_rows, _ = count_shuffled_and_written_rows(assert_waypoints)
    assert 0 < shuffled_rows < 1.5 * len(rows)
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 20)
    assert_waypoints()


def test_late_partition_is_ingested_without_double_counting_overlaps(spark, tables):
    lake = create_scratch_lake(spark, events(make_message(1, 1)), cities())
    assert users.add_day(tables, lake, day(1)) and not users.add_day(
        tables, lake, day(2)
    )
    append_to_date_partitions(events(make_message(2, 2, "B")), lake.events_path)
    assert users.add_days(tables, lake, day(1), day(2))
    assert collect_sorted_rows(
        tables.read(users.MART_TABLE), "user_id", "act_city"
    ) == [(1, "A"), (2, "B")]
    assert tables.read(messages.CLOSEST_CITY_TABLE).count() == 2


def test_open_ended_range_and_late_rows_are_counted_once_after_new_partition(
    spark, tables
):
    def refresh():
        late_df = events(make_message(1, 9))
        return deliveries.ingest_new_batches(
            tables, lake, zones.fold_zone_mart, start=day(9), late=late_df
        )

    lake = create_scratch_lake(
        spark, events(make_message(1, 9), make_message(1, 10)), cities()
    )
    assert refresh()
    append_to_date_partitions(events(make_message(1, 11)), lake.events_path)
    assert refresh() and not refresh()
    assert collect_sorted_rows(tables.read(zones.MART), "week_message") == [(4,)]


def random_deliveries():
    """Generate three batches of random events in which the sender usually differs from the actor.

    User 50 gets a location one batch before first appearing as an actor.
    """
    rng = random.Random(14)

    def make_random_event():
        user = str(rng.randrange(9))
        day_num = rng.randrange(25, 40)
        ids = {
            "message_id": rng.choice([None, *range(9)]),
            "message_to": rng.randrange(30),
        }
        location = rng.choice(["A", "A", "B", NEAR_A])
        message = make_message(
            rng.randrange(9), day_num, location, user=rng.choice([user, None]), **ids
        )
        other_events = [
            make_subscription(user, day_num % 2, day_num),
            make_event("reaction", day_num, reaction_from="0" + user),
        ]
        return rng.choice([message, message, *other_events])

    first, second, third = ([make_random_event() for _ in range(25)] for _ in range(3))
    first.append(make_message(50, 10, "C", user="9", message_id=100))
    second.append(make_event("reaction", 11, reaction_from="50"))
    return first, second, third


def test_incremental_zone_mart_matches_rebuild_after_each_batch(tables):
    ingested_rows = []
    for batch in random_deliveries():
        zones.refresh_zone_mart(tables, events(*batch), cities())
        ingested_rows += batch
        rebuilt_df = geo_zones(EventHistory(events(*ingested_rows), cities()).zoned)
        assert_rows(tables.read(zones.MART), collect_sorted_rows(rebuilt_df))
    assert ("C", 2022, 5, 19, 0, 1, 0, 1, 0, 1, 0, 1) in collect_sorted_rows(
        tables.read(zones.MART)
    )


def test_streaming_zones_and_recommendations_match_rebuild_after_each_batch(
    spark, tmp_path
):
    zones_config, pairs_config = (
        Stream(spark, f"{tmp_path}/inbox", f"{tmp_path}/{job}") for job in "ab"
    )
    ingested_rows = []
    for batch_id, batch in enumerate(random_deliveries()):
        events(*batch).write.parquet(f"{tmp_path}/inbox/{batch_id}")
        for query in (
            start_geo_zones(zones_config, cities()),
            start_friend_recommend(pairs_config, cities()),
        ):
            query.awaitTermination()
        ingested_rows += batch
        history = EventHistory(events(*ingested_rows), cities())
        latest_df = materialize(
            latest_location(locate_messages(history.events, cities()))
        )
        rebuilt_df = geo_zones(attach_user_city(history.acted, latest_df))
        assert_rows(
            zones_config.tables.read(zones.MART), collect_sorted_rows(rebuilt_df)
        )
        expected = [
            row[:3]
            for row in collect_sorted_rows(friend_recommend(history.acted, latest_df))
        ]
        assert_rows(pairs_config.tables.read(recommendations.PAIRS_TABLE), expected)
    assert ("C", 2022, 5, 19, 0, 1, 0, 1, 0, 1, 0, 1) in collect_sorted_rows(
        zones_config.tables.read(zones.MART)
    )
    assert expected


def test_city_change_reassigns_historical_counts_and_removes_empty_city(tables):
    initial_rows = [
        make_message(1, 10, "A"),
        make_event("reaction", 10, reaction_from="2"),
        make_event("invite", 20),
    ]
    late_rows = [
        make_message(1, 30, "B"),
        make_event("reaction", 1, reaction_from="1"),
        make_message(2, 10, "C"),
    ]
    zones.refresh_zone_mart(tables, events(*initial_rows), cities())
    assert zones.refresh_zone_mart(tables, events(*late_rows), cities())
    assert not zones.refresh_zone_mart(tables, events(*late_rows), cities())

    history = EventHistory(events(*initial_rows, *late_rows), cities())
    mart_df = tables.read(zones.MART)
    assert_rows(
        mart_df,
        collect_sorted_rows(geo_zones(attach_user_city(history.acted, history.latest))),
    )
    assert ("A",) not in collect_sorted_rows(mart_df, "city")


def test_publish_snapshot_returns_changes_and_replaces_pairs(tables):
    schema = "user_left string, user_right string, zone_id string"
    old_df = make_dataframe(
        schema, [("1", "2", "A"), ("10", "9", "A"), ("3", "4", "A"), ("5", "6", "A")]
    )
    new_df = make_dataframe(schema, [("1", "2", "A"), ("5", "6", "B"), ("7", "8", "B")])
    contacts_df = make_dataframe("user_a long, user_b long", [(9, 10)])
    recommendations.publish_snapshot(tables, "monday", old_df, contacts_df)
    for _ in range(2):
        assert_rows(
            recommendations.publish_snapshot(tables, "tuesday", new_df, contacts_df),
            [
                ("10", "9", "A", "wrote"),
                ("3", "4", "A", "apart"),
                ("7", "8", "B", "added"),
            ],
        )
    assert_rows(tables.read(recommendations.PAIRS_TABLE), collect_sorted_rows(new_df))
