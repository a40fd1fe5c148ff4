"""Test the business rules of the three marts on datasets small enough to verify by hand."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from geomarts.history import EventHistory
from geomarts.operators import homes, messages, recommendations, skew, travel, zones
from geomarts.operators.events import attach_user_city, flatten_events, with_actor
from geomarts.schemas import MissingFieldsError
from tests.support import (
    assert_rows,
    timestamp_at,
    cities,
    day,
    make_event,
    events,
    make_dataframe,
    make_message,
    physical_plan,
    collect_sorted_rows,
    make_subscription,
)


def make_history(*rows):
    return EventHistory(events(*rows), cities())


def test_deduplication_keeps_row_closest_to_city_and_all_messages_without_id():
    located_df = make_history(
        make_message(1, 1, (-33.1, 151.0), message_id=7),
        make_message(2, 2, "B", message_id=7),
        make_message(3, 1),
        make_message(3, 1),
        make_message(None, 1, message_id=8),
        make_message(4, 1, (None, 151.0), message_id=9),
        make_event("Message", 1, "A", message_from=5),
    ).located
    result_df = located_df.select("message_id", "user_id", "city")
    assert_rows(result_df, [(7, 2, "B"), (None, 3, "A"), (None, 3, "A")])


def test_latest_location_orders_by_partition_date_then_timestamp_with_nulls_last():
    latest_df = make_history(
        make_message(1, 1, "C", message_ts=timestamp_at(300)),
        make_message(1, 2, "A", message_ts=timestamp_at(2, 9)),
        make_message(1, 2, "B", message_ts=timestamp_at(2, 18)),
        make_message(1, 2, "A", message_id=99),
    ).latest
    assert collect_sorted_rows(latest_df, "act_city", "date", "message_ts") == [
        ("B", day(2), timestamp_at(2, 18))
    ]


@pytest.mark.parametrize("busy_above", [1, 1000])
def test_travel_history_includes_first_city_and_return_visits(monkeypatch, busy_above):
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", busy_above)
    visits = [
        (1, 9, "A"),
        (2, 9, "A"),
        (2, 9.005, "B"),
        (2, 9.01, "A"),
        (2, 11, "A"),
        (9, 0, "C"),
    ]
    located_df = make_history(
        *(
            make_message(1, day_num, city, message_ts=timestamp_at(day_num, hour))
            for day_num, hour, city in visits
        ),
        make_message(2, 1),
    ).located
    assert_rows(
        travel.travel_history(located_df), [(1, list("ABAC"), 4), (2, ["A"], 1)]
    )
    assert_rows(
        travel.city_stays(located_df),
        [
            (1, 1, "A", None, day(1), day(2), 2),
            (1, 2, "B", "A", day(2), day(2), 1),
            (1, 3, "A", "B", day(2), day(2), 2),
            (1, 4, "C", "A", day(9), day(9), 1),
            (2, 1, "A", None, day(1), day(1), 1),
        ],
    )


def test_trips_are_numbered_across_blocks(monkeypatch):
    monkeypatch.setattr(travel, "STAYS_PER_BLOCK", 2)
    route = "BACBCAB"
    stays_df = make_dataframe(
        "user_id long, stay_no long, city string, previous_city string, "
        "first_date date, last_date date, messages long",
        [
            (1, n, *city_pair, day(n), day(n), 1)
            for n, city_pair in enumerate(zip(route, [None, *route]), 1)
        ],
    )
    assert_rows(
        travel.trips_from_home(
            stays_df, make_dataframe("user_id long, home_city string", [(1, "A")])
        ),
        [
            (1, 1, "A", ["B"], day(1), day(1), 1, day(2)),
            (1, 2, "A", list("CBC"), day(3), day(5), 3, day(6)),
            (1, 3, "A", ["B"], day(7), day(7), 1, None),
        ],
    )


def test_home_city_uses_latest_streak_meeting_min_days():
    active_days = {
        "later beats longer": {"A": [1, 2, 3, 4, 5], "B": [7, 8, 9]},
        "a silent day breaks it": {"A": [1, 2, 4, 5]},
        "a day trip does not": {"A": [1, 2, 3], "B": [2]},
        "longer breaks a tie": {"A": [2, 3, 4], "B": [1, 2, 3, 4]},
        "then the name does": {"B": [1, 2, 3], "A": [1, 2, 3]},
    }
    located_df = make_dataframe(
        "user_id string, city string, date date",
        [
            (user, city, day(n))
            for user in active_days
            for city in active_days[user]
            for n in active_days[user][city]
        ],
    )
    assert_rows(
        homes.home_city(homes.city_streaks(located_df), min_days=3),
        [
            ("later beats longer", "B", day(9), 3),
            ("a day trip does not", "A", day(3), 3),
            ("longer breaks a tie", "B", day(4), 4),
            ("then the name does", "A", day(3), 3),
        ],
    )


@pytest.mark.parametrize("max_broadcast", [skew.MAX_BROADCAST_BYTES, 0])
def test_actor_is_first_non_null_id_and_joins_on_exact_string(
    monkeypatch, max_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast)
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 1)
    history = make_history(
        make_message(12, 1),
        make_message(2, 1, (None, None), user="12"),
        make_event("reaction", 1, reaction_from="012"),
        make_event("invite", 1, user="", subscription_user="12"),
        {**make_event(None, 1), "event": None},
    )
    assert_rows(
        attach_user_city(history.acted, history.latest).select(
            "user_id_unified", "city"
        ),
        [("12", "A"), ("12", "A"), ("012", None), ("", None), (None, None)],
    )


def test_missing_user_field_raises_instead_of_resolving_to_session_user():
    missing_user_df = events(make_message(1, 1)).withColumn(
        "event", col("event").dropFields("user")
    )
    with pytest.raises(MissingFieldsError, match="user"):
        with_actor(flatten_events(missing_user_df))


def test_zone_counts_use_latest_city_and_split_weeks_at_month_boundaries():
    history = make_history(
        make_event("reaction", 30, reaction_from="1"),
        make_message(1, 31, "A"),
        make_message(1, 32, "B"),
        make_event("reaction", 10, reaction_from="2"),
        make_event("subscription", 10),
        make_event("checkin", 375, user="2"),
    )
    assert_rows(
        zones.geo_zones(attach_user_city(history.acted, history.latest)),
        [
            ("B", 2022, 5, 22, 1, 1, 0, 1, 1, 1, 0, 1),
            ("B", 2022, 6, 22, 1, 0, 0, 0, 1, 0, 0, 0),
            (None, 2022, 5, 19, 0, 1, 1, 1, 0, 1, 1, 1),
            (None, 2023, 5, 19, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_recommendations_deduplicate_nearby_pairs_and_exclude_existing_contacts():
    large_id = 900_000_000_000_000_001
    next_large_id = 900_000_000_000_000_002
    history = make_history(
        *(make_message(user, 1) for user in (9, 10, 11, large_id, next_large_id)),
        *(make_subscription(user, 1) for user in (9, 9, 10, 11)),
        *(make_subscription(user, 2) for user in (9, 10)),
        *(make_subscription(user, 3) for user in (large_id, next_large_id)),
        make_message(11, 1, (None, None), message_to=9),
        make_message(10, 1, message_to=11),
    )
    as_of = dt.datetime(2022, 6, 22, 3)
    sydney_time = dt.datetime(2022, 6, 22, 13)
    assert_rows(
        recommendations.friend_recommend(history.acted, history.latest, as_of=as_of),
        [
            ("10", "9", "A", sydney_time, as_of),
            (str(large_id), str(next_large_id), "A", sydney_time, as_of),
        ],
    )
    per_channel_df = recommendations.friend_recommend(
        history.acted, history.latest, per_channel=True
    )
    assert collect_sorted_rows(per_channel_df, "user_left", "channel_id") == [
        ("10", 1),
        ("10", 2),
        (str(large_id), 3),
    ]


def test_activity_equal_to_threshold_is_not_a_spike():
    # A baseline alternating between 1 and 3 has mean 2 and stddev 1, so the threshold is 5.
    daily_users = {"at the limit": [1, 3] * 14 + [5], "above it": [1, 3] * 14 + [6]}
    located_df = make_dataframe(
        "city string, date date, user_id long",
        [
            (c, day(n), u)
            for c in daily_users
            for n, count in enumerate(daily_users[c])
            for u in range(count)
        ],
    )
    spikes_df = zones.activity_spikes(located_df, day(0), day(28))
    assert_rows(spikes_df, [("above it", day(28), 6, 2.0, 1.0)])


def test_closest_city_prunes_message_text_and_pushes_down_filter(spark, samples):
    events_df = spark.read.parquet(str(samples / "sf0.001" / "geo_events.parquet"))
    plan = physical_plan(messages.events_closest_city(events_df, cities()))
    assert "EqualTo(event_type,message)" in plan
    assert "message:string" not in plan and "NestedLoop" not in plan
