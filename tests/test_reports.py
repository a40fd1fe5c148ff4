"""Test reports on small inputs against hand-computed results. 1 May 2022 was a Sunday."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql.functions import col, lit

from geomarts.history import EventHistory
from geomarts.operators import events as event_operators
from geomarts.operators import travel, zones
from geomarts.plans.catalog import discover_plans
from geomarts.sources.scratch import materialize
from tests.support import (
    CENTRES,
    assert_rows,
    timestamp_at,
    cities,
    day,
    make_event,
    events,
    haversine,
    latest,
    make_message,
    physical_plan,
    make_subscription,
)

MAY = dt.date(2022, 5, 1)
JUNE = dt.date(2022, 6, 1)
NOWHERE = (None, None)
A_TO_B_KM = haversine(CENTRES["A"], CENTRES["B"])


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a plan on an export containing only the given events."""

    def run_plan(name, *rows):
        events(*rows).coalesce(1).write.parquet(f"{tmp_path}/geo_events.parquet")
        cities().coalesce(1).write.parquet(f"{tmp_path}/cities.parquet")
        return discover_plans()[name](spark, str(tmp_path))

    return run_plan


def make_reaction(user, day_num, location=NOWHERE, **payload):
    return make_event("reaction", day_num, location, reaction_from=str(user), **payload)


def make_stay_messages(user, location, first, last):
    return [make_message(user, day_num, location) for day_num in range(first, last + 1)]


def make_route_messages(user, route, first=1):
    return [
        make_message(user, day_num, location)
        for day_num, location in enumerate(route, first)
    ]


def test_registrations(report):
    rows = [
        make_message(12, 3, "A"),
        make_message(12, 4, "B"),
        make_reaction(12, 2),
        make_reaction(" 12", 5),
    ]
    result = report("registrations", *rows, make_event("message", 1))
    assert_rows(result, [("12", day(2), "B"), (" 12", day(5), None)])


def test_message_contacts(report):
    messages = [(1, 1, 2), (1, 4, 2), (2, 3, 1), (3, 2, 1), (3, 2, 3), (3, 2, None)]
    assert_rows(
        report(
            "message_contacts",
            *(
                make_message(a, day_num, NOWHERE, message_to=b)
                for a, day_num, b in messages
            ),
        ),
        [
            (1, 2, day(1), day(4), True),
            (2, 1, day(3), day(3), True),
            (3, 1, day(2), day(2), False),
        ],
    )


def test_same_city_pairs(report):
    locations = {9: "A", 10: (-33.1, 151.0), 3: "B", 4: "C"}
    friends = [pair for a in (9, 10) for b in (3, 4) for pair in ((a, b), (b, a))]
    result = report(
        "same_city_pairs",
        *(make_message(a, 1, locations[a], message_to=b) for a, b in friends),
    )
    assert_rows(result, [("10", "9", 2, "A", 6371 * math.radians(0.1))])


def test_monthly_zone_counts(report):
    rows = [
        *make_stay_messages(1, "A", 30, 32),
        make_subscription(1, 5),
        make_reaction(2, 32),
    ]
    result = report("monthly_zone_counts", *rows)
    assert_rows(
        result,
        [
            ("A", 2022, 5, 2, 0, 1, 1),
            ("A", 2022, 6, 1, 0, 0, 0),
            (None, 2022, 6, 0, 1, 0, 1),
        ],
    )


def test_activation_funnel(report):
    all_steps = [make_subscription(1, 5, 1), make_reaction(1, 1), make_message(1, 31)]
    outside_window = [
        make_subscription(2, 5, 1),
        make_reaction(2, 2),
        make_message(2, 32),
    ]
    out_of_order = [make_reaction(3, 1), make_subscription(3, 5, 2), make_message(3, 3)]
    result = report(
        "activation_funnel",
        *all_steps,
        *outside_window,
        *out_of_order,
        make_message(4, 1),
    )
    assert_rows(result, [("A", 4, 3, 2, 1)])


def test_activity_heatmap(report):
    rows = [
        make_message(1, 1, (-0.01, 0.5)),
        make_reaction(1, 1, (-0.1, 0.5)),
        make_message(2, 1, (91.0, 0.0)),
    ]
    assert_rows(
        report("activity_heatmap", *rows),
        [(1, -1, 0, 2, 1), (8, -1, 4, 2, 1), (64, -1, 32, 1, 1), (64, -7, 32, 1, 1)],
    )


def test_city_contact_matrix(report):
    messages = [(1, "A", 3), (2, "A", 3), (2, "A", 9), (3, "B", 1)]
    assert_rows(
        report(
            "city_contact_matrix",
            *(make_message(a, 1, city, message_to=b) for a, city, b in messages),
        ),
        [
            ("A", "B", 2, 1, 2, 2 / 3),
            ("A", None, 1, 0, 1, 1 / 3),
            ("B", "A", 1, 1, 1, 1.0),
        ],
    )


def test_city_flows(report):
    assert_rows(
        report(
            "city_flows",
            *make_route_messages(1, "ABAAB"),
            *make_route_messages(2, "BA", first=31),
        ),
        [
            (MAY, "A", "B", 2, 1, 1),
            (MAY, "B", "A", 1, 1, -1),
            (JUNE, "B", "A", 1, 1, 1),
        ],
    )


def test_daily_event_profile(report):
    duplicate = make_message(
        1, 3, NOWHERE, message_id=7, message_ts=timestamp_at(2, 23)
    )
    assert_rows(
        report(
            "daily_event_profile",
            make_message(1, 1, message_id=7),
            duplicate,
            duplicate,
            make_reaction(1, 3),
        ),
        [
            (day(1), 1, 0, 1, 0, 0, 0),
            (day(2), 0, 0, 0, 0, 0, 0),
            (day(3), 3, 1, 2, 2, 2, 1),
        ],
    )


def test_events_city_asof(report):
    messages = [
        make_message(1, 2, "B", message_ts=timestamp_at(2, 9)),
        make_message(1, 2, "A", message_ts=timestamp_at(2, 8)),
    ]
    assert_rows(
        report("events_city_asof", make_reaction(1, 1), *messages, make_reaction(1, 9)),
        [
            (day(1), "reaction", "1", None, None),
            *[(day(2), "message", "1", "B", day(2))] * 2,
            (day(9), "reaction", "1", "B", day(2)),
        ],
    )


def test_frequent_routes(report):
    assert_rows(
        report(
            "frequent_routes",
            *make_route_messages(1, "ABAB"),
            *make_route_messages(2, "CABA"),
        ),
        [
            ("A", "B", None, None, 2, 3),
            ("B", "A", None, None, 2, 2),
            ("A", "B", "A", None, 2, 2),
        ],
    )


def test_home_city_27_days(report):
    rows = [
        *make_stay_messages(1, "A", 1, 27),
        *make_stay_messages(1, "B", 28, 37),
        *make_stay_messages(2, "C", 1, 26),
        *make_stay_messages(3, "C", 1, 9),
    ]
    result = report("home_city_27_days", *rows)
    assert_rows(result, [(1, "A", day(27), 27, "B"), (2, None, None, None, "C")])


def test_home_city_history(report):
    result = report(
        "home_city_history",
        *make_stay_messages(1, "A", 1, 20),
        *make_stay_messages(1, "B", 5, 25),
    )
    assert_rows(
        result, [(1, day(10), day(21), "A", None), (1, day(21), None, "B", "A")]
    )


def test_impossible_travel(report):
    rows = [
        make_message(1, 1, city, message_ts=timestamp_at(1, hour))
        for city, hour in zip("ABA", (1, 1.5, 9))
    ]
    result = report("impossible_travel", *rows, make_message(1, 1, "C"))
    assert_rows(
        result,
        [
            (
                1,
                timestamp_at(1, 1),
                timestamp_at(1, 1.5),
                "A",
                "B",
                A_TO_B_KM,
                2 * A_TO_B_KM,
            )
        ],
    )


def test_local_hour_activity(report):
    # City B is at UTC+09:30.
    messages = [(1, 14.25), (1, 14.5), (1, 14.75), (2, 15)]
    rows = [
        make_message(user, 1, "B", message_ts=timestamp_at(1, hour))
        for user, hour in messages
    ]
    result = report("local_hour_activity", *rows)
    assert_rows(result, [("B", 7, 23, 1, 1, 0.25), ("B", 1, 0, 3, 2, 0.75)])


def test_recommendation_backtest(report):
    before_cutoff = [
        make_message(1, 1, message_to=2),
        make_message(2, 1),
        make_message(3, 1),
        make_message(4, 1),
    ]
    before_cutoff += [make_subscription(user, 5) for user in (1, 2, 3)]
    after_cutoff = [
        make_message(3, 57, "B", message_to=1),
        make_message(4, 2, message_to=2),
        make_subscription(4, 5, 2),
    ]
    assert_rows(
        report("recommendation_backtest", *before_cutoff, *after_cutoff),
        [("A", 2, 1, 3, 1, 0.5)],
    )


def test_registration_cohorts(report):
    assert_rows(
        report(
            "registration_cohorts",
            make_message(1, 2),
            make_message(2, 8),
            make_reaction(1, 16),
        ),
        [
            ("A", day(2), 0, 2, 2, 1.0),
            ("A", day(2), 1, 2, 0, 0.0),
            ("A", day(2), 2, 2, 1, 0.5),
        ],
    )


def test_resident_visitor_mix(report):
    assert_rows(
        report(
            "resident_visitor_mix",
            *make_route_messages(1, 10 * "A" + "BBB"),
            make_message(2, 1, "B"),
        ),
        [("A", MAY, 1, 0, 0, 0, None), ("B", MAY, 0, 1, 1, 3, "A")],
    )


def test_top_channels_per_city(report):
    subscriptions = [
        make_subscription(*pair)
        for pair in [(1, 7), (1, 7), (2, 7), (1, 5), (9, 5), (2, 6)]
    ]
    assert_rows(
        report(
            "top_channels_per_city",
            make_message(1, 1),
            make_message(2, 1),
            *subscriptions,
        ),
        [("A", 1, 7, 2, 1.0), ("A", 2, 5, 1, 0.5), ("A", 3, 6, 1, 1.0)],
    )


def test_user_mobility_profile(report):
    half_chord = 6371 * math.sin(A_TO_B_KM / 6371 / 2)
    assert_rows(
        report(
            "user_mobility_profile", *make_route_messages(1, "ABBA"), make_message(2, 1)
        ),
        [
            (1, 4, 4, 2, 2 * A_TO_B_KM, A_TO_B_KM, half_chord, math.log(2)),
            (2, 1, 1, 1, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_zone_active_users(report):
    assert_rows(
        report(
            "zone_active_users",
            make_message(1, 1),
            make_message(1, 1),
            make_message(2, 8),
        ),
        [
            ("A", day(1), 1, 1, 1),
            *(("A", day(inactive_day), 0, 1, 1) for inactive_day in range(2, 8)),
            ("A", day(8), 1, 1, 2),
        ],
    )


def test_zone_cube(report):
    result = report(
        "zone_cube", make_message(1, 1), make_reaction(1, 32), make_event(None, 1)
    )
    assert result.count() == 3 + 3 + 3 + 2 + 3 + 2 + 3 + 1
    assert_rows(
        result.filter("totalled IN (3, 5, 7)"),
        [
            (3, "A", None, None, 2, 1),
            (3, None, None, None, 1, 0),
            (5, None, MAY, None, 2, 1),
            (5, None, JUNE, None, 1, 1),
            (7, None, None, None, 3, 1),
        ],
    )


def test_friend_recommend_ranked(report):
    messages = [
        make_message(1, 1),
        make_message(2, 1, message_to=3),
        make_message(3, 1, (-33.001, 151.0)),
    ]
    subscriptions = [
        make_subscription(*pair) for pair in [(1, 5), (1, 6), (2, 5), (3, 5), (3, 6)]
    ]
    assert_rows(
        report("friend_recommend_ranked", *messages, *subscriptions),
        [(1, 1, 3, 2, 111), (1, 2, 2, 1, 0), (2, 1, 1, 1, 0), (3, 1, 1, 2, 111)],
    )


def test_geo_zones_by_event_position(report):
    assert_rows(
        report(
            "geo_zones_by_event_position",
            make_reaction(1, 1),
            *make_route_messages(1, "BB"),
        ),
        [
            (None, 2022, 5, 17, 0, 1, 0, 0, 0, 1, 0, 0),
            ("B", 2022, 5, 17, 1, 0, 0, 1, 2, 0, 0, 1),
            ("B", 2022, 5, 18, 1, 0, 0, 0, 2, 0, 0, 1),
        ],
    )


def test_message_engagement(report):
    messages = [
        make_message(1, 5, message_id=7),
        make_message(2, 1, message_id=8),
        make_message(3, 1),
    ]
    reactions = [(1, 1, "C"), (2, 6, "B"), (2, 6, "A"), ("01", 4, NOWHERE)]
    assert_rows(
        report(
            "message_engagement",
            *messages,
            *(make_reaction(*row, message_id=7) for row in reactions),
        ),
        [
            (7, 1, "A", day(5), 2, 1, -1, A_TO_B_KM),
            (8, 2, "A", day(1), 0, 0, None, None),
        ],
    )


def test_attach_user_city_preserves_payload_city_field():
    events_df = events(make_message(1, 1)).withColumn(
        "event", col("event").withField("city", lit("X"))
    )
    result = event_operators.attach_user_city(
        EventHistory(events_df, cities()).acted, latest({1: (0.0, 0.0)})
    )
    assert_rows(result.select("payload_city", "city"), [("X", "A")])


def test_zone_counts_and_travel_each_scan_once_and_travel_shuffles_once():
    def count_plan_nodes(df, name):
        return len(re.findall(rf"^\(\d+\) {name}", physical_plan(df), re.MULTILINE))

    history = EventHistory(events(*make_route_messages(1, "ABA")), cities())
    assert count_plan_nodes(zones.geo_zones(materialize(history.zoned)), "Scan") == 1
    routes = travel.travel_history(history.tracks)
    assert (count_plan_nodes(routes, "Scan"), count_plan_nodes(routes, "Exchange")) == (
        1,
        1,
    )
