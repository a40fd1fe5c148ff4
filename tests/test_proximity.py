"""Test distance joins and hotspots against brute force: dense clusters, poles and date line."""

import collections
import datetime as dt
import itertools
import math
import random

import pytest

from geomarts.operators import hotspots, proximity, recommendations, skew
from tests.support import (
    assert_rows,
    timestamp_at,
    make_dataframe,
    haversine,
    latest,
    physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(skew, "PAIR_SLICE_ROWS", 20)
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 20)


@pytest.fixture(scope="module")
def positions() -> dict[int, tuple[float, float]]:
    rng = random.Random(2)

    def sample_point(lat, lon, lat_stddev, lon_stddev):
        lon = (lon + rng.gauss(0, lon_stddev) + 180) % 360 - 180
        return max(-90.0, min(90.0, lat + rng.gauss(0, lat_stddev))), lon

    points = [sample_point(-33, 151, 0.006, 0.006) for _ in range(150)]
    points += [sample_point(-33, 151, 0.04, 0.04) for _ in range(100)]
    points += [sample_point(0, 180, 0.01, 0.01) for _ in range(40)] + [
        (0.0, 180.0),
        (0.0, -180.0),
    ]
    points += [
        sample_point(pole, 0, 0.01, 200) for pole in (89.99, -89.99) for _ in range(30)
    ]
    points += [sample_point(0, 0, 40, 100) for _ in range(20)]
    points += [sample_point(5, 5, 4e-6, 4e-6) for _ in range(15)] + [
        (-33.0, 151.0)
    ] * 60
    rng.shuffle(points)
    return dict(enumerate(points))


@pytest.mark.parametrize("radius_km", [0.0, 1.0, 9000.0])
def test_nearby_pairs_match_brute_force(positions, radius_km):
    expected = [
        (*sorted([str(a), str(b)]), "A", km)
        for a, b in itertools.combinations(positions, 2)
        if (km := haversine(positions[a], positions[b])) <= radius_km
    ]
    assert_rows(recommendations.nearby_pairs(latest(positions), radius_km), expected)


def test_nearby_pairs_require_same_city_within_one_km():
    same_city_users = latest({9: (0.0, 0.0), 10: (0.008, 0.0), 11: (-0.009, 0.0)})
    pairs = recommendations.nearby_pairs(
        same_city_users.union(latest({12: (0.0, 0.0)}, city="B"))
    )
    assert collect_sorted_rows(pairs, "user_left", "user_right") == [("10", "9")]
    assert "NestedLoop" not in physical_plan(
        pairs
    ) and "Cartesian" not in physical_plan(pairs)


def nearest_by_brute_force(positions, k):
    for user, point in positions.items():
        neighbours = sorted(
            (math.floor(haversine(point, positions[other]) * 1000 + 0.5), other)
            for other in positions.keys() - {user}
        )
        yield from (
            (user, rank, other, metres)
            for rank, (metres, other) in enumerate(neighbours[:k], 1)
        )


def test_nearest_users_match_brute_force(positions):
    assert_rows(
        proximity.nearest_users(latest(positions)), nearest_by_brute_force(positions, 5)
    )


def test_nearest_users_returns_all_neighbours_when_fewer_than_k():
    user_positions = {1: (0.0, 0.0), 2: (0.0, 180.0), 3: (90.0, 0.0)}
    assert_rows(
        proximity.nearest_users(latest(user_positions)),
        nearest_by_brute_force(user_positions, 5),
    )


def test_co_presence_matches_brute_force(positions):
    rng = random.Random(3)
    points = list(positions.values())
    messages = [
        (
            rng.choice([1, rng.randint(2, 30)]),
            timestamp_at(1, rng.randint(126, 160) / 6),
            *point,
        )
        for point in points
    ]
    messages += messages[:40]
    timestamps_by_pair = collections.defaultdict(list)
    for a, b in itertools.combinations(messages, 2):
        if a[0] != b[0] and abs(a[1] - b[1]) <= dt.timedelta(hours=1):
            if haversine(a[2:], b[2:]) <= 1:
                timestamps_by_pair[min(a[0], b[0]), max(a[0], b[0])].append(
                    min(a[1], b[1])
                )
    expected = [
        (
            *pair,
            len(timestamps),
            len({ts.date() for ts in timestamps}),
            min(timestamps),
            max(timestamps),
        )
        for pair, timestamps in timestamps_by_pair.items()
    ]
    schema = (
        "user_id long, message_ts timestamp_ntz, event_lat double, event_lon double"
    )
    assert_rows(
        proximity.co_presence(
            make_dataframe(schema, [*messages, (5, None, *points[0])])
        ),
        expected,
    )


def test_hotspots_match_reference_dbscan(positions, monkeypatch):
    monkeypatch.setattr(hotspots, "SPOTS_PER_BOX", 1)
    neighbours = {
        user: {other for other in positions if haversine(point, positions[other]) <= 1}
        - {user}
        for user, point in positions.items()
    }
    core_users = {user for user in positions if len(neighbours[user]) >= 4}
    cluster_ids = {}
    for start in sorted(core_users):
        stack = [start]
        while stack:
            if (user := stack.pop()) not in cluster_ids:
                cluster_ids[user] = start
                stack += neighbours[user] if user in core_users else []

    def get_role(user):
        return (
            "core"
            if user in core_users
            else "border" if user in cluster_ids else "noise"
        )

    expected = [
        (user, len(neighbours[user]), get_role(user), cluster_ids.get(user))
        for user in positions
    ]
    assert {row[2] for row in expected} == {"core", "border", "noise"}
    assert_rows(hotspots.user_hotspots(latest(positions)), expected)
