"""Test the nearest-neighbour and point-in-polygon joins against brute-force results."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geomarts.operators import borders, nearest, places
from tests.support import (
    CITY_SCHEMA,
    assert_rows,
    cities,
    make_dataframe,
    haversine,
    physical_plan,
    collect_sorted_rows,
)

POINT_SCHEMA = "lat double, lon double"
BORDER_SCHEMA = (
    "area_id long, timezone string, ring array<struct<lat: double, lon: double>>"
)


def random_positions(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Sample positions worldwide, within one town, and near the date line and North Pole."""
    regions = [
        (-90, 90, -180, 180),
        (10, 10.1, 20, 20.1),
        (-1, 1, 179, 181),
        (89, 90, -180, 180),
    ]
    positions = []
    for south, north, west, east in rng.choices(regions, k=count):
        lon = rng.uniform(west, east)
        positions.append((rng.uniform(south, north), lon - 360 if lon > 180 else lon))
    return positions


def nearest_names(point, city_rows, k):
    distance_by_name = {}
    for km, name in sorted(
        (haversine(point, (lat, lon)), name) for name, lat, lon in city_rows
    ):
        distance_by_name.setdefault(name, km)
    return list(distance_by_name.items())[:k]


@pytest.mark.parametrize("max_broadcast", [nearest.MAX_BROADCAST_SITES, 10])
def test_nearest_cities_match_brute_force_with_and_without_broadcast(
    monkeypatch, max_broadcast
):
    monkeypatch.setattr(nearest, "MAX_BROADCAST_SITES", max_broadcast)
    rng = random.Random(1)
    city_rows = [
        (f"town {n % 70}", *point) for n, point in enumerate(random_positions(rng, 200))
    ]
    points = [
        *random_positions(rng, 1500),
        (90.0, 180.0),
        (-90.0, -180.0),
        (0.0, 180.0),
    ]
    result = places.city_distances(
        make_dataframe(POINT_SCHEMA, [*points, (None, 1.0)]),
        make_dataframe(CITY_SCHEMA, city_rows),
        k=3,
    )
    expected = [
        (*p, [name for name, _ in nearest_names(p, city_rows, 3)]) for p in points
    ]
    assert_rows(
        result.select("lat", "lon", "cities.city"), [*expected, (None, 1.0, None)]
    )


positions = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(positions, min_size=20, max_size=60),
    st.lists(positions, min_size=1, max_size=20),
)
def test_nearest_city_has_minimum_distance(points, centres):
    cities_df = make_dataframe(
        CITY_SCHEMA, [(str(n), *centre) for n, centre in enumerate(centres)]
    )
    result = places.nearest_city(make_dataframe(POINT_SCHEMA, points), cities_df)
    rows = collect_sorted_rows(result, "lat", "lon", "distance_km")
    assert len(rows) == len(points)
    for *point, km in rows:
        assert km == pytest.approx(
            min(haversine(point, centre) for centre in centres), abs=1e-3
        )


def test_nearest_city_breaks_ties_by_sort_order_and_skips_invalid_cities():
    city_rows = [
        ("B", 0.0, -1.0, "UTC"),
        ("A", 0.0, 1.0, "UTC"),
        ("A", 0.0, 1.0, None),
        (None, 0.0, 0.0, "UTC"),
        ("0", None, 0.0, "UTC"),
        ("1", math.nan, 0.0, "UTC"),
    ]
    points = make_dataframe(POINT_SCHEMA, [(0.0, 0.0), (91.0, 0.0)])
    result = places.nearest_city(points, make_dataframe(CITY_SCHEMA, city_rows))
    assert_rows(
        result.select("lat", "city", "timezone"), [(0.0, "A", None), (91.0, None, None)]
    )


def test_missing_matches_are_null_with_too_few_cities():
    point = make_dataframe(POINT_SCHEMA, [(0.0, 0.0)])
    same_name_cities = make_dataframe(CITY_SCHEMA, [("A", 0.0, 0.0), ("A", 5.0, 5.0)])
    assert collect_sorted_rows(places.nearest_two_cities(point, same_name_cities)) == [
        (0.0, 0.0, "A", 0.0, None, None)
    ]
    assert collect_sorted_rows(
        places.nearest_city(point, make_dataframe(CITY_SCHEMA, [])), "city"
    ) == [(None,)]
    assert places.nearest_city(
        point, make_dataframe(CITY_SCHEMA, []), how="inner"
    ).isEmpty()


def test_nearest_city_uses_broadcast_join_without_shuffle_or_python_udf():
    plan = physical_plan(
        places.nearest_city(make_dataframe(POINT_SCHEMA, [(0.0, 0.0)]), cities())
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("hashpartitioning", "NestedLoop", "Python")
    )


def test_timezone_uses_nearest_valid_anchor_across_date_line():
    anchors = [
        (1, 0.0, 179.9, None),
        (3, 0.0, -179.9, "Pacific/Apia"),
        (2, 0.0, -179.9, "Pacific/Fiji"),
        (4, 0.0, 178.0, "UTC"),
    ]
    anchors = make_dataframe(
        "anchor_id long, lat double, lon double, timezone string", anchors
    )
    result = places.assign_timezone(
        make_dataframe(POINT_SCHEMA, [(0.0, 179.9)]), anchors
    )
    assert collect_sorted_rows(result, "anchor_id", "timezone") == [(2, "Pacific/Fiji")]


@pytest.mark.parametrize("max_broadcast", [borders.MAX_BROADCAST_EDGES, 0])
def test_point_in_polygon_includes_boundaries_and_excludes_concavities(
    monkeypatch, max_broadcast
):
    monkeypatch.setattr(borders, "MAX_BROADCAST_EDGES", max_broadcast)
    concave_ring = [(0, 0), (0, 10), (10, 10), (4, 5), (10, 0), (0, 0)]
    enclave_ring = [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]
    polygons = make_dataframe(
        BORDER_SCHEMA, [(7, "large", concave_ring), (3, "small", enclave_ring)]
    )
    cases = [
        (3.0, 5.0, "large"),
        (4.0, 1.0, "large"),
        (4.0, 5.0, "large"),
        (7.0, 7.5, "large"),
        (0.0, 5.0, "large"),
        (10.0, 10.0, "large"),
        (1.5, 1.5, "small"),
        (2.0, 1.5, "small"),
        (6.0, 5.0, None),
        (10.0, 5.0, None),
        (0.0, -1.0, None),
        (math.nan, 5.0, None),
        (None, 5.0, None),
    ]
    result = borders.timezone_by_border(make_dataframe(POINT_SCHEMA, cases), polygons)
    assert_rows(result.drop("area_id"), cases)
