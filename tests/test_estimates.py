"""Compare approximate and sampling plans with exact results."""

import collections
import datetime as dt
import math

from geomarts.plans import loading, social, zones
from tests.support import assert_rows, run_sql_definition, collect_sorted_rows


def assert_close_counts(pairs):
    """Assert all estimates are within 15% or 3 of the exact count, and at least 95% within 5% or 2."""
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 3) for estimate, exact in pairs
    )
    n_within_tolerance = sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    )
    assert n_within_tolerance >= 0.95 * len(pairs)


def group_by_key(pairs, container=list) -> dict:
    groups = collections.defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: container(values) for key, values in groups.items()}


def test_distinct_senders_per_period(spark, export):
    def get_periods(date):
        monday = date - dt.timedelta(days=date.weekday())
        return [("week", monday), ("month", date.replace(day=1)), ("all", None)]

    geocoded_events = collect_sorted_rows(
        run_sql_definition(export, "events_closest_city"), "city", "date", "user_id"
    )
    senders = group_by_key(
        ((city, *p), user)
        for city, date, user in geocoded_events
        for p in get_periods(date)
    )
    actual = collect_sorted_rows(zones.zone_users_approx(spark, export))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(ids) for key, ids in senders.items()
    }
    assert_close_counts([(row[4], len(set(senders[row[:3]]))) for row in actual])


def test_distance_quantiles(spark, export):
    geocoded_events = collect_sorted_rows(
        run_sql_definition(export, "events_closest_city"), "city", "distance_km"
    )
    distances = group_by_key(geocoded_events, sorted)
    actual = collect_sorted_rows(zones.distance_quantiles_approx(spark, export))
    assert {row[0]: row[1] for row in actual} == {
        city: len(values) for city, values in distances.items()
    }
    for city, n, *estimates in actual:
        assert estimates == sorted(estimates) and math.isclose(
            estimates[-1], distances[city][-1]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = distances[city][
                max(math.floor((quantile - 0.005) * n), 1) - 1
            ]
            upper_bound = distances[city][min(math.ceil((quantile + 0.005) * n), n - 1)]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_heavy_hitters(spark, export):
    acted_events = run_sql_definition(export, "acted_events")
    expected = []
    kinds = {
        "sender": ("message", "message_from"),
        "channel": ("subscription", "subscription_channel"),
    }
    for kind, (target_type, column) in kinds.items():
        ids = [
            key
            for event_type, key in collect_sorted_rows(
                acted_events, "event_type", column
            )
            if event_type == target_type
        ]
        counts = collections.Counter(key for key in ids if key is not None)
        total = counts.total()
        expected += [
            (kind, key, n, total) for key, n in counts.items() if 500 * n >= total
        ]
    assert_rows(social.heavy_hitters_approx(spark, export), expected)


def channel_sets(export):
    pairs = collect_sorted_rows(
        run_sql_definition(export, "channel_subscriptions"), "channel_id", "user_id"
    )
    return group_by_key(pairs, set), group_by_key(
        ((user, channel) for channel, user in pairs), set
    )


def test_similar_subscribers(spark, export):
    audiences, channels_by_user = channel_sets(export)
    expected = []
    for a, user_channels in channels_by_user.items():
        for b, shared_count in collections.Counter(
            b for c in user_channels for b in audiences[c] if a < b
        ).items():
            jaccard = shared_count / (
                len(user_channels) + len(channels_by_user[b]) - shared_count
            )
            expected += (
                [(a, b, shared_count, jaccard)]
                if shared_count >= 3 and jaccard >= 0.5
                else []
            )
    assert_rows(social.similar_subscribers_approx(spark, export), expected)


def test_co_subscriber_reach(spark, export):
    audiences, channels_by_user = channel_sets(export)
    audiences_by_user = {
        user: [audiences[channel] for channel in user_channels]
        for user, user_channels in channels_by_user.items()
    }
    actual = collect_sorted_rows(social.co_subscriber_reach_approx(spark, export))
    assert {row[0]: row[1:3] for row in actual} == {
        user: (len(user_audiences), sum(map(len, user_audiences)) - len(user_audiences))
        for user, user_audiences in audiences_by_user.items()
    }
    assert_close_counts(
        [(row[3], len(set().union(*audiences_by_user[row[0]])) - 1) for row in actual]
    )


def test_user_sample(spark, export):
    geocoded_events = collect_sorted_rows(
        run_sql_definition(export, "events_geo_full"), "user_id_unified", "city"
    )
    event_counts = collections.Counter(
        row for row in geocoded_events if row[0] is not None
    )
    stratum_sizes = collections.Counter(city for _, city in event_counts)
    sampled_rows = collect_sorted_rows(loading.user_sample(spark, export))
    assert len(set(sampled_rows)) == len(sampled_rows)
    quotas = {city: math.ceil(size / 10) for city, size in stratum_sizes.items()}
    assert collections.Counter(row[1] for row in sampled_rows) == quotas
    assert all(
        row[2:] == (stratum_sizes[row[1]], event_counts[row[:2]])
        for row in sampled_rows
    )
