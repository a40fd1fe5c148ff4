"""Compare suggestion ranking and backtesting with all-pairs results on a dense user cluster."""

import collections
import itertools
import random

import pytest

from geomarts.history import EventHistory
from geomarts.operators import crowds
from tests.support import (
    assert_rows,
    cities,
    day,
    events,
    make_dataframe,
    haversine,
    latest,
    make_message,
)

USERS = range(600)


@pytest.fixture(scope="module")
def crowd():
    """Build skewed data: most users share one location, and user 0 has messaged half of them."""
    rng = random.Random(16)
    positions = {u: (-33 + (u % 20 == 1) * rng.uniform(0, 0.02), 151.0) for u in USERS}
    channels_by_user = {
        u: set(rng.sample(range(3), rng.randrange(4))) for u in USERS
    } | {0: {0, 1}}
    contact_days = {
        tuple(sorted(rng.sample(range(40), 2))): rng.choice([1, 9]) for _ in range(150)
    }
    contact_days |= {(0, other): 1 for other in range(1, 300)}
    subscriptions_df = make_dataframe(
        "channel_id long, user_id string",
        [(c, str(u)) for u in channels_by_user for c in channels_by_user[u]],
    )
    messages_df = events(
        *(
            make_message(a, contact_day, message_to=b)
            for (a, b), contact_day in contact_days.items()
        )
    )
    pairs = [
        (
            a,
            b,
            len(channels_by_user[a] & channels_by_user[b]),
            km,
            contact_days.get((a, b)),
        )
        for a, b in itertools.combinations(USERS, 2)
        if (km := haversine(positions[a], positions[b])) <= 1
    ]
    return (
        subscriptions_df,
        EventHistory(messages_df, cities()).links,
        latest(positions),
    ), pairs


def test_ranked_suggestions_match_brute_force_with_few_candidate_pairs(
    crowd, monkeypatch
):
    def spy_sharing_pairs(*args):
        candidate_counts.append(
            (candidates_df := original_sharing_pairs(*args)).count()
        )
        return candidates_df

    (tables, pairs), candidate_counts, original_sharing_pairs = (
        crowd,
        [],
        crowds.sharing_pairs,
    )
    monkeypatch.setattr(crowds, "sharing_pairs", spy_sharing_pairs)
    candidates_by_user = collections.defaultdict(list)
    for a, b, shared_count, km, contact_day in pairs:
        for user, other in ((a, b), (b, a)) if shared_count and not contact_day else ():
            candidates_by_user[user].append(
                (-shared_count, int(km * 1000 + 0.5), other)
            )
    expected = [
        (user, rank, other, -shared_count, metres)
        for user in candidates_by_user
        for rank, (shared_count, metres, other) in enumerate(
            sorted(candidates_by_user[user])[:10], 1
        )
    ]
    assert_rows(crowds.ranked_suggestions(*tables), expected)
    assert candidate_counts[0] < len(pairs) / 100


def test_backtest_counts_each_pair_once(crowd):
    tables, pairs = crowd
    pair_counts = collections.Counter(
        (shared_count > 0, contact_day) for _, _, shared_count, _, contact_day in pairs
    )
    recommended, control = (
        pair_counts[shares_channel, None] + pair_counts[shares_channel, 9]
        for shares_channel in (True, False)
    )
    expected = ("A", recommended, pair_counts[True, 9], control, pair_counts[False, 9])
    assert_rows(
        crowds.backtest(*tables, day(5)),
        [(*expected, pair_counts[True, 9] / recommended)],
    )
