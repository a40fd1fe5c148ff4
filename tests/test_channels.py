"""Compare channel statistics with brute-force results on data skewed by channel and user."""

import collections
import itertools
import random

import numpy as np
import pytest

from geomarts.operators import channels, similarity, sketches, skew
from tests.support import (
    assert_rows,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def followed() -> dict[str, set[int]]:
    rng = random.Random(6)
    weights = [1 / rank for rank in range(1, 41)]
    channels_by_user = {
        str(user): set(rng.choices(range(40), weights, k=rng.randint(1, 9)))
        for user in range(400)
    }
    channels_by_user |= {f"copy {n}": {0, 1, 2} for n in range(12)}
    channels_by_user |= {
        "bot": set(range(150)),
        "twin bot": set(range(150)),
        "half bot": set(range(0, 150, 2)),
    }
    return channels_by_user | {
        "": set(range(200, 270)),
        " listed": set(range(200, 260)),
        "alone": {999},
    }


@pytest.fixture(scope="module")
def audiences(followed) -> dict[int, set[str]]:
    users_by_channel = collections.defaultdict(set)
    for user, user_channels in followed.items():
        for channel in user_channels:
            users_by_channel[channel].add(user)
    return users_by_channel


@pytest.fixture
def subscriptions(followed, monkeypatch):
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 50)
    monkeypatch.setattr(skew, "PAIR_SLICE_ROWS", 10)
    pairs = [
        (channel, user)
        for user, user_channels in followed.items()
        for channel in user_channels
    ]
    return make_dataframe("channel_id long, user_id string", pairs)


def test_audience_overlap_is_exact_with_heavy_subscribers(
    subscriptions, audiences, monkeypatch
):
    monkeypatch.setattr(channels, "AVID_FOLLOWER_CHANNELS", 7)
    expected = []
    for channel, audience in audiences.items():
        ranked_overlaps = sorted(
            (
                -len(audience & other_audience) / len(audience | other_audience),
                other,
                len(audience & other_audience),
            )
            for other, other_audience in audiences.items()
            if other != channel and audience & other_audience
        )
        expected += [
            (channel, r, o, n, -j)
            for r, (j, o, n) in enumerate(ranked_overlaps[:10], 1)
        ]
    assert_rows(channels.audience_overlap(subscriptions), expected)


def test_dissimilar_heavy_subscribers_generate_few_candidate_pairs(monkeypatch):
    def spy_candidates(*args):
        candidate_counts.append((candidates_df := original_candidates(*args)).count())
        return candidates_df

    candidate_counts = []
    original_candidates = channels._over_the_bar
    monkeypatch.setattr(channels, "_over_the_bar", spy_candidates)
    subscription_matrix = np.random.default_rng(15).random((1000, 20)) < 0.5
    overlap = subscription_matrix.astype(int) @ subscription_matrix.T
    jaccard = overlap / (
        overlap.diagonal() + overlap.diagonal()[:, None] - overlap
    ) - 2 * np.eye(1000)
    expected = [
        (
            channel,
            rank,
            other,
            int(overlap[channel, other]),
            float(jaccard[channel, other]),
        )
        for channel in range(1000)
        for rank, other in enumerate(
            np.argsort(-jaccard[channel], kind="stable")[:10].tolist(), 1
        )
    ]
    rows = [
        (channel, str(user))
        for channel, user in np.argwhere(subscription_matrix).tolist()
    ]
    assert_rows(
        channels.audience_overlap(
            make_dataframe("channel_id long, user_id string", rows)
        ),
        expected,
    )
    assert candidate_counts[0] < 10 * len(expected)


@pytest.mark.parametrize("part_size", [similarity.CHANNELS_PER_PART, 2])
def test_similar_subscribers_match_brute_force(
    subscriptions, followed, monkeypatch, part_size
):
    monkeypatch.setattr(similarity, "CHANNELS_PER_PART", part_size)
    expected = []
    for a, b in itertools.combinations(sorted(followed), 2):
        shared_count = len(followed[a] & followed[b])
        union_size = len(followed[a] | followed[b])
        if shared_count >= 3 and 2 * shared_count >= union_size:
            expected.append((a, b, shared_count, shared_count / union_size))
    assert_rows(similarity.similar_subscribers(subscriptions), expected)


def test_reach_is_within_tolerance_for_broadcast_and_shuffled_sketches(
    subscriptions, followed, audiences, monkeypatch
):
    monkeypatch.setattr(sketches, "MAX_BROADCAST_SKETCHES", 5)
    actual = collect_sorted_rows(sketches.co_subscriber_reach(subscriptions))
    assert len(actual) == len(followed)
    for user, channel_count, pair_rows, reach in actual:
        co_subscriber_sets = [audiences[channel] - {user} for channel in followed[user]]
        assert (channel_count, pair_rows) == (
            len(co_subscriber_sets),
            sum(map(len, co_subscriber_sets)),
        )
        assert reach == pytest.approx(
            len(set().union(*co_subscriber_sets)), rel=0.05, abs=2
        )
        assert 0 <= reach <= pair_rows


@pytest.mark.parametrize("n", [0, 3, 700, 10**6])
def test_cap_keeps_first_rows_without_take_ordered(subscriptions, n):
    capped_df = channels.cap_subscriptions(subscriptions.repartition(3), n)
    assert_rows(capped_df, sorted(collect_sorted_rows(subscriptions))[:n])
    assert "TakeOrdered" not in physical_plan(capped_df)
