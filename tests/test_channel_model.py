"""Compare channel model lifts with brute-force channel co-occurrence counts."""

import collections
import itertools
import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from geomarts.models import channels
from geomarts.operators import skew
from geomarts.sources.marts import read_mart
from tests.support import assert_rows, day, make_dataframe, collect_sorted_rows


def subscriptions(channels_by_user):
    rows = [
        (c, user, day(n))
        for user, user_channels in channels_by_user.items()
        for n, c in enumerate(user_channels)
    ]
    return make_dataframe("channel_id long, user_id string, first_date date", rows)


def fit_lifts(spark, channels_by_user, path, penalty=channels.PENALTY):
    channels.train_channels(subscriptions(channels_by_user), str(path), penalty)
    rows = collect_sorted_rows(
        read_mart(spark, f"{path}/lifts"), "channel_id", "other_channel_id", "lift"
    )
    lifts = {(channel, other): lift for channel, other, lift in rows}
    assert len(lifts) == len(rows)
    return lifts


def reference_lifts(channels_by_user, penalty=channels.PENALTY):
    pairs = [
        pair
        for user_channels in channels_by_user.values()
        for pair in itertools.permutations(user_channels, 2)
    ]
    totals = collections.Counter(channel for channel, _ in pairs)
    scale = sum(map(len, channels_by_user.values())) / len(channels_by_user)
    raw_lifts = {
        (a, b): (pair_count - totals[a] * totals[b] / len(pairs)) / (totals[a] + 10)
        for (a, b), pair_count in collections.Counter(pairs).items()
    }
    return {
        pair: (raw_lift - penalty) * scale
        for pair, raw_lift in raw_lifts.items()
        if raw_lift > penalty
    }


def test_lifts_include_non_consecutive_subscriptions(spark, tmp_path):
    channels_by_user = {f"fan {n}": [1, 100 + n, 2] for n in range(6)}
    channels_by_user |= {f"other {n}": [3, 4] for n in range(7)} | {"newcomer": [1]}
    lifts = fit_lifts(spark, channels_by_user, tmp_path)
    assert lifts.get((1, 2)) == pytest.approx(
        ((6 - 12 * 12 / 50) / 22 - 0.002) * 33 / 14
    )
    assert lifts == pytest.approx(reference_lifts(channels_by_user))
    recommendations_df = channels.recommend_channels(
        subscriptions(channels_by_user), str(tmp_path), k=1
    )
    assert (
        dict(collect_sorted_rows(recommendations_df, "user_id", "channel_id"))[
            "newcomer"
        ]
        == 2
    )


@pytest.mark.parametrize("penalty", [channels.PENALTY, 0.0])
def test_lifts_are_exact_with_heavy_subscribers(
    spark, tmp_path, monkeypatch, as_on_a_cluster, penalty
):
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 400)
    monkeypatch.setattr(skew, "PAIR_SLICE_ROWS", 50)
    rng = random.Random(3)
    channels_by_user = {
        str(n): rng.sample(range(40), rng.randint(1, 9)) for n in range(100)
    }
    channels_by_user |= {
        f"avid {n}": rng.sample(range(200), n) for n in (128, 129, 130, 150, 170)
    }
    channels_by_user |= {
        "wide": range(100, 620),
        "apart": range(1000, 1520),
        "alone": range(2000, 2140),
    }
    expected = reference_lifts(channels_by_user, penalty)
    assert (2000, 2139) in expected
    assert fit_lifts(spark, channels_by_user, tmp_path, penalty) == pytest.approx(
        expected
    )


def test_subscriber_to_all_channels_adds_no_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    def spy_candidates(*args):
        candidate_counts.append((candidates_df := original_candidates(*args)).count())
        return candidates_df

    candidate_counts = []
    original_candidates = channels._candidates
    monkeypatch.setattr(channels, "_candidates", spy_candidates)
    channels_by_user = {str(n): [1, 2] for n in range(5)} | {"everything": range(800)}
    lifts = fit_lifts(spark, channels_by_user, tmp_path)
    assert set(lifts) == {(1, 2), (2, 1)} and candidate_counts == [2]
    assert lifts == pytest.approx(reference_lifts(channels_by_user))


def reference_recommendations(channels_by_user, lifts, k=10):
    audience_sizes = collections.Counter(itertools.chain(*channels_by_user.values()))
    for user, user_channels in channels_by_user.items():
        scores = {
            channel: audience_size / len(channels_by_user)
            + sum(round(lifts.get((c, channel), 0) * 1e7) for c in user_channels)
            / 1e7
            / math.sqrt(len(user_channels))
            for channel, audience_size in audience_sizes.items()
            if channel not in user_channels
        }
        top_k = sorted((-score, channel) for channel, score in scores.items())[:k]
        yield from ((user, rank, c, -score) for rank, (score, c) in enumerate(top_k, 1))


def test_partition_size_stays_bounded_with_many_candidates(
    spark, tmp_path, monkeypatch
):
    def spy_top_rows(df, *args):
        recorded_sizes.append(
            collect_sorted_rows(df.groupBy(spark_partition_id()).count(), "count")
        )
        return original_top_rows(df, *args)

    rng = random.Random(6)
    channels_by_user = {
        str(n): rng.sample(range(60), rng.randint(1, 4)) for n in range(600)
    }
    channels_by_user |= {"avid": [*range(30), *range(100, 400)]}
    lifts = fit_lifts(spark, channels_by_user, tmp_path)
    recorded_sizes = []
    original_top_rows = channels.top_rows
    monkeypatch.setattr(channels, "top_rows", spy_top_rows)
    monkeypatch.setattr(channels, "OFFERS_PER_TASK", 1000, raising=False)
    recommendations_df = channels.recommend_channels(
        subscriptions(channels_by_user), str(tmp_path)
    )
    assert_rows(recommendations_df, reference_recommendations(channels_by_user, lifts))
    partition_sizes = [size for (size,) in recorded_sizes[0]]
    assert sum(partition_sizes) > 10_000 and max(partition_sizes) < 1000
