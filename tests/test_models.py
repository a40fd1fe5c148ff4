"""Test the models on held-out events, against simple baselines, and for data leakage.

Accuracy is checked on the largest sample, and each check asserts a minimum sample size.
"""

import collections
import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest

from geomarts.functions.geo import unit_vectors
from geomarts.history import EventHistory
from geomarts.models import (
    churn,
    embeddings,
    forecast,
    friend_links,
    logistic,
    next_city,
    suspicion,
)
from geomarts.plans import models
from geomarts.plans.snapshot import read_history
from tests.support import (
    assert_rows,
    timestamp_at,
    cities,
    day,
    run_sql_definition,
    make_event,
    events,
    make_dataframe,
    make_message,
    collect_sorted_rows,
    make_subscription,
)


@pytest.fixture(params=["chosen", "largest"])
def judged(request, export, samples) -> tuple[str, bool]:
    """Return an export path and whether it must have enough examples to evaluate accuracy."""
    return (
        (str(samples / "sf0.1"), True)
        if request.param == "largest"
        else (export, False)
    )


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels)
    positives = labels.sum()
    return (ranks[labels].mean() - (positives + 1) / 2) / (len(labels) - positives)


def minority_class_size(labels) -> int:
    return min(sum(labels), len(labels) - sum(labels))


def cutoff(export, days_back) -> dt.date:
    (last_date,) = max(
        collect_sorted_rows(run_sql_definition(export, "event_calendar")),
        default=(dt.date.today(),),
    )
    return last_date - dt.timedelta(days=days_back)


def test_single_class_training_gives_constant_scores(spark, tmp_path):
    train_df = make_dataframe("x double, outcome boolean", [(1.0, False), (2.0, False)])
    logistic.train_logistic(train_df, ["x"], "outcome", str(tmp_path))
    assert (
        collect_sorted_rows(
            train_df.select(logistic.logistic_score(spark, str(tmp_path)))
        )
        == [(0.5,)] * 2
    )


def test_churn_plan(spark, export):
    cutoff_date = cutoff(export, 28)
    activity = collect_sorted_rows(
        run_sql_definition(export, "acted_events"), "date", "user_id_unified"
    )
    activity = sorted(row for row in activity if row[1] is not None)
    last_dates = {actor: date for date, actor in activity if date <= cutoff_date}
    retained = {actor for date, actor in activity if date > cutoff_date}
    result = models.user_churn_model(spark, export).toArrow()
    assert_rows(
        result.drop(["score"]),
        [(a, d, a not in retained) for a, d in last_dates.items()],
    )
    scored = result.to_pandas()
    assert scored.score.between(0, 1).all()
    if minority_class_size(scored.churned) >= 10:
        assert area_under_curve(scored.score, scored.churned) >= 0.85


def test_churn_scores_ignore_activity_after_cutoff(tmp_path):
    def train_and_score(last_day):
        activity = [
            (str(u), day(n))
            for u in range(60)
            for n in range(0, min(3 * u, last_day) + 1, 2)
        ]
        activity = make_dataframe("user_id_unified string, date date", activity)
        churn.train_churn(activity, day(90), str(tmp_path))
        return collect_sorted_rows(
            churn.score_churn(activity, day(90), str(tmp_path)),
            "user_id_unified",
            "score",
        )

    assert dict(train_and_score(90)) == pytest.approx(dict(train_and_score(150)))


def test_friend_link_plan(spark, judged):
    export, is_largest = judged
    scored = models.friend_link_model(spark, export).toArrow().to_pandas()
    backtest = run_sql_definition(export, "recommendation_backtest").to_pandas()
    assert len(scored) == backtest.recommended.sum()
    assert scored.wrote_later.sum() == backtest.recommended_converted.sum()
    assert scored.score.between(0, 1).all()
    assert not is_largest or minority_class_size(scored.wrote_later) >= 50
    if minority_class_size(scored.wrote_later) >= 50:
        assert area_under_curve(scored.score, scored.wrote_later) >= 0.6


def test_friend_links_predict_messages_from_reactions_before_cutoff(tmp_path):
    def make_reaction(user, message_id, day_num):
        return make_event(
            "reaction", day_num, reaction_from=str(user), message_id=message_id
        )

    rows = [make_message(u, 1, message_id=u) for u in range(30)]
    rows += [make_subscription(u, 1) for u in range(30)]
    for user in range(0, 16, 2):
        rows += [
            make_reaction(user, user + 1, 5),
            make_message(user, 15, message_to=user + 1),
        ]
    rows += [
        make_reaction(20, 21, 18),
        make_reaction(22, 23, 25),
        make_message(24, 25, message_to=25),
    ]
    history = EventHistory(events(*rows), cities())
    friend_links.train_friend_links(history, day(20), str(tmp_path), horizon_days=10)
    scored = collect_sorted_rows(
        friend_links.score_friend_links(history, day(20), str(tmp_path))
    )
    scores = {(left, right): score for left, right, score in scored}
    assert max(scores, key=scores.get) == ("20", "21")
    assert scores["22", "23"] == pytest.approx(scores["26", "27"]) == scores["24", "25"]


def test_channel_plan_beats_popularity_baseline(spark, judged):
    export, is_largest = judged
    cutoff_date = cutoff(export, 28)
    rows = collect_sorted_rows(run_sql_definition(export, "channel_subscriptions"))
    train = {(user, channel) for channel, user, date in rows if date <= cutoff_date}
    holdout = {(user, channel) for channel, user, date in rows if date > cutoff_date}
    subscriber_counts = collections.Counter(channel for _, channel in train)
    by_popularity = sorted(
        subscriber_counts, key=lambda channel: (-subscriber_counts[channel], channel)
    )
    result = models.channel_recommend_model(spark, export).toArrow().to_pandas()
    assert set(result.user_id) == {user for user, _ in train}

    baseline_hits = 0
    for user, user_recs in result.sort_values("rank").groupby("user_id"):
        candidates = [
            channel for channel in by_popularity if (user, channel) not in train
        ]
        assert list(user_recs["rank"]) == list(range(1, len(candidates[:10]) + 1))
        assert user_recs.channel_id.is_unique and set(user_recs.channel_id) <= set(
            candidates
        )
        assert user_recs.score.is_monotonic_decreasing
        assert list(user_recs.subscribed_later) == [
            (user, c) in holdout for c in user_recs.channel_id
        ]
        baseline_hits += sum((user, channel) in holdout for channel in candidates[:10])
    assert (
        not is_largest
        or len(holdout) >= 100
        and result.subscribed_later.sum() > 1.5 * baseline_hits
    )
    assert len(holdout) < 100 or result.subscribed_later.sum() >= baseline_hits


def test_next_city_plan_beats_most_frequent_transition_baseline(spark, judged):
    export, is_largest = judged
    routes = dict(
        collect_sorted_rows(
            run_sql_definition(export, "travel_history"), "user_id", "travel_array"
        )
    )
    transitions = collections.Counter(
        pair
        for r in routes.values()
        for pair in itertools.pairwise(r[:-1] if len(r) >= 3 else r)
    )
    baseline = dict(
        sorted(transitions, key=lambda pair: (-transitions[pair], pair), reverse=True)
    )
    result = collect_sorted_rows(models.next_city_model(spark, export))
    assert {u: [current, actual] for u, current, _, actual in result} == {
        user: route[-2:] for user, route in routes.items() if len(route) >= 3
    }
    assert all(predicted not in (None, current) for _, current, predicted, _ in result)
    hits = sum(predicted == actual for _, _, predicted, actual in result)
    assert not is_largest or len(result) >= 50
    assert len(result) < 50 or hits >= sum(
        baseline.get(current) == actual for _, current, _, actual in result
    )


def test_forecast_plan_beats_seasonal_naive_baseline(spark, judged):
    export, is_largest = judged
    cutoff_date = cutoff(export, 14)
    series = collections.Counter(
        collect_sorted_rows(
            run_sql_definition(export, "events_closest_city"), "city", "date"
        )
    )
    dates = [cutoff_date + dt.timedelta(days=offset) for offset in range(-6, 15)]
    result = models.zone_activity_forecast(spark, export).toArrow()
    assert_rows(
        result.drop(["forecast"]),
        [
            (city, date, series[city, dates[i % 7]], series[city, date])
            for city in {city for city, date in series if date <= cutoff_date}
            for i, date in enumerate(dates[7:])
        ],
    )
    daily = result.to_pandas()
    assert daily.forecast.between(0, 1e9).all()
    assert not is_largest or daily.actual.sum() >= 1000
    if daily.actual.sum() >= 1000:
        assert (daily.forecast - daily.actual).abs().sum() < (
            daily.naive - daily.actual
        ).abs().sum()


def test_forecast_keeps_weekly_seasonality_and_ignores_outliers_and_future_data():
    def baseline_count(n):
        return 3000 if day(n).weekday() == 5 else 1000

    spike_factors = {110: 2} | dict.fromkeys(range(113, 127), 9)
    series = [
        ("A", day(n), baseline_count(n) * spike_factors.get(n, 1)) for n in range(127)
    ]
    daily = make_dataframe("city string, date date, messages long", series)
    result = forecast.forecast_messages(daily, day(112))
    expected = {day(n): baseline_count(n) for n in range(113, 127)}
    assert dict(collect_sorted_rows(result, "date", "forecast")) == pytest.approx(
        expected, rel=0.08
    )


def test_oldest_observation_affects_forecast():
    def run_forecast(first_day_count):
        series = [("A", day(n), 100 if n else first_day_count) for n in range(200)]
        daily = make_dataframe("city string, date date, messages long", series)
        return collect_sorted_rows(forecast.forecast_messages(daily, day(199)))

    assert run_forecast(100) != run_forecast(900)


def test_next_city_predicts_less_frequent_transition_to_unvisited_city(spark, tmp_path):
    # Most transitions from A go to B, but a route's last one always goes to the less frequent C.
    routes = {user: "DAC" for user in range(20)} | {50: "AB" * 30 + "ACD", 60: "DA"}
    stays = make_dataframe(
        "user_id long, stay_no long, city string, previous_city string, messages long",
        [
            (user, stay_no, city, previous_city, 1)
            for user, route in routes.items()
            for stay_no, (previous_city, city) in enumerate(
                itertools.pairwise([None, *route]), 1
            )
        ],
    )
    next_city.train_next_city(stays, str(tmp_path))
    assert (60, "A", "C") in collect_sorted_rows(
        next_city.predict_next_city(stays, str(tmp_path))
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def group_means(points, labels, selected_labels):
    means = [points[labels == label].mean(axis=0) for label in selected_labels]
    return np.array(means).reshape(-1, points.shape[1])


def test_learned_zones_converge_and_beat_largest_cities_baseline(spark, export):
    users = run_sql_definition(export, "user_last_city").to_pandas()
    user_zones = users.merge(
        models.learned_zones(spark, export).toArrow().to_pandas(), on="user_id"
    )
    assert len(user_zones) == len(users) and user_zones.zone_no.between(1, 24).all()
    points = 6371 * unit_vectors(user_zones.user_lat, user_zones.user_lon)
    assigned_centroids = 6371 * unit_vectors(
        user_zones.centre_lat, user_zones.centre_lon
    )

    def compute_cost(centroids):
        projected = 6371 * centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
        return squared_distances(points, projected).min(axis=1, initial=np.inf).sum()

    cost = ((points - assigned_centroids) ** 2).sum()
    user_counts = collections.Counter(user_zones.act_city)
    largest_cities = sorted(user_counts, key=lambda city: (-user_counts[city], city))[
        :24
    ]
    assert cost == pytest.approx(
        compute_cost(np.unique(assigned_centroids, axis=0)), abs=1e-6
    )
    assert (
        compute_cost(group_means(points, user_zones.zone_no, set(user_zones.zone_no)))
        >= 0.95 * cost - 1e-6
    )
    assert (
        cost
        <= compute_cost(group_means(points, user_zones.act_city, largest_cities)) + 1e-6
    )


def test_segment_cost_is_close_to_best_kmeans_restart(spark, export):
    profiles = run_sql_definition(export, "user_mobility_profile").to_pandas()
    segments = models.mobility_segments(spark, export).toArrow().to_pandas()
    users = profiles.merge(segments, on="user_id")
    assert len(users) == len(profiles) and users.segment.between(1, 5).all()
    if users.empty:
        return
    points = np.log1p(
        users[["messages", "active_days", "city_count", "total_km"]].to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    costs = squared_distances(points, group_means(points, users.segment, range(1, 6)))
    assigned_costs = costs[np.arange(len(users)), users.segment - 1]
    assert list(users.distance) == pytest.approx(
        list(np.sqrt(assigned_costs)), abs=1e-9
    )
    assert (assigned_costs == costs.min(axis=1)).mean() >= 0.95

    def compute_kmeans_cost(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(50):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = group_means(points, labels, set(labels))
        return squared_distances(points, centroids).min(axis=1).sum()

    assert assigned_costs.sum() <= 1.25 * min(map(compute_kmeans_cost, range(10)))


def test_embeddings_group_community_members_without_shared_features():
    rng = random.Random(11)
    features = {
        (str(u), u // 20 * 100 + rng.randrange(15)) for u in range(80) for _ in range(4)
    }
    features_df = make_dataframe(
        "user_id string, trait long", features | {(str(u), -1) for u in range(80)}
    )
    vectors = dict(
        collect_sorted_rows(embeddings.embed_users(features_df, dimensions=8))
    )
    user_features = {
        user: {feature for user_id, feature in features if user_id == user}
        for user in vectors
    }
    disjoint_pairs = [
        (a, b)
        for a, b in itertools.combinations(vectors, 2)
        if not user_features[a] & user_features[b]
    ]
    similarities = [np.dot(vectors[a], vectors[b]) for a, b in disjoint_pairs]
    assert (
        area_under_curve(
            similarities, [int(a) // 20 == int(b) // 20 for a, b in disjoint_pairs]
        )
        > 0.8
    )


def test_embedding_plan_ranks_friends_above_random_pairs(spark, export):
    vectors = {
        user: np.array(v)
        for user, v in collect_sorted_rows(models.user_embeddings(spark, export))
    }
    assert all(
        np.linalg.norm(v) == pytest.approx(1, abs=1e-5) for v in vectors.values()
    )
    links = collect_sorted_rows(
        run_sql_definition(export, "correspondents"), "user_id", "other_id", "friends"
    )
    friends = [(str(a), str(b)) for a, b, two_way in links if two_way]
    rng = random.Random(12)
    pairs = friends + [(a, rng.choice(friends)[0]) for a, _ in friends]
    similarities = [vectors[a] @ vectors[b] for a, b in pairs]
    assert (
        not friends
        or area_under_curve(similarities, np.arange(len(pairs)) < len(friends)) > 0.8
    )


def test_embeddings_predict_new_contacts_after_cutoff(spark, samples):
    history = read_history(spark, str(samples / "sf0.1"))
    train = history.until(history.days_before_end(28))
    features = embeddings.extract_user_features(
        train.subscriptions, train.links, train.located
    )
    vectors = {
        user: np.array(vector)
        for user, vector in collect_sorted_rows(embeddings.embed_users(features))
    }
    new_links = history.links.where("two_way").join(
        train.links, ["user_a", "user_b"], "left_anti"
    )
    new_pairs = [
        (str(a), str(b)) for a, b in collect_sorted_rows(new_links, "user_a", "user_b")
    ]
    contacts = [pair for pair in new_pairs if set(pair) <= vectors.keys()]
    rng = random.Random(12)
    pairs = contacts + [(a, rng.choice(contacts)[1]) for a, _ in contacts]
    similarities = [vectors[a] @ vectors[b] for a, b in pairs]
    assert len(contacts) >= 50
    assert area_under_curve(similarities, np.arange(len(pairs)) < len(contacts)) > 0.7


def test_suspicion_model_flags_bot_and_location_spoofer(tmp_path):
    # The accounts and their behaviour are synthetic.
    rng, bot, spoofer = random.Random(13), 1001, 1002
    rows = [
        make_message(
            user,
            day_num,
            message_ts=timestamp_at(day_num, rng.uniform(8, 20)),
            message_to=rng.randrange(3),
        )
        for user in range(300)
        for day_num in rng.choices(range(8), k=rng.randint(1, 9))
    ]
    rows += [
        make_message(bot, n // 24, message_ts=timestamp_at(0, n), message_to=n)
        for n in range(240)
    ]
    rows += [
        make_message(
            spoofer, n // 2, "AC"[n % 2], message_ts=timestamp_at(n // 2, n % 2)
        )
        for n in range(16)
    ]
    history = EventHistory(events(*rows), cities())
    signals = suspicion.account_signals(history.acted, history.links, history.located)
    suspicion.train_suspicion(signals, str(tmp_path))
    flagged = suspicion.score_suspicion(signals, str(tmp_path)).where("suspicious")
    assert dict(collect_sorted_rows(flagged, "user_id", "reason")) == {
        bot: "sleepless_days",
        spoofer: "impossible_jumps",
    }


def test_suspicion_plan_scores_all_senders_with_low_flag_rate(spark, export):
    senders = set(
        collect_sorted_rows(
            run_sql_definition(export, "message_events"), "message_from"
        )
    ) - {(None,)}
    scored = models.suspicious_account_scores(spark, export).toArrow()
    assert_rows(scored.select(["user_id"]), senders)
    accounts = scored.to_pandas()
    assert (accounts.score >= 0).all() and accounts.suspicious.sum() <= 0.1 * len(
        accounts
    )
