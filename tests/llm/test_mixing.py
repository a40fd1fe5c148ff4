"""Test that source mixing meets its targets, samples without bias and is deterministic."""

import collections

import pytest

from geomarts.llm import mixing, plans
from geomarts.llm.definitions import SOURCE_SIZES_SQL
from tests.llm.corpus import EDGE_CASE_ROWS, run_reference_sql, make_documents, words
from tests.support import assert_rows, make_dataframe, collect_sorted_rows

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                n: 2.0 * sizes[n] for n in targets if targets[n] > 2 * sizes[n]
            }
        ):
            return capped | targets
        capped |= newly_capped


def assert_targets_are_met(plan_rows):
    rows_by_source = collections.defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
        assert 0 <= row.copies <= 2 and row.taken == row.copies * row.size
    targets = reference_targets(
        {name: sum(r.size for r in rows) for name, rows in rows_by_source.items()}
    )
    for name, rows in rows_by_source.items():
        assert [row.target for row in rows] == pytest.approx(
            [targets[name]] * len(rows)
        )
        deviation = abs(sum(row.taken for row in rows) - targets[name])
        assert deviation <= max(row.size for row in rows) / 2 + 1e-6


def test_plan_meets_source_targets(spark, sample):
    plan_df = plans.source_mix(spark, sample)
    assert_rows(
        plan_df.select("doc_id", "size", "source_size"),
        collect_sorted_rows(run_reference_sql(sample, SOURCE_SIZES_SQL)),
    )
    assert_targets_are_met(plan_df.collect())


def test_multilevel_mix_of_edge_cases_matches_plan_after_repartitioning(
    shuffled_joins, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 5)
    rows = EDGE_CASE_ROWS + [(n, "word " * (400 + n), "hot") for n in range(110)]
    docs_df = make_documents(rows)
    weights_df = mixing.assign_cyclic_weights(docs_df, (5, 2, 1))
    plan_rows = mixing.plan_mix(docs_df, weights_df, 1.5).collect()
    assert len(plan_rows) == len(rows)
    assert_targets_are_met(plan_rows)

    mixed_df = mixing.mix(
        make_documents(reversed(rows)).repartition(5), weights_df, 1.5
    )
    assert mixed_df.columns == docs_df.columns
    actual = collections.Counter(
        (row.doc_id, len(words(row.text))) for row in mixed_df.collect()
    )
    assert actual == collections.Counter(
        (r.doc_id, r.size) for r in plan_rows for _ in range(r.copies)
    )


def test_sampling_is_unbiased_by_length_and_independent_across_seeds():
    docs_df = make_documents([(n, "w " * (1, 7, 60)[n % 3], "s") for n in range(6000)])
    weights_df = make_dataframe(WEIGHT_SCHEMA, [("s", 1.0)])
    sampled_ids = []
    for seed in (1, 2):
        plan_df = mixing.plan_mix(docs_df, weights_df, 0.3, seed=seed)
        sampling_rates = collect_sorted_rows(plan_df.groupBy("size").avg("copies"))
        assert dict(sampling_rates) == pytest.approx(
            {1: 0.3, 7: 0.3, 60: 0.3}, abs=0.04
        )
        sampled_ids.append(
            set(collect_sorted_rows(plan_df.filter("copies = 1"), "doc_id"))
        )
    assert len(sampled_ids[0] & sampled_ids[1]) == pytest.approx(0.09 * 6000, rel=0.2)


def test_excludes_sources_without_valid_weight_and_enforces_max_epochs():
    docs_df = make_documents([(n, "two words", name) for n, name in enumerate("abcd")])
    weights_df = make_dataframe(
        WEIGHT_SCHEMA, [("a", 1.0), ("a", 3.0), ("b", float("nan")), ("c", -1.0)]
    )
    plan_df = mixing.plan_mix(docs_df, weights_df, 10.0, max_epochs=3)
    assert collect_sorted_rows(plan_df, "source", "copies") == [
        ("a", 3),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_empty_input():
    docs_df = make_documents([])
    assert mixing.mix(docs_df, mixing.assign_cyclic_weights(docs_df, (1,))).count() == 0
