"""Test the Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geomarts.llm import jaccard_join, minhash, plans
from geomarts.llm.jaccard_cliques import find_cliques, find_stars
from geomarts.llm.jaccard_join import SimilarityConfig
from geomarts.llm.jaccard_tiles import ShingleSets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    id_order,
    generate_text,
    shuffled_columns,
    read_export_rows,
    words,
)
from tests.support import assert_rows, make_dataframe, collect_sorted_rows


def shingles(text, width=5):
    tokens = words(text)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    }


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def reference_clusters(rows):
    sets = [shingles(row[1]) for row in rows]
    clusters = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (
            0.8 <= len(sets[a]) / len(sets[b]) <= 1.25
            and jaccard(sets[a], sets[b]) >= 0.8
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return {
        (row[0], row[1] or ""): (
            row[0],
            min((rows[m][0] for m in members), key=id_order),
            degree,
        )
        for row, members, degree in zip(rows, clusters, degrees)
    }.values()


def make_near_duplicates(seed, count, first_id):
    """Yield copies of a text with up to three words replaced, so many pairs are near the threshold."""
    rng = random.Random(seed)
    for doc_id in range(first_id, first_id + count):
        tokens = generate_text(seed, 110).split()
        for pos in rng.sample(range(110), rng.randrange(4)):
            tokens[pos] = rng.choice("xyz")
        yield doc_id, rng.choice([" ", "\n", "  "]).join(tokens), "a"


def make_dense_cluster(seed, count, first_id, n_replacements=1):
    """Yield copies of a text, each with ``n_replacements`` words replaced by its document ID.

    With one replacement, all pairs meet the similarity threshold; with two, few do.
    """
    for doc_id in range(first_id, first_id + count):
        tokens = generate_text(seed, 110).split()
        for pos in random.Random(doc_id).sample(range(110), n_replacements):
            tokens[pos] = str(doc_id)
        yield doc_id, " ".join(tokens), "a"


def build_tiles(rows, find_groups=find_cliques):
    docs_df = make_documents(rows)
    nodes_df = jaccard_join._build_nodes(
        jaccard_join._compute_doc_signatures(docs_df, 5)
    )
    members_df = jaccard_join._find_bucket_members(nodes_df, 4)
    cliques_df = jaccard_join._find_large_bucket_cliques(
        docs_df, nodes_df, members_df, SimilarityConfig(), find_groups
    )
    return jaccard_join._build_tiles(
        nodes_df, jaccard_join._assign_blocks(members_df, cliques_df)
    )


# Each text in the chain matches only its neighbours. IDs 2 and 3 have a similarity of exactly 0.8.
CHAIN_ROWS = [
    (800 - n, " ".join(generate_text(3, 400).split()[8 * n : 8 * n + 100]), "a")
    for n in range(20)
]
BOUNDARY_ROWS = [
    (1, generate_text(4, 83), "a"),
    (2, generate_text(4, 84), "a"),
    (3, generate_text(4, 104), "a"),
    (4, " one\n", "a"),
]
ROWS = [
    *make_near_duplicates(1, 90, 100),
    *make_near_duplicates(2, 5, 300),
    *CHAIN_ROWS,
    *BOUNDARY_ROWS,
    *EDGE_CASE_ROWS,
]


def test_plan_matches_all_pairs_reference(spark, sample):
    expected = reference_clusters(
        read_export_rows(sample, "documents", "doc_id", "text")
    )
    assert_rows(
        plans.near_copies(spark, sample).select("doc_id", "class_id", "n_links"),
        expected,
    )
    assert sum(doc_id != cluster_id for doc_id, cluster_id, _ in expected) > 50


def test_handles_edge_cases_and_cluster_spanning_many_blocks(
    shuffled_joins, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 3)
    result_df = jaccard_join.cluster_near_duplicates(make_documents(ROWS))
    assert_rows(
        result_df.select("doc_id", "class_id", "n_links"), reference_clusters(ROWS)
    )


def test_edges_within_between_and_outside_cliques_are_counted_once(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 10)
    extended_rows = [
        (n + 1000, f"{text} {generate_text(6, 15)}", "a")
        for n, text, _ in make_dense_cluster(1, 70, 2000)
    ]
    duplicates = [
        (n + 4000, text, "b") for n, text, _ in make_dense_cluster(1, 9, 1000)
    ]
    rows = [
        *make_dense_cluster(1, 80, 1000),
        *extended_rows,
        *duplicates,
        *make_near_duplicates(1, 30, 100),
        *make_dense_cluster(5, 40, 6000),
    ]
    result_df = jaccard_join.cluster_near_duplicates(make_documents(rows))
    assert_rows(
        result_df.select("doc_id", "class_id", "n_links"), reference_clusters(rows)
    )


@pytest.mark.parametrize("find, own_words", [(find_cliques, 1), (find_stars, 2)])
def test_dense_cluster_skips_internal_comparisons(monkeypatch, find, own_words):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 50)
    rows = [
        *make_dense_cluster(1, 2000, 0, own_words),
        (-1, generate_text(1, 110), "a"),
        (-2, generate_text(1, 140), "a"),
    ]
    tiles = collect_sorted_rows(build_tiles(rows, find), "left", "right")
    assert (
        0
        < sum(len(left) * len(right or left) for left, right in tiles)
        <= 32 * len(rows)
    )


def test_keeps_one_row_per_connected_component_with_stars(shuffled_joins, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 10)
    extended_rows = [(n, generate_text(1, n), "a") for n in (110, 130, 155, 200)]
    rows = [
        *make_dense_cluster(1, 80, 1000, 2),
        *extended_rows,
        *make_dense_cluster(5, 80, 2000, 3),
    ]
    deduped_df = jaccard_join.drop_near_duplicates(make_documents(rows)).select(
        "doc_id"
    )
    assert_rows(
        deduped_df,
        [(n,) for n, cluster_id, _ in reference_clusters(rows) if n == cluster_id],
    )


@pytest.mark.parametrize("find, reach", [(find_cliques, 10), (find_stars, 20)])
def test_clique_and_star_membership_ends_exactly_at_threshold(find, reach):
    # Two texts that share the centre's 80 shingles and add 20 more in total have a similarity of 0.8.
    extra_words = [0, reach, reach, reach + 1, reach + 1]
    rows = [
        (
            n,
            f"{generate_text(1, 84)} {generate_text(n + 2, extra_words[n])}".strip(),
            n + 1,
        )
        for n in range(5)
    ]
    texts_df = make_dataframe("node long, text string, copies long", rows)
    members_df = make_dataframe(
        "node long, bucket long, size long", [(n, 7, 5) for n in range(5)]
    )
    assert_rows(find(members_df, texts_df, 5, 0.8), [(0, 0, 5), (1, 0, 4), (2, 0, 3)])


def test_signatures_are_not_shuffled_once_per_band(shuffled_joins):
    shuffles = shuffled_columns(build_tiles(CHAIN_ROWS))
    assert [columns for columns in shuffles if "signature" in columns] == [
        {"node", "signature"}
    ]


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(0.5, 3)])
def test_each_similar_pair_of_distinct_texts_is_returned_once(similarity, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_WORDS", 2000)
    rows = sorted(ROWS[: -len(EDGE_CASE_ROWS)], reverse=True)
    width = similarity.shingle_words
    distinct_texts = {
        tuple(words(text)): (n, shingles(text, width)) for n, text, _ in rows
    }
    pairs = itertools.combinations(sorted(distinct_texts.values()), 2)
    expected = [(a, b, jaccard(left, right)) for (a, left), (b, right) in pairs]
    result_df = jaccard_join.find_similar_pairs(make_documents(rows), similarity)
    assert_rows(
        result_df, [pair for pair in expected if pair[2] >= similarity.threshold]
    )


def test_keeps_one_row_per_cluster():
    docs_df = make_documents(ROWS)
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id"),
        [(n,) for n, cluster_id, _ in reference_clusters(ROWS) if n == cluster_id],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("ab"), max_size=12).map(" ".join),
        min_size=2,
        max_size=6,
    )
)
def test_similarities_within_a_tile_are_exact(texts):
    actual = ShingleSets(pa.array(texts), 3).similarities(0, np.arange(len(texts)))
    assert actual.tolist() == [
        jaccard(shingles(texts[0], 3), shingles(text, 3)) for text in texts
    ]


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    tail = density[grid >= 0.8].sum() / density.sum()
    assert minhash.posterior_tail_probability(0.8, 22, 32) == pytest.approx(
        tail, rel=1e-4
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    rng = np.random.default_rng(7)
    min_agreements = minhash.min_agreements_per_step(0.8, SimilarityConfig.tolerance)
    agreements, false_positives = [], 0
    for _ in range(500):
        word_hashes = rng.integers(0, 2**62, 150)
        texts = np.concatenate(
            [word_hashes[:90], word_hashes[10:100], word_hashes[45:135]]
        )
        signatures = minhash.compute_signatures(texts, np.array([90, 90, 90]), 1)
        candidates = minhash.filter_candidates(
            signatures, 0, np.array([1, 2]), min_agreements
        )
        assert 1 in candidates
        false_positives += 2 in candidates
        agreements.append((signatures[0] == signatures[1]).sum())
    assert false_positives == 0
    assert np.mean(agreements) == pytest.approx(0.8 * 128, abs=1)
    assert np.var(agreements) == pytest.approx(0.8 * 0.2 * 128, rel=0.25)


def test_empty_input():
    assert jaccard_join.drop_near_duplicates(make_documents([])).count() == 0
