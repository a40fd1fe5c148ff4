"""Test the quality rules against a reference implementation and hand-computed cases."""

import collections
import random
import re

from geomarts.llm import plans
from geomarts.llm.quality import QualityRules, assess_quality, filter_by_quality
from geomarts.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    shuffled_columns,
    read_export_rows,
    words,
)
from tests.support import assert_rows, physical_plan, collect_sorted_rows


def compute_text_metrics(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = collections.Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in text.split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_assessment(rows, rules=QualityRules()):
    def normalize_lines(text):
        return tuple(
            " ".join(words(re.sub("[0-9]+", "0", x.lower()))) for x in text.split("\n")
        )

    distinct_texts = {(host, normalize_lines(text or "")) for _, text, host in rows}
    host_counts = collections.Counter(host for host, _ in distinct_texts)
    line_counts = collections.Counter(
        (host, line) for host, lines in distinct_texts for line in set(lines) if line
    )
    for doc_id, text, host in rows:
        text, threshold = text or "", max(
            rules.max_line_documents, rules.max_line_share * host_counts[host]
        )
        removed_lines = [
            n
            for n, line in enumerate(normalize_lines(text))
            if line_counts[host, line] > threshold
        ]
        clean_text = "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed_lines
        )
        metrics = compute_text_metrics(text)
        n_clean_words = len(words(clean_text))
        failed = metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0]
        depleted = bool(removed_lines) and n_clean_words < max(10, metrics[0] / 4)
        yield doc_id, *metrics, failed, not (
            failed or depleted
        ), depleted, n_clean_words, removed_lines, clean_text


def test_plan_matches_reference(spark, sample):
    expected = reference_assessment(
        read_export_rows(sample, "documents", "doc_id", "text", "source")
    )
    expected = [(*row[:-2], len(row[-2])) for row in expected]
    report_df = plans.quality_report(spark, sample)
    assert_rows(report_df, expected)
    assert sum(row[7] for row in expected) > 0.85 * len(expected)
    assert any(row[-1] for row in expected)
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))


def test_edge_cases_and_repetitive_rows_match_reference(shuffled_joins):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\t", "#é ", "\n", "\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n)), "hot") for n in range(90)
    ] + EDGE_CASE_ROWS
    assert_rows(assess_quality(make_documents(rows)), reference_assessment(rows))


def test_metrics_match_hand_computed_values():
    rows = [
        (1, "a b c d e x a b c d e", "h"),
        (2, "a a a a a a", "h"),
        (3, "<é>\n \n<é>\n ", "h"),
    ]
    assert [
        row[:6] for row in collect_sorted_rows(assess_quality(make_documents(rows)))
    ] == [
        (1, 11, 11, 0, 0, 10),
        (2, 6, 6, 0, 0, 6),
        (3, 2, 6, 4, 1, 0),
    ]


def test_boilerplate_removal_is_per_host_and_ignores_duplicate_documents():
    footer = "Page {} of our shop, where ALL things cost less than you think"
    shop_rows = [
        (n, f"{generate_text(n, 12)}\n{footer.format(n)}", None) for n in range(6)
    ]
    boilerplate_row = (6, f"Welcome\n  {footer.format(77).lower()}", None)
    other_host_row = (7, f"{generate_text(7, 12)}\n{footer.format(1)}", "blog")
    duplicates = [(n, generate_text(8, 15), None) for n in range(10, 30)]
    docs_df = make_documents([*shop_rows, boilerplate_row, other_host_row, *duplicates])
    filtered_df = filter_by_quality(docs_df)
    cleaned_rows = [(n, generate_text(n, 12), None) for n in range(6)]
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "source"),
        [*cleaned_rows, other_host_row, *duplicates],
    )
    assert set(collect_sorted_rows(filtered_df, "kept", "row")) == {("kept", "row")}


def test_boilerplate_line_must_exceed_both_thresholds():
    rows = [(n, generate_text(n, 12) + "\nmenu" * (n < 8), "h") for n in range(20)]
    assessed_df = assess_quality(
        make_documents(rows), rules=QualityRules(max_line_share=0.4)
    )
    assert collect_sorted_rows(assessed_df, "removed_lines") == [([],)] * 20


def test_quality_flags_do_not_shuffle_text_even_without_broadcast_joins(shuffled_joins):
    docs_df = materialize(
        make_documents((n, generate_text(n, 12) + "\nmenu", "h") for n in range(8))
    )
    assessed_df = assess_quality(docs_df)
    assert {"text", "row"} & set().union(*shuffled_columns(assessed_df))
    assert not {"text", "row"} & set().union(
        *shuffled_columns(assessed_df.drop("clean_text"))
    )


def test_empty_input():
    assert filter_by_quality(make_documents([])).count() == 0
