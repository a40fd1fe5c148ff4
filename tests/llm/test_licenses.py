"""Test license scanning against a brute-force search at every word position."""

import random
import re

import pytest

from geomarts.llm import plans
from geomarts.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from geomarts.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_export_rows,
)
from tests.support import assert_rows, collect_sorted_rows

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def reference_phrase_matches(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    positions = range(len(words))
    return len(words), [
        (i, x) for i in positions for p, x in phrases if words[i : i + len(p)] == p
    ]


def min_edit_distance(template_words, words):
    row = [0] * (len(words) + 1)
    for template_word in template_words:
        prev_row, row = row, [row[0] + 1]
        for pos, word in enumerate(words):
            row.append(
                min(
                    prev_row[pos] + (word != template_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_plan_finds_all_phrase_matches_and_extends_base_labels(spark, sample):
    expected = []
    for doc_id, text in read_export_rows(sample, "documents", "doc_id", "text"):
        n_words, matches = reference_phrase_matches(text)
        match_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, n_words, len(matches), *match_bounds, labels))
    report = plans.license_report(spark, sample).toArrow()
    assert_rows(report.drop(["labels", "score"]), expected)
    outcomes = set(collect_sorted_rows(report, "base_labels", "labels", "score"))
    assert {("", "", 0.0), ("gpl", "gpl,gpl-3.0", 1.0)} <= outcomes
    assert all(
        set(base.split(",")) <= {"", *labels.split(",")} for base, labels, _ in outcomes
    )


def test_handles_edge_cases_and_adjacent_phrases(shuffled_joins):
    rng = random.Random(5)
    fragments = [
        "CC",
        "by",
        "MIT",
        "mİt",
        "license",
        "licenseé",
        "Apache",
        "gnu general",
        "public",
    ]
    texts = [rng.choice(" -_\n").join(rng.choices(fragments, k=n)) for n in range(120)]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + EDGE_CASE_ROWS
    rows += [(None, "cc by " * 500, None)] * 2 + [
        (500, generate_text(1, 30_000) + " MIT license", "a")
    ]
    result_df = scan_licenses(make_documents(rows), FAMILY_NAMES)
    expected = [(row[0], *reference_phrase_matches(row[1])) for row in rows]
    assert_rows(
        result_df.select("doc_id", "n_words", "matches.start", "matches.label"),
        [
            (n, n_words, [m[0] for m in matches], [m[1] for m in matches])
            for n, n_words, matches in expected
        ],
    )


@pytest.mark.parametrize("share", [0.15, 0.4])
def test_fuzzy_matching_finds_exactly_the_notices_within_max_edits(share):
    # The edited notices are synthetic test data.
    template = Template("x", NOTICES[0].text, share)
    rng = random.Random(6)
    rows = []
    for doc_id in range(300):
        words = list(template.words)
        for _ in range(doc_id % (2 * template.max_edits)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["the"] * rng.randrange(2)
        rows.append(
            (doc_id, " ".join([generate_text(doc_id, doc_id % 3), *words, "end"]), "a")
        )
    distances = {
        n: min_edit_distance(template.words, text.split()) for n, text, _ in rows
    }
    expected_scores = {
        n: 1 - d / len(template.words)
        for n, d in distances.items()
        if d <= template.max_edits
    }
    score_rows = collect_sorted_rows(
        scan_licenses(make_documents(rows), [template]).select(
            "doc_id", "matches.score"
        )
    )
    assert {n: max(scores) for n, scores in score_rows if scores} == pytest.approx(
        expected_scores
    )
    assert 100 < len(expected_scores) < 300


def test_reports_best_matching_notice_for_each_occurrence():
    lgpl = next(notice for notice in NOTICES if notice.label == "lgpl")
    result_df = scan_licenses(
        make_documents([(1, f"Note: {lgpl.text}. {lgpl.text}.", "a")]), NOTICES
    )
    n_words = len(lgpl.words)
    assert_rows(
        result_df.select("matches.label", "matches.start", "matches.stop"),
        [(["lgpl", "lgpl"], [1, 1 + n_words], [1 + n_words, 1 + 2 * n_words])],
    )


def test_handles_empty_input_and_rejects_empty_template():
    assert scan_licenses(make_documents([])).count() == 0
    with pytest.raises(ValueError):
        Template("empty", "...")
