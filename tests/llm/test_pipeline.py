"""Test each corpus pipeline stage by comparing its output with its input."""

import collections
import hashlib

from pyspark.sql.functions import length

import corpus_pipeline
from geomarts.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    load_reference_tokenizer,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows


def test_each_stage_produces_expected_output_for_edge_cases(spark):
    footer = "\nThanks for reading, and see you soon"
    valid_rows = [(n, generate_text(n, 120) + footer, "abc"[n % 3]) for n in range(30)]
    rows_to_drop = [
        (100, "too short", "a"),
        (101, "buy it now at once " * 20, "a"),
        (102, generate_text(1, 120).replace(" ", "\t"), "c"),
        (103, generate_text(2, 123), "a"),
    ]
    docs_df = make_documents(valid_rows + rows_to_drop + EDGE_CASE_ROWS)
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], ""), name))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    id_counts = [
        collections.Counter(n for (n,) in collect_sorted_rows(result, "doc_id"))
        for result in results
    ]
    assert set(id_counts[0] - id_counts[1]) == {
        100,
        101,
        900,
        901,
        902,
        903,
        None,
        2**63 - 1,
    }
    assert (generate_text(0, 120), 599) in collect_sorted_rows(
        results[1], "text", "n_chars"
    )
    assert id_counts[1] - id_counts[2] == {102: 1, 905: 2}
    assert id_counts[2] - id_counts[3] == {103: 1}
    assert (
        set(id_counts[4]) <= set(id_counts[3])
        and max(id_counts[4][n] / id_counts[3][n] for n in id_counts[4]) == 2
    )

    tokenizer = load_reference_tokenizer()
    expected = []
    for doc_id, text in collect_sorted_rows(results[4], "doc_id", "text"):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                token_ids,
                len(token_ids),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows(results[5], expected)


def test_empty_input(spark, tmp_path):
    make_documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).count() == 0
