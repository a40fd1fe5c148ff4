"""Re-Pair grammars and token files round-trip token IDs losslessly."""

import collections
import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geomarts.llm import plans
from geomarts.llm.re_pair import build_grammar
from geomarts.llm.token_files import TokenShard, read_tokens, write_tokens
from geomarts.operators.skew import parallelism
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    id_order,
    load_reference_tokenizer,
    generate_text,
    read_export_rows,
)
from tests.support import assert_rows, collect_sorted_rows


def packed_ids(texts, end_id):
    encodings = load_reference_tokenizer().encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 3), max_size=200), st.integers(2, 4), st.data())
def test_expand_matches_input_for_any_range(ids, min_uses, data):
    grammar = build_grammar(np.array(ids), min_uses)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(grammar)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]
    pair_counts = collections.Counter(itertools.pairwise(grammar.sequence.tolist()))
    assert all(
        count < min_uses
        for (left, right), count in pair_counts.items()
        if left != right
    )


def test_repeated_tokens_compress_into_nested_rules():
    run_grammar = build_grammar(np.full(2**16, 7), min_uses=2)
    assert len(run_grammar.sequence) == 2 and run_grammar.rule_lengths.tolist() == [
        2**n for n in range(1, 16)
    ]
    tiled_grammar = build_grammar(np.tile(np.arange(5000), 10))
    assert len(tiled_grammar.sequence) < 100 and len(tiled_grammar) == 50_000
    with pytest.raises(IndexError):
        tiled_grammar.expand(0, 50_001)


def test_round_trip_plan_matches_reference_tokenizer(spark, sample):
    doc_ids, texts = zip(
        *sorted(read_export_rows(sample, "documents", "doc_id", "text"))
    )
    packed = packed_ids(texts, 2)
    token_counts = [len(ids) // 4 for ids in packed]
    start_offsets = itertools.accumulate(token_counts, initial=0)
    expected = zip(doc_ids, start_offsets, token_counts, map(zlib.crc32, packed))
    assert_rows(plans.token_files_round_trip(spark, sample), expected)


def test_edge_case_rows_round_trip_across_shards_with_large_token_ids(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n % 4, 60), "a") for n in range(200)]
    output_dir = tmp_path / "two words"
    end_id = 200_000
    write_tokens(
        make_documents(rows),
        str(output_dir),
        end_id,
        shard_text_bytes=5000,
        file_bytes=4000,
    )
    # Simulate an orphaned file from a failed task attempt, which readers must ignore.
    (output_dir / "shard-000000-00000-lost.repair").write_bytes(b"junk" * 20)

    stored_rows = sorted(
        read_tokens(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = list(
        zip((row[0] for row in rows), packed_ids((row[1] for row in rows), end_id))
    )
    actual_counts = collections.Counter(
        (row.doc_id, bytes(row.ids)) for row in stored_rows
    )
    assert actual_counts == collections.Counter(expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=id_order
    )
    assert [r.start for r in stored_rows] == [
        0,
        *itertools.accumulate(r.n_tokens for r in stored_rows[:-1]),
    ]
    for doc_id in (17, 905, 2**63 - 1, 555):
        actual = collect_sorted_rows(
            read_tokens(spark, str(output_dir), doc_id), "doc_id", "ids"
        )
        assert actual == [row for row in expected if row[0] == doc_id]

    index_df = spark.read.parquet(f"{output_dir}/index")
    _, file_name, offset = max(
        collect_sorted_rows(index_df, "n_tokens", "file", "offset")
    )
    shard = TokenShard.read(str(output_dir / file_name), offset)
    assert (shard.doc_ids[0].as_py(), shard.document(0).tobytes()) in expected
    assert len(shard.to_bytes()) < 2 * len(shard.grammar)
    with pytest.raises(ValueError, match="not a token shard"):
        TokenShard.read(str(output_dir / "shard-000000-00000-lost.repair"))
    with pytest.raises(FileExistsError):
        write_tokens(make_documents(rows), str(output_dir), end_id)


@pytest.mark.parametrize("file_bytes", [1, 2**20])
def test_shard_files_roll_over_at_size_limit(spark, tmp_path, file_bytes):
    texts = [generate_text(n, 30) for n in range(100)]
    docs_df = make_documents((n, text, "a") for n, text in enumerate(texts))
    write_tokens(docs_df, str(tmp_path), 2, shard_text_bytes=100, file_bytes=file_bytes)
    n_files = len(list(tmp_path.glob("*.repair")))
    assert n_files == 100 if file_bytes == 1 else n_files <= parallelism(spark)
    tokens_df = read_tokens(spark, str(tmp_path))
    assert_rows(tokens_df.select("doc_id", "ids"), enumerate(packed_ids(texts, 2)))


def test_empty_input(spark, tmp_path):
    write_tokens(make_documents([]), str(tmp_path), 2)
    assert read_tokens(spark, str(tmp_path)).count() == 0
