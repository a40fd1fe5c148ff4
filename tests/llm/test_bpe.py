"""Test that BPE encoding and decoding exactly match the ``tokenizers`` library."""

import hashlib
import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest

from geomarts.llm import bpe, plans, tokenizer, varints
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    load_reference_tokenizer,
    read_export_rows,
)
from tests.support import assert_rows, make_dataframe

# Fragments whose token IDs change if pre-tokenization splits at the wrong boundary.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000\ufeff",
    *"aZé×÷ж漢😀\u0301\U0001e4d0\U00031350²7.,'!<|>",
    *[" ", " ", "\n", "  ", "\n\n", "'s", "'ll", "the", "...", "<|endoftext|>"],
]


def generate_edge_case_texts(count):
    rng = random.Random(3)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
        for _ in range(count)
    ]


def reference_token_ids(texts):
    encodings = load_reference_tokenizer().encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_round_trip_plan_matches_reference_tokenizer(spark, sample):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*read_export_rows(sample, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in zip(doc_ids, texts, reference_token_ids(texts))
    ]
    assert_rows(plans.bpe_round_trip(spark, sample), expected)


@pytest.mark.parametrize("frequent_bytes", [0, 5000, bpe.FREQUENT_WORD_BYTES])
def test_encodes_edge_cases_at_any_broadcast_size(as_on_a_cluster, frequent_bytes):
    rows = EDGE_CASE_ROWS + [
        (n, text, "a")
        for n, text in enumerate(generate_edge_case_texts(3000), start=1000)
    ]
    rows.append((1, "x" * 100_000, "a"))
    expected = zip(
        (row[0] for row in rows), reference_token_ids(row[1] for row in rows)
    )
    assert_rows(
        bpe.encode(make_documents(rows), frequent_bytes=frequent_bytes), expected
    )


def test_word_tokenizer_matches_reference_with_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 50)
    encoder = tokenizer.WordTokenizer(tokenizer.load_tokenizer(spark).value)
    whitespace = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    ]
    boundary_texts = [
        f"a{char} \n{char}\n\nb{char}."
        for char in (*whitespace, *map(chr, range(0x180)))
    ]
    for texts in (
        generate_edge_case_texts(5000),
        [""],
        boundary_texts,
        generate_edge_case_texts(100),
    ):
        ids, offsets = encoder.encode_texts(pa.array(texts))
        assert [
            ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])
        ] == reference_token_ids(texts)


def test_varints_round_trip_at_every_byte_length():
    numbers = [0, 1, 127, 128, 2**14 - 1, 2**14, 0, 2**21, 2**35 - 1]
    data, offsets = varints.pack(np.array(numbers))
    assert np.diff(offsets).tolist() == [1, 1, 1, 2, 2, 3, 1, 4, 5]
    assert varints.unpack(data)[0].tolist() == numbers


def test_decoding_arbitrary_ids_matches_reference():
    rng = random.Random(4)
    id_lists = [[rng.randrange(400) for _ in range(12)] for _ in range(300)]
    id_lists += [list(range(50_257)), [], [60_000, 64], [64], [64]]
    texts = load_reference_tokenizer().decode_batch(id_lists, skip_special_tokens=False)
    rows = [*enumerate(id_lists), (None, None), (-1, [None, 64])]
    decoded_df = bpe.decode(make_dataframe("row long, ids array<int>", rows))
    assert_rows(decoded_df, [*enumerate(texts), (None, ""), (-1, "a")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents([]),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_empty_input():
    assert bpe.decode(bpe.encode(make_documents([])).select("ids")).count() == 0
