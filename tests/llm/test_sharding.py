"""Test shard assignment against a running-total reference implementation."""

import collections
import zlib

import pytest

from geomarts.llm import plans
from geomarts.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, read_export_rows
from tests.support import assert_rows


def test_plan_matches_running_total_and_is_balanced(spark, sample):
    texts = [
        (n, t.encode())
        for n, t in sorted(read_export_rows(sample, "documents", "doc_id", "text"))
    ]
    total_bytes = sum(len(text) + 1 for _, text in texts)
    offset = 0
    expected = []
    row_counts = collections.Counter()
    shard_sizes = collections.Counter()
    for doc_id, text in texts:
        size = len(text) + 1
        shard = (2 * offset + size) * 8 // (2 * total_bytes)
        expected.append(
            (
                doc_id,
                size,
                zlib.crc32(text),
                "bytes",
                shard,
                row_counts[shard],
                None,
                offset,
            )
        )
        row_counts[shard] += 1
        shard_sizes[shard] += size
        offset += size
    assert_rows(plans.balanced_shards(spark, sample), expected)
    assert all(
        abs(shard_sizes[n] - total_bytes / 8) <= max(row[1] for row in expected)
        for n in range(8)
    )


def test_edge_cases_and_duplicate_rows_fill_shards_without_gaps(shuffled_joins):
    rows = EDGE_CASE_ROWS + [(5, "x" * 3000, "a")] * 60
    assignments = sorted(
        assign_shards(make_documents(rows), 5).collect(), key=lambda row: row.start
    )
    assert sorted(r.size for r in assignments) == sorted(
        len((r[1] or "").encode()) + 1 for r in rows
    )
    assert (assignments[0].doc_id, assignments[0].start, assignments[0].slot) == (
        -(2**63),
        0,
        0,
    )
    assert assignments[-1].doc_id is None
    for prev, curr in zip(assignments, assignments[1:]):
        assert curr.start == prev.start + prev.size and prev.shard <= curr.shard < 5
        assert curr.slot == (prev.slot + 1 if prev.shard == curr.shard else 0)


def test_written_shards_are_sorted_by_doc_id(spark, tmp_path):
    docs_df = make_documents([(n, "same", "a") for n in reversed(range(40))])
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [
            n
            for file in files
            for (n,) in read_export_rows(file.parent, file.stem, "doc_id")
        ]
        assert ids == list(range(10 * shard, 10 * shard + 10))
    assert spark.read.parquet(str(tmp_path / "shards")).columns == [
        *docs_df.columns,
        "shard",
    ]


def test_handles_empty_input_and_rejects_zero_shards():
    assert assign_shards(make_documents([]), 3).count() == 0
    with pytest.raises(ValueError):
        assign_shards(make_documents([]), 0)
