"""Test exact deduplication against SQL and Python reference implementations."""

import collections
import hashlib
import re

import pytest
from pyspark.sql.functions import col, lit, md5, struct

from geomarts.llm import plans
from geomarts.llm.definitions import EXACT_DUPLICATES_SQL
from geomarts.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.corpus import EDGE_CASE_ROWS, run_reference_sql, make_documents, id_order
from tests.support import assert_rows, physical_plan, collect_sorted_rows

ROWS = [
    *[(n, "hot  text" if n % 2 else "hot\r\ntext", "a") for n in range(10, 70)],
    (1, " hot text", "a"),
    (2, "Hot text", "a"),
    (3, "hot\u00a0text", "a"),
    (None, "hot text", "b"),
    *EDGE_CASE_ROWS,
]


def reference_duplicates(rows):
    groups = collections.defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(
            (doc_id, text or "")
        )
    for text, members in groups.items():
        canonical = min(members, key=lambda member: id_order(member[0]))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (m[0], canonical[0], len(members), m == canonical, digest)
            for m in set(members)
        )


def test_plan_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, EXACT_DUPLICATES_SQL)
    assert_rows(plans.exact_copies(spark, sample), collect_sorted_rows(expected))
    assert (False,) in collect_sorted_rows(expected, "kept")


@pytest.mark.parametrize("fan_in", [2, 3])
def test_multilevel_merge_handles_edge_cases(shuffled_joins, fan_in):
    assert_rows(
        find_exact_duplicates(make_documents(ROWS), fan_in), reference_duplicates(ROWS)
    )


def test_hash_collisions_do_not_merge_distinct_texts():
    result_df = find_exact_duplicates(
        make_documents(ROWS), 2, digest=lambda text: lit("00c0ffee")
    )
    assert_rows(
        result_df.drop("digest"), [row[:-1] for row in reference_duplicates(ROWS)]
    )


def test_each_level_uses_one_exchange_and_one_sorted_merge(spark):
    runs_df = spark.range(400).select(
        (col("id") % 7).cast("int").alias("holder"),
        struct(md5((col("id") % 100).cast("string")).alias("digest")).alias("print"),
        struct("id").alias("keeper"),
        lit(1).alias("group_size"),
    )
    merged_df = merge_runs(runs_df, partitions=7, fan_in=2).select(
        "keeper.id", "group_size"
    )
    plan = physical_plan(merged_df)
    assert len(re.findall(r"\) Exchange", plan)) == 3 and "HashAggregate" not in plan
    assert_rows(merged_df, [(n, 4) for n in range(100)])


def test_keeps_exactly_one_row_per_text():
    docs_df = make_documents(ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "doc"),
        [(r[0], "doc") for r in reference_duplicates(ROWS) if r[3]],
    )


def test_empty_input():
    assert drop_exact_duplicates(make_documents([])).count() == 0
