"""Salted joins and blockwise windows match the standard operations while avoiding task skew."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    floor,
    spark_partition_id,
    struct,
    zeroifnull,
)

from geomarts.operators import sequences, skew
from tests.support import (
    assert_rows,
    make_dataframe,
    physical_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def count_rows_per_partition(df) -> list[int]:
    return [
        size
        for (size,) in collect_sorted_rows(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]


@pytest.fixture(scope="module")
def facts():
    keys = [7] * 400 + [None] * 200 + list(range(100))
    return make_dataframe("key long, number long", zip(keys, itertools.count()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, how):
    lookup_df = make_dataframe(
        "key int, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (999, "e")]
    )
    joined_df = skew.SaltedRows(facts, ["key"], slice_rows=10).join(lookup_df, how)
    assert_rows(joined_df, collect_sorted_rows(facts.join(lookup_df, "key", how)))


def test_salted_join_includes_keys_beyond_hot_key_limit(facts, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    skewed_df = facts.fillna(8)
    lookup_df = make_dataframe("key long", [(7,), (8,)])
    assert (
        skew.SaltedRows(skewed_df, ["key"], slice_rows=10).join(lookup_df).count()
        == 602
    )


@pytest.mark.parametrize("fans_out", [False, True])
def test_salted_join_distributes_hot_key_across_partitions(facts, fans_out):
    lookup_df = make_dataframe("key long", [(7,)])
    joined_df = skew.SaltedRows(facts, ["key"], slice_rows=10).join(
        lookup_df, fans_out=fans_out
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_pair_join_distributes_right_side_hot_key(facts, monkeypatch):
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 10)
    monkeypatch.setattr(skew, "PAIR_SLICE_ROWS", 10)
    left_df = make_dataframe(
        "key long, place long", [(7, 0), *((8, n) for n in range(50))]
    )
    joined_df = skew.pair_join(left_df, facts, ["key"], lopsided=True)
    assert_rows(joined_df, collect_sorted_rows(left_df.join(facts, "key")))
    assert max(count_rows_per_partition(joined_df)) < 401 / 3


def test_dimension_join_distributes_hot_key_when_too_large_to_broadcast(
    facts, monkeypatch
):
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 10)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    dimension_df = make_dataframe("key struct<id: long>", [({"id": 7},)])
    keyed_df = facts.withColumn("key", struct(zeroifnull("key").alias("id")))
    assert (
        max(
            count_rows_per_partition(
                skew.dimension_join(keyed_df, dimension_df, ["key"])
            )
        )
        < 401 / 3
    )


def test_salted_join_distributes_duplicate_rows(spark):
    duplicates_df = spark.range(0, 640, numPartitions=64).select(
        (col("id") % 1).alias("key")
    )
    joined_df = skew.SaltedRows(duplicates_df, ["key"], slice_rows=10).join(
        make_dataframe("key long", [(0,)])
    )
    assert max(count_rows_per_partition(joined_df)) < 640 / 3


@pytest.fixture(scope="module")
def steps():
    rng = random.Random(4)
    return sorted(
        (rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 150)) for _ in range(300)
    )


def test_with_previous_handles_block_boundaries_and_ties(steps):
    df = make_dataframe("key long, step long", steps).repartition(5)
    result_df = sequences.with_previous(
        df, "key", [floor(col("step") / 4)], ["step"], ["step"]
    )
    expected = [
        (*row, previous[1] if previous[0] == row[0] else None)
        for previous, row in zip([(None, None), *steps], steps)
    ]
    assert_rows(
        result_df.select("key", "step", "previous.step").toDF("a", "b", "c"), expected
    )


def test_running_total_accumulates_across_blocks(steps):
    distinct = set(steps)
    df = make_dataframe("key long, step long", distinct)
    step = col("step")
    result_df = sequences.with_running_total(
        df, "key", floor(step / 7), ["step"], step, "total"
    )
    expected = [
        (k, s, sum(t for j, t in distinct if j == k and t <= s)) for k, s in distinct
    ]
    assert_rows(result_df, expected)


def test_global_row_number_avoids_single_partition_sort():
    df = make_dataframe("value long", [(value,) for value in range(500)])
    numbered_df = sequences.with_global_row_number(df, [desc("value")])
    assert_rows(numbered_df, [(value, 500 - value) for value in range(500)])
    assert "SinglePartition" not in physical_plan(numbered_df)


def test_limit_per_group_returns_first_rows_of_each_group():
    sizes = {"large": 700, "small": 1, None: 95}
    df = make_dataframe(
        "name string, n long",
        [(g, n) for g, size in sizes.items() for n in range(size)],
    )
    limited_df = sequences.limit_per_group(
        df, ["name"], ["n"], lambda size: ceil(size / 2)
    )
    assert_rows(
        limited_df,
        [(g, n) for g, size in sizes.items() for n in range(math.ceil(size / 2))],
    )


def test_top_rows_applies_partial_limit_before_shuffle(facts):
    assert "Partial" in physical_plan(sequences.top_rows(facts, ["key"], ["number"], 3))
