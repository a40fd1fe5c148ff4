"""Exact deduplication by a tree merge of sorted digest runs.

Every partition starts with a run of digests in order, and owns one range of digests. The runs are
reduced along binomial trees, one per range and rooted at its owner: in each step, ``fan_in``
partitions hand their entries of that range to one of them, which merges them into one run. As the
trees are rotations of each other, all partitions carry an equal load at every level, and a text
with any number of copies reaches its root as at most ``fan_in`` entries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from geomarts.llm.documents import (
    join_by_size,
    document_key,
    filter_kept_documents,
    collapse_whitespace,
    text_or_empty,
)
from geomarts.operators.skew import parallelism
from geomarts.sources.scratch import materialize

Digest = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8, as lowercase hex."""
    return sha2(text, 256)


def _build_sorted_runs(docs: DataFrame, digest: Digest, partitions: int) -> DataFrame:
    """One entry per document, stored in sorted runs.

    Its ``print`` holds the digest and two witnesses that don't depend on it.
    """
    texts = docs.select(
        document_key(), collapse_whitespace(text_or_empty()).alias("text")
    )
    text = col("text")
    fingerprint = struct(
        digest(text).alias("digest"),
        octet_length(text).alias("length"),
        xxhash64(text).alias("checksum"),
    )
    holder = pmod(F.hash("doc"), lit(partitions))
    entries = texts.groupBy("doc", fingerprint.alias("print")).agg(
        count("*").alias("repeats")
    )
    runs = entries.withColumn("holder", holder).repartitionById(partitions, "holder")
    return materialize(runs.sortWithinPartitions("print"), "digest-runs")


def _merge_run_level(runs: DataFrame) -> DataFrame:
    """Merge what each holder has into one run, keeping the smallest id of each verified text."""
    # The minimum of a struct is planned as one pass over entries sorted by these keys.
    return runs.groupBy("holder", "print").agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def merge_runs(runs: DataFrame, partitions: int, fan_in: int) -> DataFrame:
    """Reduce runs of ``holder``, ``print``, ``keeper`` and ``group_size`` to one entry per text."""
    leading_bits = conv(substring("print.digest", 1, 8), 16, 10).cast("long")
    owner = shiftright(leading_bits * partitions, 32)
    distance = pmod(col("holder") - owner, lit(partitions))
    span = 1
    while span == 1 or span < partitions:
        span *= fan_in
        parent = pmod(col("holder") - distance % span, lit(partitions)).cast("int")
        runs = _merge_run_level(
            runs.withColumn("holder", parent).repartitionById(partitions, "holder")
        )
    return runs.drop("holder")


def _compute_dedup_decisions(docs: DataFrame, fan_in: int, digest: Digest) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    partitions = parallelism(docs.sparkSession)
    leaves = _build_sorted_runs(docs, digest, partitions)
    runs = leaves.withColumns({"keeper": col("doc"), "group_size": col("repeats")})
    groups = merge_runs(runs, partitions, fan_in).filter(col("group_size") > 1)
    joined = join_by_size(
        leaves, materialize(groups, "copies"), "print", "left", hot_keys=True
    )
    keeper = coalesce("keeper", "doc")
    return joined.withColumns(
        {
            "keeper": keeper,
            "kept": keeper == col("doc"),
            "group_size": coalesce("group_size", "repeats"),
        }
    )


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, digest: Digest = sha256
) -> DataFrame:
    """Group the texts that are equal once each run of ASCII white space is one space.

    Returns per document ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size`` (its
    rows), ``kept`` and ``digest`` (hex, of the normalised text). At every level, entries merge
    only if length and an independent 64-bit checksum confirm the digest, so texts whose digests
    collide stay apart.

    Null and empty texts form one group. Repeats of a row come back once, and all count in
    ``group_size``. A null id is kept only in a group without ids. Long texts are hashed whole,
    other columns are ignored, and no rows give no rows.
    """
    return _compute_dedup_decisions(docs, fan_in, digest).select(
        col("doc.id").alias("doc_id"),
        col("keeper.id").alias("keep_id"),
        "group_size",
        "kept",
        "print.digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, digest: Digest = sha256
) -> DataFrame:
    """Exactly one row, unchanged, of each group of ``find_copies``."""
    verdicts = _compute_dedup_decisions(docs, fan_in, digest).select(
        "doc", "kept", "repeats"
    )
    return filter_kept_documents(docs, materialize(verdicts, "verdicts"))
