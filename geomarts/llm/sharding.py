"""Contiguous shards of roughly equal byte size, computed from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, crc32, lit, octet_length

from geomarts.llm.documents import (
    join_by_size,
    document_key,
    pack_documents,
    text_or_empty,
)
from geomarts.llm.prefix_sums import with_prefix_sums
from geomarts.operators.skew import parallelism
from geomarts.sources.scratch import materialize


def _compute_shard_positions(
    docs: DataFrame, n_shards: int, separator_bytes: int
) -> DataFrame:
    if n_shards < 1 or separator_bytes < 1:
        raise ValueError("n_shards and separator_bytes must be at least 1")
    size = octet_length(text_or_empty()).cast("long") + separator_bytes
    checksum = crc32(text_or_empty().cast("binary"))
    sizes = docs.select(
        document_key(), size.alias("size"), checksum.alias("text_crc32")
    )
    sizes = materialize(sizes, "sizes")
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1

    with_offsets = with_prefix_sums(
        sizes, ["doc"], {"start": col("size"), "rank": lit(1)}
    )
    # Use decimals, since the byte offset times the shard count can overflow 64 bits.
    doubled_midpoint = (2 * col("start") + col("size")).cast("decimal(20,0)")
    shard = call_function(
        "div", doubled_midpoint * n_shards, lit(2 * total_bytes)
    ).cast("int")
    sharded = materialize(with_offsets.withColumn("shard", shard), "shards")
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    joined = join_by_size(sharded, first_ranks, "shard", hot_keys=True)
    return joined.withColumn("slot", col("rank") - col("first_rank"))


def assign_shards(
    docs: DataFrame, n_shards: int, separator_bytes: int = 1
) -> DataFrame:
    """Assign documents, in id order, to ``n_shards`` contiguous shards of roughly equal byte size.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus the separator), ``text_crc32``, ``start`` (byte
    offset in the corpus), ``shard`` and ``slot`` (zero-based index within the shard) for each input
    row. A document is assigned to the shard containing its midpoint, so a shard deviates from its
    target size by at most the size of the largest document. A document larger than the target size
    can leave a shard empty.

    Null and empty texts count only the separator and have checksum 0. Duplicate rows each get their
    own slot, and null ids sort last. Duplicate texts are assigned by id like any others, so a large
    duplicate group can't skew the shards. Other columns are ignored, and empty input produces
    empty output.
    """
    positions = _compute_shard_positions(docs, n_shards, separator_bytes)
    doc_id = col("doc.id").alias("doc_id")
    return positions.select(doc_id, "size", "text_crc32", "start", "shard", "slot")


def write_shards(
    docs: DataFrame, folder: str, n_shards: int, separator_bytes: int = 1
) -> None:
    """Write the rows as Parquet under ``folder/shard=N``, in id order across each shard's files.

    A shard can be written by multiple tasks. ``folder`` must not exist yet. An existing ``shard``
    column is replaced, and duplicate rows all go to the shard of their first occurrence.
    """
    positions = _compute_shard_positions(docs, n_shards, separator_bytes)
    assignments = materialize(
        positions.groupBy("doc").agg(F.min("shard").alias("shard")), "shards"
    )
    rows = join_by_size(pack_documents(docs.drop("shard")), assignments, "doc")
    ordered = rows.repartitionByRange(parallelism(docs.sparkSession), "doc")
    ordered = ordered.sortWithinPartitions("shard", "doc").select("row.*", "shard")
    ordered.write.partitionBy("shard").parquet(folder)
