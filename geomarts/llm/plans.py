"""Plans that run each corpus operator on a full exported table. Each takes (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
)

from geomarts.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    licenses,
    mixing,
    quality,
    sharding,
    token_files,
    warc,
)
from geomarts.llm.license_templates import FAMILY_NAMES, TEMPLATES
from geomarts.plans.snapshot import read_table
from geomarts.sources.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
SHARDS = 8
EOS_TOKEN_ID = 2


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes after per-source boilerplate removal."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    report = assessed.withColumn("n_removed_lines", size("removed_lines").cast("long"))
    return report.drop("removed_lines", "clean_text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"))
    ids_csv = btrim(to_json("ids"), lit("[]"))
    token_columns = {
        "n_tokens": size("ids").cast("long"),
        "ids_sha256": sha2(ids_csv, 256),
    }
    decoded = bpe.decode(encoded.withColumns(token_columns))
    return decoded.select(
        "doc_id", *token_columns, sha2("text", 256).alias("decoded_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    folder = scratch_path(spark, "warc")
    warc.write_warc(
        read_table(spark, data_dir, "pages"), folder, dt.datetime.now(dt.timezone.utc)
    )
    payload_bytes = octet_length("payload").cast("long").alias("payload_bytes")
    records = warc.resolve_revisits(warc.read_warc(spark, folder), payload_bytes)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_files_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip token ids through grammar-compressed files; return offsets, counts and checksums."""
    folder = scratch_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), folder, EOS_TOKEN_ID
    )
    stored = token_files.read_tokens(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SCALE, MAX_EPOCHS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def _format_labels(matches: Column) -> Column:
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a common license family, and all licenses it matches.

    ``score`` is the document's highest match score, or 0 if it has no matches.
    """
    scanned = licenses.scan_licenses(
        read_table(spark, data_dir, "documents"), TEMPLATES
    )
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["start"]).alias("first_word"),
        array_max(family_matches["start"]).alias("last_word"),
        _format_labels(family_matches).alias("base_labels"),
        _format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    duplicates = exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return duplicates.withColumnRenamed("digest", "text_sha256")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight contiguous shards of roughly equal byte size.

    ``grown_shard`` is null because adding a shard would move every shard boundary.
    """
    assignments = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "start"
    )
