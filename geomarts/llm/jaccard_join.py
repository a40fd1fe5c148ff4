"""A self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse documents with identical words into one node, so exact duplicates are never paired.
2. Bucket nodes by MinHash LSH band. Nodes that share a bucket are candidates.
3. In large buckets, group texts close to the same centroid into a clique, whose members are
   guaranteed to be linked.
4. Split buckets into blocks. Each pair of blocks is a tile, unless both belong to the same clique.
5. Within each tile, compare signatures incrementally and prune candidates by posterior probability.
6. Fetch the texts of the remaining candidates and compute their exact similarity.

Candidate pairs are never expanded into rows. There are no false positives. With the defaults, the
false negative probability is below one in a million for a pair exactly at the threshold, and far
lower for more similar pairs.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from geomarts.functions.columns import let
from geomarts.llm import jaccard_tiles, minhash, tasks
from geomarts.llm.documents import (
    join_by_size,
    document_key,
    filter_kept_documents,
    collapse_whitespace,
    text_or_empty,
)
from geomarts.llm.jaccard_cliques import (
    CLIQUES_SCHEMA,
    CliqueFinder,
    find_cliques,
    find_stars,
)
from geomarts.operators.components import connected_components
from geomarts.operators.skew import parallelism
from geomarts.sources.scratch import empty_table, materialize

# Maximum average texts and words per block. These bound task memory and do not affect the result.
BLOCK_TEXTS = 1024
BLOCK_WORDS = 500_000
_WORDS_PER_PASS = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two texts are linked as near duplicates.

    A text with fewer than ``shingle_words`` words is treated as a single shingle. ``tolerance`` is
    the posterior probability below which a candidate is pruned. It also sets the LSH band width.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 5e-8

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and 0 < self.tolerance < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def band_values(self) -> int:
        """The largest band width whose false negative rate at the threshold is within tolerance."""
        for width in (4, 2):
            if (1 - self.threshold**width) ** (
                minhash.SIGNATURE_LENGTH // width
            ) <= self.tolerance:
                return width
        return 1


def _normalised_text() -> Column:
    return trim(collapse_whitespace(text_or_empty())).alias("text")


def _minhash_batches(batches: tasks.Batches, width: int) -> tasks.Batches:
    for batch in batches:
        lengths = batch["hashes"].value_lengths().to_numpy().astype(np.int64)
        for row_slice in tasks.chunk_by_size(lengths, _WORDS_PER_PASS):
            chunk = batch[row_slice]
            hashes = chunk["hashes"].flatten().to_numpy()
            values = minhash.compute_signatures(hashes, lengths[row_slice], width)
            signatures = pa.array(map(bytes, values), pa.binary())
            with_word_counts = chunk.drop_columns("hashes").append_column(
                "n_words", lengths[row_slice]
            )
            yield with_word_counts.append_column("signature", signatures)


def _compute_doc_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Materialize ``doc``, ``print`` (text digest), ``n_words`` and ``signature`` for each row."""

    def pad_to_width(hashes: Column) -> Column:
        return concat(hashes, array_repeat(lit(0).cast("long"), width - F.size(hashes)))

    hashes = let(
        transform(split("text", " "), lambda word: xxhash64(word)), pad_to_width
    )
    digest = unhex(sha2("text", 256)).alias("print")
    texts = docs.select(document_key(), _normalised_text())
    hashed_docs = texts.select("doc", digest, hashes.alias("hashes"))
    schema = (
        hashed_docs.drop("hashes")
        .schema.add("n_words", "long")
        .add("signature", "binary")
    )
    minhash_fn = functools.partial(_minhash_batches, width=width)
    return materialize(tasks.map_batches(hashed_docs, minhash_fn, schema), "signatures")


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Materialize each distinct text's smallest ``doc``, row count (``copies``) and ``node`` id."""
    distinct_texts = signatures.groupBy("print").agg(
        F.min("doc").alias("doc"),
        count("*").alias("copies"),
        first("n_words").alias("n_words"),
        first("signature").alias("signature"),
    )
    # Each partition is written by exactly one task attempt, so ids stay unique despite retries.
    return materialize(
        distinct_texts.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _block_count(n_texts: Column, n_words: Column) -> Column:
    return least(
        n_texts, ceil(greatest(n_texts / BLOCK_TEXTS, n_words / BLOCK_WORDS))
    ).cast("int")


def _find_bucket_members(nodes: DataFrame, band_values: int) -> DataFrame:
    """Materialize one row per ``node`` and shared ``bucket``, with ``size`` and ``is_large``."""
    band_bytes = band_values * minhash.SIGNATURE_DTYPE.itemsize
    starts = range(
        1, minhash.SIGNATURE_LENGTH * minhash.SIGNATURE_DTYPE.itemsize, band_bytes
    )
    bands = array(
        *(xxhash64(substring("signature", start, band_bytes)) for start in starts)
    )
    members = nodes.select("node", "n_words", posexplode(bands).alias("band", "key"))

    size = count("*")
    is_large = _block_count(size, F.sum("n_words")) > 1
    members_fingerprint = struct(F.min("node"), bit_xor(xxhash64("node")))
    buckets = members.groupBy("band", "key").agg(
        size.alias("size"),
        members_fingerprint.alias("roll"),
        is_large.alias("is_large"),
    )
    # Deduplicate buckets with identical members: only the first can produce new candidate pairs.
    bucket = struct("band", "key")
    by_membership = buckets.filter("size > 1").groupBy("roll", "size", "is_large")
    buckets = materialize(
        by_membership.agg(F.min(bucket).alias("bucket")).drop("roll"), "buckets"
    )
    members = members.select("node", "n_words", bucket.alias("bucket"))
    return materialize(
        join_by_size(members, buckets, "bucket", hot_keys=True), "members"
    )


def _with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the whitespace-normalised ``text`` onto a materialized DataFrame by ``doc``."""
    doc_keys = materialize(df.select("doc").distinct(), "wanted")
    texts = join_by_size(
        docs.select(document_key(), "text"), doc_keys, "doc", "left_semi"
    )
    return df.join(
        texts.select("doc", _normalised_text()).dropDuplicates(["doc"]), "doc"
    )


def _find_large_bucket_cliques(
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    clique_finder: CliqueFinder,
) -> DataFrame:
    """Find cliques or stars among the members of large buckets."""
    large_bucket_members = members.filter("is_large")
    if large_bucket_members.isEmpty():
        return empty_table(docs.sparkSession, CLIQUES_SCHEMA)
    large_bucket_nodes = nodes.select("node", "doc", "copies").join(
        large_bucket_members, "node", "left_semi"
    )
    texts = materialize(
        _with_texts(materialize(large_bucket_nodes, "crowds"), docs), "crowd-texts"
    )
    return clique_finder(
        large_bucket_members, texts, similarity.shingle_words, similarity.threshold
    )


def _assign_blocks(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign a ``clique`` and ``block`` to each bucket member.

    Each block is paired with the first ``partners`` blocks of its bucket. The blocks of the
    bucket's largest clique (``core``) come last and are not paired with each other, so buckets
    with no members outside the core are dropped.
    """
    members = members.join(cliques.select("node", "clique"), "node", "left")
    clique_stats = members.groupBy("bucket", "clique").agg(
        count("*").alias("size"), F.sum("n_words").alias("words")
    )
    core = F.max(when(col("clique").isNotNull(), struct("size", "words", "clique")))
    core_size = zeroifnull(core["size"])
    core_words = zeroifnull(core["words"])
    layouts = clique_stats.groupBy("bucket").agg(
        core["clique"].alias("core"),
        _block_count(core_size, core_words).alias("inner"),
        _block_count(F.sum("size") - core_size, F.sum("words") - core_words).alias(
            "outer"
        ),
    )
    n_core_blocks = col("inner")
    n_other_blocks = col("outer")
    node_hash = F.hash("node")
    layouts = materialize(layouts.filter(n_other_blocks > 0), "layouts")

    in_core = col("clique") == col("core")
    return join_by_size(members, layouts, "bucket", hot_keys=True).select(
        "node",
        "bucket",
        coalesce("clique", "node").alias("clique"),
        when(in_core, n_other_blocks + pmod(node_hash, n_core_blocks))
        .otherwise(pmod(node_hash, n_other_blocks))
        .alias("block"),
        when(in_core, n_other_blocks)
        .otherwise(n_other_blocks + n_core_blocks)
        .alias("partners"),
    )


def _build_tiles(nodes: DataFrame, block_assignments: DataFrame) -> DataFrame:
    """Build one row per ``tile`` with its ``band`` and its ``left`` and ``right`` blocks.

    A block paired with itself appears only in ``left``. Most nodes share no bucket with any other,
    so signatures are joined only for those that do. This avoids shuffling every signature once per
    band.
    """
    block = col("block")
    other_block = col("other")
    members = block_assignments.join(nodes.select("node", "signature"), "node")
    member_list = collect_list(struct("node", "clique", "signature")).alias("members")
    blocks = members.groupBy("bucket", "block", "partners").agg(member_list)
    block_pairs = blocks.withColumn(
        "other", explode(sequence(lit(0), col("partners") - 1))
    )
    tile_key_cols = (
        "bucket.band",
        "bucket.key",
        least(block, other_block),
        greatest(block, other_block),
    )
    tiles = (
        block_pairs.withColumn("tile", concat_ws("/", *tile_key_cols))
        .repartition(parallelism(nodes.sparkSession), "tile")
        .groupBy("tile", col("bucket.band").alias("band"))
        .agg(
            first(when(block <= other_block, col("members")), ignorenulls=True).alias(
                "left"
            ),
            first(when(block > other_block, col("members")), ignorenulls=True).alias(
                "right"
            ),
            (F.max(block == other_block) | (count("*") == 2)).alias("complete"),
        )
    )
    return tiles.filter("complete").drop("complete")


def _prune_candidates(
    docs: DataFrame,
    nodes: DataFrame,
    block_assignments: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Prune each tile and return the remaining nodes with their texts, sorted by tile and slot."""
    prune_fn = functools.partial(
        jaccard_tiles.prune,
        band_values=similarity.band_values,
        needed=minhash.min_agreements_per_step(
            similarity.threshold, similarity.tolerance
        ),
    )
    pruned = tasks.map_batches(
        _build_tiles(nodes, block_assignments),
        prune_fn,
        jaccard_tiles.CANDIDATES_SCHEMA,
    )
    candidates = materialize(
        pruned.join(nodes.select("node", "doc", "copies"), "node"), "survivors"
    )
    candidate_texts = _with_texts(candidates, docs).select("*", "doc.id").drop("doc")
    by_tile = candidate_texts.repartition(parallelism(docs.sparkSession), "tile")
    return by_tile.sortWithinPartitions("tile", "slot")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``id_a``, ``id_b`` and ``similarity`` for each linked pair of distinct texts.

    Each text is identified by the smallest id among its exact duplicates, matching ``text_id`` in
    ``cluster_near_duplicates``. Unlike the cluster output, the number of pairs grows quadratically
    with the size of a near-duplicate group.
    """
    nodes = _build_nodes(_compute_doc_signatures(docs, similarity.shingle_words))
    verify_fn = functools.partial(
        jaccard_tiles.verified_pairs,
        width=similarity.shingle_words,
        threshold=similarity.threshold,
    )
    no_cliques = empty_table(docs.sparkSession, CLIQUES_SCHEMA)
    block_assignments = _assign_blocks(
        _find_bucket_members(nodes, similarity.band_values), no_cliques
    )
    candidates = _prune_candidates(docs, nodes, block_assignments, similarity)
    pairs = tasks.map_batches(candidates, verify_fn, jaccard_tiles.PAIRS_SCHEMA)
    sorted_ids = array_sort(array("id_a", "id_b"))
    return pairs.select(
        sorted_ids[0].alias("id_a"), sorted_ids[1].alias("id_b"), "similarity"
    )


def _assign_clusters(
    docs: DataFrame, similarity: SimilarityConfig, clique_finder: CliqueFinder
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    The result includes ``doc``, ``repeats``, ``original`` (the smallest key with the same text),
    ``keeper`` (the smallest key in the cluster) and ``n_links``.
    """
    signatures = _compute_doc_signatures(docs, similarity.shingle_words)
    nodes = _build_nodes(signatures)
    verify_fn = functools.partial(
        jaccard_tiles.verified_tallies,
        width=similarity.shingle_words,
        threshold=similarity.threshold,
    )
    members = _find_bucket_members(nodes, similarity.band_values)
    cliques = _find_large_bucket_cliques(
        docs, nodes, members, similarity, clique_finder
    )
    candidates = _prune_candidates(
        docs, nodes, _assign_blocks(members, cliques), similarity
    )
    link_counts = materialize(
        tasks.map_batches(candidates, verify_fn, jaccard_tiles.LINK_COUNTS_SCHEMA),
        "tallies",
    )
    link_counts = link_counts.unionByName(cliques.withColumnRenamed("clique", "root"))
    link_totals = link_counts.groupBy("node").agg(F.sum("links").alias("links"))
    components = link_totals.join(
        connected_components(link_counts.select("node", "root")), "node"
    )

    linked_nodes = nodes.join(components, "node", "left").select(
        "print",
        col("doc").alias("original"),
        coalesce("component", "node").alias("component"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"), "related")
    canonical_docs = linked_nodes.groupBy("component").agg(
        F.min("original").alias("keeper")
    )
    clusters = join_by_size(
        linked_nodes, canonical_docs, "component", hot_keys=True
    ).drop("component")

    doc_counts = signatures.groupBy("doc", "print").agg(count("*").alias("repeats"))
    joined = join_by_size(
        doc_counts, materialize(clusters, "classes"), "print", "left", hot_keys=True
    )
    singleton_defaults = {
        name: coalesce(name, "doc") for name in ("original", "keeper")
    }
    cluster_assignments = joined.withColumns(singleton_defaults).fillna({"n_links": 0})
    return cluster_assignments.withColumn("kept", col("keeper") == col("doc"))


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link documents that meet the similarity threshold and cluster them by connected component.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in its cluster),
    ``n_links`` (the number of other rows linked to it, including exact duplicates), ``text_id``
    (the smallest id with identical words) and ``kept`` (true for one document per cluster). Words
    are compared exactly.

    Null and empty texts are duplicates of each other and link to nothing else. Duplicate rows are
    returned once and count as exact duplicates. A null id represents a cluster only if the cluster
    has no other id. Long texts are compared in full, other columns are ignored, and empty input
    produces an empty result.
    """
    return _assign_clusters(docs, similarity, find_cliques).select(
        col("doc.id").alias("doc_id"),
        col("keeper.id").alias("class_id"),
        "n_links",
        col("original.id").alias("text_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row from each cluster found by ``cluster_near_duplicates``.

    Link counts are not needed, so texts guaranteed to link to the same hub are not compared with
    each other.
    """
    decisions = _assign_clusters(docs, similarity, find_stars).select(
        "doc", "kept", "repeats"
    )
    return filter_kept_documents(docs, materialize(decisions, "verdicts"))
