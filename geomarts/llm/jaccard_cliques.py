"""Find cliques of near duplicates using a similarity lower bound instead of pairwise comparisons.

Take any set of ``c`` shingles as a centroid. Two texts that are missing ``r`` and ``s`` of them,
and have ``a`` and ``b`` extra shingles, have a Jaccard similarity of at least
``(c - r - s) / (c + a + b)``. This bound lies between ``(c - 2r) / (c + 2a)`` and
``(c - 2s) / (c + 2b)``, each of which depends on only one text. All texts whose individual bound
meets the threshold are therefore linked to each other.

When link counts are not needed, a star can replace a clique and covers twice the radius: each of
its texts is guaranteed to be linked to the hub, the text closest to the centroid.

The bound holds for any centroid. A poor choice only leaves more texts for pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from geomarts.functions.columns import let
from geomarts.llm.documents import join_by_size
from geomarts.operators.sequences import top_rows
from geomarts.sources.scratch import materialize

CliqueFinder = Callable[[DataFrame, DataFrame, int, float], DataFrame]

CLIQUES_SCHEMA = "node long, clique long, links long"
# Members sampled per bucket to compute its centroid. The sample size does not affect the result.
CENTROID_SAMPLE_SIZE = 31


def _distinct_shingles(width: int) -> Column:
    """Return the distinct shingles of the whitespace-normalised ``text`` column as strings."""

    def build_shingles(words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            return concat_ws(
                " ", *(get(words, start + offset) for offset in range(width))
            )

        starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
        return array_distinct(transform(starts, shingle_at))

    return let(split("text", " "), build_shingles)


def _compute_centroids(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Materialize the centroid (``centre``) and its ``digest`` for each ``bucket``.

    The centroid contains the shingles found in a majority of the sampled members. A group of near
    duplicates fills one bucket per band. Those buckets share a centroid, so they form one clique.
    """
    sample = top_rows(
        members, ["bucket"], [xxhash64("node"), "node"], CENTROID_SAMPLE_SIZE
    )
    sample_texts = sample.select("node", "bucket", "size").join(texts, "node")
    shingles = sample_texts.select(
        "bucket", "size", explode(_distinct_shingles(width)).alias("shingle")
    )
    counts = shingles.groupBy("bucket", "size", "shingle").count()
    majority_shingles = counts.filter(
        2 * col("count") > least("size", lit(CENTROID_SAMPLE_SIZE))
    )
    centroids = majority_shingles.groupBy("bucket").agg(
        sort_array(collect_list("shingle")).alias("centre")
    )
    digest = unhex(sha2(concat_ws("\n", "centre"), 256))
    return materialize(centroids.withColumn("digest", digest), "centres")


def _compute_centroid_deviations(
    members: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Compare each node with the centroid of its largest bucket and materialize the result.

    ``digest`` identifies the centroid. ``own`` holds the numerator (``above``) and denominator
    (``below``) of the node's individual similarity bound.
    """

    def compute_bound(shingles: Column) -> Column:
        n_shingles = size(shingles).cast("long")
        centroid_size = size("centre").cast("long")

        def build_fraction(n_shared: Column) -> Column:
            denominator = centroid_size + 2 * (n_shingles - n_shared)
            return struct(
                (2 * n_shared - centroid_size).alias("above"),
                denominator.alias("below"),
            )

        return let(
            size(array_intersect(shingles, "centre")).cast("long"), build_fraction
        )

    largest_bucket = F.max(struct("size", "bucket"))["bucket"].alias("bucket")
    with_buckets = texts.join(members.groupBy("node").agg(largest_bucket), "node")
    with_centroids = join_by_size(
        with_buckets, _compute_centroids(members, texts, width), "bucket", hot_keys=True
    )
    node_bound = let(_distinct_shingles(width), compute_bound).alias("own")
    return materialize(
        with_centroids.select("node", "copies", "digest", node_bound), "deviations"
    )


def _similarity_lower_bound(left: Column, right: Column) -> Column:
    return (left["above"] + right["above"]) / (left["below"] + right["below"])


def _group_into_cliques(nodes: DataFrame) -> DataFrame:
    totals = nodes.groupBy("digest").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("all")
    )
    link_count = (col("all") - col("copies")).alias("links")
    cliques = join_by_size(nodes, totals, "digest", hot_keys=True).select(
        "node", "clique", link_count
    )
    return materialize(cliques.filter("links > 0"), "cliques")


def find_cliques(
    members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Find cliques by comparing each text with the centroid of its largest bucket.

    ``members`` has ``node``, ``bucket`` and the bucket's ``size``; ``texts`` has ``node``, ``text``
    and ``copies``. Returns a materialized table with ``CLIQUES_SCHEMA``, where ``clique`` is the
    smallest node id in the clique and ``links`` counts the documents of its other nodes. Nodes
    that belong to no clique are omitted.
    """
    node_bound = col("own")
    deviations = _compute_centroid_deviations(members, texts, width)
    return _group_into_cliques(
        deviations.filter(_similarity_lower_bound(node_bound, node_bound) >= threshold)
    )


def find_stars(
    members: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Like ``find_cliques``, but find stars, so ``links`` includes indirect links via the hub."""
    node_bound = col("own")
    deviations = _compute_centroid_deviations(members, texts, width)
    hub_bound = F.max(
        struct(_similarity_lower_bound(node_bound, node_bound), node_bound)
    )["own"]
    hubs = materialize(deviations.groupBy("digest").agg(hub_bound.alias("hub")), "hubs")
    with_hubs = join_by_size(deviations, hubs, "digest", hot_keys=True)
    return _group_into_cliques(
        with_hubs.filter(_similarity_lower_bound(node_bound, col("hub")) >= threshold)
    )
