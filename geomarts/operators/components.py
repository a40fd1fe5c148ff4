"""Connected components, computed by reducing each component to a star rooted at its smallest node.

Uses the large-star and small-star operations from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and long paths halve in length on each
iteration instead of shrinking by one edge.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from geomarts.operators.contacts import symmetrise_pairs
from geomarts.operators.skew import lookup_join
from geomarts.sources.scratch import materialize

# Number of Arrow batches a task processes at once: a million edges at the default batch size.
BATCHES_PER_CHUNK = 100


def _local_stars(edges: DataFrame) -> DataFrame:
    """Replace each chunk of a partition's edges with star graphs that preserve connectivity."""
    batches_per_chunk = BATCHES_PER_CHUNK

    def build_stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        src, dst = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (roots_differ := root[src] != root[dst]).any():
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        is_leaf = nodes != nodes[root]
        return pa.record_batch(
            [nodes[is_leaf], nodes[root][is_leaf]], schema=chunk[0].schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches, carryover = iter(batches), []
        while chunk := list(itertools.islice(batches, batches_per_chunk)):
            # The largest node may have more edges in the next chunk, so carry its edge over.
            star_edges = build_stars(carryover + chunk)
            yield star_edges[:-1]
            carryover = [star_edges[-1:]]
        yield from carryover

    return edges.mapInArrow(process_partition, "node bigint, low bigint")


def _small_star(edges: DataFrame) -> DataFrame:
    """Rewrite the edges so that each node has at most one edge to a smaller node.

    A map-side pass reduces even the highest-degree node to one edge per chunk before the shuffle.
    """
    return _local_stars(
        _local_stars(edges).repartition("node").sortWithinPartitions("node")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest connected node) for a two-column edge list.

    Nodes that have only self-loops are omitted.
    """
    endpoints = [col(name).cast("bigint") for name in pairs.columns]
    edges = pairs.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("low")
    )
    node = col("user_id")
    neighbour = col("other_id")
    while True:
        edges = materialize(_small_star(edges), "stars")
        nodes = materialize(
            symmetrise_pairs(edges, "node", "low")
            .groupBy(node.alias("node"))
            .agg(
                F.min(least(node, neighbour)).alias("component"),
                count("*").alias("degree"),
            ),
            "star-nodes",
        )
        # Converged once the graph is a forest of stars: every non-root node has degree 1.
        if nodes.filter(
            (col("component") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return nodes.select("node", "component")
        labels = nodes.select(col("node").alias("low"), "component")
        edges = lookup_join(edges, labels, ["low"]).select(
            "node", col("component").alias("low")
        )
