"""Graph analytics on the contact network.

``links`` is the output of ``contacts.contact_links``, and is scanned several times. Friends are
users who have messaged each other in both directions. A service account can be linked to most of
the network, so traversals expand from the lower-degree endpoint of an edge wherever possible.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from geomarts.operators.components import connected_components
from geomarts.operators.contacts import symmetrise_pairs, friendships, linked_users
from geomarts.operators.recommendations import PAIR_COLUMNS
from geomarts.operators.sequences import first_row
from geomarts.operators.skew import SaltedRows, dimension_join, lookup_join, pair_join
from geomarts.sources.scratch import materialize, scratch_path

_EDGE_COLUMNS = ["user_a", "user_b"]


def _orient_by_degree(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Orient each edge from lower degree (``quiet``) to higher (``busy``), breaking ties by id."""
    adjacency = symmetrise_pairs(links.select(*_EDGE_COLUMNS))
    sort_key = struct("degree", "user_id")
    return (
        lookup_join(adjacency, degrees, ["user_id"])
        .groupBy(
            least("user_id", "other_id").alias("user_a"),
            greatest("user_id", "other_id").alias("user_b"),
        )
        .agg(
            F.min(sort_key)["user_id"].alias("quiet"),
            F.max(sort_key)["user_id"].alias("busy"),
        )
        .filter(col("quiet") != col("busy"))
    )


def with_group_size(members: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add each group's row count as ``size_col``. ``members`` is scanned three times."""
    sizes = members.groupBy(group_col).agg(count("*").alias(size_col))
    return lookup_join(members, sizes, [group_col]).select(*members.columns, size_col)


def contact_components(links: DataFrame) -> DataFrame:
    """Return the id and size of each user's connected component in the friendship graph."""
    components = connected_components(links.filter("two_way").select(*_EDGE_COLUMNS))
    members = (
        linked_users(links)
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", coalesce("component", "user_id").alias("component_id"))
    )
    return with_group_size(
        materialize(members, "circles"), "component_id", "component_size"
    )


def contact_triangles(links: DataFrame) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient.

    Each triangle is enumerated once, from its lowest-degree vertex. Orienting edges by degree
    bounds each user's out-degree by roughly the square root of the edge count.
    """
    degrees = materialize(linked_users(links), "degrees")
    oriented = materialize(
        _orient_by_degree(links, degrees).select("quiet", "busy"), "upward"
    )
    triangle_counts = (
        pair_join(
            oriented.toDF("quiet", "user_a"),
            oriented.toDF("quiet", "user_b"),
            ["quiet"],
        )
        .filter(col("user_a") < col("user_b"))
        .join(links, _EDGE_COLUMNS, "left_semi")
        .select(explode(array("quiet", *_EDGE_COLUMNS)).alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("triangles"))
    )
    degree = col("degree").cast("double")
    return (
        degrees.join(triangle_counts, "user_id", "left")
        .fillna({"triangles": 0})
        .withColumn(
            "clustering", try_divide(2 * col("triangles"), degree * (degree - 1))
        )
    )


def common_neighbours(pairs: DataFrame, edge_list: DataFrame) -> DataFrame:
    """Return one row per pair and common neighbour, with the neighbour's ``degree``.

    Both inputs must be distinct id pairs with the smaller id first, and are scanned several times.
    """
    edges = edge_list.toDF(*_EDGE_COLUMNS)
    degrees = materialize(linked_users(edges), "degrees")
    adjacency = symmetrise_pairs(edges)
    oriented_pairs = _orient_by_degree(pairs.toDF(*_EDGE_COLUMNS), degrees)
    # A hub is a common neighbour of most pairs, so join its degree per edge rather than per pair.
    neighbours = dimension_join(
        adjacency.toDF("quiet", "user_id"), degrees, ["user_id"]
    )
    return (
        lookup_join(neighbours, oriented_pairs, ["quiet"])
        .join(adjacency.toDF("busy", "user_id"), ["busy", "user_id"], "left_semi")
        .select(*_EDGE_COLUMNS, "user_id", "degree")
        .toDF(*pairs.columns, "user_id", "degree")
    )


def friends_of_friends(links: DataFrame) -> DataFrame:
    """Return user pairs who have at least two common friends but have never messaged each other.

    Of two common friends, the lower-degree one cannot be either user's highest-degree friend. Each
    user's highest-degree friend is therefore excluded from pair generation and counted afterwards
    with a lookup. A hub linked to everyone then generates no pairs, but the counts remain exact.
    """
    friends = friendships(links)
    degrees = friends.groupBy("other_id").agg(count("*").alias("degree"))
    top_friends = first_row(
        lookup_join(friends, degrees, ["other_id"]),
        ["user_id"],
        [desc("degree"), "other_id"],
    ).select("user_id", col("other_id").alias("favourite"))
    other_friends = materialize(
        lookup_join(friends, top_friends, ["user_id"])
        .filter(col("other_id") != col("favourite"))
        .select("other_id", "user_id", "favourite"),
        "other-friends",
    )
    left = other_friends.toDF("via", "user_a", "favourite_a")
    right = other_friends.toDF("via", "user_b", "favourite_b")
    flags = friends.withColumn("knows", lit(1))
    excluded_count = when(col("favourite_a") == col("favourite_b"), 1).otherwise(
        zeroifnull("a_knows") + zeroifnull("b_knows")
    )
    return (
        pair_join(left, right, ["via"])
        .filter(col("user_a") < col("user_b"))
        .groupBy(*_EDGE_COLUMNS, "favourite_a", "favourite_b")
        .count()
        .join(
            flags.toDF("user_a", "favourite_b", "a_knows"),
            ["user_a", "favourite_b"],
            "left",
        )
        .join(
            flags.toDF("user_b", "favourite_a", "b_knows"),
            ["user_b", "favourite_a"],
            "left",
        )
        .select(*_EDGE_COLUMNS, (col("count") + excluded_count).alias("common_friends"))
        .filter(col("common_friends") >= 2)
        .join(links, _EDGE_COLUMNS, "left_anti")
    )


def with_hops(pairs: DataFrame, links: DataFrame, max_hops: int = 4) -> DataFrame:
    """Add ``hops``: the shortest path length in the friendship graph, or null above ``max_hops``.

    The distance between two users is one plus the minimum distance from one to any friend of the
    other. Each step expands the lower-degree endpoint and deduplicates the resulting subproblems.
    ``pairs`` is scanned several times.
    """
    friends = links.filter("two_way").select(*_EDGE_COLUMNS)
    degrees = materialize(linked_users(friends), "degrees")
    adjacency = SaltedRows(symmetrise_pairs(friends).toDF("quiet", "friend"), ["quiet"])

    def count_hops(queries: DataFrame, hops_left: int) -> DataFrame:
        direct = queries.join(friends, _EDGE_COLUMNS, "left_semi").withColumn(
            "hops", lit(1)
        )
        if hops_left <= 1:
            return direct
        unresolved = _orient_by_degree(
            queries.join(friends, _EDGE_COLUMNS, "left_anti"), degrees
        )
        next_pair = [
            least("friend", "busy").alias("a"),
            greatest("friend", "busy").alias("b"),
        ]
        steps = materialize(
            adjacency.join(unresolved).select(*_EDGE_COLUMNS, *next_pair), "steps"
        )
        subpaths = count_hops(
            steps.select("a", "b").distinct().toDF(*_EDGE_COLUMNS), hops_left - 1
        )
        return direct.unionByName(
            steps.join(subpaths.toDF("a", "b", "hops"), ["a", "b"])
            .groupBy(*_EDGE_COLUMNS)
            .agg((F.min("hops") + 1).alias("hops"))
        )

    ids = [col(name).cast("bigint") for name in PAIR_COLUMNS]
    keyed = pairs.withColumns({"user_a": least(*ids), "user_b": greatest(*ids)})
    hop_counts = count_hops(keyed.select(*_EDGE_COLUMNS).distinct(), max_hops)
    return keyed.join(hop_counts, _EDGE_COLUMNS, "left").select(*pairs.columns, "hops")


def infer_cities(links: DataFrame, latest_locations: DataFrame) -> DataFrame:
    """Assign users without a known location the most common city among their friends.

    Labels propagate breadth-first from located users, in rounds numbered by ``round_no``, until no
    new user is reached. Only the current frontier can have unlabelled friends, so only it votes.
    """
    spark = links.sparkSession
    rounds_dir = scratch_path(links.sparkSession, "waves")
    seeds = latest_locations.select(
        "user_id",
        col("act_city").alias("city"),
        lit(0).alias("round_no"),
        lit(None).cast("bigint").alias("votes"),
    )
    unlabelled_edges = lookup_join(friendships(links), seeds, ["user_id"], "left_anti")
    salted_edges = SaltedRows(
        materialize(unlabelled_edges, "unplaced-friends"), ["other_id"]
    )

    frontier = recently_visited = seeds
    for round_no in itertools.count(1):
        vote_counts = (
            salted_edges.join(frontier.select(col("user_id").alias("other_id"), "city"))
            .groupBy("user_id", "city")
            .agg(lit(round_no).alias("round_no"), count("*").alias("votes"))
        )
        labelled = first_row(vote_counts, ["user_id"], [desc("votes"), "city"])
        # A frontier's neighbours lie in the previous, current or next frontier, so excluding the
        # last two frontiers is enough.
        labelled = labelled.join(
            recently_visited.select("user_id"), "user_id", "left_anti"
        )
        labelled.write.parquet(f"{rounds_dir}/{round_no}")
        previous = frontier
        frontier = spark.read.schema(seeds.schema).parquet(f"{rounds_dir}/{round_no}")
        if frontier.isEmpty():
            break
        recently_visited = previous.unionByName(frontier)

    inferred = spark.read.schema(seeds.schema).parquet(
        rounds_dir, recursiveFileLookup=True
    )
    all_users = linked_users(links).select("user_id")
    return all_users.join(seeds.unionByName(inferred), "user_id", "full")
