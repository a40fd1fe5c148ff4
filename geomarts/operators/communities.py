"""Community detection on the friendship graph by parallel modularity optimisation.

As in the Louvain method, two phases alternate: merging whole communities and moving individual
users to a neighbouring community. A step is accepted only if it increases modularity. All ties
are broken by id hashes, so the result is deterministic for a given graph.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from geomarts.operators.components import connected_components
from geomarts.operators.contacts import symmetrise_pairs, linked_users
from geomarts.operators.graph import with_group_size
from geomarts.operators.proximity import as_other
from geomarts.operators.sequences import first_row
from geomarts.operators.skew import SaltedRows
from geomarts.sources.scratch import materialize

# A phase continues while each step's relative modularity gain exceeds this threshold.
_MIN_MODULARITY_GAIN = 0.01
# Move only a fraction of users per step, or neighbours would keep swapping communities.
_MOVE_RATE_TENTHS = 7


@dataclass(frozen=True)
class _CommunityState:
    """Community assignments and the aggregates needed by the next step."""

    members: DataFrame  # user_id, degree, community
    ties: DataFrame  # friendship edges in both directions, with community and other_community
    volumes: DataFrame  # community, volume (sum of member degrees)
    total_volume: float
    modularity: float


def _evaluate_communities(
    salted_edges: SaltedRows, members: DataFrame
) -> _CommunityState:
    members = materialize(members, "members")
    user = col("user_id")
    other = col("other_id")
    community = col("community")

    # Join each endpoint to its community, then group by undirected edge to combine the two.
    pairs = (
        salted_edges.join(members)
        .groupBy(
            least(user, other).alias("user_a"), greatest(user, other).alias("user_b")
        )
        .agg(
            min_by(community, user).alias("of_a"), max_by(community, user).alias("of_b")
        )
    )
    community_a = col("of_a")
    community_b = col("of_b")
    edges = symmetrise_pairs(materialize(pairs, "ties")).select(
        user,
        other,
        when(user < other, community_a).otherwise(community_b).alias("community"),
        when(user < other, community_b).otherwise(community_a).alias("other_community"),
    )
    intra_count = count_if(community == col("other_community"))
    volumes = edges.groupBy(community).agg(
        count("*").alias("volume"), intra_count.alias("inside")
    )
    volumes = materialize(volumes, "volumes")
    sum_squares = F.sum(col("volume").cast("decimal(18, 0)") * col("volume"))
    total, internal, expected = volumes.agg(
        F.sum("volume"), F.sum("inside"), sum_squares
    ).first()
    modularity = internal / total - int(expected) / total**2 if total else 0.0
    return _CommunityState(
        members, edges, volumes.drop("inside"), float(total or 1), modularity
    )


def _merge_communities(division: _CommunityState, seed: int) -> DataFrame:
    """Select each community's best merge target and return the updated assignments.

    Communities that select each other merge. A community that no other selects merges into its
    target if the gain remains positive.
    """
    community = col("community")
    target = col("other_community")
    volume = col("volume").cast("double")
    target_volume = col("other_volume")
    gain = col("count") - volume * target_volume / division.total_volume
    candidates = (
        division.ties.filter(community != target)
        .groupBy(community, target)
        .count()
        .join(as_other(division.volumes, []), "other_community")
        .join(division.volumes, "community")
        .filter(gain > 0)
    )
    # Normalise the gain by volume so that a few large communities do not absorb all the others.
    order = [
        desc(gain / sqrt(volume * target_volume)),
        xxhash64(least(community, target), greatest(community, target), lit(seed)),
    ]
    proposals = materialize(first_row(candidates, ["community"], order), "picks")
    incoming = proposals.groupBy(target).agg(F.sum("volume").alias("suitor_volume"))
    target_proposals = proposals.select(
        community.alias("other_community"), target.alias("their_pick")
    )

    # The gain must stay positive after accounting for concurrent merges into the same target.
    added_volume = (col("suitor_volume") - volume) / 2
    has_gain = (
        col("count") > volume * (target_volume + added_volume) / division.total_volume
    )
    untargeted = proposals.join(
        incoming.select(target.alias("community")), "community", "left_anti"
    )
    one_way_merges = (
        untargeted.join(incoming, "other_community")
        .filter(has_gain)
        .select(community, target)
    )
    mutual_merges = (
        proposals.join(target_proposals, "other_community")
        .filter((col("their_pick") == community) & (target < community))
        .select(community, target)
    )
    members = division.members
    for merges in (one_way_merges, mutual_merges):
        members = members.join(merges, "community", "left").select(
            "user_id", "degree", coalesce(target, community).alias("community")
        )
    return members


def _move_users(division: _CommunityState, seed: int) -> DataFrame:
    """Assign a sample of users to their current or a neighbouring community, by highest gain."""
    current = division.members.select(
        "user_id", col("community").alias("option"), lit(0)
    )
    sampled = division.ties.filter(
        pmod(xxhash64("user_id", lit(seed)), 10) < _MOVE_RATE_TENTHS
    )
    candidates = (
        sampled.select(
            "user_id", col("other_community").alias("option"), lit(1).alias("ties")
        )
        .union(current)
        .groupBy("user_id", "option")
        .agg(F.sum("ties").alias("ties"))
        .join(division.volumes.withColumnRenamed("community", "option"), "option")
        .join(division.members, "user_id")
    )
    degree = col("degree").cast("double")
    is_current = col("option") == col("community")
    volume_without_user = col("volume") - when(is_current, degree).otherwise(0)
    gain = col("ties") - degree * volume_without_user / division.total_volume
    order = [desc(gain), desc(is_current), xxhash64("option", lit(seed))]
    best = first_row(candidates, ["user_id"], order)
    return best.select("user_id", "degree", col("option").alias("community"))


def _iterate_until_converged(
    step: Callable[[_CommunityState, int], DataFrame],
    division: _CommunityState,
    salted_edges: SaltedRows,
    seeds: Iterator[int],
) -> _CommunityState:
    while True:
        candidate = _evaluate_communities(salted_edges, step(division, next(seeds)))
        if not _improves_modularity(candidate, division):
            return candidate if candidate.modularity > division.modularity else division
        division = candidate


def _improves_modularity(after: _CommunityState, before: _CommunityState) -> bool:
    return after.modularity - before.modularity > _MIN_MODULARITY_GAIN * abs(
        after.modularity
    )


def contact_communities(links: DataFrame) -> DataFrame:
    """Assign each user with a friend to a community, identified by its smallest user id."""
    friends = links.filter("two_way").select("user_a", "user_b")
    salted_edges = SaltedRows(symmetrise_pairs(friends), ["user_id"])
    seeds = itertools.count()
    state = _evaluate_communities(
        salted_edges, linked_users(friends).withColumn("community", col("user_id"))
    )
    while True:
        merged = _iterate_until_converged(
            _merge_communities, state, salted_edges, seeds
        )
        state = _iterate_until_converged(_move_users, merged, salted_edges, seeds)
        if not _improves_modularity(state, merged):
            break

    # Moves can disconnect a community. Splitting it into components can only increase modularity.
    internal_edges = state.ties.filter(col("community") == col("other_community"))
    components = connected_components(internal_edges.select("user_id", "other_id"))
    members = state.members.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    )
    assignments = members.select(
        "user_id",
        col("degree").alias("friends"),
        coalesce("component", "user_id").alias("community_id"),
    )
    return with_group_size(
        materialize(assignments, "communities"), "community_id", "community_size"
    )
