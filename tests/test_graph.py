"""Test graph operators against reference implementations, covering hubs, long chains and cycles."""

import collections
import itertools
import random

import numpy as np
import pytest

from geomarts.operators import communities, components, graph, pagerank, skew
from geomarts.plans import network
from tests.support import (
    assert_rows,
    run_sql_definition,
    make_dataframe,
    latest,
    collect_sorted_rows,
)


def make_edges(friends, one_way=()):
    two_way_by_edge = {tuple(sorted(pair)): False for pair in one_way}
    two_way_by_edge |= {tuple(sorted(pair)): True for pair in friends}
    rows = [(a, b, two_way) for (a, b), two_way in two_way_by_edge.items() if a != b]
    return make_dataframe("user_a long, user_b long, two_way boolean", rows)


def build_adjacency(pairs) -> dict[int, set[int]]:
    adjacency = collections.defaultdict(set)
    for a, b in pairs:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def compute_hop_distances(start, adjacency) -> dict[int, int]:
    hops = {start: 0}
    queue = collections.deque([start])
    while queue:
        user = queue.popleft()
        for neighbour in adjacency.get(user, set()) - hops.keys():
            hops[neighbour] = hops[user] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture
def hubs(monkeypatch, as_on_a_cluster):
    """Return friendships and one-way contacts among 200 users, including two high-degree hubs."""
    monkeypatch.setattr(skew, "LOOKUP_SLICE_ROWS", 20)
    monkeypatch.setattr(skew, "PAIR_SLICE_ROWS", 5)
    rng = random.Random(7)
    friends = [(rng.randrange(200), rng.randrange(200)) for _ in range(220)]
    friends += [(hub, user) for hub in (50, 60) for user in rng.sample(range(200), 45)]
    return friends, [(50, user) for user in range(0, 200, 2)]


def test_triangles(hubs):
    adjacency = build_adjacency(itertools.chain(*hubs))
    expected = []
    for user, neighbours in adjacency.items():
        pairs = list(itertools.combinations(neighbours, 2))
        triangles = sum(b in adjacency[a] for a, b in pairs)
        expected.append(
            (
                user,
                len(neighbours),
                triangles,
                triangles / len(pairs) if pairs else None,
            )
        )
    assert_rows(graph.contact_triangles(make_edges(*hubs)), expected)


def test_friends_of_friends_counts_are_exact_with_hubs(hubs):
    friends = build_adjacency(hubs[0])
    contacts = build_adjacency(itertools.chain(*hubs))
    expected = [
        (a, b, mutual_count)
        for a, b in itertools.combinations(sorted(friends), 2)
        if (mutual_count := len(friends[a] & friends[b])) >= 2 and b not in contacts[a]
    ]
    assert_rows(graph.friends_of_friends(make_edges(*hubs)), expected)


def test_common_neighbours(hubs):
    adjacency = build_adjacency(hubs[0])
    pairs = list(itertools.combinations(range(45, 65), 2))
    edges_df = make_edges(hubs[0]).drop("two_way")
    result_df = graph.common_neighbours(
        make_dataframe("a long, b long", pairs), edges_df
    )
    assert_rows(
        result_df,
        [
            (a, b, c, len(adjacency[c]))
            for a, b in pairs
            for c in adjacency[a] & adjacency[b]
        ],
    )


def test_hops_are_shortest_path_lengths_up_to_four(hubs):
    adjacency = build_adjacency(hubs[0])
    expected = []
    for a in range(40, 70):
        hops = {
            user: count
            for user, count in compute_hop_distances(a, adjacency).items()
            if count <= 4
        }
        expected += [(str(a), str(b), hops.get(b)) for b in range(a + 1, 100)]
    assert {row[2] for row in expected} == {1, 2, 3, 4, None}
    pairs_df = make_dataframe("user_left string, user_right string", expected)
    assert_rows(graph.with_hops(pairs_df, make_edges(*hubs)), expected)


@pytest.fixture
def edges_per_chunk(spark, monkeypatch):
    """Yield a function that sets the number of edges a task processes per chunk."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    yield lambda edge_count: spark.conf.set(config_key, edge_count)
    spark.conf.unset(config_key)


def test_components_merge_at_node_shared_across_chunks(edges_per_chunk):
    edges_per_chunk(1)
    result_df = components.connected_components(
        make_dataframe("a long, b long", [(9, 1), (9, 2), (9, 3)])
    )
    assert_rows(result_df, [(1, 1), (2, 1), (3, 1), (9, 1)])


def test_components_merge_long_chain_spanning_multiple_chunks(hubs, edges_per_chunk):
    edges_per_chunk(50)
    chain = random.Random(8).sample(range(1000, 3000), 1200)
    pairs = [*hubs[0], *itertools.pairwise(chain), (-5, 2**62), (5000, 5000)]
    adjacency, expected = build_adjacency(pairs), {}
    for node in sorted(adjacency):
        if node not in expected:
            expected |= dict.fromkeys(compute_hop_distances(node, adjacency), node)
    assert_rows(
        components.connected_components(make_dataframe("a long, b long", pairs)),
        expected.items(),
    )


def test_infer_cities_propagates_by_majority_and_breaks_ties_by_name():
    position = (0.0, 0.0)
    locations_df = latest({1: position, 9: position}, "A").union(
        latest({2: position, 3: position}, "B")
    )
    friends = [
        (4, 1),
        (4, 2),
        (4, 3),
        (5, 1),
        (5, 2),
        (4, 5),
        (6, 4),
        (6, 5),
        (7, 6),
        (10, 11),
    ]
    assert_rows(
        graph.infer_cities(make_edges(friends, [(8, 1)]), locations_df),
        [
            *(
                (user, city, 0, None)
                for user, city in {1: "A", 9: "A", 2: "B", 3: "B"}.items()
            ),
            (4, "B", 1, 2),
            (5, "A", 1, 1),
            (6, "A", 2, 1),
            (7, "A", 3, 1),
            *((user, None, None, None) for user in (8, 10, 11)),
        ],
    )


def assert_pagerank(result_df, edges):
    users = sorted({user for edge in edges for user in edge})
    senders, recipients = np.searchsorted(
        users, np.array(edges, np.int64).reshape(-1, 2).T
    )
    out_degree, in_degree = (
        np.bincount(endpoints, minlength=len(users))
        for endpoints in (senders, recipients)
    )
    scores = np.ones(len(users)) / max(len(users), 1)
    for _ in range(200):
        contributions = np.bincount(
            recipients, scores[senders] / out_degree[senders], len(users)
        )
        scores = 0.85 * contributions + (
            0.15 + 0.85 * scores[out_degree == 0].sum()
        ) / max(len(users), 1)
    rows = sorted(
        collect_sorted_rows(result_df, "user_id", "in_degree", "out_degree", "score")
    )
    assert [row[:3] for row in rows] == list(zip(users, in_degree, out_degree))
    assert [row[3] for row in rows] == pytest.approx(list(scores), rel=0.001)


def test_pagerank_converges_on_cycles_chains_and_dangling_nodes(hubs):
    edges = {(a, b) for a, b in itertools.chain(*hubs) if a != b}
    edges.update(itertools.pairwise([50, *range(300, 311), 300]))
    edges.update(itertools.pairwise(range(400, 430)))
    contacts_df = make_dataframe("message_from long, message_to long", edges)
    assert_pagerank(pagerank.contact_pagerank(contacts_df), list(edges))


def test_pagerank_plan(spark, export):
    edges = collect_sorted_rows(
        run_sql_definition(export, "message_contacts"), "message_from", "message_to"
    )
    assert_pagerank(network.contact_pagerank(spark, export), edges)


def modularity(adjacency, labels) -> float:
    volumes = collections.Counter(
        labels[user] for user in adjacency for _ in adjacency[user]
    )
    internal_degree = sum(
        labels[a] == labels[b] for a in adjacency for b in adjacency[a]
    )
    total_degree = volumes.total() or 1
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def louvain(adjacency) -> dict[int, int]:
    """Detect communities with sequential Louvain, moving progressively larger groups of users."""
    labels = {user: user for user in adjacency}
    total_degree = sum(map(len, adjacency.values()))
    volumes = {user: len(neighbours) for user, neighbours in adjacency.items()}

    def move_to_best_community(group) -> bool:
        current = labels[next(iter(group))]
        group_degree = sum(len(adjacency[user]) for user in group)
        edge_counts = collections.Counter(
            labels[b] for a in group for b in adjacency[a] - group
        )
        volumes[current] -= group_degree
        best = max(
            [current, *edge_counts],
            key=lambda c: edge_counts[c] * total_degree - group_degree * volumes[c],
        )
        volumes[best] += group_degree
        labels.update(dict.fromkeys(group, best))
        return best != current

    while True:
        groups = collections.defaultdict(set)
        for user, label in labels.items():
            groups[label].add(user)
        if not sum(map(move_to_best_community, groups.values())):
            return labels
        while sum(map(move_to_best_community, groups.values())):
            continue


def assert_communities(rows, adjacency):
    labels = {user: label for user, _, label, _ in rows}
    assert len(rows) == len(adjacency)
    internal_adjacency = build_adjacency(
        (a, b) for a in adjacency for b in adjacency[a] if labels[a] == labels[b]
    )
    members = {
        label: compute_hop_distances(label, internal_adjacency)
        for label in set(labels.values())
    }
    for user, degree, label, size in rows:
        assert user in members[label] and label == min(members[label])
        assert (degree, size) == (len(adjacency[user]), len(members[label]))
    assert modularity(adjacency, labels) >= 0.85 * modularity(
        adjacency, louvain(adjacency)
    )


def test_dense_graph_communities_have_high_modularity_and_are_deterministic():
    rng = random.Random(9)
    friends = [
        (
            a,
            (
                a // 30 * 30 + rng.randrange(30)
                if rng.random() < 0.8
                else rng.randrange(150)
            ),
        )
        for a in range(150)
        for _ in range(5)
    ]
    rows = collect_sorted_rows(communities.contact_communities(make_edges(friends)))
    assert_communities(rows, build_adjacency(friends))
    assert_rows(
        communities.contact_communities(make_edges(friends[::-1]).repartition(3)), rows
    )


def test_communities_plan(spark, export):
    edges = collect_sorted_rows(
        run_sql_definition(export, "correspondents"), "user_id", "other_id", "friends"
    )
    adjacency = build_adjacency((a, b) for a, b, are_friends in edges if are_friends)
    assert_communities(
        collect_sorted_rows(network.contact_communities(spark, export)), adjacency
    )
