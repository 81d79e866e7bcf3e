"""Test graph algorithms against brute force on a graph with chains, a cycle, a hub and cliques."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from lectern.graph import distances
from lectern.graph.circles import friend_circles
from lectern.graph.communities import friend_communities
from lectern.graph.distances import hops_to_speaker
from lectern.graph.influence import friend_influence
from lectern.graph.network import FriendNetwork
from lectern.plans import friends, sql
from tests import made_up
from tests.made_up import BASE_DATE
from tests.support import assert_same_rows, collect_rows


def _make_edges():
    rng = random.Random(4)
    chain = rng.sample([f"c{n}" for n in range(150)], 150)
    edges = list(pairwise(chain)) + list(pairwise([f"r{n % 7}" for n in range(8)]))
    edges += [("hub", f"h{n}") for n in range(80)] + [("hub", chain[0]), ("h1", "h2")]
    edges += [
        pair for k in "ab" for pair in combinations([f"{k}{n}" for n in range(6)], 2)
    ]
    edges += [("a0", "b0"), ("", "Ann"), ("loner", "loner"), ("hub", "hub")]
    edges += rng.sample(list(combinations([f"x{n}" for n in range(40)], 2)), 55)
    return edges


def _build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    return dict(adjacency)


ADJACENCY = _build_adjacency(_make_edges())


def _distances(source):
    hops, queue = {source: 0}, [source]
    for login in queue:
        for neighbor in ADJACENCY.get(login, set()) - hops.keys():
            hops[neighbor] = hops[login] + 1
            queue.append(neighbor)
    return hops


def _make_network(spark, edges):
    return FriendNetwork.of(made_up.make_dataframe(spark, "friendships", edges))


@pytest.fixture(scope="module")
def network(spark):
    return _make_network(spark, _make_edges())


def test_friend_circles_match_connected_components(network):
    expected = [
        (login, min(_distances(login)), len(_distances(login))) for login in ADJACENCY
    ]
    assert_same_rows(friend_circles(network), expected)


def test_influence_is_within_one_percent_of_exact_pagerank(network):
    logins = sorted(ADJACENCY)
    transition = np.array(
        [[(b in ADJACENCY[a]) / len(ADJACENCY[b]) for b in logins] for a in logins]
    )
    exact = np.linalg.solve(
        np.eye(len(logins)) - 0.85 * transition, np.full(len(logins), 0.15)
    )
    rows = sorted(collect_rows(friend_influence(network)))
    assert [row[:2] for row in rows] == [
        (login, len(ADJACENCY[login])) for login in logins
    ]
    np.testing.assert_allclose([row[2] for row in rows], exact, rtol=0.01)


def test_hops_to_speaker_matches_bfs(spark, network):
    speakers = ["h7", "h3", "x1", "x2", "x30", "loner", "c5"]
    talks = [
        (name, "", BASE_DATE, 1, name, None, BASE_DATE, "accepted") for name in speakers
    ]
    talks.append(
        ("over", "", BASE_DATE.replace(day=29), 1, "a1", None, BASE_DATE, "accepted")
    )
    talks.append(("open", "", BASE_DATE, 1, "r1", None, BASE_DATE, "proposed"))
    accounts = sorted({*ADJACENCY, "loner", "stranger"} - {"hub"})
    hops_by_speaker = {speaker: _distances(speaker) for speaker in speakers}
    expected = [
        (
            login,
            *min(
                ((d[login], s) for s, d in hops_by_speaker.items() if login in d),
                default=(None, None),
            ),
        )
        for login in accounts
    ]
    users_df = made_up.make_dataframe(
        spark, "users", [(login, "", None) for login in accounts]
    )
    hops_df = hops_to_speaker(
        network, users_df, made_up.make_dataframe(spark, "talks", talks), BASE_DATE
    )
    assert_same_rows(hops_df, expected)


def _compute_modularity(rows, adjacency):
    labels = {login: community for login, _, community, _ in rows}
    members, volume = defaultdict(list), Counter()
    for login, community in labels.items():
        members[community].append(login)
        volume[community] += len(adjacency[login])
    assert_same_rows(
        rows,
        [
            (x, len(adjacency[x]), min(members[labels[x]]), len(members[labels[x]]))
            for x in adjacency
        ],
    )
    internal_degree = sum(
        labels[a] == labels[b] for a in adjacency for b in adjacency[a]
    )
    return internal_degree / volume.total() - sum(
        (v / volume.total()) ** 2 for v in volume.values()
    )


def test_communities_have_high_modularity_and_are_deterministic(network, configure):
    rows = collect_rows(friend_communities(network))
    assert _compute_modularity(rows, ADJACENCY) > 0.7
    assert all(community in _distances(login) for login, _, community, _ in rows)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(friend_communities(network), rows)


def test_empty_graph_returns_empty_results(spark):
    empty_network = _make_network(spark, [("loner", "loner")])
    for algorithm in (friend_circles, friend_communities, friend_influence):
        assert algorithm(empty_network).isEmpty()


def test_late_bfs_iterations_on_ladder_graph_write_only_frontier(
    spark, monkeypatch, scratch_sizes
):
    monkeypatch.setattr(distances, "PASSES_PER_PRUNING", 3)
    paths = [[f"{side}{n}" for n in range(10)] for side in "lr"]
    edges = [*pairwise(paths[0]), *pairwise(paths[1]), *zip(*paths)]
    network = _make_network(spark, edges + [("l0", f"fan{n}") for n in range(200)])
    hops_df = distances.find_nearest_source(
        network, spark.createDataFrame([("l0",)], "login string")
    )
    expected = [
        (login, n + side) for side in (0, 1) for n, login in enumerate(paths[side])
    ]
    assert_same_rows(hops_df.filter("login NOT LIKE 'fan%'").drop("source"), expected)
    assert max(scratch_sizes[-8:]) < 50
