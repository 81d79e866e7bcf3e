"""Multi-source shortest paths: the hop count from each user to the nearest source login."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.times import TimestampLike, timestamp_literal
from lectern.graph.network import FriendNetwork
from lectern.operators.joins import union_all
from lectern.reports.measures import accepted
from lectern.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

# How often, in iterations, settled vertices are pruned from the search.
PASSES_PER_PRUNING = 8


def hops_to_speaker(
    network: FriendNetwork, users: DataFrame, talks: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Find each account's nearest speaker with an accepted talk starting at or after ``as_of``.

    Ties are broken by the smallest login. Both ``hops`` and ``nearest_speaker`` are null if no
    such speaker is reachable in the friend graph.
    """
    upcoming_talks = accepted(talks).filter(
        F.col("start_ts") >= timestamp_literal(as_of)
    )
    speakers = upcoming_talks.selectExpr("speaker AS login").distinct()
    reachable = find_nearest_source(network, speakers).filter("hops > 0")
    distances = reachable.unionByName(
        speakers.selectExpr("login", "0 AS hops", "login AS source")
    )
    user_distances = users.select("login").join(distances, "login", "left")
    return user_distances.withColumnRenamed("source", "nearest_speaker")


def find_nearest_source(network: FriendNetwork, sources: DataFrame) -> DataFrame:
    """Return ``login, hops, source`` for users reachable from any of the distinct ``sources``.

    Labels propagate from the vertices updated in the previous iteration until convergence. Chains
    are contracted first, so the iteration count depends only on the branch vertices along a path.
    Each iteration writes only its frontier, and settled vertices and the paths to them are pruned
    periodically, so the cost of a long tail is proportional to its own size.
    """
    vertices = materialize(
        network.people.join(
            sources.selectExpr("login", "true AS is_source"), "login", "left"
        )
    )
    chain_vertices = vertices.filter("friends = 2 AND is_source IS NULL").select("id")
    paths = _contract_chains(network.arcs, chain_vertices)
    frontier = vertices.filter("is_source").selectExpr(
        "id", "struct(0 AS hops, id AS origin) AS label"
    )
    settled_labels = []
    active_labels = [frontier]
    path_state = IterationState()
    while True:
        frontier, metrics = materialize_with_metrics(
            _relax_frontier(frontier, paths, active_labels), nearest="min(label.hops)"
        )
        if metrics["nearest"] is None:
            break
        active_labels.append(frontier)
        if len(active_labels) > PASSES_PER_PRUNING:
            # Every later candidate has more hops than the frontier's minimum.
            is_final = f"label.hops <= {metrics['nearest']}"
            labels = materialize(_min_labels(union_all(active_labels)))
            settled_labels.append(labels.filter(is_final))
            active_labels = [labels.filter(f"NOT {is_final}")]
            paths, _ = path_state.save(
                paths.join(settled_labels[-1], F.expr("src = id"), "left_anti")
            )
    labels = union_all([*settled_labels, _min_labels(union_all(active_labels))]).select(
        "id", "label.*"
    )
    source_logins = network.people.selectExpr("id AS origin", "login AS source")
    labels_with_logins = labels.join(network.people, "id").join(source_logins, "origin")
    return labels_with_logins.select("login", "hops", "source")


def _min_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("id").agg(F.expr("min(label) AS label"))


def _relax_frontier(
    frontier: DataFrame, paths: DataFrame, active_labels: list[DataFrame]
) -> DataFrame:
    """Return each vertex's best label via the frontier, if it improves on all its current labels."""
    candidate_sql = (
        "struct(label.hops + length AS hops, label.origin AS origin) AS label"
    )
    candidates = _min_labels(
        paths.join(frontier, F.expr("dst = id")).selectExpr("src AS id", candidate_sql)
    )
    current_labels = union_all(active_labels).toDF("holder", "held")
    return candidates.join(
        current_labels, F.expr("id = holder AND held <= label"), "left_anti"
    )


def _contract_chains(arcs: DataFrame, chain_vertices: DataFrame) -> DataFrame:
    """Extend each arc to the next vertex outside ``chain_vertices``; return ``src, dst, length``.

    A chain vertex has exactly two neighbours. A path ending at one is extended by that vertex's
    own path in the same direction, so its length doubles each iteration (pointer jumping). Paths
    on a cycle of chain vertices never complete; if an iteration completes no path, only those
    remain. A path's ``second`` and ``penultimate`` vertices are used to prevent backtracking.
    """
    chain_flags = chain_vertices.selectExpr("id AS dst", "true AS is_passage")
    initial_paths = arcs.join(chain_flags, "dst", "left").selectExpr(
        "src",
        "dst",
        "1 AS length",
        "dst AS second",
        "src AS penultimate",
        "is_passage IS NULL AS arrived",
    )
    state = IterationState()
    previous_open_count = None
    paths, metrics = state.save(initial_paths, open="count_if(NOT arrived)")
    while metrics["open"] and metrics["open"] != previous_open_count:
        previous_open_count = metrics["open"]
        next_paths = paths.selectExpr("src AS dst", "struct(*) AS onward")
        extended_paths = (
            paths.filter("NOT arrived")
            .join(next_paths, "dst")
            .filter("onward.second <> penultimate")
            .selectExpr(
                "src",
                "onward.dst",
                "length + onward.length AS length",
                "second",
                "onward.penultimate",
                "onward.arrived",
            )
        )
        paths, metrics = state.save(
            paths.filter("arrived").unionByName(extended_paths).hint("rebalance"),
            open="count_if(NOT arrived)",
        )
    return paths.filter("arrived").select("src", "dst", "length")
