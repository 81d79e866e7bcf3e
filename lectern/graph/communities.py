"""Community detection: find groups with many more internal friendships than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.graph.network import FriendNetwork
from lectern.operators.joins import join_aggregate
from lectern.sources.scratch import IterationState, materialize

# Modularity changes this small are floating-point noise caused by summation order.
_EPSILON = 1e-9


def friend_communities(network: FriendNetwork, min_gain: float = 0.005) -> DataFrame:
    """Detect communities and return ``login, friends, community, community_size``.

    Each vertex starts in its own community. In each iteration, communities select their
    highest-affinity neighbour and merge along those edges, as in affinity clustering (Bateni et
    al., NeurIPS 2017). The loop stops once the modularity gain is below ``min_gain``, and an
    iteration that lowers modularity is discarded. Ties are broken by hash, so the result is
    deterministic. Each community is identified by its smallest login.
    """
    if not network.arc_count:
        return network.groups([], "community")
    total_weight = f"{network.arc_count}D"
    # The weights of a community's edges sum to its volume.
    modularity_sql = (
        f"sum(weight * (int(src = dst) - src_volume / {total_weight})) / {total_weight}"
    )
    singletons = network.people.selectExpr("id", "id AS leader", "friends AS volume")
    state = IterationState()
    edges, initial_metrics = state.save(
        _links(network.arcs.selectExpr("*", "1L AS weight"), singletons),
        modularity=modularity_sql,
    )
    merges = []
    previous_modularity = initial_metrics["modularity"]
    while True:
        assignments = materialize(_merge_communities(edges, total_weight))
        edges, metrics = state.save(
            _links(edges, assignments), modularity=modularity_sql
        )
        gain = metrics["modularity"] - previous_modularity
        previous_modularity = metrics["modularity"]
        if gain > _EPSILON:
            merges.append(assignments)
        if gain < max(min_gain, _EPSILON):
            return network.groups(merges, "community")


def _links(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Sum edge ``weight`` per pair of communities and attach the volume of each endpoint."""
    for endpoint in ("src", "dst"):
        lookup = assignments.selectExpr(
            f"id AS {endpoint}",
            f"leader AS new_{endpoint}",
            f"volume AS {endpoint}_volume",
        )
        edges = edges.drop(f"{endpoint}_volume").join(lookup, endpoint)
    grouped = edges.groupBy("new_src", "new_dst", "src_volume", "dst_volume").sum(
        "weight"
    )
    return grouped.toDF("src", "dst", "src_volume", "dst_volume", "weight")


def _merge_communities(edges: DataFrame, total_weight: str) -> DataFrame:
    """Return ``id, leader, volume``: each community's merge target and the merged volume.

    Affinity is symmetric, so every chain of best-neighbour pointers ends in a mutual pair. That
    pair is merged, together with every community that reaches it within two hops.
    """
    excess_weight = f"(weight - double(src_volume) * dst_volume / {total_weight})"
    affinity = f"""struct({excess_weight} / sqrt(double(src_volume) * dst_volume),
                            xxhash64(least(src, dst), greatest(src, dst)))"""
    best_neighbour = (
        f"max_by(dst, {affinity}) FILTER (WHERE src <> dst AND {excess_weight} > 0)"
    )
    pointers = materialize(
        edges.groupBy("src", "src_volume")
        .agg(F.expr(f"coalesce({best_neighbour}, src)"))
        .toDF("id", "volume", "hop1")
    )
    paths = pointers
    for hop in (1, 2, 3):
        next_hops = pointers.selectExpr(f"id AS hop{hop}", f"hop1 AS hop{hop + 1}")
        paths = paths.join(next_hops, f"hop{hop}")
    assignments = paths.selectExpr(
        "id", "if(hop2 = hop4, least(hop2, hop3), id) AS leader", "volume"
    )
    volumes = assignments.groupBy("leader").agg(F.expr("sum(volume) AS volume"))
    return join_aggregate(assignments.drop("volume"), volumes, "leader")
