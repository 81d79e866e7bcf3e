"""Graph contraction: merge neighbouring vertices while preserving connected components.

Each iteration merges vertices around local minima of a reseeded hash (randomised contraction:
Boegeholz, Brand and Todor, ICDE 2020). The graph shrinks by a constant factor per iteration
regardless of its topology, so long chains need only logarithmically many iterations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import join_aggregate
from lectern.sources.scratch import IterationState, materialize


def contract(
    edges: DataFrame, edge_count: int, until: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Merge vertices until at most ``until`` of the ``edge_count`` directed edges remain.

    ``edges (src, dst)`` holds each edge in both directions. Returns the vertex mapping of each
    iteration and the remaining edges. A mapping assigns each ``id`` a ``leader``, which is its
    vertex ID in the next iteration.
    """
    mappings = []
    state = IterationState()
    while edge_count > until:
        mappings.append(materialize(_select_leaders(edges, seed=len(mappings))))
        contracted_edges = _relabel(edges, mappings[-1]).filter("src <> dst").distinct()
        edges, metrics = state.save(contracted_edges, arcs="count(*)")
        edge_count = metrics["arcs"]
    return mappings, edges


def compose_merges(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the mappings into the final ``id, leader``, starting from the last (smallest) one."""
    leaders = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        final_leaders = leaders.selectExpr("id AS leader", "leader AS final")
        leaders = mapping.join(final_leaders, "leader", "left")
        leaders = leaders.selectExpr("id", "coalesce(final, leader) AS leader")
    return leaders


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``id, leader`` mapping for one iteration.

    Each vertex points to its neighbour with the smallest hash. Its leader is that neighbour or
    the vertex that neighbour points to, whichever hashes lower. The second hop lets a hub and all
    the vertices pointing to it merge at once.
    """
    min_neighbour = F.expr(f"min_by(dst, xxhash64({seed}, dst))")
    pointers = edges.groupBy("src").agg(min_neighbour).toDF("id", "pick")
    leader_sql = (
        f"if(xxhash64({seed}, pick) < xxhash64({seed}, onward), pick, onward) AS leader"
    )
    return join_aggregate(pointers, pointers.toDF("pick", "onward"), "pick").selectExpr(
        "id", leader_sql
    )


def _relabel(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their leaders."""
    for endpoint in ("src", "dst"):
        leaders = mapping.selectExpr(f"id AS {endpoint}", "leader")
        edges = (
            edges.join(leaders, endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges
