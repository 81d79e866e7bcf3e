"""Influence scores: PageRank on the friend graph, normalized to a mean of 1."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.graph.network import FriendNetwork
from lectern.operators.joins import union_all
from lectern.sources.scratch import IterationState


def friend_influence(
    network: FriendNetwork, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return ``login, friends, influence``, with each score's relative error within ``tolerance``.

    A user's influence is ``1 - damping`` plus ``damping`` times the sum of their friends'
    contributions, where each user's score is split evenly among their friends. The graph is
    undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration applies,
    cutting the number of iterations to about a third.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    reset_prob = 1 - damping
    mean_degree = max(network.arc_count, 1) / max(network.head_count, 1)
    initial_score = f"{reset_prob}D + {damping / mean_degree}D * friends"
    scores = network.people.selectExpr(
        "id", "friends", f"{initial_score} AS score", "0D AS before"
    )
    state = IterationState()
    for weight in _chebyshev_weights(damping):
        contribs = scores.selectExpr("id AS src", "score / friends AS share")
        incoming_contribs = network.arcs.join(contribs, "src").selectExpr(
            "dst AS id", "share"
        )
        state_cols = ("friends", "score", "before")
        updated_scores = (
            union_all([incoming_contribs, scores.select("id", *state_cols)])
            .groupBy("id")
            .agg(
                F.expr(f"{reset_prob}D + {damping}D * sum(share) AS influence"),
                *(F.expr(f"max({name}) AS {name}") for name in state_cols),
            )
        )
        scores, metrics = state.save(
            updated_scores.selectExpr(
                "id",
                "friends",
                "influence",
                f"before + {weight}D * (influence - before) AS score",
                "score AS before",
            ),
            absolute="max(abs(influence - before))",
            per_friend="max(abs(influence - before) / friends)",
            smallest_share="min(influence / friends)",
        )
        if not network.arc_count or _error_bound(reset_prob, **metrics) <= tolerance:
            break
    ranked = network.people.join(scores.select("id", "influence"), "id")
    return ranked.select("login", "friends", "influence")


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _error_bound(
    reset_prob: float, absolute: float, per_friend: float, smallest_share: float
) -> float:
    """Return a guaranteed bound on every score's relative error, given the latest residuals.

    The inverse of the system matrix is non-negative. It maps ``reset_prob`` to the solution, and
    the degrees to the degrees divided by ``reset_prob``. Each identity converts a residual bound
    into an error bound.
    """
    error_per_degree = per_friend / reset_prob
    degree_bound = (
        error_per_degree / (smallest_share - error_per_degree)
        if smallest_share > error_per_degree
        else float("inf")
    )
    return min(absolute / reset_prob, degree_bound)
