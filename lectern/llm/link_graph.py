"""Host trust and distrust scores, propagated over the link graph by personalised PageRank.

Trust propagates forward from trusted seeds, since good sites rarely link to bad ones (Gyongyi et
al., 2004). Distrust propagates backward from blocked seeds, since links to bad sites mostly come
from other bad sites (Krishnan and Raj, 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import join_aggregate, union_all
from lectern.sources.scratch import IterationState, materialize


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Propagate seed scores over ``edges (src, dst, weight)`` until they converge.

    Both ``seeds`` and the result have the columns ``host, trust, distrust``. A host's score is its
    seed value plus ``damping`` times its neighbours' contributions. Each host distributes its
    score by edge weight; if the weights sum to less than 1, the remainder is discarded. Scores
    are not normalised, so thresholds are independent of graph size: an isolated seed of value 1
    scores 1.

    Iteration stops once further iterations could add at most ``tolerance`` in total across all
    hosts. This bounds the error of each score regardless of the number of seeds. Hosts that are
    unreachable from the seeds are omitted.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    transitions = _build_transition_edges(edges, damping)
    residual_exprs = {
        kind: f"sum(if(kind = '{kind}', fresh, 0))" for kind in ("trust", "distrust")
    }
    seed_scores = seeds.selectExpr(
        "host", "stack(2, 'trust', trust, 'distrust', distrust) AS (kind, score)"
    )
    state = IterationState()
    scores, residuals = state.save(
        seed_scores.filter("score > 0").selectExpr("*", "score AS fresh"),
        **residual_exprs,
    )
    while any(
        (residuals[kind] or 0) * damping / (1 - damping) > tolerance
        for kind in residual_exprs
    ):
        active_hosts = scores.filter("fresh > 0").selectExpr(
            "kind", "host AS src", "fresh"
        )
        contributions = transitions.join(active_hosts, ["kind", "src"]).selectExpr(
            "kind", "dst AS host", "fresh * share AS score", "fresh * share AS fresh"
        )
        grouped = union_all([contributions, scores.drop("fresh")]).groupBy(
            "kind", "host"
        )
        totals = grouped.agg(
            F.expr("sum(score) AS score"), F.expr("sum(fresh) AS fresh")
        )
        scores, residuals = state.save(totals, **residual_exprs)
    score_cols = (
        F.expr(f"sum(if(kind = '{kind}', score, 0)) AS {kind}")
        for kind in residual_exprs
    )
    return scores.groupBy("host").agg(*score_cols)


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Return ``kind, src, dst, share``: forward edges for trust, reversed edges for distrust."""
    valid_edges = edges.filter("src <> dst AND weight > 0")
    deduped = materialize(
        valid_edges.groupBy("src", "dst").agg(F.expr("max(weight) AS weight"))
    )
    stack_expr = "stack(2, 'trust', src, dst, 'distrust', dst, src) AS (kind, src, dst)"
    transitions = deduped.selectExpr(stack_expr, "weight")
    out_weights = transitions.groupBy("kind", "src").agg(
        F.expr("greatest(sum(weight), 1) AS total")
    )
    with_totals = join_aggregate(transitions, out_weights, ["kind", "src"])
    return materialize(
        with_totals.selectExpr(
            "kind", "src", "dst", f"{damping}D * weight / total AS share"
        )
    )
