"""Detect new friendships in a stream of friend requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lectern.graph.friendships import (
    FIRST_REQUEST_EACH_WAY,
    PAIR_KEY,
    filter_mutual_pairs,
    self_friendships,
    with_pair_key,
)
from lectern.operators.ordered import first_rows
from lectern.sources.scratch import materialize, materialize_with_metrics
from lectern.sources.store import Store
from lectern.streaming.batches import build_store_writer


def stream_friendships(
    requests: DataFrame, store_folder: str, checkpoint_folder: str
) -> DataStreamWriter:
    """Append each friendship to the ``friendships`` table in the batch that makes it mutual.

    Batches must arrive in ascending seq order. The streaming state keeps each pair's first request
    in each direction; requests never expire, so there is no watermark. A mutual pair is emitted
    only if its ``completed_seq`` exceeds the highest emitted so far. Self-requests have no
    direction, so they pass through individually, and each login's first two are stored in the
    ``self_requests`` table.
    """
    pairs = (
        with_pair_key(requests)
        .groupBy(*PAIR_KEY, F.expr("if(low = high, seq, NULL) AS own_seq"))
        .agg(*map(F.expr, FIRST_REQUEST_EACH_WAY))
        .filter("low_asked IS NOT NULL AND high_asked IS NOT NULL")
    )
    return build_store_writer(
        pairs,
        store_folder,
        checkpoint_folder,
        _commit_friendships,
        output_mode="update",
    )


def _commit_friendships(store: Store, pairs: DataFrame, **marks: str) -> None:
    pairs = materialize(pairs)
    self_requests = pairs.filter("low = high").selectExpr(
        "own_seq AS seq", "low AS sender", "high AS receiver"
    )
    if store.has("self_requests"):
        self_requests = self_requests.unionByName(
            store.read("self_requests")
        ).distinct()
    friendships = filter_mutual_pairs(pairs.filter("low <> high")).unionByName(
        self_friendships(self_requests)
    )
    if "announced_seq" in store.marks:
        friendships = friendships.filter(
            f"completed_seq > {store.marks['announced_seq']}"
        )
    new_friendships, metrics = materialize_with_metrics(
        friendships, latest="max(completed_seq)"
    )
    if metrics["latest"] is not None:
        marks["announced_seq"] = metrics["latest"]
    first_self_requests = first_rows(self_requests, ["sender"], ["seq"], 2).drop("pos")
    store.commit(
        {"self_requests": first_self_requests},
        {"friendships": new_friendships},
        **marks,
    )
