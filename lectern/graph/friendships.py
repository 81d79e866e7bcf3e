"""Derive friendships from directed friend requests ``(seq, sender, receiver)``.

Two users become friends once each has sent the other a request; two self-requests create a
self-friendship. Requests never expire, and requests between existing friends have no effect.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import join_aggregate, repeat_rows, union_all
from lectern.operators.ordered import first_rows
from lectern.schema import BEFORE_LOG
from lectern.sources.scratch import materialize

PAIR_KEY = ["low", "high"]

_MUTUAL = (
    "min(sender = low) <> max(sender = low) OR (low = high AND count(*) > 1) AS mutual"
)


def with_pair_key(
    df: DataFrame, left_col: str = "sender", right_col: str = "receiver"
) -> DataFrame:
    """Add the two logins in sorted order as ``PAIR_KEY``, a direction-independent key."""
    return df.selectExpr(
        "*",
        f"least({left_col}, {right_col}) AS low",
        f"greatest({left_col}, {right_col}) AS high",
    )


def friend_pairs(requests: DataFrame) -> DataFrame:
    """Return distinct friendships as ``user1, user2``, smaller login first. Ignores ``seq``."""
    pairs = with_pair_key(requests).groupBy(*PAIR_KEY).agg(F.expr(_MUTUAL))
    return pairs.filter("mutual").selectExpr("low AS user1", "high AS user2")


FIRST_REQUEST_EACH_WAY = (
    "min(if(sender = low, seq, NULL)) AS low_asked",
    "min(if(sender = high, seq, NULL)) AS high_asked",
)


def filter_mutual_pairs(pairs: DataFrame) -> DataFrame:
    """Return friendships from pairs of different logins aggregated by ``FIRST_REQUEST_EACH_WAY``."""
    return pairs.filter("low_asked IS NOT NULL AND high_asked IS NOT NULL").selectExpr(
        "if(low_asked > high_asked, low, high) AS user1",
        "if(low_asked > high_asked, high, low) AS user2",
        "greatest(low_asked, high_asked) AS completed_seq",
    )


def self_friendships(requests: DataFrame) -> DataFrame:
    """Return self-friendships, each completed by the user's second self-request."""
    first_two = first_rows(requests.filter("sender = receiver"), ["sender"], ["seq"], 2)
    return first_two.filter("pos = 2").selectExpr(
        "sender AS user1", "receiver AS user2", "seq AS completed_seq"
    )


def mutual_friendships(requests: DataFrame) -> DataFrame:
    """Return the sender, receiver and seq of the request that completed each friendship.

    The output columns are ``user1, user2, completed_seq``.
    """
    pairs = with_pair_key(requests.filter("sender <> receiver")).groupBy(*PAIR_KEY)
    mutual_pairs = filter_mutual_pairs(pairs.agg(*map(F.expr, FIRST_REQUEST_EACH_WAY)))
    return mutual_pairs.unionByName(self_friendships(requests))


def pending_requests(requests: DataFrame) -> DataFrame:
    """Return requests between users who are not friends, including duplicates."""
    friends = friend_pairs(requests).toDF(*PAIR_KEY)
    return join_aggregate(with_pair_key(requests), friends, PAIR_KEY, "left_anti").drop(
        *PAIR_KEY
    )


def _get_pending_requests(requests: DataFrame) -> DataFrame:
    """Compute ``pending_requests`` without ``seq`` in a single shuffle.

    A pair's pending requests are all identical, so they can be rebuilt from a count.
    """
    pairs = with_pair_key(requests).groupBy(*PAIR_KEY)
    pair_stats = pairs.agg(
        F.expr(_MUTUAL),
        F.expr("max(sender = low) AS from_low"),
        F.expr("max(receiver = low) AS to_low"),
        F.expr("count(*) AS copies"),
    )
    return repeat_rows(pair_stats.filter("mutual IS NOT TRUE"), "copies").selectExpr(
        "CASE from_low WHEN true THEN low WHEN false THEN high END AS sender",
        "CASE to_low WHEN true THEN low WHEN false THEN high END AS receiver",
    )


def build_graph_tables(requests: DataFrame) -> dict[str, DataFrame]:
    """Build the ``friendships`` and ``pending_requests`` tables from the full request history."""
    return {
        "friendships": mutual_friendships(requests).select("user1", "user2"),
        "pending_requests": _get_pending_requests(requests),
    }


def friends_of(friendships: DataFrame, login: str | None = None) -> DataFrame:
    """Return friendships in both directions as ``login, friend``, optionally for one ``login``."""
    if login is not None:
        friendships = friendships.filter(
            F.lit(login).isin(F.col("user1"), F.col("user2"))
        )
    forward = "struct(user1, user2)"
    reverse = "struct(user2 AS user1, user1 AS user2)"
    edges_expr = f"inline(if(user1 = user2, array({forward}), array({forward}, {reverse}))) AS (login, friend)"
    friends = friendships.selectExpr(edges_expr, "*").drop("user1", "user2")
    return friends if login is None else friends.filter(F.col("login") == login)


class MergedRequests(NamedTuple):
    """The rows a request batch adds to the graph, plus all requests pending after the merge."""

    new_friendships: DataFrame
    new_pending: DataFrame
    all_pending: DataFrame


def merge_requests(
    requests: DataFrame, friendships: DataFrame, pending: DataFrame
) -> MergedRequests:
    """Apply new ``requests`` incrementally to the stored ``friendships`` and ``pending`` requests.

    Only stored pairs affected by a new request are recomputed. A stored friendship is treated
    as one request in each direction.
    """
    requests = materialize(with_pair_key(requests))
    stored = union_all(
        [
            pending,
            friendships.selectExpr("user1 AS sender", "user2 AS receiver"),
            friendships.selectExpr("user2 AS sender", "user1 AS receiver"),
        ]
    )
    affected = with_pair_key(stored).join(requests, PAIR_KEY, "left_semi")
    history = affected.withColumn("seq", F.lit(BEFORE_LOG)).unionByName(requests)
    completed = materialize(
        with_pair_key(mutual_friendships(history.drop(*PAIR_KEY)), "user1", "user2")
    )
    new_pending, still_pending = (
        df.join(completed, PAIR_KEY, "left_anti").select("sender", "receiver")
        for df in (requests, with_pair_key(pending))
    )
    return MergedRequests(
        new_friendships=completed.filter(f"completed_seq > {BEFORE_LOG}").drop(
            *PAIR_KEY
        ),
        new_pending=new_pending,
        all_pending=still_pending.unionByName(new_pending),
    )
