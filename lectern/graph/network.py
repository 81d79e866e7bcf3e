"""Compact representation of the friend graph for iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.graph.friendships import friends_of
from lectern.operators.contraction import compose_merges
from lectern.operators.joins import join_aggregate
from lectern.operators.ordered import with_row_number
from lectern.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class FriendNetwork:
    """The graph of users with at least one friend, excluding self-friendships.

    ``people`` is the vertex table ``id, login, friends``. Ids start at 1 and follow login order,
    so they are independent of partitioning and the smallest id is the smallest login. ``arcs`` is
    the edge table ``src, dst`` and holds each friendship in both directions.
    """

    people: DataFrame
    arcs: DataFrame
    head_count: int
    arc_count: int

    @classmethod
    def of(cls, friendships: DataFrame) -> FriendNetwork:
        friends = friends_of(friendships.filter("user1 <> user2")).select(
            "login", "friend"
        )
        friends, arc_metrics = materialize_with_metrics(friends, arcs="count(*)")
        degrees = friends.groupBy("login").agg(F.expr("count(*) AS friends"))
        people, people_metrics = materialize_with_metrics(
            with_row_number(degrees, [], ["login"], "id"), people="count(*)"
        )
        arcs = friends.join(people.selectExpr("login", "id AS src"), "login")
        arcs = arcs.join(people.selectExpr("login AS friend", "id AS dst"), "friend")
        return cls(
            people,
            materialize(arcs.select("src", "dst")),
            people_metrics["people"],
            arc_metrics["arcs"],
        )

    def groups(self, merges: list[DataFrame], group_col: str) -> DataFrame:
        """Return ``people`` with their final group, labeled by its smallest login, and its size.

        ``merges`` are applied in order. Each maps an ``id`` to a ``leader``, which is an ``id`` in
        the next mapping.
        """
        leaders = compose_merges(
            merges or [self.people.selectExpr("id", "id AS leader")]
        )
        assignments = self.people.join(leaders, "id", "left")
        members = materialize(
            assignments.selectExpr("login", "friends", "coalesce(leader, id) AS leader")
        )
        summary = members.groupBy("leader").agg(
            F.expr(f"min(login) AS {group_col}"),
            F.expr(f"count(*) AS {group_col}_size"),
        )
        return join_aggregate(members, summary, "leader").drop("leader")
