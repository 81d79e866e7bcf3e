"""Circles: the connected components of the friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lectern.graph.network import FriendNetwork
from lectern.operators.contraction import contract


def friend_circles(network: FriendNetwork) -> DataFrame:
    """Return ``login, circle, circle_size``. Each circle is identified by its smallest login."""
    merges, _ = contract(network.arcs, network.arc_count)
    return network.groups(merges, "circle").drop("friends")
