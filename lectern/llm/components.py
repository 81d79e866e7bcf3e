"""Connected components of a graph with 64-bit node ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lectern.llm.batches import Columns, map_groups
from lectern.operators.contraction import compose_merges, contract
from lectern.operators.ordered import single_task_rows
from lectern.sources.scratch import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each endpoint of ``edges (node, other)``, ignoring self-loops.

    Each component is labeled by one of its nodes. Distributed contraction runs until at most
    ``spark.lectern.singleTaskRows`` arcs remain; a single task then processes the remaining graph.
    """
    arcs_expr = (
        "inline(array((node AS src, other AS dst), (other AS src, node AS dst)))"
    )
    arcs, metrics = materialize_with_metrics(
        edges.filter("node <> other").selectExpr(arcs_expr), arcs="count(*)"
    )
    merges, remaining_arcs = contract(
        arcs, metrics["arcs"], until=single_task_rows(edges.sparkSession)
    )
    final_merge = map_groups(
        remaining_arcs.selectExpr("0 AS rest", "src", "dst"),
        _local_components_kernel,
        "id long, leader long",
    )
    return compose_merges([*merges, final_merge]).toDF("node", "component")


def smallest_connected(
    left: np.ndarray, right: np.ndarray, num_vertices: int
) -> np.ndarray:
    """Return the smallest vertex in each vertex's connected component."""
    root = np.arange(num_vertices)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _local_components_kernel(_: np.ndarray, src: pa.Array, dst: pa.Array) -> Columns:
    ids, endpoints = np.unique(
        np.stack([src.to_numpy(), dst.to_numpy()]), return_inverse=True
    )
    return {
        "id": ids,
        "leader": ids[smallest_connected(*endpoints.reshape(2, -1), len(ids))],
    }
