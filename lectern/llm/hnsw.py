"""A hierarchical navigable small-world (HNSW) graph over one shard (Malkov and Yashunin, 2018).

The vectors come in random order, so each layer can simply hold the first ``1 / degree`` of the
layer below. A layer is then one array with a fixed number of neighbours per node, padded with -1.
Inserts and queries are processed in vectorised batches.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lectern.llm.arrays import segment_ids, run_offsets

INSERT_BATCH_SIZE = 256
# Number of nodes expanded per beam before the beam is re-sorted.
_STRIDE = 4


class Beams(NamedTuple):
    """Candidate nodes and squared distances for each query, nearest first and padded with -1."""

    nodes: np.ndarray
    distances: np.ndarray

    def nearest(self, width: int) -> Beams:
        return self.arranged(
            np.argsort(self.distances, axis=1, kind="stable")[:, :width]
        )

    def arranged(self, order: np.ndarray) -> Beams:
        return Beams(*(np.take_along_axis(array, order, axis=1) for array in self))

    def rows(self, indices: np.ndarray | slice) -> Beams:
        return Beams(self.nodes[indices], self.distances[indices])


class HnswGraph:
    """An HNSW index. ``layers`` are views of the flat ``neighbours`` array, bottom layer first."""

    def __init__(
        self, vectors: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] // degree > 1:
            shapes.append((shapes[-1][0] // degree, degree))
        ends = np.cumsum([size * width for size, width in shapes])
        self.vectors, self.degree = vectors, degree
        self.neighbours = (
            np.full(ends[-1], -1, np.int32) if neighbours is None else neighbours
        )
        parts = np.split(self.neighbours, ends[:-1])
        self.layers = [part.reshape(shape) for part, shape in zip(parts, shapes)]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph by inserting vectors in batches no larger than its current size."""
        graph = cls(vectors, degree)
        layer_distances = [np.full(layer.shape, np.inf) for layer in graph.layers]
        start = 1
        while start < len(vectors):
            batch = np.arange(
                start, min(start + min(start, INSERT_BATCH_SIZE), len(vectors))
            )
            entry_points = np.zeros(len(batch), np.int32)
            for layer, distances in zip(
                reversed(graph.layers), reversed(layer_distances)
            ):
                new_nodes = batch[batch < len(layer)]
                results = graph._search_layer(
                    layer, vectors[batch], entry_points, beam if len(new_nodes) else 1
                )
                if len(new_nodes):
                    graph._connect(
                        Beams(layer, distances),
                        new_nodes,
                        results.rows(slice(len(new_nodes))),
                    )
                entry_points = results.nodes[:, 0]
            start += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> Beams:
        """Descend greedily to the bottom layer, then run a beam search of width ``beam``."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1).nodes[
                :, 0
            ]
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> Beams:
        """Run a best-first search until every node in every beam has been expanded."""
        beams = Beams(
            np.full((len(queries), width), -1), np.full((len(queries), width), np.inf)
        )
        # The extra column is a sentinel indexed by the -1 padding.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[:, -1] = expanded[:, -1] = True
        active = np.arange(len(queries))
        frontier = entry_points[:, None]
        visited[active, entry_points] = True
        while len(active):
            candidates = Beams(frontier, self._distances(queries[active], frontier))
            merged = Beams(
                *map(np.hstack, zip(beams.rows(active), candidates))
            ).nearest(width)
            beams.nodes[active], beams.distances[active] = merged
            is_expanded = expanded[active[:, None], merged.nodes]
            pending = ~is_expanded.all(axis=1)
            active = active[pending]
            nodes = merged.nodes[pending]
            is_expanded = is_expanded[pending]
            unexpanded_first = np.argsort(is_expanded, axis=1, kind="stable")
            to_expand = np.take_along_axis(nodes, unexpanded_first[:, :_STRIDE], axis=1)
            discovered = []
            for node in to_expand.T:
                neighbours = np.where(expanded[active, node][:, None], -1, layer[node])
                discovered.append(
                    np.where(visited[active[:, None], neighbours], -1, neighbours)
                )
                visited[active[:, None], neighbours] = expanded[active, node] = True
            frontier = np.hstack(discovered)
        return beams

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        row, column = np.nonzero(nodes >= 0)
        diffs = self.vectors.take(nodes[row, column], axis=0)
        diffs -= queries.take(row, axis=0)
        distances = np.full(nodes.shape, np.inf)
        distances[row, column] = np.einsum("ij,ij->i", diffs, diffs)
        return distances

    def _connect(self, layer: Beams, new_nodes: np.ndarray, results: Beams) -> None:
        """Add bidirectional edges from new nodes to their search results and to each other."""
        peer_distances = _pairwise_squared_distances(self.vectors[new_nodes][None])[0]
        np.fill_diagonal(peer_distances, np.inf)
        peers = Beams(np.where(np.isinf(peer_distances), -1, new_nodes), peer_distances)
        candidates = Beams(*map(np.hstack, zip(results, peers))).nearest(
            results.nodes.shape[1]
        )
        selected = self._diverse(candidates, self.degree)
        row, column = np.nonzero(selected.nodes >= 0)
        src = new_nodes[row]
        dst = selected.nodes[row, column]
        distances = selected.distances[row, column]
        self._add_arcs(
            layer, np.r_[src, dst], np.r_[dst, src], np.r_[distances, distances]
        )

    def _add_arcs(
        self, layer: Beams, src: np.ndarray, dst: np.ndarray, distances: np.ndarray
    ) -> None:
        """Add directed edges to the neighbour lists and prune any list that overflows."""
        _, order = np.unique(src * len(layer.nodes) + dst, return_index=True)
        order = order[np.lexsort((distances[order], src[order]))]
        offsets = run_offsets(src[order])
        width = layer.nodes.shape[1]
        row = segment_ids(offsets)
        rank = np.arange(len(order)) - offsets[row]
        sources = src[order[offsets[:-1]]]
        within_limit = rank < self.degree
        shape = len(sources), self.degree
        new_edges = Beams(np.full(shape, -1), np.full(shape, np.inf))
        new_edges.nodes[row[within_limit], rank[within_limit]] = dst[
            order[within_limit]
        ]
        new_edges.distances[row[within_limit], rank[within_limit]] = distances[
            order[within_limit]
        ]

        merged = Beams(*map(np.hstack, zip(layer.rows(sources), new_edges))).nearest(
            width + self.degree
        )
        layer.nodes[sources], layer.distances[sources] = (
            array[:, :width] for array in merged
        )
        overflows = merged.nodes[:, width] >= 0
        pruned = self._diverse(merged.rows(overflows), width)
        layer.nodes[sources[overflows]], layer.distances[sources[overflows]] = pruned

    def _diverse(self, candidates: Beams, count: int) -> Beams:
        """Select ``count`` neighbours using the HNSW diversity heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the query.
        Pruned candidates fill any remaining slots.
        """
        width = max(int((candidates.nodes >= 0).sum(axis=1).max(initial=0)), count)
        nodes, distances = (array[:, :width] for array in candidates)
        pairwise_distances = _pairwise_squared_distances(self.vectors[nodes])
        pruned = nodes < 0
        for rank in range(nodes.shape[1] - 1):
            dominated = (
                pairwise_distances[:, rank, rank + 1 :] < distances[:, rank + 1 :]
            )
            pruned[:, rank + 1 :] |= dominated & ~pruned[:, rank, None]
        return candidates.arranged(np.argsort(pruned, axis=1, kind="stable")[:, :count])


def _pairwise_squared_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distances within each point set in a batch."""
    norms = np.einsum("ijk,ijk->ij", points, points)
    return (
        norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    )
