"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Queries traverse the graph in batches, so each step takes a few vectorized operations per batch.
"""

from __future__ import annotations

import numpy as np

from ledgersieve.llm import vectors
from ledgersieve.llm.tasks import run_starts

SEARCH_BATCH_SIZE = 256
_NO_NODE = -1
_PRUNE_BATCH_VALUES = 1 << 19


class HnswGraph:
    """An HNSW graph that stores its points and adjacency lists in flat arrays.

    The neighbours of node n are ``links[starts[n]:starts[n + 1]]``: ``2 * degree`` slots for the
    base layer, then ``degree`` for each higher layer it belongs to. Empty slots hold -1. Nodes are
    numbered by descending level, so node 0 is the entry point.
    """

    def __init__(
        self, points: np.ndarray, starts: np.ndarray, links: np.ndarray, degree: int
    ):
        self.points = points
        self.starts = starts
        self.links = links
        self.degree = degree
        self._top = int(starts[1]) // degree - 2

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build a graph from randomly ordered points. Layers shrink by a factor of ``degree``."""
        num_points = len(points)
        levels = (
            np.log(num_points / np.arange(1, num_points + 1)) / np.log(degree)
        ).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum((levels + 2) * degree)])
        graph = cls(points, starts, np.full(starts[-1], _NO_NODE, np.int32), degree)
        for level in range(levels[0], -1, -1):
            nodes = np.flatnonzero(levels[1:] == level) + 1
            for offset in range(0, len(nodes), SEARCH_BATCH_SIZE):
                graph._insert(
                    nodes[offset : offset + SEARCH_BATCH_SIZE], level, beam_width
                )
        return graph

    def nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best ``beam_width`` nodes found per query and their distances, nearest first."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in range(self._top, -1, -1):
            nodes, distances = self._explore(
                queries, nodes, layer, 1 if layer else beam_width
            )
        return nodes, distances

    def _insert(self, nodes: np.ndarray, level: int, beam_width: int) -> None:
        """Insert a batch of nodes, linking them to existing nodes and earlier nodes in the batch."""
        queries = self.points[nodes]
        rows, columns = np.tril_indices(len(nodes), -1)
        peers = np.full((len(nodes),) * 2, _NO_NODE)
        peer_distances = np.full(peers.shape, np.inf)
        peers[rows, columns] = nodes[columns]
        peer_distances[rows, columns] = self._distances(queries, rows, nodes[columns])

        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in range(self._top, -1, -1):
            nearest, distances = self._explore(
                queries, nearest, layer, beam_width if layer <= level else 1
            )
            if layer <= level:
                order = np.argsort(np.hstack([distances, peer_distances]), axis=1)[
                    :, :beam_width
                ]
                candidates = np.take_along_axis(np.hstack([nearest, peers]), order, 1)
                neighbours = self._diverse(nodes, candidates, self.degree)
                self.links[self._slots(nodes, layer)[:, : neighbours.shape[1]]] = (
                    neighbours
                )
                self._link_back(nodes, neighbours, layer)

    def _explore(
        self, queries: np.ndarray, candidates: np.ndarray, layer: int, beam_width: int
    ):
        """Run a best-first search on one layer until every node in each beam has been expanded."""
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, _NO_NODE] = True
        nodes = np.full((len(queries), beam_width), _NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        unexpanded = np.zeros(nodes.shape, bool)
        active = np.arange(len(queries))
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            query_rows = active[np.nonzero(unvisited)[0]]
            new_nodes = candidates[unvisited]
            visited[query_rows, new_nodes] = True
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[unvisited] = self._distances(
                queries, query_rows, new_nodes
            )

            merged = np.hstack([distances[active], candidate_distances])
            order = np.argsort(merged, axis=1, kind="stable")[:, :beam_width]
            order += np.arange(len(active))[:, None] * merged.shape[1]
            distances[active] = merged.take(order)
            nodes[active] = np.hstack([nodes[active], candidates]).take(order)
            unexpanded[active] = np.hstack([unexpanded[active], unvisited]).take(order)

            active = active[unexpanded[active].any(axis=1)]
            closest = unexpanded[active].argmax(axis=1)
            unexpanded[active, closest] = False
            candidates = self.links[self._slots(nodes[active, closest], layer)]
        return nodes, distances

    def _link_back(self, nodes: np.ndarray, neighbours: np.ndarray, layer: int) -> None:
        """Add a reverse edge for each new edge, pruning any adjacency list that overflows."""
        rows, columns = np.nonzero(neighbours != _NO_NODE)
        order = np.argsort(neighbours[rows, columns], kind="stable")
        sources = neighbours[rows, columns][order]
        targets = nodes[rows[order]]
        group_starts = run_starts(sources)
        counts = np.diff(group_starts, append=len(sources))
        for count in np.unique(counts):
            offsets = group_starts[counts == count]
            slots = self._slots(sources[offsets], layer)
            adjacency = np.hstack(
                [targets[offsets[:, None] + np.arange(count)], self.links[slots]]
            )
            max_degree = slots.shape[1]
            overflow = adjacency[:, max_degree] != _NO_NODE
            adjacency[overflow, :max_degree] = self._diverse(
                sources[offsets][overflow], adjacency[overflow], max_degree
            )
            self.links[slots] = adjacency[:, :max_degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select up to ``max_degree`` neighbours per node using the HNSW diversity heuristic.

        Candidates are taken nearest first, but those closer to an already selected neighbour than
        to the node rank last. This spreads edges in all directions, so they lead out of a tight
        cluster as well as into it.
        """
        num_candidates = candidates.shape[1]
        selected = np.empty((len(nodes), min(max_degree, num_candidates)), np.int32)
        batch_size = max(
            1,
            _PRUNE_BATCH_VALUES
            // (num_candidates * max(num_candidates, self.points.shape[1])),
        )
        for offset in range(0, len(nodes), batch_size):
            batch = candidates[offset : offset + batch_size]
            deltas = (
                self.points[batch]
                - self.points[nodes[offset : offset + batch_size], None]
            )
            dot_products = deltas @ deltas.transpose(0, 2, 1)
            sq_distances = np.where(
                batch == _NO_NODE, np.inf, dot_products.diagonal(axis1=1, axis2=2)
            )
            # Candidate j is closer to candidate i than to the node if
            # 2 * dot(delta_i, delta_j) > |delta_i|^2.
            occludes = 2 * dot_products > sq_distances[:, :, None]
            rows = np.arange(len(batch))
            occluded = batch == _NO_NODE
            pruned = batch == _NO_NODE
            for nearest in np.argsort(sq_distances, axis=1).T:
                pruned[rows, nearest] = is_occluded = occluded[rows, nearest]
                occluded |= occludes[rows, nearest] & ~is_occluded[:, None]
            order = np.lexsort((sq_distances, pruned, batch == _NO_NODE))[
                :, :max_degree
            ]
            selected[offset : offset + batch_size] = np.take_along_axis(batch, order, 1)
        return selected

    def _distances(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        return vectors.compute_pair_metric(
            vectors.distances, queries, self.points, rows, nodes
        )

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        layer_offset = (layer + 1) * self.degree if layer else 0
        return self.starts[nodes, None] + np.arange(
            layer_offset, (layer + 2) * self.degree
        )
