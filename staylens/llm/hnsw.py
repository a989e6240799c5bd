"""A hierarchical navigable small-world (HNSW) graph for one shard, with vectorized batch insertion and search.

Nodes arrive in random order and each layer holds the first ``1 / degree`` of the layer below, so node 0 is
the entry point. A layer is one flat array with a fixed number of neighbours per node, padded with -1.

A *beam* is a sorted row of the nearest nodes found so far. Each entry packs its distance bits, node id
and an expanded flag into one integer, so merging beams is a plain sort.
"""

from __future__ import annotations

import numpy as np

_VECTOR_BATCH_SIZE = 512
_EMPTY_ENTRY = np.uint64(2**64 - 1)


class HnswGraph:
    """An HNSW index over unit vectors, with ``2 * degree`` neighbours per node in the base layer, ``degree`` above."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self._vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph by inserting the vectors in batches."""
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        graph = cls(vectors, layers)
        for start in range(1, len(vectors), _VECTOR_BATCH_SIZE):
            graph._insert(
                np.arange(start, min(start + _VECTOR_BATCH_SIZE, len(vectors))),
                degree,
                beam_width,
            )
        graph._reconnect(degree)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the approximate nearest neighbours of each unit query vector, nearest first, padded with -1."""
        results = []
        for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
            batch = queries[start : start + _VECTOR_BATCH_SIZE].astype(np.float32)
            entry_points = np.zeros(len(batch), np.int64)
            for layer in self.layers[:0:-1]:
                entry_points = _unpack_nodes(
                    self._search_layer(layer, batch, entry_points, 1)
                )[:, 0]
            results.append(
                _unpack_nodes(
                    self._search_layer(self.layers[0], batch, entry_points, beam_width)
                )
            )
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, degree: int, beam_width: int) -> None:
        vectors = self._vectors[nodes]
        entry_points = np.zeros(len(nodes), np.int64)
        # The new nodes are not in the graph yet, so each also considers earlier nodes in its batch as candidates.
        batch_entries = _pack_entries(
            np.maximum(2 - 2 * vectors @ vectors.T, 0),
            np.broadcast_to(nodes, (len(nodes), len(nodes))),
        )
        batch_entries[np.triu_indices(len(nodes))] = _EMPTY_ENTRY
        for layer in self.layers[::-1]:
            layer_nodes = nodes[nodes < len(layer)]
            beams = self._search_layer(
                layer, vectors, entry_points, beam_width if len(layer_nodes) else 1
            )
            entry_points = _unpack_nodes(beams[:, 0])
            if len(layer_nodes):
                nearest = np.sort(
                    np.hstack([beams, batch_entries])[: len(layer_nodes)], axis=1
                )[:, :beam_width]
                layer[layer_nodes, :degree] = self._diverse(
                    layer_nodes, _unpack_nodes(nearest), degree
                )
                self._link_back(layer, layer_nodes, degree)

    def _reconnect(self, degree: int) -> None:
        """Reconnect outliers that pruning left unreachable, linking each from the node where a search for it ends."""
        nearest = self.search(self._vectors, degree)[:, 0]
        unreachable = np.flatnonzero(nearest != np.arange(len(nearest)))
        unreachable = unreachable[np.argsort(nearest[unreachable], kind="stable")]
        # Overwrite the last slots of each neighbour list, which are the least important.
        slot = np.arange(len(unreachable)) - np.searchsorted(
            nearest[unreachable], nearest[unreachable]
        )
        self.layers[0][nearest[unreachable], -1 - slot % degree] = unreachable

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run a best-first search, expanding the nearest unexpanded beam entry until none remain."""
        rows = np.arange(len(queries))
        beams = np.full((len(queries), width), _EMPTY_ENTRY)
        beams[:, 0] = self._measured(queries, entry_points)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[rows, entry_points] = visited[:, -1] = True
        while True:
            best = (beams[rows] & 1).argmin(axis=1)
            is_unexpanded = beams[rows, best] & 1 == 0
            rows = rows[is_unexpanded]
            best = best[is_unexpanded]
            if not len(rows):
                return beams
            beams[rows, best] |= 1
            neighbours = layer[_unpack_nodes(beams[rows, best])]
            row, column = np.nonzero(~visited[rows[:, None], neighbours])
            visited[rows[row], neighbours[row, column]] = True
            candidates = np.full(neighbours.shape, _EMPTY_ENTRY)
            candidates[row, column] = self._measured(
                queries.take(rows[row], axis=0), neighbours[row, column]
            )
            beams[rows] = np.sort(np.hstack([beams[rows], candidates]), axis=1)[
                :, :width
            ]

    def _measured(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        # Use differences to distinguish near-duplicates, whose dot products would all round to 1.
        diffs = self._vectors.take(nodes, axis=0) - queries
        return _pack_entries(np.einsum("nd,nd->n", diffs, diffs), nodes)

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours: first candidates closer to the node than to any already selected, then the nearest."""
        rows = np.arange(len(nodes))
        diffs = self._vectors[candidates] - self._vectors[nodes, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        distances = np.where(
            candidates < 0, np.inf, dot_products.diagonal(axis1=1, axis2=2)
        )
        selected = np.zeros(candidates.shape, bool)
        pruned = candidates < 0
        for column in np.argsort(distances, axis=1).T:
            selected[rows, column] = is_selected = ~pruned[rows, column]
            pruned |= is_selected[:, None] & (
                2 * dot_products[rows, column] > distances[rows, column, None]
            )
        return np.take_along_axis(
            candidates, np.lexsort((distances, ~selected))[:, :count], axis=1
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges for the new nodes, and prune any neighbour lists that exceed capacity."""
        capacity = layer.shape[1]
        targets = layer[new_nodes, :degree].ravel()
        sources = np.repeat(new_nodes, degree)
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        targets, sources = targets[order], sources[order]
        rounds, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), degree
        )
        for i in range(rounds.max(initial=-1) + 1):
            nodes, row = np.unique(targets[rounds == i], return_inverse=True)
            candidates = np.pad(layer[nodes], [(0, 0), (0, degree)], constant_values=-1)
            candidates[row, (candidates >= 0).sum(axis=1)[row] + slots[rounds == i]] = (
                sources[rounds == i]
            )
            layer[nodes] = candidates[:, :capacity]
            overflowing = np.flatnonzero(candidates[:, capacity] >= 0)
            for start in range(0, len(overflowing), _VECTOR_BATCH_SIZE):
                batch = overflowing[start : start + _VECTOR_BATCH_SIZE]
                layer[nodes[batch]] = self._diverse(
                    nodes[batch], candidates[batch], capacity
                )


def _pack_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (
        distances.view(np.uint32).astype(np.uint64) << 32 | nodes.astype(np.uint64) << 1
    )


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.uint32).view(np.int32).astype(np.int64) >> 1
