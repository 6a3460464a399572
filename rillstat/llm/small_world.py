"""Hierarchical navigable small world (HNSW) index for a single shard.

Follows Malkov and Yashunin, IEEE TPAMI 42(4), 2020. Searches and insertions are batched for
NumPy vectorization: each new node searches the existing graph and is compared directly with
the earlier nodes in its batch.
"""

from dataclasses import dataclass

import numpy as np

from rillstat.llm.batches import sizes_to_offsets
from rillstat.session import register_pickle_by_value

register_pickle_by_value(__name__)

NO_NODE = -1
_NODES_PER_BATCH = 128
_EXPANSIONS_PER_STEP = 4
_UPPER_LAYER_BEAM_WIDTH = 8
_VALUES_PER_BATCH = 2**16


def _take_along_rows(indices: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Gather per-row column indices from several arrays of the same shape."""
    flat_indices = indices + np.arange(len(indices))[:, None] * arrays[0].shape[1]
    return [array.take(flat_indices) for array in arrays]


def _select_top_nodes(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    return _take_along_rows(np.argsort(-scores, axis=1)[:, :k], nodes, scores)


@dataclass
class SmallWorld:
    """An HNSW graph over unit vectors, with all adjacency lists stored in one flat array.

    A node's slots start at its offset: twice ``degree`` for the bottom layer, then ``degree`` for
    each layer above. Nodes are sorted by descending level, so node 0 is always the entry point.
    """

    points: np.ndarray
    degree: int
    offsets: np.ndarray
    links: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, rng: np.random.Generator
    ) -> "SmallWorld":
        """Build the graph using searches of width ``beam_width``. Points should be in random order."""
        levels = np.sort(
            (rng.exponential(size=len(points)) / np.log(degree)).astype(np.int64)
        )[::-1]
        offsets = sizes_to_offsets(degree * (levels + 2))
        graph = cls(points, degree, offsets, np.full(offsets[-1], NO_NODE, np.int32))
        for start in range(1, len(points), _NODES_PER_BATCH):
            batch = np.arange(start, min(start + _NODES_PER_BATCH, len(points)))
            graph._insert(batch, levels[batch], beam_width)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate neighbors per unit vector, nearest first, padded with ``NO_NODE``."""
        results = []
        for start in range(0, len(queries), _NODES_PER_BATCH):
            batch = queries[start : start + _NODES_PER_BATCH]
            nodes = np.zeros((len(batch), 1), np.int64)
            for layer in range(self._top_layer(), -1, -1):
                nodes, _ = self._search_layer(
                    batch,
                    nodes,
                    layer,
                    _UPPER_LAYER_BEAM_WIDTH if layer else beam_width,
                )
            results.append(nodes)
        return np.concatenate(results)

    def _top_layer(self) -> int:
        return int(self.offsets[1]) // self.degree - 2

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        layer_offset = self.degree * (layer + 1) if layer else 0
        return self.offsets[nodes][..., None] + np.arange(
            layer_offset, self.degree * (layer + 2)
        )

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each query to its row of nodes, in chunks that fit the CPU cache."""
        scores = np.full(nodes.size, -np.inf)
        valid_indices = np.flatnonzero(nodes != NO_NODE)
        chunk_size = _VALUES_PER_BATCH // queries.shape[1] + 1
        for start in range(0, len(valid_indices), chunk_size):
            chunk = valid_indices[start : start + chunk_size]
            pairs = self.points.take(nodes.take(chunk), axis=0), queries.take(
                chunk // nodes.shape[1], axis=0
            )
            scores[chunk] = np.einsum("ij,ij->i", *pairs)
        return scores.reshape(nodes.shape)

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> list[np.ndarray]:
        """Run beam search on one layer until no unexpanded nodes remain. Return the beams and their scores."""
        beam = np.full((len(queries), beam_width), NO_NODE)
        beam[:, : entry_points.shape[1]] = entry_points[:, :beam_width]
        scores = self._scores(queries, beam)
        is_open = beam != NO_NODE
        # NO_NODE (-1) indexes an extra sentinel column, which is always marked visited.
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, NO_NODE] = True
        np.put_along_axis(visited, beam, True, axis=1)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            rows = active[:, None]
            selected = np.argsort(
                np.where(is_open[active], -scores[active], np.inf), axis=1
            )[:, :_EXPANSIONS_PER_STEP]
            expanded = np.where(
                is_open[rows, selected],
                beam[rows, selected],
                beam[rows, selected[:, :1]],
            )
            is_open[rows, selected] = False
            neighbors = np.sort(
                self.links[self._slots(expanded, layer)].reshape(len(active), -1),
                axis=1,
            )
            neighbors[:, 1:][neighbors[:, 1:] == neighbors[:, :-1]] = NO_NODE
            neighbors[visited[rows, neighbors]] = NO_NODE
            visited[rows, neighbors] = True
            candidate_scores = np.hstack(
                [scores[active], self._scores(queries[active], neighbors)]
            )
            top_indices = np.argpartition(-candidate_scores, beam_width - 1, axis=1)[
                :, :beam_width
            ]
            candidate_state = np.hstack([beam[active], neighbors]), np.hstack(
                [is_open[active], neighbors != NO_NODE]
            )
            scores[active], beam[active], is_open[active] = _take_along_rows(
                top_indices, candidate_scores, *candidate_state
            )
        return _select_top_nodes(beam, scores, beam_width)

    def _insert(self, batch: np.ndarray, levels: np.ndarray, beam_width: int) -> None:
        queries = self.points[batch]
        earlier_nodes = np.where(batch[None, :] < batch[:, None], batch, NO_NODE)
        earlier_scores = np.where(
            earlier_nodes != NO_NODE, queries @ queries.T, -np.inf
        )
        nodes = np.zeros((len(batch), 1), np.int64)
        for layer in range(self._top_layer(), -1, -1):
            count = np.count_nonzero(levels >= layer)
            nodes, scores = self._search_layer(
                queries, nodes, layer, beam_width if count else _UPPER_LAYER_BEAM_WIDTH
            )
            if count:
                candidates = np.hstack([nodes[:count], earlier_nodes[:count, :count]])
                candidate_scores = np.hstack(
                    [scores[:count], earlier_scores[:count, :count]]
                )
                neighbors, neighbor_scores = self._diverse(
                    *_select_top_nodes(candidates, candidate_scores, beam_width),
                    self.degree,
                )
                self.links[
                    self._slots(batch[:count], layer)[:, : neighbors.shape[1]]
                ] = neighbors
                self._link_back(batch[:count], neighbors, neighbor_scores, layer)

    def _diverse(
        self, nodes: np.ndarray, scores: np.ndarray, max_degree: int
    ) -> list[np.ndarray]:
        """Select neighbors from best-first rows, demoting nodes closer to a selected neighbor than to the base node."""
        vectors = self.points.take(nodes, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = nodes == NO_NODE
        for i in range(nodes.shape[1] - 1):
            is_pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~is_pruned[:, i, None]
        return _take_along_rows(
            np.argsort(is_pruned, axis=1, kind="stable")[:, :max_degree], nodes, scores
        )

    def _link_back(
        self, sources: np.ndarray, neighbors: np.ndarray, scores: np.ndarray, layer: int
    ) -> None:
        """Add reverse edges from neighbors to their sources, pruning adjacency lists that exceed the maximum degree."""
        rows, columns = np.nonzero(neighbors != NO_NODE)
        order = np.lexsort((-scores[rows, columns], neighbors[rows, columns]))
        targets, group_starts, group_ids = np.unique(
            neighbors[rows, columns][order], return_index=True, return_inverse=True
        )
        slots = self._slots(targets, layer)
        max_degree = slots.shape[1]
        ranks = np.arange(len(order)) - group_starts[group_ids]
        reverse_links = np.full((len(targets), ranks.max() + 1), NO_NODE)
        reverse_links[group_ids, ranks] = sources[rows[order]]
        candidates = np.sort(
            np.hstack([self.links[slots], reverse_links[:, :max_degree]]), axis=1
        )[:, ::-1].copy()
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), _NODES_PER_BATCH):
            batch = overflow_rows[start : start + _NODES_PER_BATCH]
            ranked = _select_top_nodes(
                candidates[batch],
                self._scores(self.points[targets[batch]], candidates[batch]),
                candidates.shape[1],
            )
            candidates[batch, :max_degree] = self._diverse(*ranked, max_degree)[0]
        self.links[slots] = candidates[:, :max_degree]
