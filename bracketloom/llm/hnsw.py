"""A hierarchical navigable small-world graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Insertions and searches run in lockstep batches, so each step is a few vectorized operations for the whole batch.
"""

from __future__ import annotations

import numpy as np

from bracketloom.llm.ragged import Ragged, lengths_to_offsets, run_offsets

NO_NODE = -1

_LOCKSTEP_BATCH_SIZE = 512

# A beam entry is packed into one integer so that beams sort by distance. From high to low bits: the distance,
# the node ID, and a flag set once the node has been expanded. An empty entry sorts last and counts as expanded.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return np.where(entries == _EMPTY_ENTRY, NO_NODE, (entries & 0xFFFFFFFF) >> 1)


class HnswGraph:
    """HNSW index with nodes sorted by descending level, so node 0 is the entry point and each layer is a prefix.

    Attributes:
        links: A flat adjacency list per node: ``2 * degree`` slots for the bottom layer, then ``degree``
            for each higher layer that contains the node. Unused slots hold ``NO_NODE``.
    """

    def __init__(self, vectors: np.ndarray, links: Ragged, degree: int):
        self._vectors = vectors.astype(np.float32)
        self.links = links
        self._degree = degree
        self._levels = links.lengths // degree - 2

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the graph. Vectors must be in random order, as each layer is the first 1/degree of the one below."""
        num_nodes = len(vectors)
        levels = (
            np.log(num_nodes / np.arange(1, num_nodes + 1)) / np.log(degree)
        ).astype(np.int64)
        offsets = lengths_to_offsets((levels + 2) * degree)
        graph = cls(
            vectors, Ragged(np.full(offsets[-1], NO_NODE, np.int32), offsets), degree
        )
        num_inserted = 1
        while num_inserted < num_nodes:
            end = min(
                num_nodes,
                num_inserted + min(_LOCKSTEP_BATCH_SIZE, num_inserted // 3 + 1),
            )
            graph._insert(np.arange(num_inserted, end), beam_width)
            num_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbours per query, nearest first, padded with ``NO_NODE``."""
        results = []
        for start in range(0, len(queries), _LOCKSTEP_BATCH_SIZE):
            batch = queries[start : start + _LOCKSTEP_BATCH_SIZE].astype(np.float32)
            beams = self._entries(batch, np.zeros((len(batch), 1), np.int64))
            for layer in range(self._levels[0], -1, -1):
                beams = self._explore(
                    batch,
                    beams,
                    layer,
                    min(self._degree, beam_width) if layer else beam_width,
                )
            results.append(_decode_node_ids(beams))
        return np.concatenate(results)

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        """Return the indices into ``links.values`` of each node's neighbour slots in ``layer``."""
        start = (layer + 1) * self._degree if layer else 0
        return self.links.offsets[nodes, None] + np.arange(
            start, (layer + 2) * self._degree
        )

    def _entries(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Encode one row of nodes per query as beam entries.

        Distances are computed from squared differences to preserve precision for nearly identical vectors.
        """
        rows, columns = np.nonzero(nodes != NO_NODE)
        valid_nodes = nodes[rows, columns]
        diffs = self._vectors.take(valid_nodes, axis=0)
        diffs -= queries.take(rows, axis=0)
        distances = np.einsum("ij,ij->i", diffs, diffs)
        entries = np.full(nodes.shape, _EMPTY_ENTRY)
        entries[rows, columns] = (
            distances.view(np.int32).astype(np.int64) << 32 | valid_nodes << 1
        )
        return entries

    def _explore(
        self, queries: np.ndarray, seeds: np.ndarray, layer: int, width: int
    ) -> np.ndarray:
        """Run a best-first search of one layer until every node in each beam has been expanded."""
        beams = np.full((len(queries), width), _EMPTY_ENTRY)
        seeds = seeds[:, :width]
        beams[:, : seeds.shape[1]] = np.where(
            seeds == _EMPTY_ENTRY, _EMPTY_ENTRY, seeds & ~1
        )
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(self._vectors) + 1), bool)
        visited[rows[:, None], _decode_node_ids(seeds)] = True
        while True:
            nearest = (beams[rows] & 1).argmin(axis=1)
            is_active = beams[rows, nearest] & 1 == 0
            rows = rows[is_active]
            nearest = nearest[is_active]
            if not len(rows):
                return beams
            beams[rows, nearest] |= 1
            neighbours = self.links.values[
                self._slots(_decode_node_ids(beams[rows, nearest]), layer)
            ]
            unvisited = np.where(
                visited[rows[:, None], neighbours], NO_NODE, neighbours
            )
            visited[rows[:, None], neighbours] = True
            beams[rows] = np.sort(
                np.hstack([beams[rows], self._entries(queries[rows], unvisited)])
            )[:, :width]

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        vectors = self._vectors[nodes]
        beams = self._entries(vectors, np.zeros((len(nodes), 1), np.int64))
        for layer in range(self._levels[0], -1, -1):
            layer_nodes = nodes[self._levels[nodes] >= layer]
            beams = self._explore(
                vectors, beams, layer, beam_width if len(layer_nodes) else 1
            )
            if len(layer_nodes):
                candidates = np.sort(
                    np.hstack(
                        [beams[: len(layer_nodes)], self._companions(layer_nodes)]
                    )
                )
                neighbours = self._diverse(
                    layer_nodes,
                    _decode_node_ids(candidates[:, :beam_width]),
                    self._degree,
                )
                self.links.values[
                    self._slots(layer_nodes, layer)[:, : neighbours.shape[1]]
                ] = neighbours
                self._link_back(layer_nodes, neighbours, layer)

    def _companions(self, nodes: np.ndarray) -> np.ndarray:
        """Return beam entries for the nearest earlier nodes in the same batch, which search cannot reach yet."""
        vectors = self._vectors[nodes]
        vectors64 = vectors.astype(np.float64)
        distances = np.where(
            np.tri(len(nodes), k=-1),
            (vectors64**2).sum(axis=1) - 2 * vectors64 @ vectors64.T,
            np.inf,
        )
        nearest = nodes[np.argsort(distances)[:, : self._degree]]
        return self._entries(
            vectors, np.where(nearest < nodes[:, None], nearest, NO_NODE)
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Apply the HNSW neighbour selection heuristic to candidates sorted nearest first.

        Candidates closer to an already selected neighbour than to the node itself are ranked last.
        """
        diffs = self._vectors[candidates] - self._vectors[nodes, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        dominates = 2 * dot_products > np.einsum("nii->ni", dot_products)[:, :, None]
        is_selected = candidates != NO_NODE
        for column in range(candidates.shape[1] - 1):
            is_selected[:, column + 1 :] &= ~(
                dominates[:, column, column + 1 :] & is_selected[:, column, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(~is_selected, kind="stable")[:, :max_neighbours],
            axis=1,
        )

    def _link_back(self, nodes: np.ndarray, neighbours: np.ndarray, layer: int) -> None:
        """Add reverse edges from the neighbours to the new nodes, pruning adjacency lists that overflow."""
        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.lexsort((columns, neighbours[rows, columns]))
        targets = neighbours[rows, columns][order]
        new_nodes = nodes[rows[order]]
        new_links = Ragged(new_nodes, run_offsets(targets))
        targets = targets[new_links.offsets[:-1]]
        slots = self._slots(targets, layer)
        width = slots.shape[1]
        existing_links = self.links.values[slots]
        target_rows = new_links.row_numbers()
        positions = (existing_links != NO_NODE).sum(axis=1)[
            target_rows
        ] + new_links.positions()
        adjacency = np.hstack([existing_links, np.full_like(existing_links, NO_NODE)])
        in_bounds = positions < 2 * width
        adjacency[target_rows[in_bounds], positions[in_bounds]] = new_nodes[in_bounds]
        degrees = (adjacency != NO_NODE).sum(axis=1)
        overflow_rows = np.argsort(degrees, kind="stable")[
            np.count_nonzero(degrees <= width) :
        ]
        for start in range(0, len(overflow_rows), _LOCKSTEP_BATCH_SIZE):
            batch = overflow_rows[start : start + _LOCKSTEP_BATCH_SIZE]
            entries = self._entries(
                self._vectors[targets[batch]], adjacency[batch, : degrees[batch[-1]]]
            )
            adjacency[batch, :width] = self._diverse(
                targets[batch], _decode_node_ids(np.sort(entries)), width
            )
        self.links.values[slots] = adjacency[:, :width]
