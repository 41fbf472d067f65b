"""A Burkhard-Keller tree over 64-bit values under Hamming distance, stored in two arrays."""

from typing import NamedTuple

import numpy as np

from quotemill.llm.text import concat_ranges

# The Hamming distance between two 64-bit values ranges from 0 to 64.
_NUM_DISTANCES = 65

# Number of probes per tree traversal. Bounds search memory to the batch size times the tree size.
_PROBE_BATCH_SIZE = 256


class BKTree(NamedTuple):
    """BK-tree in breadth-first order. The edge into node ``i + 1`` is ``edges[i] = 65 * parent + distance``.

    ``edges`` is sorted in ascending order, so a node's children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> "BKTree":
        """Build a tree level by level from a non-empty array of distinct unsigned values."""
        values = np.sort(values)
        nodes, edges = values[:1], np.empty(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(values) - 1, np.int64)
        while len(pending):
            candidate_edges = parents * _NUM_DISTANCES + np.bitwise_count(
                pending ^ nodes[parents]
            )
            new_edges, inserted_idx, edge_idx = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_idx, inserted_idx)
            nodes = np.concatenate([nodes, pending[inserted_idx]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, inserted_idx)
        return cls(nodes, edges)

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe and node indexes of all pairs within Hamming distance ``radius``.

        By the triangle inequality, a probe at distance ``d`` from a node only needs to follow edges ``d - radius`` to
        ``d + radius``.
        """
        matches = [np.empty((2, 0), np.int32)]
        for batch_start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_idx = np.arange(
                batch_start, min(batch_start + _PROBE_BATCH_SIZE, len(probes))
            )
            node_idx = np.zeros(len(probe_idx), np.int64)
            while len(probe_idx):
                distance = np.bitwise_count(
                    probes[probe_idx] ^ self.nodes[node_idx]
                ).astype(np.int64)
                is_match = distance <= radius
                matches.append(
                    np.array([probe_idx[is_match], node_idx[is_match]], np.int32)
                )
                low = np.searchsorted(
                    self.edges,
                    node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0),
                )
                high = np.searchsorted(
                    self.edges,
                    node_idx * _NUM_DISTANCES
                    + np.minimum(distance + radius + 1, _NUM_DISTANCES),
                )
                probe_idx = np.repeat(probe_idx, high - low)
                node_idx = concat_ranges(low + 1, high - low)
        return tuple(np.concatenate(matches, axis=1))
