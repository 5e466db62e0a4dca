"""BK-trees over 64-bit fingerprints, stored as flat arrays for vectorised batch search.

Each edge is labelled with the Hamming distance from child to parent. By the triangle inequality, a
query at distance d from a node can only have neighbours under edges d - radius to d + radius
(Burkhard and Keller, "Some Approaches to Best-Match File Searching", 1973).
"""

from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import lengths_to_offsets, owners, concat_ranges

FINGERPRINT_BITS = 64

# Entry d is the bitmask of all edges whose distance is at most d.
_EDGE_MASKS = np.array(
    [(1 << distance) - 1 for distance in range(FINGERPRINT_BITS + 1)], np.uint64
)


class BkTree(NamedTuple):
    """A BK-tree with nodes in breadth-first order and each node's children sorted by distance.

    Bit d - 1 of a node's ``edges`` is set if it has a child at distance d.
    """

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BkTree":
        """Build a tree of the distinct fingerprints. The input must be unsigned and non-empty."""
        pending = np.unique(fingerprints)
        edges = np.zeros(len(pending), np.uint64)
        levels = [pending[:1]]
        size = 1
        pending, parent = pending[1:], np.zeros(len(pending) - 1, np.int64)
        while len(pending):
            edge_keys = (
                parent * FINGERPRINT_BITS
                + np.bitwise_count(pending ^ levels[-1][parent])
                - 1
            )
            new_edges, first_idx, parent = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edge_parent, bit = np.divmod(new_edges, FINGERPRINT_BITS)
            np.bitwise_or.at(
                edges, size - len(levels[-1]) + edge_parent, 1 << bit.astype(np.uint64)
            )
            levels.append(pending[first_idx])
            size += len(first_idx)
            pending = np.delete(pending, first_idx)
            parent = np.delete(parent, first_idx)
        return cls(np.concatenate(levels), edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs within Hamming distance ``radius``."""
        forest = BkForest.of(*self, np.array([0, len(self.values)]))
        return forest.search(queries, np.zeros(len(queries), np.int64), radius)


class BkForest(NamedTuple):
    """Concatenated BK-trees, with the index of each node's first child."""

    values: np.ndarray
    edges: np.ndarray
    first_child: np.ndarray

    @classmethod
    def of(
        cls, values: np.ndarray, edges: np.ndarray, offsets: np.ndarray
    ) -> "BkForest":
        """Build a forest from ragged arrays of ``BkTree``s. Each tree's root is at its offset."""
        first_child = (
            lengths_to_offsets(np.bitwise_count(edges))[:-1] + owners(offsets) + 1
        )
        return cls(values, edges, first_child.astype(np.int32))

    def search(
        self, queries: np.ndarray, roots: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, value) pairs within ``radius`` bits, searching each query's tree."""
        distances = np.arange(FINGERPRINT_BITS + 1)
        below_range_masks = _EDGE_MASKS[np.maximum(distances - radius - 1, 0)]
        in_range_masks = (
            _EDGE_MASKS[np.minimum(distances + radius, FINGERPRINT_BITS)]
            & ~below_range_masks
        )
        node, pairs = roots, [np.empty((2, 0), np.uint64)]
        while len(queries):
            values = self.values[node]
            edges = self.edges[node]
            distance = np.bitwise_count(queries ^ values).astype(np.intp)
            is_match = distance <= radius
            pairs.append(np.array([queries[is_match], values[is_match]]))
            num_skipped = np.bitwise_count(edges & below_range_masks[distance])
            num_in_range = np.bitwise_count(edges & in_range_masks[distance]).astype(
                np.intp
            )
            queries = np.repeat(queries, num_in_range)
            node = concat_ranges(self.first_child[node] + num_skipped, num_in_range)
        matched_queries, matched_values = np.hstack(pairs)
        return matched_queries, matched_values
