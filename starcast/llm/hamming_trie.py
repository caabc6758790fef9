"""Hamming distance self-join of 64-bit fingerprints, implemented by traversing node pairs in a binary trie."""

from collections.abc import Iterator

import numpy as np

FRONTIER_SIZE = 1 << 16


class HammingTrie:
    """A path-compressed binary trie for each bucket ``values[bounds[i]:bounds[i + 1]]`` of sorted, distinct values.

    Nodes are stored in three parallel arrays: ``first`` is the index of the node's smallest value, ``open_bits``
    masks the bits below its common prefix (zero for a leaf), and ``child`` is the index of its 0-bit child. The
    1-bit child is at ``child + 1``.
    """

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        levels, n_nodes = [], 0
        first, last = bounds[:-1], bounds[1:] - 1
        while first.size:
            open_bits = values[first] ^ values[last]
            for shift in (1, 2, 4, 8, 16, 32):
                open_bits |= open_bits >> np.uint64(shift)
            is_internal = open_bits != 0
            n_nodes += first.size
            levels.append(
                (first, open_bits, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            open_bits = open_bits[is_internal]
            split = self._first_with_bit(
                first, last, open_bits ^ (open_bits >> np.uint64(1))
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self.first, self.open_bits, self.child = map(
            np.concatenate, zip(*levels, strict=True)
        )

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all values in the same bucket that differ in at most ``max_distance`` bits.

        Two values diverge at exactly one node, so traversal starts from every pair of siblings. It runs depth-first
        in bounded batches of node pairs, and prunes a pair once the distance between its prefixes exceeds the limit.
        """
        prefixes = self.values[self.first]
        left_children = self.child[self.open_bits != 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            a, b = stack.pop()
            if a.size > FRONTIER_SIZE:
                stack.append((a[FRONTIER_SIZE:], b[FRONTIER_SIZE:]))
                a, b = a[:FRONTIER_SIZE], b[:FRONTIER_SIZE]
            suffix_mask = self.open_bits[a] | self.open_bits[b]
            is_candidate = (
                np.bitwise_count((prefixes[a] ^ prefixes[b]) & ~suffix_mask)
                <= max_distance
            )
            is_match = is_candidate & (suffix_mask == 0)
            if is_match.any():
                yield self.first[a[is_match]], self.first[b[is_match]]
            a = a[is_candidate & ~is_match]
            b = b[is_candidate & ~is_match]
            if a.size:
                a_is_shallower = self.open_bits[a] >= self.open_bits[b]
                left_child = self.child[np.where(a_is_shallower, a, b)]
                other = np.where(a_is_shallower, b, a)
                stack.append(
                    (np.concatenate([left_child, left_child + 1]), np.tile(other, 2))
                )

    def roots(self, max_distance: int) -> np.ndarray:
        """Map each value to the minimum of its connected component, using union-find over its bucket's near pairs."""
        parent = np.arange(len(self.values))
        for a, b in self.near_pairs(max_distance):
            while (roots_differ := parent[a] != parent[b]).any():
                a = parent[a[roots_differ]]
                b = parent[b[roots_differ]]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
        return self.values[parent]

    def _first_with_bit(
        self, low: np.ndarray, high: np.ndarray, bit: np.ndarray
    ) -> np.ndarray:
        """Binary search each node's range for the first value with ``bit`` set (clear at ``low``, set at ``high``)."""
        while (high - low > 1).any():
            mid = (low + high) // 2
            is_set = self.values[mid] & bit != 0
            low = np.where(is_set, low, mid)
            high = np.where(is_set, mid, high)
        return high
