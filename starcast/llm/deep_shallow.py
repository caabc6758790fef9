"""Deep-shallow suffix sorting, based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction
Algorithm" (2004).

Multikey quicksort sorts suffixes by their leading bytes, which resolves most of them. Groups that remain tied have
long common prefixes, so each is sorted with a blind trie, using a single comparison per suffix.
"""

from itertools import pairwise

import numpy as np

SHALLOW_BYTES = 32
KEY_BYTES = 8


def _multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the rank of each row of ``keys``, defined as the number of strictly smaller rows.

    Groups are identified by rank, and all unsorted groups are partitioned in one vectorized step. Each is split
    three ways around a pivot on the key at its current depth, and rows equal to the pivot advance to the next key.
    """
    n_rows, n_keys = keys.shape
    ranks = np.zeros(n_rows, np.int64)
    pivots = np.zeros(n_rows, keys.dtype)
    rows = np.random.default_rng(0).permutation(n_rows)
    depth = np.zeros(n_rows, np.int64)
    while rows.size:
        group = ranks[rows]
        key = keys.take(rows * n_keys + depth)
        pivots[group] = key
        pivot = pivots[group]
        equal, greater = key == pivot, key > pivot
        partition = 3 * group + equal + 2 * greater
        sizes = np.bincount(partition, minlength=3 * group.max() + 3)
        ranks[rows] = (
            group
            + sizes[3 * group] * (equal | greater)
            + sizes[3 * group + 1] * greater
        )
        depth += equal
        unsorted = np.flatnonzero((sizes[partition] > 1) & (depth < n_keys))
        rows, depth = rows[unsorted], depth[unsorted]
    return ranks


def _blind_trie_argsort(strings: list[bytes]) -> list[int]:
    """Return the indices that sort the equal-length ``strings``.

    An internal node is ``(depth, children keyed by the byte at that depth)`` and does not store skipped bytes. A
    leaf lists the indices of equal strings. Each string descends to a leaf using only the branching bytes, and a
    single comparison with that leaf determines its insertion depth.
    """
    sentinel = {0: [0]}
    for index, string in enumerate(strings[1:], 1):
        node = sentinel[0]
        while isinstance(node, tuple):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        leaf_string = strings[node[0]]
        if string == leaf_string:
            node.append(index)
            continue
        lcp = (
            len(string)
            - ((int.from_bytes(string) ^ int.from_bytes(leaf_string)).bit_length() + 7)
            // 8
        )
        parent, branch = sentinel, 0
        while isinstance(node := parent[branch], tuple) and node[0] < lcp:
            parent, branch = node[1], string[node[0]]
        if isinstance(node, tuple) and node[0] == lcp:
            node[1][string[lcp]] = [index]
        else:
            parent[branch] = (lcp, {leaf_string[lcp]: node, string[lcp]: [index]})

    order, stack = [], [sentinel[0]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
        else:
            order.extend(node)
    return order


def sort_suffixes(
    suffixes: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) array for the rows of a byte matrix."""
    n_rows, width = suffixes.shape
    prefixes = suffixes[:, :shallow_bytes]
    keys = (
        np.pad(prefixes, ((0, 0), (0, -prefixes.shape[1] % KEY_BYTES)))
        .view(">u8")
        .astype(np.uint64)
    )
    ranks = _multikey_quicksort(keys)

    order = np.argsort(ranks)
    sizes = np.bincount(ranks)
    for start in np.flatnonzero(sizes > 1).tolist():
        group = order[start : start + sizes[start]]
        buffer = suffixes[group].tobytes()
        group[:] = group[
            _blind_trie_argsort(
                [buffer[a:b] for a, b in pairwise(range(0, len(buffer) + 1, width))]
            )
        ]

    sorted_suffixes = suffixes[order]
    mismatches = np.ones((n_rows, width + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:, :width])
    return order, mismatches.argmax(axis=1)
