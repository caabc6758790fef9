"""Wu-Manber multi-pattern search for equal-length patterns over sequences of integer symbols.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

import numpy as np

LANE_LENGTH = 256
MAX_BLOCK = 3
MAX_TABLE_BITS = 24
FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """A matcher holding the shift table and suffix buckets for distinct ``patterns``, given one per row."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(MAX_BLOCK, (self.length + 1) // 2)
        self.table_bits = min(MAX_TABLE_BITS, patterns.size.bit_length() + 4)

        # A block's shift is its distance from the end of a pattern. Smaller shifts are written last to keep the minimum.
        self.shifts = np.full(
            1 << self.table_bits,
            self.length - self.block + 1,
            np.min_scalar_type(self.length),
        )
        row_starts = np.arange(0, patterns.size, self.length)
        for end in range(self.block - 1, self.length):
            slots = self._slots(patterns.ravel(), row_starts + end)
            self.shifts[slots] = self.length - 1 - end
        self.by_suffix = np.argsort(slots, kind="stable")
        self.suffix_slots = slots[self.by_suffix]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones, in arbitrary order."""
        ends = self.candidate_ends(symbols)
        slots = self._slots(symbols, ends)
        bucket_pos, bucket_end = (
            np.searchsorted(self.suffix_slots, slots, side)
            for side in ("left", "right")
        )
        starts = ends - self.length + 1
        matches = [np.empty((2, 0), np.int64)]
        while starts.size:
            candidates = np.stack([starts, self.by_suffix[bucket_pos]])
            for position in range(self.length):
                candidates = candidates[
                    :,
                    symbols[candidates[0] + position]
                    == self.patterns[candidates[1], position],
                ]
            matches.append(candidates)
            has_next = bucket_pos + 1 < bucket_end
            starts = starts[has_next]
            bucket_pos = bucket_pos[has_next] + 1
            bucket_end = bucket_end[has_next]
        return tuple(np.concatenate(matches, axis=1))

    def candidate_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate end positions, where the shift is zero. The scan is vectorized, one cursor per lane."""
        cursors = np.arange(self.length - 1, len(symbols), LANE_LENGTH)
        lane_ends = np.minimum(cursors + LANE_LENGTH, len(symbols))
        candidates = [cursors[:0]]
        while cursors.size:
            shifts = self.shifts[self._slots(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the block ending at each position to its shift table slot."""
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * FIBONACCI_HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.table_bits)).astype(np.int32)
