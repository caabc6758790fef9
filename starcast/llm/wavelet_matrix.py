"""A wavelet matrix, which stores an integer sequence as bit planes and supports access, rank and select queries.

See Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015). Plane 0 holds each value's most significant bit. Each
subsequent plane holds the next bit, after stably partitioning the values by the previous bit, zeros first.
"""

import numpy as np

WORD_BITS = 64
BLOCK_WORDS = 8
BLOCK_BITS = WORD_BITS * BLOCK_WORDS


class WaveletMatrix:
    """``planes`` holds one row of 64-bit words per plane, and ``ranks`` the number of set bits before each block."""

    def __init__(self, length: int, planes: np.ndarray, ranks: np.ndarray):
        self.length = length
        self.planes = planes
        self.ranks = ranks
        self.n_zeros = [
            length - int(self._ones_before(level, np.array([length]))[0])
            for level in range(len(planes))
        ]

    @classmethod
    def build(cls, values: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from unsigned ``values``, with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value), copy=False)
        n_planes = max_value.bit_length()
        n_blocks = len(values) // BLOCK_BITS + 1
        planes = np.zeros((n_planes, n_blocks * BLOCK_WORDS), "<u8")
        for level in range(n_planes):
            bits = (values & (1 << n_planes - 1 - level)) != 0
            packed = np.packbits(bits, bitorder="little")
            planes[level].view(np.uint8)[: len(packed)] = packed
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        popcounts = (
            np.bitwise_count(planes)
            .reshape(n_planes, n_blocks, BLOCK_WORDS)
            .sum(axis=2)
        )
        return cls(
            len(values),
            planes,
            (np.cumsum(popcounts, axis=1) - popcounts).astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> "WaveletMatrix":
        """Deserialize a matrix whose ``planes`` and ``ranks`` were saved with ``tobytes``."""
        n_blocks = length // BLOCK_BITS + 1
        words = np.frombuffer(planes, "<u8").reshape(-1, n_blocks * BLOCK_WORDS)
        return cls(length, words, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks))

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting each plane's permutation, starting from the last plane."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for bit, (plane, n_zeros) in enumerate(
            zip(self.planes[::-1], self.n_zeros[::-1], strict=True)
        ):
            bits = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            restored = np.empty_like(values)
            restored[np.flatnonzero(~bits)] = values[:n_zeros]
            restored[np.flatnonzero(bits)] = values[n_zeros:] | (1 << bit)
            values = restored
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``."""
        values = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = (
                plane[positions // WORD_BITS]
                >> (positions % WORD_BITS).astype(np.uint64)
                & 1
            ).astype(np.int64)
            values = values << 1 | bits
            positions = self._descend(level, bits, positions)
        return values

    def rank(self, value: int, end: int | None = None) -> int:
        """Count the occurrences of ``value`` before position ``end``, or in the whole sequence by default."""
        return len(self._bottom_range(value, self.length if end is None else end))

    def select(self, value: int) -> np.ndarray:
        """Return the positions of all occurrences of ``value``, in ascending order."""
        bottom_range = self._bottom_range(value, self.length)
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            positions = self._ascend(level, value >> shift & 1, positions)
        return positions

    def _bottom_range(self, value: int, end: int) -> range:
        """Return the range that the occurrences of ``value`` before ``end`` occupy after the last permutation."""
        if value >> len(self.planes):
            return range(0)
        bounds = np.array([0, end])
        for level in range(len(self.planes)):
            bounds = self._descend(
                level, value >> len(self.planes) - 1 - level & 1, bounds
            )
        return range(*bounds)

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        word_index = positions // WORD_BITS
        plane = self.planes[level]
        low_mask = (
            np.uint64(1) << (positions % WORD_BITS).astype(np.uint64)
        ) - np.uint64(1)
        n_ones = self.ranks[level][word_index // BLOCK_WORDS].astype(
            np.int64
        ) + np.bitwise_count(plane[word_index] & low_mask)
        for offset in range(1, BLOCK_WORDS):
            n_ones += np.bitwise_count(plane[word_index - offset]) * (
                word_index % BLOCK_WORDS >= offset
            )
        return n_ones

    def _descend(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        n_ones = self._ones_before(level, positions)
        return np.where(bits, self.n_zeros[level] + n_ones, positions - n_ones)

    def _ascend(self, level: int, bit: int, targets: np.ndarray) -> np.ndarray:
        """Invert ``_descend`` by binary search for the last position that maps to at most its target."""
        positions = np.zeros_like(targets)
        for step in reversed(range(self.length.bit_length())):
            candidates = np.minimum(positions + (1 << step), self.length)
            positions = np.where(
                self._descend(level, bit, candidates) <= targets, candidates, positions
            )
        return positions
