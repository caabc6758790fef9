"""Executor-side helpers for Arrow text columns: size-bounded slicing and word splitting."""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
_WHITESPACE_PATTERN = re.compile(b"[%s]" % WHITESPACE)


class Words(NamedTuple):
    """Flattened words for a batch of texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices of similar total size, each exceeding ``limit`` by at most one row."""
    offsets = lengths_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // limit + 1, endpoint=False
    )
    split_points = np.unique([*np.searchsorted(offsets, target_offsets), len(sizes)])
    return (slice(start, end) for start, end in pairwise(split_points.tolist()))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Group whole texts into slices of about ``max_bytes`` to bound task memory regardless of batch size."""
    return balanced_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def chunk_at_whitespace(text: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Split a text at whitespace into chunks that exceed ``chunk_bytes`` by at most one word."""
    start = 0
    while separator := _WHITESPACE_PATTERN.search(text, start + chunk_bytes):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to UTF-8 ``bytes``, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert each text to ``str``, treating null as empty and replacing malformed UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated code points and per-text offsets."""
    codes = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    return codes, lengths_to_offsets([len(text) + 2 for text in texts])


def map_characters(
    codes: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point's character through ``func``, using a lookup table to avoid repeated calls."""
    distinct_codes = [*range(128), *np.unique(codes[codes >= 128]).tolist()]
    lookup = np.zeros(distinct_codes[-1] + 1, dtype)
    lookup[distinct_codes] = [func(chr(code)) for code in distinct_codes]
    return lookup.take(codes)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts into words on ``separators``, which must include the space. ``lower`` only affects A-Z."""
    encoded = as_bytes(texts)
    translation = bytes.maketrans(separators, b" " * len(separators))
    joined = b" ".join([b"", *encoded, b""]).translate(
        translation.lower() if lower else translation
    )
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    text_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return Words(
        binary_array(joined.translate(None, b" "), lengths_to_offsets(ends - starts)),
        text_offsets,
    )


def group_values_by_row(
    values: pa.Array, row_indices: np.ndarray, n_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
