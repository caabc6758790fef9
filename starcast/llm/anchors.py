"""Partition texts by minimizer so that identical byte windows share a bucket, then find duplicates in each bucket.

A window's *anchor* is its minimizer (Roberts et al., 2004): the fixed-length substring with the smallest hash.
Identical windows have the same anchor at the same offset. Consecutive windows usually share an anchor, and each such
run forms a *piece*. Only the suffixes that start at anchors need sorting, and no repeated window is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.deep_shallow import sort_suffixes
from starcast.llm.texts import as_bytes, balanced_slices, lengths_to_offsets

SEGMENT_WINDOWS = 1 << 16
CHUNK_BYTES = 1 << 17
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered length at each step."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:], reach)
        reach = reach + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    return left * np.uint32(pow(int(HASH_MULTIPLIER), reach, 1 << 32)) + right


def _build_span_table(
    pieces: pa.Table, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    doc_keys = pieces.select(["row_id", "text_hash"]).take(row_indices)
    return doc_keys.append_column("start", pa.array(starts, pa.int64())).append_column(
        "end", pa.array(ends, pa.int64())
    )


@dataclass(frozen=True)
class AnchorPartitioner:
    """Partitions windows of ``window`` bytes into ``n_buckets`` by hashing their anchors of ``anchor`` bytes."""

    window: int
    anchor: int
    n_buckets: int

    def cut(self, texts: pa.RecordBatch) -> Iterator[tuple[pa.Table, pa.Table]]:
        """Yield, for each chunk of ``texts``, its pieces and the spans of pieces that repeat within a text segment.

        Texts and pieces both have ``row_id``, ``text_hash``, ``start`` (the offset in the document) and ``data``.
        Pieces also have ``lead`` (the anchor's offset in the piece) and the anchor's ``bucket``.
        """
        data = as_bytes(texts["data"])
        n_windows = [len(text) - self.window + 1 for text in data]
        locations = [
            (row, pos)
            for row, n in enumerate(n_windows)
            for pos in range(0, n, SEGMENT_WINDOWS)
        ]
        segments = [
            memoryview(data[row])[pos : pos + SEGMENT_WINDOWS + self.window - 1]
            for row, pos in locations
        ]
        row_indices, starts = np.array(locations, np.int64).reshape(-1, 2).T
        starts = starts + texts["start"].to_numpy()[row_indices]
        doc_keys = {
            name: texts[name].to_numpy()[row_indices]
            for name in ("row_id", "text_hash")
        }
        for chunk in balanced_slices(
            np.array([len(segment) for segment in segments]), CHUNK_BYTES
        ):
            segment_ids, piece_starts, anchor_offsets, pieces = self._pieces(
                segments[chunk]
            )
            columns = {
                name: values[chunk][segment_ids] for name, values in doc_keys.items()
            }
            yield self._collapse(
                columns
                | {
                    "start": starts[chunk][segment_ids] + piece_starts,
                    "lead": anchor_offsets,
                },
                segment_ids,
                pieces,
            )

    def repeated_spans(self, pieces: pa.Table) -> pa.Table:
        """Return, for each piece in a bucket, the span of its windows that also occur in another piece.

        Builds suffix arrays at the anchors for both the text and its reverse. Two windows are identical when, in both
        arrays, they fall in the same longest common prefix (LCP) interval, up to the window boundary on that side.
        """
        lengths = pc.binary_length(pieces["data"]).to_numpy()
        anchor_offsets = pieces["lead"].to_numpy()
        padding = bytes(self.window)
        text = np.frombuffer(
            b"".join([padding, *as_bytes(pieces["data"]), padding]), np.uint8
        )
        anchors = self.window + lengths_to_offsets(lengths)[:-1] + anchor_offsets
        # These views may extend into adjacent pieces. This is safe because a piece's own windows never do.
        views = sliding_window_view(text, self.window)

        order, forward_lcp = sort_suffixes(views[anchors])
        shares_anchor = (forward_lcp >= self.anchor) | (
            np.roll(forward_lcp, -1) >= self.anchor
        )
        order = order[shares_anchor]
        forward_lcp = forward_lcp[shares_anchor]
        reversed_order, backward_lcp = sort_suffixes(
            views[:, ::-1][anchors[order] + self.anchor - self.window]
        )
        reversed_rank = np.argsort(reversed_order)

        max_offset = anchor_offsets[order]
        min_offset = max_offset - (lengths[order] - self.window)
        min_match_offset = np.full(len(order), self.window)
        max_match_offset = np.full(len(order), -1)
        for offset in range(self.window - self.anchor + 1):
            candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
            right_group = np.cumsum(forward_lcp < self.window - offset)[candidates]
            left_group = np.cumsum(backward_lcp < offset + self.anchor)[
                reversed_rank[candidates]
            ]
            _, inverse, counts = np.unique(
                right_group * (len(order) + 1) + left_group,
                return_inverse=True,
                return_counts=True,
            )
            duplicates = candidates[counts[inverse] > 1]
            min_match_offset[duplicates], max_match_offset[duplicates] = (
                np.minimum(min_match_offset[duplicates], offset),
                offset,
            )

        has_match = max_match_offset >= 0
        anchor_pos = (pieces["start"].to_numpy() + anchor_offsets)[order[has_match]]
        return _build_span_table(
            pieces,
            order[has_match],
            anchor_pos - max_match_offset[has_match],
            anchor_pos - min_match_offset[has_match] + self.window,
        )

    def _pieces(
        self, segments: list[memoryview]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Return each piece's segment index, start offset in that segment, anchor offset and bytes."""
        joined = b"".join(segments)
        bounds = lengths_to_offsets([len(segment) for segment in segments])
        hashes = _sliding_reduce(
            np.frombuffer(joined, np.uint8).astype(np.uint32),
            self.anchor,
            _combine_hashes,
        )
        # Pack the position into the low 32 bits so that ties on the minimum hash resolve to the leftmost position.
        keys = np.empty((len(hashes), 2), "<u4")
        keys[:, 0], keys[:, 1] = (
            np.arange(len(hashes), dtype=np.uint32),
            (hashes ^ hashes >> 15) * HASH_MULTIPLIER,
        )
        minimizers = _sliding_reduce(
            keys.view("<i8").ravel(),
            self.window - self.anchor + 1,
            lambda a, b, _: np.minimum(a, b),
        )

        window_ends = bounds[1:] - self.window + 1
        is_split = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        is_split[bounds[:-1]] = is_split[window_ends] = True
        splits = np.flatnonzero(is_split)
        segment_ids = np.searchsorted(bounds, splits[:-1], "right") - 1
        in_segment = splits[:-1] < window_ends[segment_ids]
        segment_ids = segment_ids[in_segment]
        starts = splits[:-1][in_segment]
        ends = splits[1:][in_segment] + self.window - 1
        pieces = [
            joined[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        return (
            segment_ids,
            starts - bounds[segment_ids],
            (minimizers[starts] & 0xFFFFFFFF) - starts,
            pieces,
        )

    def _collapse(
        self, columns: dict, segment_ids: np.ndarray, pieces: list[bytes]
    ) -> tuple[pa.Table, pa.Table]:
        """Deduplicate pieces within each segment so that periodic text does not inflate the shuffle.

        Segments are not compared with each other, so every scan gives the same result regardless of input order.
        """
        data = pa.array(pieces, pa.binary())
        keys = segment_ids * len(pieces) + data.dictionary_encode().indices.to_numpy()
        _, first_indices, inverse, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        anchor_locations = zip(
            first_indices.tolist(), columns["lead"][first_indices].tolist(), strict=True
        )
        buckets = [
            xxhash.xxh3_64_intdigest(pieces[i][pos : pos + self.anchor])
            % self.n_buckets
            for i, pos in anchor_locations
        ]
        distinct = {name: values[first_indices] for name, values in columns.items()}

        duplicates = np.flatnonzero(counts[inverse] > 1)
        is_run_start = (np.diff(duplicates, prepend=-2) > 1) | (
            np.diff(segment_ids[duplicates], prepend=-1) > 0
        )
        run_starts = duplicates[is_run_start]
        run_ends = duplicates[np.roll(is_run_start, -1)]
        span_ends = (
            columns["start"][run_ends] + pc.binary_length(data).to_numpy()[run_ends]
        )
        spans = _build_span_table(
            pa.table(columns), run_starts, columns["start"][run_starts], span_ends
        )
        return (
            pa.table(
                distinct
                | {"data": data.take(first_indices), "bucket": np.array(buckets)}
            ),
            spans,
        )
