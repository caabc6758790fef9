import os
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import bundles
from starcast.llm.anchors import AnchorPartitioner
from starcast.llm.deep_shallow import sort_suffixes
from starcast.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    DOCUMENTS,
    Document,
    to_multiset,
    generate_text,
    runs,
    table,
)


def removed_positions(texts, min_bytes):
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    repeat_starts = [
        [i for i in range(len(text)) if window_counts[text[i : i + min_bytes]] > 1]
        for text in texts
    ]
    return [
        {start + k for start in starts for k in range(min_bytes)}
        for starts in repeat_starts
    ]


def assert_equals_brute_force(result_df, documents, min_bytes):
    texts = [(d.text or "").encode() for d in documents]
    expected = [
        (
            d.doc_id,
            len(text),
            runs(removed),
            bytes(byte for i, byte in enumerate(text) if i not in removed),
        )
        for d, text, removed in zip(
            documents, texts, removed_positions(texts, min_bytes), strict=True
        )
    ]
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=300),
    st.integers(1, 20),
    st.integers(1, 12),
)
def test_sort_suffixes_returns_sorted_order_and_lcp_array(text, width, shallow_bytes):
    suffixes = np.lib.stride_tricks.sliding_window_view(
        np.array(text, np.uint8), width
    ).copy()
    order, lcp = sort_suffixes(suffixes, shallow_bytes)
    expected = sorted(map(bytes, suffixes))
    assert sorted(order) == list(range(len(suffixes)))
    assert [bytes(suffixes[i]) for i in order] == expected
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in pairwise(expected)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=90), min_size=1, max_size=6),
    st.integers(1, 6),
    st.integers(0, 9),
)
def test_anchor_partitioning_finds_all_repeated_windows(
    strings, anchor_bytes, extra_bytes
):
    texts = [string.encode() for string in strings]
    partitioner = AnchorPartitioner(anchor_bytes + extra_bytes, anchor_bytes, 3)
    zeros = [0] * len(texts)
    batch = pa.record_batch(
        {"row_id": range(len(texts)), "text_hash": zeros, "start": zeros, "data": texts}
    )
    actual = [set() for _ in texts]
    for segments, local_spans in partitioner.cut(batch):
        buckets = segments["bucket"].to_numpy()
        for spans in [
            local_spans,
            *(
                partitioner.repeated_spans(segments.filter(buckets == b))
                for b in set(buckets)
            ),
        ]:
            for span in spans.to_pylist():
                actual[span["row_id"]].update(range(span["start"], span["end"]))
    assert actual == removed_positions(texts, partitioner.window)


def test_text_segments_are_independent_of_other_rows_in_batch():
    def segment_rows(*row_ids):
        zeros = [0] * len(row_ids)
        data = [(generate_text("copy", 50) + "spam " * 30).encode()] * len(row_ids)
        ((segments, spans),) = AnchorPartitioner(20, 8, 3).cut(
            pa.record_batch(
                {"row_id": row_ids, "text_hash": zeros, "start": zeros, "data": data}
            )
        )
        return to_multiset(
            row.values() for row in segments.to_pylist() + spans.to_pylist()
        )

    assert segment_rows(1, 2) == segment_rows(1) + segment_rows(2)


def test_substring_removal_matches_reference(documents):
    assert_equals_brute_force(remove_repeated_substrings(documents), DOCUMENTS, 200)


def test_removal_requires_min_length_and_may_split_multibyte_characters(spark):
    shared_text = generate_text("shared", 60)[:199]
    short_text = generate_text("short", 60)[:199]
    rows = [
        Document(i, text)
        for i, text in enumerate(
            [
                f"1{shared_text}é",
                f"2{shared_text}è",
                f"3{short_text}4",
                f"5{short_text}6",
            ]
        )
    ]
    result = remove_repeated_substrings(table(spark, rows)).sort("doc_id").collect()
    assert [bytes(row.kept) for row in result] == [
        b"1\xa9",
        b"2\xa8",
        rows[2].text.encode(),
        rows[3].text.encode(),
    ]


def test_oversized_buckets_and_multi_stage_shuffle_do_not_change_results(
    spark, monkeypatch
):
    monkeypatch.setattr(bundles, "FAN_OUT", 16)
    rows = [
        Document(i, f"{generate_text(i, 3)} a common line {generate_text(-i - 1, 3)}")
        for i in range(150)
    ]
    assert_equals_brute_force(
        remove_repeated_substrings(table(spark, rows), min_bytes=20, bucket_pieces=20),
        rows,
        20,
    )


def test_handles_empty_input(no_documents):
    assert remove_repeated_substrings(no_documents).collect() == []
