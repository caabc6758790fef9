import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.hamming_trie import HammingTrie
from starcast.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    find_near_duplicate_groups,
    compute_simhash,
)
from starcast.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS, to_multiset, table


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(rows, max_distance=3):
    """Given (id, fingerprint) rows, map each fingerprint to the minimum id in its connected component."""
    components = {fingerprint: {fingerprint} for _, fingerprint in rows}
    for a, b in combinations(list(components), 2):
        if (a ^ b).bit_count() <= max_distance:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        v: min((i for i, w in rows if w in members and i is not None), default=None)
        for v, members in components.items()
    }


def generate_fingerprints(rng, n_values):
    """Generate chains and clusters of fingerprints, with Hamming distances on both sides of the match threshold."""
    fingerprints = [rng.getrandbits(64)]
    while len(fingerprints) < n_values:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return fingerprints


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 80), st.integers(0, 6))
def test_trie_finds_each_near_pair_once_within_its_bucket(seed, n_values, max_distance):
    fingerprints = sorted(set(generate_fingerprints(random.Random(seed), n_values)))
    n = len(fingerprints)
    trie = HammingTrie(np.array(fingerprints * 2, np.uint64), np.array([0, n, 2 * n]))
    actual = [
        tuple(sorted(pair))
        for batch in trie.near_pairs(max_distance)
        for pair in zip(*batch, strict=True)
    ]
    near_pairs = [
        (i, j)
        for i, j in combinations(range(n), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]
    assert sorted(actual) == near_pairs + [(i + n, j + n) for i, j in near_pairs]


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("aB\u00e9 \t\n\x0b\x0c\r\x1c", max_size=60), st.integers(1, 20))
def test_fingerprint_is_independent_of_chunk_size(text, chunk_bytes):
    assert compute_simhash(text.encode(), piece_bytes=chunk_bytes) == to_signed_int64(
        reference_simhash(text)
    )


def test_peak_memory_stays_below_size_of_long_text():
    text = b"some words " * 100_000
    tracemalloc.start()
    try:
        compute_simhash(text, piece_bytes=1 << 12)
        assert tracemalloc.get_traced_memory()[1] < len(text)
    finally:
        tracemalloc.stop()


def test_splitting_oversized_buckets_preserves_components(spark):
    rows = list(enumerate(generate_fingerprints(random.Random(1), 300)))
    fingerprints_df = materialize(
        table(
            spark,
            [(i, to_signed_int64(fingerprint)) for i, fingerprint in rows],
            "doc_id long, fingerprint long",
        )
    )
    actual = (
        fingerprint_components(fingerprints_df, bucket_limit=16)
        .select("doc_id", "component_id")
        .collect()
    )
    expected = reference_components(rows)
    assert to_multiset(actual) == to_multiset(
        (i, expected[fingerprint]) for i, fingerprint in rows
    )


@pytest.fixture(scope="module")
def expected():
    rows = [(d.doc_id, reference_simhash(d.text)) for d in DOCUMENTS]
    component_ids = reference_components(rows)
    return [
        (doc_id, to_signed_int64(fingerprint), component_ids[fingerprint])
        for doc_id, fingerprint in rows
    ]


def test_near_duplicate_groups_match_reference(documents, expected):
    assert to_multiset(find_near_duplicate_groups(documents).collect()) == to_multiset(
        expected
    )
    assert {(111, 30), (112, 35), (101, 100)} <= {
        (doc_id, component_id) for doc_id, _, component_id in expected
    }


def test_deduplication_keeps_one_row_per_group(documents, expected):
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    representatives = {
        d
        for d, (doc_id, _, component_id) in zip(DOCUMENTS, expected, strict=True)
        if doc_id == component_id
    }
    assert to_multiset(row[:4] for row in deduped_df.collect()) == to_multiset(
        representatives
    )


def test_dropping_few_duplicates_avoids_shuffling_text(spark):
    deduped_df = drop_near_duplicates(
        materialize(table(spark, [*DOCUMENTS[:5], DOCUMENTS[2]._replace(doc_id=9)]))
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(5))
    assert (
        "hashpartitioning"
        not in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_input(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
    assert drop_near_duplicates(no_documents).collect() == []
