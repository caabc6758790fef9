import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import decontamination
from starcast.llm.decontamination import drop_contaminated, find_contamination
from starcast.llm.wu_manber import WuManber
from tests.llm.corpus import DOCUMENTS, to_multiset, generate_text, runs, table

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK = [
    (10, generate_text("passage", 70)),
    (9, generate_text("passage", 25).replace(" ", " - ")),
    (9, "two; words"),
    (None, "école é"),
    (3, "spam " * 12),
    (3, "spam " * 12),
    (4, "one two"),
    (5, None),
    (6, "?!"),
    (7, " ".join(generate_text("long", 30_000).split()[-10:])),
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(text):
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        item_words = split_words(item_text)
        length = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        }
        for start in range(len(words)):
            if length and tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        runs(matched_positions),
        tuple(sorted(item_ids)),
    )


@settings(deadline=None, database=None)
@given(st.integers(1, 7), st.integers(0, 700), st.integers(0, 2**32))
def test_wu_manber_finds_all_matches(length, n_symbols, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(3, size=(20, length)), axis=0)
    symbols = rng.integers(3, size=n_symbols)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    expected = [
        (i, pattern_ids[w])
        for i in range(n_symbols)
        if (w := tuple(symbols[i : i + length])) in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(symbols), strict=True)) == expected


def test_shift_table_skips_most_positions_in_unrelated_text():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(1000, size=(500, 10)))
    assert len(matcher.candidate_ends(rng.integers(1000, size=100_000))) < 100


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_find_contamination_matches_reference_across_block_sizes(
    spark, documents, block_bytes
):
    rows = find_contamination(
        documents, table(spark, BENCHMARK, BENCHMARK_SCHEMA), block_bytes=block_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(map(tuple, r.spans)), tuple(r.item_ids))
        for r in rows
    ]
    assert to_multiset(actual) == to_multiset(
        (d.doc_id, *reference_contamination(d.text)) for d in DOCUMENTS
    )
    assert ("10", "9") in [row[-1] for row in actual]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_drops_only_contaminated_rows_without_materializing_corpus(
    spark, documents, monkeypatch, block_bytes
):
    materialized_dfs = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    clean_df = drop_contaminated(
        documents, table(spark, BENCHMARK, BENCHMARK_SCHEMA), block_bytes=block_bytes
    )
    assert all(df.count() <= len(BENCHMARK) < len(DOCUMENTS) for df in materialized_dfs)
    assert clean_df.columns == documents.columns
    assert to_multiset(row[:4] for row in clean_df.collect()) == to_multiset(
        d for d in DOCUMENTS if not reference_contamination(d.text)[1]
    )


def test_handles_empty_inputs(spark, documents, no_documents):
    assert (
        find_contamination(
            no_documents, table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents, table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(DOCUMENTS)
