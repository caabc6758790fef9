import random
import re
from collections import Counter

import pytest

from starcast.llm.mixing import (
    with_sampling_attributes,
    sample_mixture,
    build_mixing_plan,
    rake,
    tempered_targets,
    count_tokens_by_cell,
)
from starcast.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS, SCHEMA, to_multiset, table

TARGETS = {
    "source": {"web": 0.4, "books": 0.3, None: 0.3},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"news": 0.5, "code": 0.5},
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", "wiki", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        subject = rng.choices(
            ["news", "code", "spam"], [3, 2 if lang == "en" else 1, 1]
        )[0]
        rows.append((doc_id, "word " * rng.randint(1, 20), lang, source, subject))
    return materialize(table(spark, rows, f"{SCHEMA}, subject string"))


@pytest.fixture(scope="module")
def cells(labelled):
    return count_tokens_by_cell(with_sampling_attributes(labelled, "subject"))


def compute_token_shares(rows, dimension, weight_col):
    token_counts = Counter()
    for row in rows:
        token_counts[
            row[dimension] if row[dimension] in TARGETS[dimension] else None
        ] += (row.n_tokens * row[weight_col])
    return {value: n / token_counts.total() for value, n in token_counts.items() if n}


def test_plan_meets_all_marginal_targets(labelled):
    rows = build_mixing_plan(
        labelled, TARGETS, keep_share=0.3, topic="subject"
    ).collect()
    for dimension, targets in TARGETS.items():
        assert compute_token_shares(rows, dimension, "probability") == pytest.approx(
            targets, abs=0.002
        )
        assert compute_token_shares(rows, dimension, "selected") == pytest.approx(
            targets, abs=0.04
        )
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        0.3 * sum(row.n_tokens for row in rows), rel=0.005
    )
    assert all(0 <= row.probability <= 1 for row in rows)


def test_undersized_source_is_fully_sampled_and_shortfall_is_redistributed(cells):
    tokens_by_source = {
        row.source: row[1] for row in cells.groupBy("source").sum("n_tokens").collect()
    }
    mixture = rake(cells, {"source": {"wiki": 0.9, "web": 0.1}}, keep_share=0.5)
    expected = {
        None: 0,
        "wiki": tokens_by_source["wiki"],
        "web": sum(tokens_by_source.values()) / 2 - tokens_by_source["wiki"],
    }
    assert dict(mixture.margins("source").collect()) == pytest.approx(expected)


def test_reports_deviation_for_conflicting_targets(cells):
    correlated_df = cells.filter("(source = 'web') = (lang = 'en')")
    targets = {"source": {"web": 0.9, None: 0.1}, "lang": {"en": 0.1, "de": 0.9}}
    assert rake(
        correlated_df, targets, keep_share=0.05, max_sweeps=3
    ).deviation == pytest.approx(0.8)


def test_tempered_targets_cover_every_source(cells):
    expected = {
        row.source: row[1] ** 0.5
        for row in cells.groupBy("source").sum("n_tokens").collect()
    }
    assert dict(
        tempered_targets(cells, exponent=0.5)["source"].collect()
    ) == pytest.approx(expected)


def test_long_tail_sources_are_upweighted_individually_by_size(spark):
    sizes = [200] * 1000 + [100, 10, 1] * 100
    rows = [
        (i, "word " * size, "en", f"site{i}", "news") for i, size in enumerate(sizes)
    ]
    plan_df = build_mixing_plan(
        table(spark, rows, f"{SCHEMA}, subject string"), keep_share=0.1, topic="subject"
    )
    tokens_per_weight = 0.1 * sum(sizes) / sum(size**0.7 for size in sizes)
    expected = [tokens_per_weight * size**0.7 / size for size in sizes]
    assert [
        row.probability for row in plan_df.sort("doc_id").collect()
    ] == pytest.approx(expected)


def test_deviation_accumulates_across_small_sources(spark):
    rows = [(f"site{i}", "en" if i % 2 else "de", "news", 100) for i in range(2000)]
    cells_df = table(
        spark, rows, "source string, lang string, topic string, n_tokens long"
    )
    targets = {"source": {row[0]: 1 for row in rows}, "lang": {"en": 0.9, "de": 0.1}}
    assert rake(
        cells_df, targets, keep_share=0.1, max_sweeps=2
    ).deviation == pytest.approx(0.4)


def test_sample_matches_plan_for_edge_case_rows_after_repartitioning(documents, capsys):
    plan_rows = build_mixing_plan(documents, keep_share=0.02, topic="topic").collect()
    expected = [(d.doc_id, len((d.text or "").encode().split())) for d in DOCUMENTS]
    assert to_multiset((row.doc_id, row.n_tokens) for row in plan_rows) == to_multiset(
        expected
    )
    sample_df = sample_mixture(documents.repartition(5), keep_share=0.02, topic="topic")
    assert sample_df.columns == documents.columns
    assert Counter(row.doc_id for row in sample_df.collect()) == Counter(
        row.doc_id for row in plan_rows if row.selected
    )
    sample_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_lexical_topic_is_shared_by_duplicates_and_null_without_long_words(documents):
    topics = dict(
        with_sampling_attributes(documents).select("row.doc_id", "topic").collect()
    )
    assert topics[111] == topics[30] is not None
    assert topics[100] is topics[101] is topics[105] is None
    assert len(set(topics.values())) > 4


def test_handles_empty_input(no_documents):
    assert build_mixing_plan(no_documents).collect() == []
