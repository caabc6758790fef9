"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import skip_chain
from starcast.llm.pii import Tagger, detect_pii, add_weak_labels, redact, train_tagger
from starcast.llm.pii_patterns import formal_spans, find_weak_spans
from starcast.llm.skip_chain import SkipChainCrf
from starcast.llm.token_graph import FEATURE_BITS, LATER_MENTION, NEXT, TokenGraph
from tests.llm.corpus import DOCUMENTS, Document, to_multiset, generate_text, table

FRAGMENTS = [
    *"a@.-+( )é_019",
    "255",
    "256",
    "b.c",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (555) 555-0100",
]
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    luhn_sum = sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def generate_text_with_name(seed):
    """Return a text and a name it mentions with and without a cue. A capitalized non-name also appears twice."""
    rng = random.Random(seed)
    name, place = ("".join(rng.choices("bcdfgkmpqrsvx", k=7)).title() for _ in range(2))
    mentions = rng.sample([f"Dr. {name}", name, place, place], 4)
    return (
        " ".join(
            f"{generate_text(f'{seed} {i}', 8)} {mention}"
            for i, mention in enumerate(mentions)
        )
        + " end",
        name,
    )


def generate_text_with_secrets(seed):
    rng = random.Random(seed)
    return f"{generate_text(seed, 20)} password={rng.randbytes(9).hex()} {generate_text(-seed, 9)} u{seed}@mail.example.com é"


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    expected = [
        (k, *m.span())
        for k, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid_match(k, m[0])
    ]
    assert formal_spans(text) == sorted(expected, key=lambda span: span[1])


def test_long_character_runs_do_not_hang_or_overflow():
    text = f"{'a' * 300_000}@ {'1' * 300_000} +{'1 ' * 100_000}x {'0' * 9000}7.1.1.1"
    assert [span.kind for span in find_weak_spans(text)] == ["ip"]


def test_skip_edges_link_similar_tokens_within_same_text():
    graph = TokenGraph.of(["Kim saw 555-0100 and and KIM, 555.0100 Kim", "Kim"])
    assert list(zip(*graph.edges(LATER_MENTION), strict=True)) == [
        (0, 5),
        (2, 6),
        (5, 7),
    ]


@pytest.mark.parametrize(
    ("text", "error"), [("Ann met the Bob now", 1e-4), ("Ann met the Ann now", 0.02)]
)
def test_belief_propagation_is_exact_on_chain_and_approximate_on_loopy_graph(
    monkeypatch, text, error
):
    monkeypatch.setattr(skip_chain, "TOLERANCE", 1e-6)
    rng = np.random.default_rng(0)
    graph = TokenGraph.of([text])
    model = SkipChainCrf(
        *(
            rng.normal(0, 0.5, (3, width)).astype("f")
            for width in (1 << FEATURE_BITS, 3, 3)
        )
    )
    exact_marginals = np.zeros((3, 5))
    token_indices = np.arange(5)
    for labels in map(np.array, product(range(3), repeat=5)):
        score = sum(model.weights[labels, feature].sum() for feature in graph.features)
        for direction, potential in ((NEXT, model.chain), (LATER_MENTION, model.skip)):
            src, dst = graph.edges(direction)
            score += potential[labels[src], labels[dst]].sum()
        exact_marginals[labels, token_indices] += np.exp(score)
    assert model.beliefs(graph) == pytest.approx(
        exact_marginals / exact_marginals.sum(axis=0), abs=error
    )


def test_skip_edges_propagate_labels_to_mentions_without_cue():
    texts = [generate_text_with_name(seed)[0] for seed in range(150)]
    tagger = Tagger.fit(texts, [find_weak_spans(text) for text in texts])
    test_examples = [generate_text_with_name(seed) for seed in range(1000, 1050)]

    def count_correct(tagger):
        predictions = zip(
            test_examples,
            tagger.model_spans([text for text, _ in test_examples]),
            strict=True,
        )
        return sum(
            [text[s.start : s.end] for s in spans] == [name] * 2
            for (text, name), spans in predictions
        )

    assert count_correct(tagger) >= 45
    assert (
        count_correct(
            replace(tagger, model=replace(tagger.model, skip=0 * tagger.model.skip))
        )
        <= 25
    )


def test_skip_edges_link_short_and_lowercase_mentions():
    graph = TokenGraph.of(["Li met Kim and kim and Li", "kim kim"])
    linked_graph = graph.linking(np.arange(len(graph.text)) == 2)
    assert list(zip(*linked_graph.edges(LATER_MENTION), strict=True)) == [
        (0, 6),
        (2, 4),
    ]


@pytest.mark.parametrize(
    ("cue", "length", "cued", "later"),
    [
        ("password=", 8, str.lower, str.lower),
        ("Dr. ", 7, str.title, str.lower),
        ("Dr. ", 2, str.title, str.title),
    ],
)
def test_labels_propagate_to_short_and_lowercase_mentions(cue, length, cued, later):
    def generate_example(seed):
        rng = random.Random(seed)
        word, distractor = (
            "".join(rng.choices("bcfgkpqvxz", k=length)) for _ in range(2)
        )
        mentions = [
            cue + cued(word),
            *rng.sample([later(word), later(distractor), later(distractor)], 3),
        ]
        return (
            " ".join(
                f"{generate_text(f'{seed} {i}', 8)} {mention}"
                for i, mention in enumerate(mentions)
            )
            + " end",
            word,
        )

    texts = [generate_example(seed)[0] for seed in range(150)]
    tagger = Tagger.fit(texts, [find_weak_spans(text) for text in texts])
    test_examples = [generate_example(seed) for seed in range(1000, 1050)]
    predictions = zip(
        test_examples,
        tagger.model_spans([text for text, _ in test_examples]),
        strict=True,
    )
    assert (
        sum(
            [text[s.start : s.end] for s in spans] == [cued(word), later(word)]
            for (text, word), spans in predictions
        )
        >= 45
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        *DOCUMENTS,
        *(
            Document(1000 + seed, generate_text_with_secrets(seed))
            for seed in range(1, 40)
        ),
    ]
    return train_tagger(add_weak_labels(table(spark, rows)))


def test_model_adds_spans_and_preserves_pattern_matches(spark, tagger):
    text = f"😀 {generate_text_with_secrets(99)} or 10.0.0.1 +1 411 111 111 111 13"
    df = table(spark, [Document(1, text)])
    result = detect_pii(df, tagger).first()
    assert [tuple(span) for span in result.formal_spans] == formal_spans(text)
    assert [tuple(span) for span in result.spans] == find_weak_spans(text)
    assert [span.kind for span in result.spans][:4] == [
        "secret",
        "email",
        "ip",
        "phone",
    ]
    assert (
        redact(df, tagger, "#").first().text
        == f"😀 {generate_text(99, 20)} password=# {generate_text(-99, 9)} # é or # #"
    )


def test_clean_and_edge_case_rows_are_unchanged(documents, tagger):
    rows = detect_pii(documents, tagger).collect()
    assert to_multiset((row.doc_id, *row.spans) for row in rows) == to_multiset(
        (d.doc_id,) for d in DOCUMENTS
    )
    assert to_multiset(redact(documents, tagger).collect()) == to_multiset(
        documents.collect()
    )


def test_tagger_trained_on_empty_input_adds_no_spans(spark, no_documents):
    empty_tagger = train_tagger(add_weak_labels(no_documents))
    assert detect_pii(no_documents, empty_tagger).collect() == []
    result = detect_pii(
        table(spark, [Document(1, generate_text_with_secrets(1))]), empty_tagger
    ).first()
    assert [span.kind for span in result.spans] == ["email"]
    assert empty_tagger.model_spans(["", "?"]) == [[], []]
