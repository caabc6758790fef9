import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from starcast.llm import bundles, katz
from starcast.llm.katz import KatzModel, fit_and_score, good_turing_discounts
from tests.llm.corpus import DOCUMENTS, Document, generate_text, table

START, END = "start", "end"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz back-off model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.grams(text):
                for length in range(order):
                    self.followers[tuple(context[order - 1 - length :])][word] += 1
        count_histograms = [Counter() for _ in range(order)]
        for context, next_word_counts in self.followers.items():
            count_histograms[len(context)].update(next_word_counts.values())
        self.discounts = [
            good_turing_discounts(histogram) for histogram in count_histograms
        ]
        self.distribution = cache(self._distribution)

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)), strict=False)

    def _distribution(self, context):
        counts = self.followers.get(context, Counter())
        discounted_counts = {
            word: count * self.discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        seen_probs = {word: mass / total for word, mass in discounted_counts.items()}
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff_weight = self.distribution(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text):
        counts = self.followers[()]
        tokens = tokenize(text)
        smoothed_total = counts.total() + len(counts) + 1
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )
        return len(tokens), sum(token in counts for token in tokens), base_score, score


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(row[:4]))
        for rows in (actual, expected)
    )
    assert actual == [pytest.approx(row) for row in expected]


def is_training_document(document):
    return document.doc_id is not None and document.doc_id % 4 != 0


def test_total_discount_equals_singleton_count():
    count_histogram = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42}
    discounts = good_turing_discounts(count_histogram)
    assert sum(
        count * n * (1 - discounts[count]) for count, n in count_histogram.items()
    ) == pytest.approx(count_histogram[1])
    assert good_turing_discounts({}) == good_turing_discounts({2: 5, 6: 9}) == [1.0] * 7


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_normalized_reference_model(
    spark, documents, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(katz, "SHARD_ROWS", (100, 10_000))
    monkeypatch.setattr(bundles, "FAN_OUT", 3 if order == 2 else 512)
    reference = ReferenceKatzModel(
        [d.text for d in DOCUMENTS if is_training_document(d)], order
    )
    path = str(tmp_path / "model")
    vocabulary = [*reference.followers[()], b"unknown"]
    for context in [
        (),
        (b"th",),
        (b"spam",),
        (START,),
        (b"unknown",),
        (b"e", b"th")[3 - order :],
    ]:
        assert math.fsum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-9)

    model, scores_df = fit_and_score(
        documents, F.col("doc_id") % 4 != 0, order, path, block_bytes=50_000
    )
    assert_same_rows(
        scores_df.collect(),
        [
            (d.doc_id, not is_training_document(d), *reference.row(d.text))
            for d in DOCUMENTS
        ],
    )
    assert KatzModel.load(spark, path).backoff == model.backoff


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    train_docs = [Document(i, generate_text(i, 300)) for i in range(20)]
    fit_and_score(table(spark, train_docs), F.lit(True), path=str(tmp_path / "model"))
    test_docs = [
        Document(1, generate_text("new", 100)),
        Document(2, generate_text("new", 100, "de")),
    ]
    scores = (
        KatzModel.load(spark, str(tmp_path / "model"))
        .score(table(spark, test_docs))
        .sort("doc_id")
        .collect()
    )
    reference = ReferenceKatzModel([d.text for d in train_docs], 2)
    assert_same_rows(
        scores, [(d.doc_id, True, *reference.row(d.text)) for d in test_docs]
    )
    assert scores[0].n_known > 70 > scores[1].n_known


def test_empty_input_yields_empty_vocabulary_and_zero_scores(documents, no_documents):
    model, scores_df = fit_and_score(no_documents, F.lit(True))
    assert scores_df.collect() == []
    assert {
        (row.n_known, row.base_score, row.score)
        for row in model.score(documents).collect()
    } == {(0, 0.0, 0.0)}
