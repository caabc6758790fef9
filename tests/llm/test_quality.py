import math
import re
from collections import Counter

import pytest

from starcast.llm.quality import LikelihoodRatio, evaluate_quality
from tests.llm.corpus import DOCUMENTS, Document, to_multiset, generate_text, table


def ids(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def reference_quality_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    fails_rules = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def test_falls_back_to_rules_matching_reference_without_trusted_documents(
    spark, documents
):
    quality_df = evaluate_quality(
        documents, LikelihoodRatio.fit(documents, ids(spark, [None])), min_log_ratio=0.0
    )
    expected = [
        (
            d.doc_id,
            *reference_quality_metrics(d.text),
            not reference_quality_metrics(d.text)[-1],
            0.0,
        )
        for d in DOCUMENTS
    ]
    assert to_multiset(quality_df.collect()) == to_multiset(expected)


def test_log_ratio_matches_hand_computed_values(spark):
    documents_df = table(spark, [Document(1, "a b"), Document(2, "a !")])
    model = LikelihoodRatio.fit(documents_df, ids(spark, [1, 1]), smoothing=1.0)
    rows = evaluate_quality(documents_df, model).sort("doc_id").collect()
    # Half of all n-grams come from the trusted document. "a" is equally frequent in both; the rest occur in only one.
    expected = [2 / 3 * math.log(2 / 1.5), 2 / 3 * math.log(1 / 1.5)]
    assert [row.log_ratio for row in rows] == pytest.approx(expected, abs=1e-6)


def test_model_rejects_noisy_text_that_passes_rules_and_keeps_unlabelled_clean_text(
    spark,
):
    clean_docs = [Document(i, generate_text(i, 200)) for i in range(60)]
    noisy_docs = [
        Document(
            100 + i,
            generate_text(100 + i, 200).replace(" ", " | " if i % 2 else "$$$ "),
        )
        for i in range(6)
    ]
    documents_df = table(spark, clean_docs + noisy_docs)
    trusted_ids_df = ids(spark, range(25))
    model = LikelihoodRatio.fit(documents_df, trusted_ids_df)
    quality_df = evaluate_quality(documents_df, model)
    assert {row.doc_id for row in quality_df.collect() if row.kept} == set(range(60))
    assert quality_df.filter("base_failed").isEmpty()
    assert (
        LikelihoodRatio.fit(documents_df, trusted_ids_df, max_broadcast_ids=0) == model
    )


def test_scoring_plan_has_no_python_udf_or_shuffle(documents, capsys):
    evaluate_quality(documents, LikelihoodRatio((0.0, 1.0))).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_handles_empty_input(spark, no_documents):
    assert (
        evaluate_quality(
            no_documents, LikelihoodRatio.fit(no_documents, ids(spark, []))
        ).collect()
        == []
    )
