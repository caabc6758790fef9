from collections import Counter

import pyarrow as pa
import pytest

from starcast.llm import language_id
from starcast.llm.language_id import (
    identify_languages,
    filter_known_languages,
    fit_language_profiles,
)
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    Document,
    to_multiset,
    generate_text,
    table,
)

PROFILE_SIZE = 60


def profile(texts):
    ngram_counts = Counter()
    for text in texts:
        for word in "".join(
            c.lower()[0] if c.isalpha() else " " for c in text or ""
        ).split():
            padded = f" {word} "
            ngram_counts.update(
                [
                    *word,
                    *(
                        padded[i : i + n]
                        for n in (2, 3)
                        for i in range(len(padded) - n + 1)
                    ),
                ]
            )
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(ngram_counts, key=lambda g: (-ngram_counts[g], len(g), g))[
                :PROFILE_SIZE
            ]
        )
    }


def predict_language(text, profiles):
    text_profile = profile([text])
    if not text_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else PROFILE_SIZE
                for ngram, rank in text_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, round(1 - distance / (PROFILE_SIZE * len(text_profile)), 9)


@pytest.fixture(scope="module")
def profiles(documents):
    return fit_language_profiles(documents)


def test_predictions_and_scores_match_reference(documents):
    reference_profiles = {
        lang: profile(d.text for d in DOCUMENTS if d.lang == lang) for lang in SYLLABLES
    }
    predictions = identify_languages(
        documents, fit_language_profiles(documents, PROFILE_SIZE)
    ).collect()
    assert to_multiset(
        (*row[:2], round(row.score, 9)) for row in predictions
    ) == to_multiset(
        (d.doc_id, *predict_language(d.text, reference_profiles)) for d in DOCUMENTS
    )


@pytest.mark.parametrize("piece_letters", [1, 2, 3, 50])
def test_predictions_are_independent_of_chunk_size(
    profiles, monkeypatch, piece_letters
):
    texts = pa.array(
        [
            None,
            "",
            "1 2 3 4",
            "a",
            "unbroken" * 40,
            *(generate_text(lang, 80, lang) for lang in SYLLABLES),
        ]
    )
    expected = profiles.identify(texts)
    monkeypatch.setattr(language_id, "PIECE_LETTERS", piece_letters)
    assert profiles.identify(texts) == expected


def test_identifies_unseen_short_texts_regardless_of_label(spark, profiles):
    languages = list(SYLLABLES) * 20
    unseen_df = table(
        spark,
        [
            Document(i, generate_text(f"new {i}", 6, lang), "xx")
            for i, lang in enumerate(languages)
        ],
    )
    assert [
        row.lang_pred
        for row in identify_languages(unseen_df, profiles).sort("doc_id").collect()
    ] == languages


def test_breaks_ties_alphabetically_by_language(spark):
    same_text_df = table(spark, [Document(1, "same", "zz"), Document(2, "same", "aa")])
    assert to_multiset(
        identify_languages(same_text_df, fit_language_profiles(same_text_df)).collect()
    ) == to_multiset([(1, "aa", 1.0), (2, "aa", 1.0)])


def test_filters_out_texts_without_letters_or_in_unknown_script(
    spark, documents, profiles
):
    rows = [
        Document(1, generate_text(1, 30, "de")),
        Document(2, "ελληνικό κείμενο"),
        Document(3, "123"),
        Document(4, None),
    ]
    assert to_multiset(
        filter_known_languages(table(spark, rows), profiles).collect()
    ) == to_multiset(rows[:1])
    assert filter_known_languages(documents, profiles).first().asDict().keys() == set(
        documents.columns
    )


def test_handles_empty_inputs(documents, no_documents, profiles):
    assert identify_languages(no_documents, profiles).collect() == []
    empty_profiles = fit_language_profiles(no_documents)
    assert {
        row[1:] for row in identify_languages(documents, empty_profiles).collect()
    } == {("und", 0.0)}
    assert filter_known_languages(documents, empty_profiles).count() == sum(
        bool(profile([d.text])) for d in DOCUMENTS
    )


def test_raises_when_profiles_exceed_row_limit(documents, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_PROFILE_ROWS", 10)
    with pytest.raises(ValueError, match="Too many languages"):
        fit_language_profiles(documents)
