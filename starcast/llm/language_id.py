"""Language identification using rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). N-grams of one to three characters are extracted
from each lowercased, space-padded word. Each n-gram's code points are packed into a single integer.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import make_text_udf
from starcast.llm.texts import (
    as_strings,
    code_points,
    map_characters,
    lengths_to_offsets,
    text_slices,
)
from starcast.operators.ordering import top_k_per_group

UNDETERMINED_LANGUAGE = "und"
PROFILE_SIZE = 1000
MAX_PROFILE_ROWS = 2_000_000
MIN_SCORE = 0.2
SLICE_BYTES = 1 << 18
PIECE_LETTERS = 1 << 19
CODE_POINT_BITS = 21
SPACE = ord(" ")

# Distinct n-grams in ascending order (shorter ones first) and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]


def _normalize_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded texts' code points and offsets, lowercasing letters and replacing non-letters with spaces."""
    codes, bounds = code_points(texts)
    return (
        map_characters(
            codes, lambda c: ord(c.lower()[0]) if c.isalpha() else SPACE, np.int32
        ),
        bounds,
    )


def _count_chunk_ngrams(codes: np.ndarray, start: int) -> NgramCounts:
    """Count the n-grams that begin in the chunk of ``PIECE_LETTERS`` characters at offset ``start``."""
    unigrams = codes[start : start + PIECE_LETTERS + 2].astype(np.int64)
    in_word = unigrams != SPACE
    bigrams = unigrams[:-1] << CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | unigrams[2:]
    by_length = (
        (unigrams, in_word),
        (bigrams, in_word[:-1] | in_word[1:]),
        (trigrams, in_word[1:-1]),
    )
    ngrams = [
        candidates[:PIECE_LETTERS].compress(mask[:PIECE_LETTERS])
        for candidates, mask in by_length
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _merge_counts(first: NgramCounts, second: NgramCounts) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(first, second, strict=True))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams(codes: np.ndarray) -> NgramCounts:
    """Count n-grams in chunks to avoid materializing all n-grams of a very long text at once."""
    return reduce(
        _merge_counts,
        (
            _count_chunk_ngrams(codes, start)
            for start in range(0, len(codes), PIECE_LETTERS)
        ),
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in text_slices(texts, SLICE_BYTES):
                ngrams, counts = _count_ngrams(
                    _normalize_code_points(as_strings(texts[row_slice]))[0]
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


class LanguageProfiles:
    """The ``size`` most frequent n-grams of each language, built from rows of ``lang``, ``gram`` and ``rank_no``."""

    def __init__(self, rows: pa.Table, size: int):
        self.size = size
        self.languages, language_idx = np.unique(
            rows["lang"].to_numpy(), return_inverse=True
        )
        self.grams, ngram_idx = np.unique(rows["gram"].to_numpy(), return_inverse=True)
        # Inverted index: the languages and ranks of n-gram i are stored at bounds[i]:bounds[i + 1].
        sort_order = np.argsort(ngram_idx, kind="stable")
        self.bounds = lengths_to_offsets(np.bincount(ngram_idx))
        self.language = language_idx[sort_order]
        self.rank = rows["rank_no"].to_numpy()[sort_order] - 1

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted ``lang`` and its ``score`` for each text."""
        codes, bounds = _normalize_code_points(as_strings(texts))
        predictions = [
            self._nearest(codes[start:end]) for start, end in pairwise(bounds)
        ]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    def _nearest(self, codes: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(codes)
        if not ngrams.size or not self.grams.size:
            return UNDETERMINED_LANGUAGE, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        ngram_idx = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        n_postings = (self.bounds[ngram_idx + 1] - self.bounds[ngram_idx]) * (
            self.grams[ngram_idx] == profile
        )
        doc_rank = np.repeat(np.arange(len(profile)), n_postings)
        postings = (
            np.arange(len(doc_rank))
            + (self.bounds[ngram_idx] - lengths_to_offsets(n_postings)[:-1])[doc_rank]
        )
        # An n-gram missing from a language gets the maximum penalty, `size`, so only shared n-grams add similarity.
        rank_similarity = self.size - np.abs(self.rank[postings] - doc_rank)
        similarity = np.bincount(
            self.language[postings], rank_similarity, len(self.languages)
        )
        return self.languages[similarity.argmax()], similarity.max() / (
            self.size * len(profile)
        )


def fit_language_profiles(
    labelled: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile for each ``lang`` by ranking the n-grams in its ``text`` values by frequency.

    Rows with a null in either column are dropped, and duplicate rows are counted each time. Ties are broken by
    n-gram length, then by code points. Only the profiles are collected to the driver; ``ValueError`` is raised if
    they exceed ``MAX_PROFILE_ROWS`` rows.
    """
    training_df = labelled.select(F.col("lang").cast("string"), "text").dropna()
    counts_df = training_df.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = (
        top_k_per_group(totals_df, ["lang"], [F.desc("n"), "gram"], size)
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
    )
    if rows.num_rows > MAX_PROFILE_ROWS:
        raise ValueError(f"Too many languages for profiles of {size} n-grams.")
    return LanguageProfiles(rows, size)


def _prediction_column(profiles: LanguageProfiles) -> Column:
    return make_text_udf(profiles.identify, "lang string, score double", SLICE_BYTES)(
        "text"
    ).alias("verdict")


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its full text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    The predicted language has the smallest out-of-place distance to the text's profile, with ties broken by name.
    The score is ``1 - distance / max_distance``. Text that is null or has no letters gets ``und`` with score 0, as
    does every text when ``profiles`` is empty. Rows are processed independently, regardless of ``doc_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    predictions_df = documents.select("doc_id", _prediction_column(profiles))
    return predictions_df.select(
        "doc_id", F.col("verdict.lang").alias("lang_pred"), "verdict.score"
    )


def filter_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that match a known language with a score of at least ``min_score``, preserving all columns.

    If ``profiles`` is empty there is nothing to compare against, so only texts without letters are dropped.
    """
    if not profiles.languages.size:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = documents.select(
        F.struct("*").alias("row"), _prediction_column(profiles)
    )
    return predictions_df.filter(
        (F.col("verdict.lang") != UNDETERMINED_LANGUAGE)
        & (F.col("verdict.score") >= min_score)
    ).select("row.*")
