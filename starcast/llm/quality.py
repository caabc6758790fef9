"""Quality filtering with repetition rules and a hashed n-gram likelihood ratio between trusted and raw text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Only built-in
column functions are used, and scoring needs no shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.once import with_pushdown_barrier
from starcast.llm.documents import WORD_PATTERN, extract_matches
from starcast.operators.joins import lookup_join

N_BUCKETS = 1 << 15
SMOOTHING = 8.0
MIN_LOG_RATIO = -0.25
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_BROADCAST_IDS = 2_000_000
SYMBOL_PATTERN = "[#*$%&|<>]"
# Punctuation runs are separate tokens and case is preserved, because both help identify low-quality text.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"


def _hash_ngrams(tokens: str, n_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram in a token array column."""
    n_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    unigrams = F.transform(tokens, lambda token: F.pmod(F.hash(token), n_buckets))
    bigrams = F.zip_with(
        F.slice(tokens, 1, n_bigrams),
        F.slice(tokens, 2, n_bigrams),
        lambda a, b: F.pmod(F.hash(a, b), n_buckets),
    )
    return F.concat(unigrams, bigrams)


@dataclass(frozen=True)
class LikelihoodRatio:
    """A hashed n-gram model that stores ``ln(P(bucket | trusted) / P(bucket | raw))`` for each hash bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted_ids: DataFrame,
        n_buckets: int = N_BUCKETS,
        smoothing: float = SMOOTHING,
        max_broadcast_ids: int = MAX_BROADCAST_IDS,
    ) -> "LikelihoodRatio":
        """Fit the model in one scan, counting n-grams in all ``documents`` and in the subset listed in ``trusted_ids``.

        ``smoothing`` is added to each trusted count, and a proportional amount to each raw count, so an unseen bucket
        has a ratio of 1. If there are no trusted n-grams, every ratio is 1. A null ``doc_id`` is never trusted.
        Duplicate documents are counted each time, while ``trusted_ids`` is deduplicated.
        """
        ids = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
        ids = F.broadcast(ids) if trusted_ids.count() <= max_broadcast_ids else ids
        flagged = lookup_join(documents.select("doc_id", "text"), ids, "doc_id")
        tokens = flagged.select(
            "trusted",
            with_pushdown_barrier({"tokens": extract_matches("text", TOKEN_PATTERN)}),
        )
        ngrams = tokens.select(
            "trusted", F.explode(_hash_ngrams("tokens", n_buckets)).alias("bucket")
        )
        counts = (
            ngrams.groupBy("bucket")
            .agg(F.count("trusted").alias("trusted"), F.count("*").alias("raw"))
            .collect()
        )

        trusted_fraction = sum(row.trusted for row in counts) / max(
            1, sum(row.raw for row in counts)
        )
        ratios = {
            row.bucket: (row.trusted + smoothing)
            / (row.raw * trusted_fraction + smoothing)
            for row in counts
        }
        return cls(
            tuple(math.log(ratios.get(bucket, 1.0)) for bucket in range(n_buckets))
        )

    def mean_log_ratio(self, tokens: str) -> Column:
        """Return the mean log-likelihood ratio per n-gram of a token array column, or zero if it is empty."""
        # A single string that is constant-folded to an array is far cheaper to plan than one literal per bucket.
        lookup_table = F.split(
            F.lit(",".join(f"{value:.6f}" for value in self.log_ratios)), ","
        ).cast("array<double>")
        buckets = _hash_ngrams(tokens, len(self.log_ratios))
        total = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + F.get(lookup_table, bucket)
        )
        return total / F.greatest(2 * F.size(tokens) - 1, F.lit(1))


def _sliding_windows(words: str, window_size: int) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - window_size + 1)
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, window_size))
    )
    return F.when(F.size(words) >= window_size, windows).otherwise(F.array())


def _count_duplicates(values: str) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_sorted_repeats(sorted_windows: Column, window_size: int) -> Column:
    """Count the words covered by duplicate windows, given a sorted array of (``window``, ``start``) structs."""

    def is_repeated(entry: Column, i: Column) -> Column:
        return (F.get(sorted_windows, i - 1).window == entry.window) | (
            F.get(sorted_windows, i + 1).window == entry.window
        )

    covered_positions = F.transform(
        F.filter(sorted_windows, is_repeated),
        lambda e: F.sequence(e.start, e.start + window_size - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _count_repeated_words(windows: str, window_size: int) -> Column:
    """Count the words in repeated windows, sorting only texts that have any.

    The one-element array binds the sorted windows to a lambda variable, so they are computed once and reused.
    """
    sorted_windows = F.sort_array(
        F.transform(
            windows, lambda text, i: F.struct(text.alias("window"), i.alias("start"))
        )
    )
    n_repeated = F.transform(
        F.array(sorted_windows),
        lambda entries: _count_words_in_sorted_repeats(entries, window_size),
    )[0]
    return F.when(_count_duplicates(windows) > 0, n_repeated).otherwise(0)


def evaluate_quality(
    documents: DataFrame,
    model: LikelihoodRatio,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and filter decision. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words inside five-word windows that occur at least twice in the text.
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of them in such windows.
    - ``log_ratio``: the mean over the text's n-grams. The default threshold rejects a text whose typical n-gram is
      over 20% less frequent in trusted text than in the corpus.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is greater than or equal to ``min_log_ratio``.

    Null or empty text scores zero on every metric and fails; long texts are not truncated. Rows are evaluated
    independently, regardless of ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = documents.select(
        "doc_id",
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        extract_matches(text).alias("words"),
        extract_matches(text, TOKEN_PATTERN).alias("tokens"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("windows", _sliding_windows("words", REPEAT_WINDOW))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": _count_duplicates("lines"),
        "n_repeat_words": _count_repeated_words("windows", REPEAT_WINDOW),
    }
    metrics = {name: count.cast("long") for name, count in counts.items()}
    metrics_df = tokenized.select(
        "doc_id",
        with_pushdown_barrier(metrics | {"log_ratio": model.mean_log_ratio("tokens")}),
    )
    fails_rules = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    passes_filter = ~fails_rules & (F.col("log_ratio") >= min_log_ratio)
    return metrics_df.select(
        "doc_id",
        *counts,
        fails_rules.alias("base_failed"),
        passes_filter.alias("kept"),
        "log_ratio",
    )
