"""Benchmark decontamination: detect benchmark passages in training documents to prevent test set leakage.

The corpus is scanned without a shuffle. Each task holds the benchmark as word-level Wu-Manber tables.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import merge_spans, make_text_udf
from starcast.llm.texts import group_values_by_row, split_words
from starcast.llm.wu_manber import WuManber
from starcast.operators.joins import lookup_join
from starcast.operators.ordering import with_running_totals
from starcast.sources.scratch import materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
HITS_SCHEMA = "n_words long, words array<long>, item_ids array<string>"


class BenchmarkIndex:
    """Search index over the sliding word windows of benchmark items, with one matcher per window length."""

    def __init__(self, items: pa.Table, window: int):
        ids = items["item_id"].combine_chunks().dictionary_encode()
        words = split_words(items["text"].combine_chunks(), SEPARATORS)
        self.item_ids = ids.dictionary
        self.vocabulary = words.values.unique()
        token_ids = self._symbols(words.values)

        n_words = np.diff(words.bounds)
        row_idx = np.repeat(np.arange(len(n_words)), n_words)
        lengths = np.minimum(n_words, window)[row_idx]
        in_bounds = np.arange(len(row_idx)) + lengths <= words.bounds[row_idx + 1]
        self.searches = []
        for length in np.unique(lengths):
            starts = np.flatnonzero(in_bounds & (lengths == length))
            patterns, pattern_idx = np.unique(
                sliding_window_view(token_ids, length)[starts],
                axis=0,
                return_inverse=True,
            )
            pattern_idx, item_idx = self._distinct_pairs(
                pattern_idx, ids.indices.to_numpy()[row_idx[starts]], len(self.item_ids)
            )
            self.searches.append(
                (
                    WuManber(patterns),
                    group_values_by_row(pa.array(item_idx), pattern_idx, len(patterns)),
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches of each text as a ``HITS_SCHEMA`` struct."""
        words = split_words(texts, SEPARATORS)
        token_ids = self._symbols(words.values)
        is_hit = np.zeros(len(token_ids), bool)
        row_item_pairs = [np.empty((2, 0), np.int64)]
        for matcher, items_by_pattern in self.searches:
            starts, pattern_idx = matcher.find(token_ids)
            row_idx = np.searchsorted(words.bounds, starts, "right") - 1
            in_bounds = starts + matcher.length <= words.bounds[row_idx + 1]
            for offset in range(matcher.length):
                is_hit[starts[in_bounds] + offset] = True
            row_idx, pattern_idx = self._distinct_pairs(
                row_idx[in_bounds], pattern_idx[in_bounds], len(items_by_pattern)
            )
            items = items_by_pattern.take(pattern_idx)
            row_item_pairs.append(
                np.stack([np.repeat(row_idx, items.value_lengths()), items.flatten()])
            )

        hits = np.flatnonzero(is_hit)
        hit_rows = np.searchsorted(words.bounds, hits, "right") - 1
        item_rows, item_idx = self._distinct_pairs(
            *np.concatenate(row_item_pairs, axis=1), len(self.item_ids)
        )
        columns = {
            "n_words": pa.array(np.diff(words.bounds)),
            "words": group_values_by_row(
                pa.array(hits - words.bounds[hit_rows]), hit_rows, len(texts)
            ),
            "item_ids": group_values_by_row(
                self.item_ids.take(item_idx), item_rows, len(texts)
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Encode words as token IDs. Out-of-vocabulary words share one ID that appears in no pattern."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )

    @staticmethod
    def _distinct_pairs(
        first: np.ndarray, second: np.ndarray, n_second: int
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(np.unique(first * n_second + second), max(n_second, 1))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into one or more blocks, each exceeding ``block_bytes`` by at most one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = benchmark.filter(F.length("text") > 0).select(
        item_id.alias("item_id"), "text"
    )
    item_bytes = F.octet_length("item_id") + F.octet_length("text")
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items_df
        return
    offsets_df = materialize(
        with_running_totals(items_df, ["item_id", "text"], {"end": item_bytes})
    )
    for start in range(0, total_bytes, block_bytes):
        yield offsets_df.filter(
            F.col("end").between(start + 1, start + block_bytes)
        ).drop("end")


def _hits_column(block: DataFrame, window: int) -> Column:
    search_udf = make_text_udf(
        BenchmarkIndex(block.toArrow(), window).search, HITS_SCHEMA, slice_bytes=4 << 20
    )
    return search_udf("text").alias("hits")


def _materialize_hits(documents: DataFrame, block: DataFrame, window: int) -> DataFrame:
    """Materialize the ``hits`` of each distinct matching text, keyed by its SHA-256 ``digest``."""
    matched_df = documents.select("text", _hits_column(block, window)).filter(
        F.size("hits.words") > 0
    )
    return materialize(
        matched_df.select(F.sha2("text", 256).alias("digest"), "hits").distinct()
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its ``HITS_SCHEMA`` columns merged across benchmark blocks."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    first_block, *extra_blocks = _split_benchmark(benchmark, block_bytes)
    scanned_df = documents.select(
        F.struct("*").alias("row"), _hits_column(first_block, window)
    ).select("row", "hits.*")
    if not extra_blocks:
        return scanned_df
    extra_hits_df = reduce(
        DataFrame.union,
        [_materialize_hits(documents, block, window) for block in extra_blocks],
    )
    hits_by_digest_df = materialize(
        extra_hits_df.groupBy("digest").agg(F.collect_list("hits").alias("further"))
    )
    merged_columns = [
        F.sort_array(
            F.array_union(name, F.coalesce(F.flatten(f"further.{name}"), F.array()))
        ).alias(name)
        for name in ("words", "item_ids")
    ]
    joined_df = lookup_join(
        scanned_df.withColumn("digest", F.sha2("row.text", 256)),
        hits_by_digest_df,
        "digest",
    )
    return joined_df.select("row", "n_words", *merged_columns)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the spans of each document that match the ``benchmark`` (``item_id``, ``text``).

    Text is split into words on ASCII punctuation, space and control characters, with A-Z lowercased. Every run of
    ``window`` consecutive words in an item is a search pattern; shorter items must match in full. Returns, per row,
    ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (runs of matched words, as word
    positions with exclusive ends) and ``item_ids`` (the distinct matched items, as sorted strings).

    At most ``block_bytes`` of the benchmark, plus one item, is sent to tasks at a time. A larger benchmark requires
    one corpus scan per block and gives the same result; only the hits are materialized.

    Null or empty text has no words, and an item without words matches nothing. A null ``item_id`` is treated as the
    empty string. Rows are processed independently, regardless of ``doc_id`` or duplicates. Long texts are not
    truncated, other columns are ignored, and an empty benchmark produces no hits.
    """
    scanned_df = _scan_documents(
        documents.select("doc_id", "text"), benchmark, window, block_bytes
    )
    return scanned_df.withColumn(
        "ends", F.transform("words", lambda position: position + 1)
    ).select(
        "row.doc_id",
        "n_words",
        F.size("words").cast("long").alias("n_hit"),
        merge_spans("words", "ends").alias("spans"),
        F.sort_array("item_ids").alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    return (
        _scan_documents(documents, benchmark, window, block_bytes)
        .filter(F.size("words") == 0)
        .select("row.*")
    )
