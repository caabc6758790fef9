"""Near-duplicate detection using SimHash fingerprints, a binary trie self-join and connected components.

Identical fingerprints are deduplicated before the search. Two fingerprints within Hamming distance ``d`` match on
at least one of ``d + 1`` bit blocks, so each (block, value) bucket can be self-joined independently, in parallel.
Tasks emit a spanning forest of their matches rather than every matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import ROW_KEY, with_row_key, row_key_columns, make_text_udf
from starcast.llm.hamming_trie import HammingTrie
from starcast.llm.texts import (
    as_bytes,
    balanced_slices,
    lengths_to_offsets,
    chunk_at_whitespace,
)
from starcast.operators.graphs import connected_components
from starcast.operators.joins import lookup_join, salted_lookup_join
from starcast.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 1 << 16
HASH_SEED = 42
CHUNK_BYTES = 1 << 18


def _iter_shingles(
    text: bytes, shingle_words: int, piece_bytes: int
) -> Iterator[Iterable[bytes]]:
    """Yield shingles chunk by chunk, carrying trailing words over so shingles can span chunk boundaries."""
    words, is_short = [], True
    for chunk in chunk_at_whitespace(text, piece_bytes):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        if len(words) >= shingle_words:
            is_short = False
            yield map(
                b" ".join,
                zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
            )
    if words and is_short:
        yield [b" ".join(words)]


def compute_simhash(
    text: bytes, shingle_words: int = SHINGLE_WORDS, piece_bytes: int = CHUNK_BYTES
) -> int:
    """Compute the ``fingerprint`` of one text, processing it in chunks of about ``piece_bytes`` to bound memory."""
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words, piece_bytes):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a signed long: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts with no words have fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in as_bytes(texts)],
            pa.int64(),
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into blocks and return ``mask`` extended by each block, as signed longs."""
    unmasked_bits = [bit for bit in reversed(range(64)) if not mask >> bit & 1]
    blocks = [
        sum(1 << int(bit) for bit in block)
        for block in np.array_split(unmasked_bits, max_distance + 1)
    ]
    return [((mask | block) + (1 << 63)) % (1 << 64) - (1 << 63) for block in blocks]


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Build buckets of at most ``bucket_limit`` ``members`` so that every near-duplicate pair shares a bucket.

    A bucket holds the fingerprints that have the same ``bits`` under a ``mask``. Oversized buckets are repeatedly
    split on blocks of their unmasked bits. This preserves every pair and always terminates, because the number of
    unmasked bits bounds the number of distinct members.
    """
    bucket_key = ["mask", "bits"]
    pending, masks, completed = (
        fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.map_from_arrays(
            F.lit(masks), F.lit([_refine_masks(mask, max_distance) for mask in masks])
        )
        bucketed = pending.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.select(
            "mask",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"),
            "fingerprint",
        )
        oversized = materialize(
            bucketed.groupBy(*bucket_key).count().filter(F.col("count") > bucket_limit)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if masks:
            flagged = materialize(
                salted_lookup_join(bucketed, oversized, bucket_key, ["fingerprint"])
            )
            bucketed = flagged.filter("count IS NULL").drop("count")
            pending = flagged.filter("count IS NOT NULL")
        completed.append(bucketed)
    buckets = (
        reduce(DataFrame.unionByName, completed)
        .groupBy(*bucket_key)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return buckets.filter(F.size("members") > 1).select("members")


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for rows in balanced_slices(sizes, MAX_BUCKET_SIZE):
            values = batch["members"][rows].flatten().to_numpy().view(np.uint64)
            values = values[
                np.lexsort(
                    (values, np.repeat(np.arange(len(sizes[rows])), sizes[rows]))
                )
            ]
            roots = HammingTrie(values, lengths_to_offsets(sizes[rows])).roots(
                max_distance
            )
            is_non_root = roots != values
            yield pa.record_batch(
                {
                    "a": values[is_non_root].view(np.int64),
                    "b": roots[is_non_root].view(np.int64),
                }
            )


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each connected component of near-duplicate fingerprints.

    The input should already be materialized.
    """
    if not 0 <= max_distance < bucket_limit.bit_length():
        raise ValueError("A bucket must have room for 2 ** max_distance fingerprints.")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    buckets = _build_candidate_buckets(distinct, max_distance, bucket_limit)
    edges = materialize(
        buckets.mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance), "a long, b long"
        )
    )

    with_roots = distinct.join(
        connected_components(edges).toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    lookup = salted_lookup_join(
        with_roots, component_ids, "root", ["fingerprint"]
    ).select("fingerprint", "component_id")
    return salted_lookup_join(fingerprints, lookup, "fingerprint", ["doc_id"])


def _compute_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = documents.select(
        "doc_id",
        *row_key_columns(),
        fingerprint("text", shingle_words).alias("fingerprint")
    )
    return fingerprint_components(materialize(fingerprints), max_distance)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected when they differ in at most ``max_distance`` bits, and ``component_id`` is the
    component's minimum ``doc_id``. Null and empty texts have fingerprint zero and are matched like any other. Long
    texts are not truncated, and duplicate rows are preserved. ``component_id`` is null only when every ``doc_id`` in
    the component is null. Other columns are ignored, and empty input produces empty output.
    """
    return _compute_components(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows whose ``doc_id`` equals their ``component_id``, deduplicated on ``doc_id`` and ``text``.

    All columns are preserved. Documents are joined to a materialized list of dropped or duplicated row keys, so only
    exact duplicates have their text go through an aggregation.
    """
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(
        "leads"
    )
    key_stats = (
        _compute_components(documents, shingle_words, max_distance)
        .groupBy(*ROW_KEY)
        .agg(is_canonical, F.count("*").alias("n"))
    )
    flagged_keys = materialize(key_stats.filter("NOT leads OR n > 1"))
    result = lookup_join(with_row_key(documents), flagged_keys, ROW_KEY, "left_anti")
    duplicate_keys = flagged_keys.filter("leads")
    if not duplicate_keys.isEmpty():
        result = result.union(
            lookup_join(
                with_row_key(documents), duplicate_keys, ROW_KEY, "left_semi"
            ).dropDuplicates(ROW_KEY)
        )
    return result.select("row.*")
