"""Exact substring deduplication: remove long repeated strings from a corpus using sharded suffix arrays.

Texts are split into pieces and bucketed by anchor (``anchors``), and each bucket's suffixes are sorted in a single
task (``deep_shallow``). An initial scan collects bucket sizes to detect skew, which is caused by passages shared by
much of the corpus. Pieces in skewed buckets are instead counted with a partial aggregation, and the distinct pieces
are split again with longer anchors. Once the anchor spans the whole window, counting finds all remaining duplicates.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.anchors import AnchorPartitioner
from starcast.llm.bundles import shuffle_to_buckets, cogroup_buckets, store
from starcast.llm.documents import (
    ROW_KEY,
    merge_spans,
    row_key_columns,
    total_text_bytes,
)
from starcast.operators.joins import lookup_join

MIN_BYTES = 200
FIRST_ANCHOR_BYTES = 32
PIECES_PER_BUCKET = 50_000
SKEW_FACTOR = 3
# Bounds the list of skewed buckets sent to each task. At the default bucket size, this covers 500 TB of text.
MAX_BUCKETS = 1 << 27
ROW_KEY_SCHEMA = "row_id long, text_hash int"
SPANS_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, end long"
TEXTS_SCHEMA = f"{ROW_KEY_SCHEMA}, start long, data binary"
BATCH_STATS_SCHEMA = f"loads array<struct<bucket long, n_pieces long>>, spans array<struct<{SPANS_SCHEMA}>>"


def _compute_batch_stats(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorPartitioner
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch with its piece count per bucket and the repeated spans found without a shuffle."""
    for batch in batches:
        splits = [
            (pieces["bucket"].to_numpy(), spans)
            for pieces, spans in anchoring.cut(batch)
        ]
        buckets, spans = zip(*splits, strict=True)
        bucket_sizes = pa.table(
            list(np.unique(np.concatenate(buckets), return_counts=True)),
            ["bucket", "n_pieces"],
        )
        columns = [
            table.to_struct_array().combine_chunks()
            for table in (bucket_sizes, pa.concat_tables(spans))
        ]
        yield pa.record_batch(
            [pa.ListArray.from_arrays([0, len(column)], column) for column in columns],
            ["loads", "spans"],
        )


def _pieces(
    batch: pa.RecordBatch,
    anchoring: AnchorPartitioner,
    crowded: np.ndarray,
    of_crowded: bool,
) -> Iterator[pa.Table]:
    for pieces, _ in anchoring.cut(batch):
        buckets = pieces["bucket"].to_numpy()
        is_skewed = np.searchsorted(crowded, buckets, "right") > np.searchsorted(
            crowded, buckets
        )
        yield pieces.filter(is_skewed == of_crowded)


def _extract_skewed_pieces(
    batches: Iterator[pa.RecordBatch], anchoring: AnchorPartitioner, crowded: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pieces in _pieces(batch, anchoring, crowded, of_crowded=True):
            yield from pieces.select([*ROW_KEY, "start", "data"]).to_batches()


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, anchor_bytes: int, bucket_pieces: int
) -> Iterator[DataFrame]:
    """Yield ``SPANS_SCHEMA`` DataFrames whose union covers exactly the repeated windows in ``texts``.

    ``texts`` must match ``TEXTS_SCHEMA``.
    """
    n_offsets = window_bytes - anchor_bytes + 1
    expected_pieces = 2 * total_text_bytes(texts, "data") // (n_offsets + 1)
    min_buckets = texts.sparkSession.sparkContext.defaultParallelism
    partitioner = AnchorPartitioner(
        window_bytes,
        anchor_bytes,
        min(max(min_buckets, expected_pieces // bucket_pieces + 1), MAX_BUCKETS),
    )

    batch_stats = store(
        texts.mapInArrow(
            partial(_compute_batch_stats, anchoring=partitioner), BATCH_STATS_SCHEMA
        )
    )
    yield batch_stats.select(F.inline("spans"))
    bucket_sizes = (
        batch_stats.select(F.inline("loads"))
        .groupBy("bucket")
        .agg(F.sum("n_pieces").alias("n_pieces"))
    )
    skewed_buckets = (
        bucket_sizes.filter(F.col("n_pieces") > SKEW_FACTOR * bucket_pieces)
        .select("bucket")
        .toArrow()
    )
    skewed_buckets = np.sort(skewed_buckets["bucket"].to_numpy())

    bucketed = shuffle_to_buckets(
        texts,
        partial(
            _pieces, anchoring=partitioner, crowded=skewed_buckets, of_crowded=False
        ),
        partitioner.n_buckets,
    )
    yield store(
        cogroup_buckets(
            [bucketed],
            lambda _, pieces: partitioner.repeated_spans(pieces),
            SPANS_SCHEMA,
        )
    )
    if not skewed_buckets.size:
        return

    piece_key = [*ROW_KEY, "start"]
    pieces = store(
        texts.mapInArrow(
            partial(
                _extract_skewed_pieces, anchoring=partitioner, crowded=skewed_buckets
            ),
            TEXTS_SCHEMA,
        )
    )
    distinct_pieces = pieces.groupBy("data").agg(
        F.min(F.struct(*piece_key)).alias("first"), F.count("*").alias("copies")
    )
    distinct_pieces = store(distinct_pieces.select("first.*", "data", "copies"))
    duplicate_pieces = pieces.join(
        distinct_pieces.filter("copies = 1"), piece_key, "left_anti"
    )
    yield duplicate_pieces.select(
        *piece_key, (F.col("start") + F.length("data")).alias("end")
    )
    if n_offsets > 1:
        yield from _find_repeated_spans(
            distinct_pieces.drop("copies"),
            window_bytes,
            window_bytes + 1 - max(1, n_offsets // 4),
            bucket_pieces,
        )


def _bytes_outside_spans(data: Column) -> Column:
    """Concatenate the bytes outside a row's ``spans``.

    ``array_join`` only accepts strings, so the bytes are cast to string and back without UTF-8 validation.
    """
    starts = F.array_prepend("spans.end", F.lit(0).cast("long"))
    ends = F.array_append("spans.start", F.length(data).cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_pieces: int = PIECES_PER_BUCKET,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Each output row has
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed UTF-8 byte ranges, end-exclusive) and the ``kept`` bytes,
    which may start or end mid-character. ``bucket_pieces`` controls task size and does not affect the result.

    Null texts are treated as empty. Long texts are split into overlapping segments so that no window is missed.
    Duplicate rows count as repeats of each other. ``doc_id`` may be null or non-unique. Other columns are ignored,
    and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    keyed_docs = documents.select(
        "doc_id",
        *row_key_columns(),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    texts = keyed_docs.filter(F.length("data") >= min_bytes).select(
        *ROW_KEY, F.lit(0).cast("long").alias("start"), "data"
    )
    anchor_bytes = min(FIRST_ANCHOR_BYTES, (min_bytes + 1) // 2)
    spans = reduce(
        DataFrame.unionByName,
        _find_repeated_spans(texts, min_bytes, anchor_bytes, bucket_pieces),
    )

    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("found")
    )
    endpoints = spans_by_row.select(
        *ROW_KEY,
        F.sort_array("found.start").alias("starts"),
        F.sort_array("found.end").alias("ends"),
    )
    merged_spans = endpoints.select(
        *ROW_KEY, merge_spans("starts", "ends").alias("spans")
    )
    with_spans = lookup_join(keyed_docs, merged_spans, ROW_KEY).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    # Wrap the text in a one-element array so it is copied out of the row once, rather than once per gap.
    remaining_bytes = F.transform(F.array("data"), _bytes_outside_spans)[0].alias(
        "kept"
    )
    return with_spans.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes,
    )
