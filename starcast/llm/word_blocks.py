"""Encode a corpus as blocks of word ids, using a sharded vocabulary with no size limit."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.bundles import (
    BUNDLE_SCHEMA,
    build_bundle_table,
    serialize_bundle,
    cogroup_buckets,
    store,
)
from starcast.llm.shards import Shards, gather_lookup_values, partial_sums
from starcast.llm.texts import split_words, text_slices

BLOCK_BYTES = 10 << 20
UNKNOWN_ID, START_ID, FIRST_WORD_ID = 0, 1, 2
# End-of-document sentinel. Words are never empty, so it cannot collide with one.
END_TOKEN = b""


def _split_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_numbers = count()
    for batch in batches:
        for row_slice in text_slices(batch["text"], block_bytes):
            words = split_words(batch["text"][row_slice])
            encoded = words.values.dictionary_encode()
            dictionary = pa.concat_arrays(
                [encoded.dictionary, pa.array([END_TOKEN], words.values.type)]
            )
            tokens = np.insert(
                encoded.indices.to_numpy(), words.bounds[1:], len(dictionary) - 1
            )
            is_end = tokens == len(dictionary) - 1
            is_training = np.repeat(
                batch["learn"][row_slice].to_numpy(zero_copy_only=False),
                np.diff(words.bounds) + 1,
            )
            doc_ids = batch["doc_id"][row_slice].take(
                pa.array(np.cumsum(is_end) - 1, mask=~is_end)
            )
            counts = np.bincount(tokens[is_training], minlength=len(dictionary))
            yield pa.record_batch(
                {
                    "number": [next(block_numbers)],
                    "n_tokens": [len(tokens)],
                    "n_words": [len(dictionary)],
                    "tokens": [
                        serialize_bundle(
                            pa.table(
                                {
                                    "token": tokens,
                                    "learn": is_training,
                                    "is_end": is_end,
                                    "doc_id": doc_ids,
                                }
                            )
                        )
                    ],
                    "words": [
                        serialize_bundle(
                            pa.table({"word": dictionary, "count": counts})
                        )
                    ],
                }
            )


def _count_training_words(_: int, words: pa.Table, n_shards: int) -> pa.Table:
    return partial_sums(words.filter(words["count"].to_numpy() > 0), ["word"], n_shards)


def _assign_word_ids(shard: int, totals: pa.Table, n_shards: int) -> pa.Table:
    """Assign ids that are unique across shards. Frequent words get small ids, which compress well."""
    words = totals.sort_by([("count", "descending"), ("word", "ascending")])["word"]
    return pa.table(
        {"word": words, "id": FIRST_WORD_ID + np.arange(len(words)) * n_shards + shard}
    )


def _apply_word_ids(block: int, tokens: pa.Table, ids: pa.Table | None) -> pa.Table:
    token_ids = gather_lookup_values(ids, "id", tokens["token"].to_numpy(), UNKNOWN_ID)
    return build_bundle_table(
        [block],
        [
            serialize_bundle(
                tokens.drop_columns("token").append_column("token", [token_ids])
            )
        ],
    )


@dataclass(frozen=True)
class WordBlocks:
    """Dictionary-encoded blocks of whole documents. Each block's ``tokens`` index into its distinct ``words``.

    ``learn`` flags training tokens and ``is_end`` flags end-of-document tokens, which also carry the ``doc_id``.
    ``n_tokens`` and ``n_words`` are summed over all blocks.
    """

    tokens: Shards
    words: Shards
    n_tokens: int
    n_words: int

    @classmethod
    def split(
        cls, documents: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
    ) -> "WordBlocks":
        """Tokenize documents on ASCII whitespace, lower-casing A-Z. A null ``is_training`` is treated as false."""
        texts = documents.select(
            F.col("doc_id").cast("long"),
            "text",
            is_training.eqNullSafe(True).alias("learn"),
        )
        schema = "number long, n_tokens long, n_words long, tokens binary, words binary"
        blocks = texts.mapInArrow(
            partial(_split_blocks, block_bytes=block_bytes), schema
        )
        blocks = store(blocks.withColumn("task", F.spark_partition_id()))
        size_aggs = (
            F.max("task") + 1,
            F.max("number") + 1,
            F.sum("n_tokens"),
            F.sum("n_words"),
        )
        n_tasks, blocks_per_task, n_tokens, n_words = (
            size or 0 for size in blocks.agg(*size_aggs).first()
        )
        block_id = F.col("task") * blocks_per_task + F.col("number")
        tokens, words = (
            blocks.select(block_id, name).toDF("bucket", "bundle")
            for name in ("tokens", "words")
        )
        return cls(
            Shards(tokens, n_tasks * blocks_per_task),
            Shards(words, n_tasks * blocks_per_task),
            n_tokens,
            n_words,
        )

    def learn_vocabulary(self, n_shards: int, path: str) -> Shards:
        """Build and store a vocabulary that maps each ``word`` in the training tokens to an ``id``."""
        partial_counts = self.words.send(
            partial(_count_training_words, n_shards=n_shards), n_shards
        )
        return Shards.add_up(
            partial_counts,
            ["word"],
            n_shards,
            path,
            partial(_assign_word_ids, n_shards=n_shards),
        )

    def encode(self, vocabulary: Shards, path: str) -> Shards:
        """Replace each ``token`` with its id in ``vocabulary`` and store the encoded blocks."""
        ids = vocabulary.look_up(self.words, lambda words: words.select(["word"]))
        return Shards(
            store(
                cogroup_buckets(
                    [self.tokens.rows, ids], _apply_word_ids, BUNDLE_SCHEMA
                ),
                path,
            ),
            self.tokens.size,
        )


def ngram_columns(order: int) -> list[str]:
    """Return the n-gram column names in reading order, numbered backwards from the last word, ``w0``."""
    return [f"w{offset}" for offset in reversed(range(order))]


def grams_of(block: pa.Table, order: int) -> pa.Table:
    """Return the n-gram ending at each token of an encoded block. Documents are left-padded with ``START_ID``."""
    is_doc_start = np.roll(block["is_end"].to_numpy(), 1)
    columns = [block["token"].to_numpy()]
    while len(columns) < order:
        columns.insert(0, np.where(is_doc_start, START_ID, np.roll(columns[0], 1)))
    return pa.table(columns, ngram_columns(order))
