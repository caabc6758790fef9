"""Store a tokenized corpus in ``doc_id`` order as wavelet matrices that can be searched without decoding.

A store is a directory with two tables. Each file in ``shards`` is a single-row, Zstandard-compressed Parquet file
holding the bit planes, rank directory, ids and lengths of a range of consecutive documents. ``index`` records each
shard's offset in the global token sequence. It is written last, so its presence marks the store as complete.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.documents import batches_of, total_text_bytes
from starcast.llm.texts import balanced_slices, lengths_to_offsets, text_slices
from starcast.llm.tokenizing import TextEncoder
from starcast.llm.wavelet_matrix import WaveletMatrix
from starcast.operators.joins import estimate_task_count
from starcast.operators.ordering import with_running_totals

SHARD_TOKENS = 1 << 21
PARTS_PER_SHARD = 4
# Keep slices small: word splitting needs many times the slice size in memory, and workers retain their peak memory.
SLICE_BYTES = 1 << 20
SLICES_PER_BATCH = 4
TASK_BYTES = (2 << 20, 32 << 20)
MAX_BROADCAST_SHARDS = 4_000_000
SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes binary, ranks binary"
INDEX_SCHEMA = "shard long, shard_start long, shard_end long"


def _build_shard_row(
    shard: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, lengths, token_ids = zip(*parts, strict=True)
    doc_ids = pa.concat_arrays(doc_ids)
    matrix = WaveletMatrix.build(np.concatenate(token_ids))
    as_list = partial(pa.ListArray.from_arrays, [0, len(doc_ids)])
    return pa.record_batch(
        {
            "shard": [shard],
            "n_tokens": [matrix.length],
            "doc_ids": as_list(doc_ids),
            "lengths": as_list(np.concatenate(lengths)),
            "planes": [matrix.planes.tobytes()],
            "ranks": [matrix.ranks.tobytes()],
        }
    )


def _get_cached_encoder(tokenizer: Broadcast) -> TextEncoder:
    """Return this worker's encoder, cached in the broadcast value so its word cache is reused across tasks."""
    cache = tokenizer.value
    if "encoder" not in cache:
        cache["encoder"] = TextEncoder(cache["definition"])
    return cache["encoder"]


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Encode one sorted range partition into shards. Shard ids increase both across and within partitions."""
    encoder, shard_id, parts = (
        _get_cached_encoder(tokenizer),
        TaskContext.get().partitionId() << 32,
        [],
    )
    for batch in batches:
        # Copy the ids, since a view would keep the batch's texts in memory until the shard is full.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        for rows in text_slices(batch["text"], SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"][rows])
            lengths = np.diff(offsets) + 1
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            starts = lengths_to_offsets(lengths)
            for part_rows in balanced_slices(
                lengths, shard_tokens // PARTS_PER_SHARD + 1
            ):
                parts.append(
                    (
                        doc_ids[rows][part_rows],
                        lengths[part_rows],
                        token_ids[starts[part_rows.start] : starts[part_rows.stop]],
                    )
                )
                if sum(len(part[2]) for part in parts) >= shard_tokens:
                    yield _build_shard_row(shard_id, parts)
                    shard_id, parts = shard_id + 1, []
        pa.default_memory_pool().release_unused()
    if parts:
        yield _build_shard_row(shard_id, parts)


class _ShardReader:
    """Executor-side reader for a single stored shard."""

    def __init__(self, row: pa.StructScalar):
        self.start = row["shard_start"].as_py()
        self.doc_ids = row["doc_ids"].values
        self.bounds = lengths_to_offsets(row["lengths"].values.to_numpy())
        self.matrix = WaveletMatrix.from_bytes(
            *(row[name].as_py() for name in ("n_tokens", "planes", "ranks"))
        )

    def documents(self) -> pa.RecordBatch:
        token_ids = pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.matrix.decode().astype(np.int32)
        )
        return pa.record_batch(
            {
                "doc_id": self.doc_ids,
                "start": self.start + self.bounds[:-1],
                "ids": token_ids,
            }
        )

    def tokens(self, start: int, end: int) -> pa.RecordBatch:
        positions = np.arange(
            max(start - self.start, 0), min(end - self.start, self.matrix.length)
        )
        return pa.record_batch(
            {
                "position": self.start + positions,
                "token_id": self.matrix.access(positions),
            }
        )

    def count(self, token_id: int) -> pa.RecordBatch:
        return pa.record_batch({"n": [self.matrix.rank(token_id)]})

    def occurrences(self, token_id: int) -> pa.RecordBatch:
        positions = self.matrix.select(token_id)
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        doc_columns = {
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.bounds[doc_indices],
        }
        return pa.record_batch({"position": self.start + positions, **doc_columns})


def _read_shards(
    batches: Iterator[pa.RecordBatch], read: Callable[[_ShardReader], pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield read(_ShardReader(row))


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in the directory ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize each text, append ``end_id``, and write the token ids to a new store in ascending ``doc_id`` order.

        ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Each shard holds about ``shard_tokens``
        tokens, and documents are never split across shards. A null or empty text is stored as just ``end_id``.
        Every row is stored: null ids sort first, and rows with the same id are ordered by text hash. Other columns
        are ignored, and empty input produces an empty store.
        """
        spark = documents.sparkSession
        with open(tokenizer_path, encoding="utf-8") as file:
            tokenizer = spark.sparkContext.broadcast({"definition": file.read()})
        encode = partial(
            _encode_shards,
            tokenizer=tokenizer,
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        texts = documents.select(F.col("doc_id").cast("long"), "text")
        n_partitions = estimate_task_count(spark, total_text_bytes(texts), TASK_BYTES)
        # Break ties on the source partition id so that duplicate rows can be split across range partitions.
        sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
        partitioned = texts.withColumn(
            "origin", F.spark_partition_id()
        ).repartitionByRange(n_partitions, *sort_keys)
        shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            encode, SHARD_SCHEMA
        )
        with batches_of(spark, SLICE_BYTES * SLICES_PER_BATCH):
            shards.write.option("maxRecordsPerFile", 1).parquet(
                f"{path}/shards", compression="zstd"
            )

        shard_sizes = (
            spark.read.schema(SHARD_SCHEMA)
            .parquet(f"{path}/shards")
            .select("shard", "n_tokens")
        )
        shard_ends = with_running_totals(
            shard_sizes, ["shard"], {"shard_end": F.col("n_tokens")}
        )
        shard_ends.selectExpr(
            "shard", "shard_end - n_tokens AS shard_start", "shard_end"
        ).write.parquet(f"{path}/index")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` position and token ``ids``."""
        return self._each_shard(
            _ShardReader.documents, "doc_id long, start long, ids array<int>"
        )

    def map_documents(
        self, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's ``documents`` in the task that decodes them, to avoid transferring ids."""
        return self._each_shard(lambda shard: func(shard.documents()), schema)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, end)``, skipping other shards' bit planes."""
        overlapping = self._index().filter(
            (F.col("shard_start") < end) & (F.col("shard_end") > start)
        )
        first_shard, last_shard = overlapping.agg(
            F.min("shard"), F.max("shard")
        ).first()
        shards = self._shards().filter(F.col("shard").between(first_shard, last_shard))
        return self._each_shard(
            partial(_ShardReader.tokens, start=start, end=end),
            "position long, token_id long",
            shards,
        )

    def count(self, token_id: int) -> int:
        """Count the occurrences of a token."""
        return (
            self._each_shard(partial(_ShardReader.count, token_id=token_id), "n long")
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the global ``position``, ``doc_id`` and in-document ``offset`` of each occurrence of a token."""
        find_occurrences = partial(_ShardReader.occurrences, token_id=token_id)
        return self._each_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _index(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def _each_shard(
        self,
        read: Callable[[_ShardReader], pa.RecordBatch],
        schema: str,
        shards: DataFrame | None = None,
    ) -> DataFrame:
        index = self._index()
        index = F.broadcast(index) if index.count() <= MAX_BROADCAST_SHARDS else index
        indexed_shards = (self._shards() if shards is None else shards).join(
            index, "shard"
        )
        return indexed_shards.mapInArrow(partial(_read_shards, read=read), schema)
