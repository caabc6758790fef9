"""Shuffle large numbers of small rows as compressed bundles, for workloads with a row per token or per few bytes.

Tasks produce Arrow tables with a ``bucket`` column. A task's rows for one bucket are serialized to Parquet and
shuffled as a single Spark row (a *bundle*), which is much smaller and faster than shuffling each row separately.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.sources.scratch import new_scratch_path

BUNDLE_SCHEMA = "bucket long, bundle binary"
BUFFER_BYTES = 32 << 20
FAN_OUT = 512
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default the Parquet writer buffers 100 rows, however large, before its first size check.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 << 20,
}


def _choose_encoding(column: pa.ChunkedArray) -> str:
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return "DELTA_LENGTH_BYTE_ARRAY"
    if pa.types.is_boolean(column.type):
        return "RLE"
    sample = column[:256].to_numpy()
    mostly_ascending = pa.types.is_integer(column.type) and 16 * (
        sample[1:] < sample[:-1]
    ).sum() < len(sample)
    return "DELTA_BINARY_PACKED" if mostly_ascending else "BYTE_STREAM_SPLIT"


def serialize_bundle(table: pa.Table) -> bytes:
    """Serialize a table of flat columns to compressed Parquet bytes."""
    sink = pa.BufferOutputStream()
    encodings = {name: _choose_encoding(table[name]) for name in table.column_names}
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=encodings,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def deserialize_bundles(bundles: Iterable[pa.BinaryScalar]) -> pa.Table | None:
    """Deserialize ``bundles`` into one table, or return None if there are no bundles."""
    tables = [
        pq.ParquetFile(pa.BufferReader(bundle.as_buffer())).read(use_threads=False)
        for bundle in bundles
    ]
    return pa.concat_tables(tables).combine_chunks() if tables else None


def build_bundle_table(buckets: Sequence[int], bundles: Sequence[bytes]) -> pa.Table:
    """Build an Arrow table that matches ``BUNDLE_SCHEMA``."""
    return pa.table(
        {
            "bucket": pa.array(buckets, pa.int64()),
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def _bundle_by_bucket(table: pa.Table | None, stride: int, sender_id: int) -> pa.Table:
    """Build one bundle for each non-empty range of ``stride`` buckets.

    Senders are assigned round-robin to the buckets in a range, which spreads its bundles evenly. Routing does not
    depend on row order, so a retried task sends every row to the same destination.
    """
    if not table:
        return build_bundle_table([], [])
    range_ids = table["bucket"].to_numpy() // stride
    relative_ids = (range_ids - range_ids.min()).astype(np.uint16)
    order = np.argsort(relative_ids, kind="stable")
    sizes = np.bincount(relative_ids)
    non_empty_ids = np.flatnonzero(sizes)
    rows = (table.drop_columns("bucket") if stride == 1 else table).combine_chunks()
    bundles = [
        serialize_bundle(rows.take(order[start:end]))
        for start, end in pairwise([0, *np.cumsum(sizes[non_empty_ids])])
    ]
    return build_bundle_table(
        (range_ids.min() + non_empty_ids) * stride + sender_id % stride, bundles
    )


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_tables(buffer)


def _compute_hop_strides(n_buckets: int) -> list[int]:
    """Return the number of buckets per bundle for each shuffle hop.

    A task writes to at most ``FAN_OUT`` bucket ranges, which avoids tiny bundles.
    """
    n_hops = next(n for n in count(1) if FAN_OUT**n >= n_buckets)
    branching_factor = next(n for n in count(1) if n**n_hops >= n_buckets)
    return [branching_factor**hop for hop in reversed(range(n_hops))]


def _make_rebundler(stride: int) -> Callable[[pa.Table], pa.Table]:
    return lambda group: _bundle_by_bucket(
        deserialize_bundles(group["bundle"]), stride, group["bucket"][0].as_py()
    )


def _run_remaining_hops(bundles: DataFrame, strides: list[int]) -> DataFrame:
    """Shuffle and rebundle once for each hop after the first."""
    for stride in strides[1:]:
        bundles = bundles.groupBy("bucket").applyInArrow(
            _make_rebundler(stride), BUNDLE_SCHEMA
        )
    return bundles


def _produce_bundles(
    batches: Iterator[pa.RecordBatch],
    produce: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    stride: int,
) -> Iterator[pa.RecordBatch]:
    for table in _buffer_tables(chain.from_iterable(map(produce, batches))):
        yield from _bundle_by_bucket(
            table, stride, TaskContext.get().partitionId()
        ).to_batches()


def shuffle_to_buckets(
    source: DataFrame,
    produce: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    n_buckets: int,
) -> DataFrame:
    """Apply ``produce`` to each batch of ``source`` and bundle its output by bucket as ``BUNDLE_SCHEMA`` rows."""
    strides = _compute_hop_strides(n_buckets)
    return _run_remaining_hops(
        source.mapInArrow(
            partial(_produce_bundles, produce=produce, stride=strides[0]), BUNDLE_SCHEMA
        ),
        strides,
    )


def cogroup_buckets(
    sides: Sequence[DataFrame], work: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup ``sides`` by bucket and call ``work(bucket, *tables)``, passing None for a side with no rows."""
    n_sides = len(sides)

    def process_bucket(group):
        tables = [
            deserialize_bundles(group["bundle"].filter(pc.equal(group["side"], side)))
            for side in range(n_sides)
        ]
        return work(group["bucket"][0].as_py(), *tables)

    tagged_dfs = [
        df.select("bucket", "bundle", F.lit(side).alias("side"))
        for side, df in enumerate(sides)
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def cogroup_and_reshuffle(
    sides: Sequence[DataFrame], work: Callable[..., pa.Table | None], n_buckets: int
) -> DataFrame:
    """Like ``cogroup_buckets``, but reshuffle the output of ``work`` to new buckets as ``BUNDLE_SCHEMA`` rows."""
    strides = _compute_hop_strides(n_buckets)
    bundles = cogroup_buckets(
        sides,
        lambda bucket, *tables: _bundle_by_bucket(
            work(bucket, *tables), strides[0], bucket
        ),
        BUNDLE_SCHEMA,
    )
    return _run_remaining_hops(bundles, strides)


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to ``path`` (default: shared scratch space), free their shuffle files, and read them back."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
