"""Shared DataFrame helpers for reading and transforming document tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.texts import text_slices
from starcast.operators.joins import estimate_task_count
from starcast.sources.filesystem import folder_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("row_id", "text_hash")
ROW_GROUP_BYTES = 128 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single file no larger than a row group is not splittable, so it is repartitioned."""
    documents = read_table(spark, data_dir, "documents")
    size_bytes = folder_size(spark, f"{data_dir}/documents.parquet")
    if size_bytes > ROW_GROUP_BYTES or len(documents.inputFiles()) > 1:
        return documents
    return documents.repartition(
        estimate_task_count(spark, size_bytes, (1 << 20, ROW_GROUP_BYTES))
    )


def total_text_bytes(documents: DataFrame, column: str = "text") -> int:
    """Return the total size of a text column in bytes."""
    return documents.agg(F.sum(F.octet_length(column))).first()[0] or 0


@contextmanager
def batches_of(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about ``max_bytes``. The JVM buffers each batch off-heap."""
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    spark.conf.set(ARROW_BATCH_BYTES_CONF, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, previous_limit)


def extract_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default words delimited by ASCII whitespace. Null text has no matches."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def row_key_columns() -> list[Column]:
    """Return the ``ROW_KEY`` columns, which join results to documents even if ``doc_id`` is null or duplicated."""
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return [row_id.alias("row_id"), F.hash("text").alias("text_hash")]


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add the ``ROW_KEY`` columns and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*row_key_columns(), F.struct("*").alias("row"))


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = 1 << 20,
):
    """Create an Arrow UDF that applies ``compute`` to one slice of a batch at a time, never splitting a text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield compute(texts[row_slice])

    # Mark as nondeterministic so the optimizer does not inline the UDF into a filter on its result and run it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def merge_spans(starts: str, ends: str) -> Column:
    """Merge overlapping or adjacent spans, given sorted array columns of ``starts`` and exclusive ``ends``."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
