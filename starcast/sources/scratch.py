"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts lineage, and tells the optimizer its true size, so that it is
broadcast only when it really is small. Each application works in a subfolder of its own making, and only
such subfolders are ever removed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.filesystem import resolve_path

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@cache
def _get_session_folder(spark: SparkSession) -> str:
    session_dir = f"{ensure_checkpoint_dir(spark)}/starcast-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, session_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return session_dir


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = resolve_path(spark, scratch_path)
    fs.delete(hadoop_path, True)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path on shared storage that is deleted when the enclosing scope or the application exits."""
    parent = _scoped_folder.get() or _get_session_folder(spark)
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a long-running stream."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scoped_folder.set(scope_dir)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        _delete_scratch_path(spark, scope_dir)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage, to avoid recomputation or to truncate a long lineage."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and row order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def iterate_materialized(
    initial_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Materialize and yield ``initial_df``, ``step(initial_df)`` and so on. Advancing deletes the previous result."""
    spark = initial_df.sparkSession
    path = new_scratch_path(spark, "generation")
    current_df = write_table(initial_df, path)
    while True:
        yield current_df
        previous_path = path
        path = new_scratch_path(spark, "generation")
        current_df = write_table(step(current_df), path)
        _delete_scratch_path(spark, previous_path)
