"""Atomic commits on top of plain files.

Each write goes to a new numbered directory and becomes visible once its marker file exists. Nothing is renamed,
overwritten or deleted, so a crash at any point leaves the previous state readable, even on object stores. A
commit's label is an idempotency key that shows whether a delivery or micro-batch was already applied. Each
directory supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.operators.joins import semi_join
from starcast.operators.ordering import latest_per_key, upsert_rows
from starcast.sources.buckets import BucketedTable
from starcast.sources.filesystem import (
    folder_size,
    list_folders_containing,
    read_text,
    write_text,
)

COMMIT_MARKER = "_COMMITTED"
MAX_DELTAS = 16
COMPACTION_THRESHOLD = 0.25


def fingerprint(rows: DataFrame) -> str:
    """Return an order-independent content hash of ``rows``, for use as a commit label."""
    hash_cols = [
        F.map_entries(name) if dtype.startswith("map") else name
        for name, dtype in rows.dtypes
    ]
    n_rows, hash_sum = rows.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_cols).cast("decimal(38,0)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"


@dataclass(frozen=True)
class Commit:
    """A commit directory containing any number of named tables and files."""

    spark: SparkSession
    path: str
    number: int
    label: str

    def write(self, name: str, rows: DataFrame) -> None:
        """Write a table along with its schema, so that reads avoid a schema inference job."""
        rows.write.parquet(f"{self.path}/{name}")
        write_text(self.spark, f"{self.path}/{name}/_schema.json", rows.schema.json())

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(
            json.loads(read_text(self.spark, f"{self.path}/{name}/_schema.json"))
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(f"{self.path}/{name}")

    def n_bytes(self) -> int:
        return folder_size(self.spark, self.path)


class CommitLog:
    """Completed commits under a path, oldest first: those present at construction plus those made by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        existing_commits = map(
            self._describe, list_folders_containing(spark, self.path, COMMIT_MARKER)
        )
        self.commits = sorted(existing_commits, key=lambda commit: commit.number)

    def _describe(self, folder: str) -> Commit:
        number, _attempt_id, label = folder.split("-", 2)
        return Commit(self.spark, f"{self.path}/{folder}", int(number), label)

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self.commits)

    @property
    def latest(self) -> Commit:
        if not self.commits:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return self.commits[-1]

    @contextmanager
    def commit(self, label: str) -> Iterator[Commit]:
        """Yield a new commit to write to, and finalize it if the block exits without an error."""
        if not re.fullmatch(r"[\w.-]+", label, re.ASCII):
            raise ValueError(
                f"A label consists of letters, digits, '_', '.' and '-', unlike {label!r}."
            )
        number = self.latest.number + 1 if self.commits else 1
        commit = self._describe(f"{number:06d}-{uuid.uuid4().hex[:8]}-{label}")
        yield commit
        write_text(self.spark, f"{commit.path}/{COMMIT_MARKER}", "")
        self.commits.append(commit)

    def append(self, label: str, **tables: DataFrame) -> None:
        """Write ``tables`` in a single atomic commit, using each keyword as the table name."""
        with self.commit(label) as commit:
            for name, df in tables.items():
                commit.write(name, df)

    def read_all(self, name: str) -> DataFrame:
        """Read the union of table ``name`` across all commits."""
        paths = [f"{commit.path}/{name}" for commit in self.commits]
        return self.spark.read.schema(self.latest.schema(name)).parquet(*paths)

    def read_numbered(self, name: str) -> DataFrame:
        """Like ``read_all``, but add a ``commit_no`` column."""
        folder = F.split_part(F.col("_metadata.file_path"), F.lit("/"), F.lit(-3))
        return self.read_all(name).withColumn(
            "commit_no", F.substring_index(folder, "-", 1).cast("int")
        )


class KeyedTable:
    """A merge-on-read table with one row per key, bucketed by its first key column.

    A *load* commit initializes or resets the table. An upsert writes only the changed rows as a *delta* commit, and
    reads apply the deltas to the latest snapshot. Beyond ``max_deltas``, they are compacted into one *merged* commit.
    A new *full* snapshot is written only once the deltas reach ``COMPACTION_THRESHOLD`` of the current snapshot's
    size, so that small batches never trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_deltas: int = MAX_DELTAS,
    ):
        self.log = CommitLog(spark, path)
        self.keys = list(keys)
        self.max_deltas = max_deltas

    @property
    def exists(self) -> bool:
        return bool(self.log.commits)

    def has(self, label: str) -> bool:
        """Return whether the latest load or any subsequent upsert has this label."""
        for commit in reversed(self.log.commits):
            kind, commit_label = commit.label.split(".", 1)
            if commit_label == label or kind == "load":
                return commit_label == label
        return False

    def read(self) -> DataFrame:
        """Read the current version of the table. Later upserts do not affect the returned DataFrame."""
        return self._current(near=None)

    def rows_of(
        self, batch_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return rows matching ``batch_df`` on the full key or the key prefix ``keys``, using bucket pruning."""
        return semi_join(self._current(batch_df), batch_df, keys or self.keys)

    def load(self, rows: DataFrame, label: str) -> None:
        """Replace the table contents with ``rows``, unless this label was already applied."""
        if not self.has(label):
            self._write("load", label, rows)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert ``rows``, which must be unique by key. Do nothing if this label was already applied."""
        if self.has(label):
            return
        if not self.exists:
            self._write("full", label, rows)
            return
        snapshot, *deltas = self._live_commits()
        if len(deltas) < self.max_deltas:
            self._write("delta", label, rows)
        elif (
            sum(delta.n_bytes() for delta in deltas)
            < COMPACTION_THRESHOLD * snapshot.n_bytes()
        ):
            self._write(
                "merged",
                label,
                upsert_rows(self._changes(deltas, None), rows, self.keys),
            )
        else:
            self._write("full", label, upsert_rows(self.read(), rows, self.keys))

    def superseded_folders(self) -> list[str]:
        """List the data directories of superseded commits, which can be deleted once existing readers finish.

        The commit markers must be retained, since their labels are used to detect duplicate deliveries.
        """
        live = set(self._live_commits())
        with_data = set(list_folders_containing(self.log.spark, self.log.path, "rows"))
        superseded_paths = [
            commit.path for commit in self.log.commits if commit not in live
        ]
        return [
            f"{path}/rows"
            for path in superseded_paths
            if path.rpartition("/")[2] in with_data
        ]

    def _write(self, kind: str, label: str, rows: DataFrame) -> None:
        with self.log.commit(f"{kind}.{label}") as commit:
            BucketedTable.write(rows, f"{commit.path}/rows", self.keys[0])

    def _live_commits(self) -> list[Commit]:
        """Return the latest snapshot, followed by the later deltas that compaction has not superseded."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.log.path}.")
        live = []
        for commit in self.log.commits:
            if commit.label.startswith(("load.", "full.")):
                live = []
            elif commit.label.startswith("merged."):
                live = live[:1]
            live.append(commit)
        return live

    def _current(self, near: DataFrame | None) -> DataFrame:
        snapshot, *deltas = self._live_commits()
        snapshot_df = _rows(snapshot, near)
        return (
            upsert_rows(snapshot_df, self._changes(deltas, near), self.keys)
            if deltas
            else snapshot_df
        )

    def _changes(self, deltas: Sequence[Commit], near: DataFrame | None) -> DataFrame:
        if len(deltas) == 1:
            return _rows(deltas[0], near)
        delta_dfs = (
            _rows(delta, near).withColumn("_commit", F.lit(delta.number))
            for delta in deltas
        )
        return latest_per_key(
            reduce(DataFrame.unionByName, delta_dfs), self.keys, order="_commit"
        ).drop("_commit")


def _rows(commit: Commit, near: DataFrame | None) -> DataFrame:
    return BucketedTable.open(commit.spark, f"{commit.path}/rows").read(near)
