"""Typed input tables, stored as one ``<name>.parquet`` file or directory per table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.sources.schemas import TABLE_SCHEMAS, to_ddl

FILES_PER_BATCH = 1000


class InputSource(Protocol):
    """A source of input tables whose names and columns match ``schemas.TABLE_SCHEMAS``."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class TableReader:
    """Batch and streaming reader for the input tables in a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def rated_test_pairs(self) -> DataFrame:
        """Return the test pairs that have a ground-truth rating."""
        return self.read("test_pairs").filter("stars IS NOT NULL")

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read the table as a file stream."""
        # The file stream source rejects a plain path to a single file; a glob works for both files and directories.
        return (
            self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{self.folder}/{{{name}.parquet}}")
        )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as a report. Uses Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), schema.names), schema
    )
