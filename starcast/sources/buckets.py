"""Tables that are hash-partitioned by key, so that a small batch only reads the buckets it needs."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.sources.filesystem import folder_size, glob_names, read_text, write_text
from starcast.sources.scratch import new_scratch_path, scratch_scope, write_table

BUCKET_BYTES = 64 << 20
# Caps the number of directories per table and the number of bucket IDs collected to the driver per batch.
MAX_BUCKETS = 1 << 16
# A larger batch touches nearly every bucket, and looking up its rows would require shuffling the table.
SMALL_BATCH_ROWS = 100_000


@dataclass(frozen=True)
class BucketLayout:
    """Metadata for a table hashed by ``key`` into ``n_buckets``. Only the ``occupied`` buckets have a directory."""

    key: str
    n_buckets: int
    occupied: Sequence[int]
    schema: dict


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table with one partition directory per bucket."""

    spark: SparkSession
    path: str
    layout: BucketLayout

    @classmethod
    def write(cls, df: DataFrame, path: str, key: str) -> Self:
        """Write ``df`` to a new directory, in buckets of roughly ``BUCKET_BYTES`` each."""
        spark = df.sparkSession
        with scratch_scope(spark):
            staging_path = new_scratch_path(spark, "table")
            df = write_table(df, staging_path)
            n_buckets = min(
                MAX_BUCKETS, folder_size(spark, staging_path) // BUCKET_BYTES + 1
            )
            bucketed_df = df.withColumn("bucket", _bucket_id(key, n_buckets))
            if n_buckets > 1:
                bucketed_df = bucketed_df.hint(
                    "rebalance", "bucket"
                ).sortWithinPartitions("bucket", key)
            bucketed_df.write.partitionBy("bucket").parquet(path)
        occupied = sorted(
            int(name.removeprefix("bucket="))
            for name in glob_names(spark, f"{path}/bucket=*")
        )
        layout = BucketLayout(key, n_buckets, occupied, df.schema.jsonValue())
        write_text(spark, f"{path}/_layout.json", json.dumps(asdict(layout)))
        return cls(spark, path, layout)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark,
            path,
            BucketLayout(**json.loads(read_text(spark, f"{path}/_layout.json"))),
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the full table, or only the buckets for the keys in ``keys_df``. Pruned buckets are never listed."""
        buckets = self.layout.occupied
        if keys_df is not None and len(buckets) > 1:
            bucket_rows = (
                keys_df.select(_bucket_id(self.layout.key, self.layout.n_buckets))
                .distinct()
                .collect()
            )
            buckets = sorted({row[0] for row in bucket_rows}.intersection(buckets))
        reader = self.spark.read.schema(StructType.fromJson(self.layout.schema))
        return reader.parquet(*[f"{self.path}/bucket={bucket}" for bucket in buckets])
