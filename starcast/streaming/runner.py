"""Shared streaming utilities: exactly-once micro-batch processing and deduplication.

Spark's checkpoint determines the contents of each micro-batch, and the last one may be replayed after a restart.
Handlers write each batch under its label and sinks skip labels they have already applied, so every row takes effect
exactly once. The checkpoint is stored alongside the output tables, since batch labels are meaningless without it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.sources.scratch import new_scratch_path, scratch_scope

# State grows with the data, so default to RocksDB with changelog checkpointing unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A job that passes each micro-batch of new or updated ``rows`` to ``store_batch``. ``result`` reads the output."""

    rows: DataFrame
    path: str
    store_batch: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def start(self, interval: str) -> StreamingQuery:
        """Start the query with a processing-time trigger ``interval``, such as ``"5 minutes"``."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options: object) -> StreamingQuery:
        """Start the query, then restore the session config. This is safe because a query copies it on startup."""
        conf = self.rows.sparkSession.conf
        unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
        writer = self.rows.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        try:
            for key in unset_keys:
                conf.set(key, STATE_SETTINGS[key])
            return writer.foreachBatch(self._handle).trigger(**trigger_options).start()
        finally:
            for key in unset_keys:
                conf.unset(key)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch exactly once, even if the sink then skips it, because evaluating it is what updates
        # the state store. Reading it back in the main session also re-enables adaptive query execution.
        spark = self.rows.sparkSession
        with scratch_scope(spark):
            staging_path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(staging_path)
            self.store_batch(
                spark.read.schema(batch_df.schema).parquet(staging_path),
                f"batch-{batch_id}",
            )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, no matter how late a duplicate arrives. The state therefore never expires."""
    return df.dropDuplicates(list(keys))
