"""Routing of a multiplexed stream of raw metadata lines to per-feed tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.sources.commits import KeyedTable
from starcast.sources.json_lines import FEEDS, identify_metadata
from starcast.streaming.runner import StreamJob


def route_metadata(lines_df: DataFrame, path: str) -> StreamJob:
    """Maintain one table per feed with each entity's latest line and line count. Invalid lines are dropped."""
    latest_df = (
        identify_metadata(lines_df)
        .filter(F.col("entity_id").isNotNull())
        .groupBy("feed", "entity_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.max("line_no").alias("line_no"),
            F.max_by("raw_line", "line_no").alias("raw_line"),
        )
    )
    tables = {
        feed: KeyedTable(lines_df.sparkSession, f"{path}/{feed}", ["entity_id"])
        for feed in FEEDS
    }

    def store_batch(batch_df: DataFrame, label: str) -> None:
        for feed, table in tables.items():
            table.upsert(batch_df.filter(F.col("feed") == feed), label)

    return StreamJob(
        latest_df,
        path,
        store_batch,
        lambda: reduce(DataFrame.union, map(KeyedTable.read, tables.values())),
    )
