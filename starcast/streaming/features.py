"""Incremental updates to the feature tables from a multiplexed stream of raw metadata lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.jobs.feature_tables import FeatureTables
from starcast.operators.entities import fill_feature_defaults
from starcast.operators.ordering import latest_per_key
from starcast.sources.commits import KeyedTable
from starcast.sources.json_lines import FEEDS, identify_metadata, lines_of_feed
from starcast.sources.scratch import materialize
from starcast.streaming.runner import StreamJob
from starcast.threads import run_concurrently

_RECORD_KEY = ["entity_id", "feed"]


def track_features(lines_df: DataFrame, tables: FeatureTables, path: str) -> StreamJob:
    """Merge each micro-batch into ``tables``, which must be loaded. The result has one row per user and per business.

    The highest ``line_no`` per entity and feed is stored as a high-water mark, so that stale out-of-order records are
    ignored. It is written last, so that a batch replayed after a partial failure treats the same records as new.
    """
    progress_table = KeyedTable(
        lines_df.sparkSession, f"{path}/latest_lines", _RECORD_KEY
    )

    def store_batch(batch_df: DataFrame, label: str) -> None:
        new_df = latest_per_key(batch_df, _RECORD_KEY)
        if progress_table.exists:
            seen_df = progress_table.rows_of(batch_df).withColumnRenamed(
                "line_no", "seen"
            )
            new_df = (
                new_df.join(seen_df, _RECORD_KEY, "left")
                .filter("seen IS NULL OR line_no > seen")
                .drop("seen")
            )
        new_df = materialize(new_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: tables.merge_users(lines_of_feed(new_df, "user"), label),
            lambda: tables.merge_businesses(lines_of_feed(new_df, "business"), label),
            lambda: tables.merge_activity(
                lines_of_feed(new_df, "checkin"),
                lines_of_feed(batch_df, "photo"),
                label,
            ),
        )
        progress_table.upsert(new_df.select(*_RECORD_KEY, "line_no"), label)

    valid_df = identify_metadata(lines_df.filter(F.col("feed").isin(*FEEDS))).filter(
        "entity_id IS NOT NULL"
    )
    return StreamJob(
        valid_df.drop("fault"),
        path,
        store_batch,
        lambda: _build_entity_features(tables, progress_table.read()),
    )


def _build_entity_features(
    tables: FeatureTables, latest_lines_df: DataFrame
) -> DataFrame:
    store = tables.feature_store()
    flag_exprs = {name: F.expr(sql) for name, sql in store.flag_lists().items()}
    scalar_cols = store.businesses.drop("business_id", *flag_exprs).columns
    businesses_df = fill_feature_defaults(store.businesses, scalar_cols).withColumns(
        flag_exprs
    )
    users_df, businesses_df = (
        df.withColumnRenamed(f"{type_name}_id", "entity_id").withColumn(
            "entity_type", F.lit(type_name)
        )
        for type_name, df in (("user", store.users), ("business", businesses_df))
    )
    entity_type = (
        F.when(F.col("feed") == "user", "user")
        .otherwise("business")
        .alias("entity_type")
    )
    last_line_df = latest_lines_df.groupBy(entity_type, "entity_id").agg(
        F.max("line_no").alias("last_line_no")
    )
    entities_df = users_df.unionByName(businesses_df, allowMissingColumns=True)
    return last_line_df.join(entities_df, ["entity_type", "entity_id"], "right")
