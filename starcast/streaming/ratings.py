"""Streaming jobs for ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scoring import confidence
from starcast.jobs.rating_store import RatingStore
from starcast.sources.commits import CommitLog, KeyedTable
from starcast.sources.csv_lines import accepted, check_rating_lines, rejected
from starcast.sources.schemas import PAIR_KEY
from starcast.streaming.runner import StreamJob, deduplicate_stream


def upsert_ratings(lines_df: DataFrame, path: str) -> StreamJob:
    """Upsert the latest rating per user-business pair from raw CSV lines, and quarantine invalid lines.

    A late-arriving older line is counted in ``n_lines`` but does not overwrite the rating.
    """
    table = KeyedTable(lines_df.sparkSession, f"{path}/ratings", PAIR_KEY)
    quarantine = CommitLog(lines_df.sparkSession, f"{path}/quarantine")

    def store_batch(batch_df: DataFrame, label: str) -> None:
        if not quarantine.has(label):
            quarantine.append(label, lines=rejected(batch_df))
        ratings_df = accepted(batch_df).select(
            *PAIR_KEY, "stars", "line_no", F.lit(1).alias("n_lines")
        )
        if table.exists:
            ratings_df = ratings_df.unionByName(table.rows_of(ratings_df))
        merged_df = ratings_df.groupBy(*PAIR_KEY).agg(
            F.max_by("stars", "line_no").alias("stars"),
            F.max("line_no").alias("line_no"),
            F.sum("n_lines").alias("n_lines"),
        )
        table.upsert(merged_df, label)

    return StreamJob(check_rating_lines(lines_df), path, store_batch, table.read)


def track_business_stats(ratings_df: DataFrame, path: str) -> StreamJob:
    """Maintain each business's mean over all its ratings and its exact count of distinct raters."""
    raters_df = deduplicate_stream(ratings_df.select(*PAIR_KEY), PAIR_KEY)
    stats_df = (
        ratings_df.select("business_id", "stars")
        .unionByName(raters_df, allowMissingColumns=True)
        .groupBy("business_id")
        .agg(
            F.count("stars").alias("n_ratings"),
            F.count("user_id").alias("support"),
            F.avg("stars").alias("mean_stars"),
        )
        .withColumn("confidence", confidence(F.col("support")))
    )
    table = KeyedTable(
        ratings_df.sparkSession, f"{path}/business_stats", ["business_id"]
    )
    return StreamJob(stats_df, path, table.upsert, table.read)


def track_similarities(ratings_df: DataFrame, path: str) -> StreamJob:
    """Incrementally update the similarity table. Each micro-batch updates and writes only the affected rows."""
    store = RatingStore(ratings_df.sparkSession, path)
    return StreamJob(ratings_df, path, store.merge_log, store.similarities)
