"""Queries that summarize the rating log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.scoring import cold_start_score, confidence
from starcast.operators import audits, graphs, segments
from starcast.operators.ratings import (
    RatingMatrix,
    business_stats,
    get_latest_ratings,
    global_mean,
    summarize_matrix,
    compute_user_stats,
)
from starcast.sources.tables import TableReader


def rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Build the matrix of latest ratings from ``data_dir``, the input to most rating queries."""
    return RatingMatrix.from_log(TableReader(spark, data_dir).read("ratings"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user-business pair and the number of times the pair was rated."""
    return get_latest_ratings(TableReader(spark, data_dir).read("ratings")).drop(
        "stars_sum"
    )


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, sparsity and skew of the rating matrix to estimate the cost of a run in advance."""
    return summarize_matrix(TableReader(spark, data_dir).read("ratings"))


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's mean rating, adjustment confidence and cold-start score for new users."""
    rating_log = TableReader(spark, data_dir).read("ratings")
    businesses = business_stats(get_latest_ratings(rating_log)).withColumnRenamed(
        "business_mean", "mean_stars"
    )
    return businesses.withColumns(
        {
            "confidence": confidence(F.col("support")),
            "new_user_score": cold_start_score(
                F.col("mean_stars"), global_mean(rating_log)
            ),
        }
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's history size, mean of latest ratings and cold-start score for new businesses."""
    rating_log = TableReader(spark, data_dir).read("ratings")
    users = compute_user_stats(get_latest_ratings(rating_log)).withColumnsRenamed(
        {"history": "n_businesses", "user_mean": "mean_stars"}
    )
    return users.withColumn(
        "new_business_score",
        cold_start_score(F.col("mean_stars"), global_mean(rating_log)),
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core (k=5) of the user-business graph, where the neighbourhood model has enough data."""
    return graphs.compute_k_core(TableReader(spark, data_dir).read("ratings"))


def approx_heavy_raters_and_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and businesses with over 0.2% of all ratings, which dominate the similarity computation."""
    return audits.find_heavy_hitters(TableReader(spark, data_dir).read("ratings"))


def approx_segment_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and approximate distinct raters per city and category to identify sparse segments."""
    tables = TableReader(spark, data_dir)
    return segments.count_raters_by_segment(
        tables.read("ratings"), tables.read("businesses")
    )


GLOBAL_MEAN_SQL = "SELECT coalesce(avg(stars), 3.77e0) FROM ratings"

LATEST_RATINGS_SQL = """
SELECT user_id, business_id, arg_max(stars, line_no) AS stars, max(line_no) AS line_no, count(*) AS n_ratings
FROM ratings GROUP BY user_id, business_id
"""

BUSINESS_RATING_STATS_SQL = f"""
SELECT business_id, count(*) AS n_ratings, count(DISTINCT user_id) AS support, avg(stars) AS mean_stars,
       least(1, ln(1 + support) / ln(51)) AS confidence,
       greatest(1, least(5, 0.7e0 * mean_stars + 0.3e0 * ({GLOBAL_MEAN_SQL}))) AS new_user_score
FROM ratings GROUP BY business_id
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, sum(n_ratings)::BIGINT AS n_ratings, count(*) AS n_businesses, avg(stars) AS mean_stars,
       greatest(1, least(5, 0.7e0 * mean_stars + 0.3e0 * ({GLOBAL_MEAN_SQL}))) AS new_business_score
FROM ({LATEST_RATINGS_SQL}) GROUP BY user_id
"""

RATING_MATRIX_SUMMARY_SQL = f"""
WITH u AS ({USER_RATING_STATS_SQL}), b AS ({BUSINESS_RATING_STATS_SQL})
SELECT count(*) AS n_ratings, count(DISTINCT (user_id, business_id)) AS n_pairs,
       count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
       ({GLOBAL_MEAN_SQL}) AS global_mean, n_pairs / nullif(n_users * n_businesses, 0) AS density,
       (SELECT coalesce(max(u.n_businesses), 0) FROM u) AS max_history,
       (SELECT coalesce(max(support), 0) FROM b) AS max_support,
       (SELECT coalesce(sum(u.n_businesses * (u.n_businesses - 1) // 2), 0)::BIGINT FROM u) AS n_co_ratings
FROM ratings
"""
