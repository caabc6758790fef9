"""Prediction, explanation and tuning queries for the neighbourhood model."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import cf_studies
from starcast.operators.neighbourhood import NeighbourhoodModel, predict_ratings
from starcast.plans.ratings import (
    BUSINESS_RATING_STATS_SQL,
    GLOBAL_MEAN_SQL,
    LATEST_RATINGS_SQL,
    USER_RATING_STATS_SQL,
    rating_matrix,
)
from starcast.plans.similarity import NEIGHBOUR_WEIGHTS_SQL
from starcast.sources.tables import TableReader


def cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each test row and report the ``strategy`` used.

    ``jobs.predict.run_neighbourhood`` is the equivalent for training and test CSV files.
    """
    tables = TableReader(spark, data_dir)
    return predict_ratings(
        tables.read("ratings"), tables.read("test_pairs").drop("stars")
    )


def cf_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each test pair's prediction into contributions from the user's own ratings."""
    pairs = TableReader(spark, data_dir).read("test_pairs")
    return NeighbourhoodModel.fit(rating_matrix(spark, data_dir), pairs).explain(pairs)


def cf_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE over a grid of three neighbourhood sizes and three confidence saturation values."""
    rated_pairs = TableReader(spark, data_dir).rated_test_pairs()
    return cf_studies.sweep_parameters(
        NeighbourhoodModel.fit(rating_matrix(spark, data_dir), rated_pairs), rated_pairs
    )


def cf_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-fold error with five-fold cross-validation on the ratings. No validation file is required."""
    return cf_studies.cross_validate(TableReader(spark, data_dir).read("ratings"))


def cf_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model, computing each year's error after training only on reviews from earlier years."""
    return cf_studies.backtest_by_year(TableReader(spark, data_dir).read("reviews"))


CF_EXPLANATIONS_SQL = f"""
WITH stats AS ({BUSINESS_RATING_STATS_SQL})
SELECT t.user_id, t.business_id, w.neighbour_id, w.n_common, w.weight, r.stars - other.mean_stars AS deviation,
       target.confidence * w.weight * deviation / sum(w.weight) OVER (PARTITION BY t.user_id, t.business_id)
           AS contribution
FROM (SELECT DISTINCT user_id, business_id FROM test_pairs) t
JOIN ({LATEST_RATINGS_SQL}) r ON r.user_id = t.user_id
JOIN ({NEIGHBOUR_WEIGHTS_SQL}) w ON w.business_id = t.business_id AND w.neighbour_id = r.business_id
JOIN stats other ON other.business_id = r.business_id
JOIN stats target ON target.business_id = t.business_id
"""

CF_PREDICT_SQL = f"""
SELECT line_no, user_id, business_id,
       CASE WHEN u.n_ratings IS NULL AND b.n_ratings IS NULL THEN 'both_new'
            WHEN u.n_ratings IS NULL THEN 'new_user'
            WHEN b.n_ratings IS NULL THEN 'new_business'
            ELSE 'cf' END AS strategy,
       CASE strategy WHEN 'both_new' THEN ({GLOBAL_MEAN_SQL})
                     WHEN 'new_user' THEN new_user_score
                     WHEN 'new_business' THEN new_business_score
                     ELSE greatest(1, least(5, b.mean_stars + coalesce(shift, 0))) END AS prediction
FROM test_pairs
LEFT JOIN ({USER_RATING_STATS_SQL}) u USING (user_id)
LEFT JOIN ({BUSINESS_RATING_STATS_SQL}) b USING (business_id)
LEFT JOIN (
    SELECT user_id, business_id, sum(contribution) AS shift FROM ({CF_EXPLANATIONS_SQL}) GROUP BY ALL
) USING (user_id, business_id)
"""

CF_RATED_ROWS_SQL = f"""
SELECT p.*, t.stars, p.prediction - t.stars AS error
FROM ({CF_PREDICT_SQL}) p JOIN test_pairs t USING (line_no) WHERE t.stars IS NOT NULL
"""

CF_PARAMETER_SWEEP_SQL = f"""
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, business_id ORDER BY round(weight, 9) DESC, neighbour_id) AS place
    FROM ({CF_EXPLANATIONS_SQL})
),
adjustments AS (
    SELECT user_id, business_id, max_neighbours, sum(weight * deviation) / sum(weight) AS adjustment
    FROM (SELECT *, unnest([5, 20, 0]) AS max_neighbours FROM ranked)
    WHERE place <= max_neighbours OR max_neighbours = 0 GROUP BY ALL
),
trials AS (
    SELECT max_neighbours, saturation, stars,
           CASE WHEN adjustment IS NULL THEN prediction
                ELSE greatest(1, least(5, mean_stars + least(1, ln(1 + support) / ln(1 + saturation)) * adjustment))
           END AS score
    FROM (SELECT *, unnest([10, 50, 200]) AS saturation
          FROM (SELECT *, unnest([5, 20, 0]) AS max_neighbours FROM ({CF_RATED_ROWS_SQL})))
    LEFT JOIN adjustments USING (user_id, business_id, max_neighbours)
    LEFT JOIN ({BUSINESS_RATING_STATS_SQL}) USING (business_id)
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), max_neighbours, saturation) = 1 AS is_best
FROM (SELECT max_neighbours, saturation, count(*) AS n_rows, sqrt(avg((score - stars) ** 2)) AS rmse
      FROM trials GROUP BY ALL)
"""
