"""Queries that evaluate the neighbourhood model against the actual ratings of the test pairs."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import evaluation
from starcast.operators.neighbourhood import (
    NeighbourhoodModel,
    predict_ratings,
    prediction,
    strategy,
)
from starcast.plans.neighbourhood import CF_PREDICT_SQL, CF_RATED_ROWS_SQL, cf_predict
from starcast.plans.ratings import rating_matrix
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.tables import TableReader


def _score_rated_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = TableReader(spark, data_dir)
    return predict_ratings(
        tables.read("ratings"), tables.rated_test_pairs(), keep=["stars"]
    )


def cf_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and a five-bucket histogram of absolute errors."""
    return evaluation.error_report(
        cf_predict(spark, data_dir), TableReader(spark, data_dir).read("test_pairs")
    )


def cf_error_by_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction error by user history length and number of raters per business."""
    rated_pairs = TableReader(spark, data_dir).rated_test_pairs()
    model = NeighbourhoodModel.fit(rating_matrix(spark, data_dir), rated_pairs)
    evidence = model.evidence(rated_pairs, keep=["stars"])
    predictions = evidence.withColumns(
        {"strategy": strategy(), "prediction": prediction(model.global_mean)}
    )
    return evaluation.error_by_sparsity(predictions)


def cf_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the actual ratings in each half-star prediction bucket to check calibration."""
    return evaluation.calibration(_score_rated_test_pairs(spark, data_dir))


def cf_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 for the predicted ranking of each user's test businesses."""
    tables = TableReader(spark, data_dir)
    model = NeighbourhoodModel.fit(
        rating_matrix(spark, data_dir), tables.rated_test_pairs()
    )
    ground_truth = evaluation.truth_table(tables.read("test_pairs"))
    return evaluation.ranking_quality(
        model.predict(ground_truth, keep=[*PAIR_KEY, "stars"])
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute error, per strategy and overall."""
    return evaluation.error_quantiles(_score_rated_test_pairs(spark, data_dir))


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for the RMSE and its improvement over the global-mean baseline."""
    rated_pairs = TableReader(spark, data_dir).rated_test_pairs()
    model = NeighbourhoodModel.fit(rating_matrix(spark, data_dir), rated_pairs)
    return evaluation.rmse_intervals(
        model.predict(rated_pairs, keep=["user_id", "stars"]), model.global_mean
    )


TRUTH_SQL = """
SELECT user_id, business_id, arg_max(stars, line_no) AS truth FROM test_pairs WHERE stars IS NOT NULL GROUP BY ALL
"""

CF_ERROR_REPORT_SQL = f"""
WITH errors AS (
    SELECT abs(prediction - coalesce(truth, 3.5)) AS e, truth
    FROM ({CF_PREDICT_SQL}) LEFT JOIN ({TRUTH_SQL}) USING (user_id, business_id)
)
SELECT '(' || (upper - 1) || ',' || upper || ']' AS bucket,
       (SELECT count(*) FROM errors WHERE round(e, 9) > upper - 1 AND round(e, 9) <= upper) AS n,
       (SELECT count(*) FROM errors) AS n_rows,
       (SELECT count(*) FROM errors WHERE truth IS NULL) AS n_default_truth,
       (SELECT count(*) FROM errors WHERE round(e, 9) = 0 OR round(e, 9) > 5) AS n_unbucketed,
       (SELECT sqrt(avg(e * e)) FROM errors) AS rmse
FROM range(1, 6) buckets(upper)
"""

CF_ERROR_BY_SPARSITY_SQL = f"""
WITH sized AS (
    SELECT *, (SELECT count(DISTINCT business_id) FROM ratings r WHERE r.user_id = p.user_id) AS h,
              (SELECT count(DISTINCT user_id) FROM ratings r WHERE r.business_id = p.business_id) AS s
    FROM ({CF_RATED_ROWS_SQL}) p
)
SELECT list_max([edge FOR edge IN [0, 1, 5, 20, 50] IF edge <= h]) AS history_band,
       list_max([edge FOR edge IN [0, 1, 5, 20, 50] IF edge <= s]) AS support_band,
       strategy, count(*) AS n_rows, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
FROM sized GROUP BY ALL
"""

CF_CALIBRATION_SQL = f"""
SELECT floor(round(2 * prediction, 9))::INT AS half_stars, count(*) AS n_rows,
       avg(prediction) AS mean_prediction, avg(stars) AS mean_stars,
       count(*) FILTER (stars = 1) AS n_1, count(*) FILTER (stars = 2) AS n_2, count(*) FILTER (stars = 3) AS n_3,
       count(*) FILTER (stars = 4) AS n_4, count(*) FILTER (stars = 5) AS n_5
FROM ({CF_RATED_ROWS_SQL}) GROUP BY ALL
"""

CF_RANKING_QUALITY_SQL = f"""
WITH placed AS (
    SELECT user_id, truth,
           row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, business_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY truth DESC) AS ideal
    FROM ({TRUTH_SQL})
    JOIN (SELECT DISTINCT user_id, business_id, prediction FROM ({CF_PREDICT_SQL})) USING (user_id, business_id)
)
SELECT user_id, count(*) AS n_pairs, sum(truth / log2(1 + place)) FILTER (place <= 10) AS dcg,
       dcg / sum(truth / log2(1 + ideal)) FILTER (ideal <= 10) AS ndcg
FROM placed GROUP BY user_id HAVING n_pairs >= 2
"""
