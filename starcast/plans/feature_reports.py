"""Queries that profile the features and audit their input tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audits, profiling
from starcast.operators.features import FeatureStore, select_labelled_pairs
from starcast.plans.features import (
    CATEGORY_LIST_SQL,
    CITY_LIST_SQL,
    SCORING_MATRIX_SQL,
    TRAINING_MATRIX_SQL,
)
from starcast.sources.tables import TableReader


def _load_training_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    tables = TableReader(spark, data_dir)
    feature_store = FeatureStore.build(tables)
    return (
        feature_store.attach_array(select_labelled_pairs(tables.read("reviews"))),
        feature_store.names,
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, moments and label correlation to detect constant values, skew or leakage."""
    return profiling.profile(*_load_training_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to detect redundant features."""
    return profiling.compute_correlations(*_load_training_features(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles per feature to detect long-tailed distributions."""
    return profiling.compute_quantiles(*_load_training_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training reviews and the pairs being scored."""
    tables = TableReader(spark, data_dir)
    feature_store = FeatureStore.build(tables).materialized()
    training = feature_store.attach_array(select_labelled_pairs(tables.read("reviews")))
    return profiling.compute_drift(
        training,
        feature_store.attach_array(tables.read("test_pairs")),
        feature_store.names,
    )


def input_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that will get default features, lack stars or overlap the training ratings, as a pre-run check."""
    return audits.audit_coverage(TableReader(spark, data_dir))


# The enclosing statement must define a ``matrix`` table whose first column is an ID.
FEATURE_VALUES_SQL = f"""
SELECT row_no, label,
       unnest(scalar_names[:-6] || ['cat_' || c FOR c IN categories] || ['city_' || c FOR c IN cities]
              || scalar_names[-5:]) AS feature,
       unnest(range(len(scalars) + len(categories) + len(cities)))::INT AS feature_no,
       unnest(scalars[:-6] || category_flags::DOUBLE[] || city_flags::DOUBLE[] || scalars[-5:]) AS x
FROM (
    SELECT row_number() OVER () AS row_no, label, category_flags, city_flags,
           ({CATEGORY_LIST_SQL}) AS categories, ({CITY_LIST_SQL}) AS cities,
           list_value(*COLUMNS(* EXCLUDE (id, user_id, business_id, label, category_flags, city_flags))) AS scalars,
           json_keys(to_json(struct_pack(
               *COLUMNS(* EXCLUDE (id, user_id, business_id, label, category_flags, city_flags))
           ))) AS scalar_names
    FROM matrix AS m(id)
)
"""

TRAINING_VALUES_SQL = f"WITH matrix AS ({TRAINING_MATRIX_SQL}) {FEATURE_VALUES_SQL}"

SCORING_VALUES_SQL = f"WITH matrix AS ({SCORING_MATRIX_SQL}) {FEATURE_VALUES_SQL}"

FEATURE_PROFILE_SQL = f"""
SELECT feature, feature_no, count(*) AS n_rows, count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean_value,
       stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value,
       CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(x, label) END AS label_correlation
FROM ({TRAINING_VALUES_SQL}) GROUP BY feature, feature_no
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS MATERIALIZED ({TRAINING_VALUES_SQL})
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.feature_no < b.feature_no GROUP BY a.feature, b.feature
"""

FEATURE_QUANTILES_SQL = f"""
SELECT feature, count(*) AS n_rows, quantile_disc(x, 0.01) AS p01, quantile_disc(x, 0.25) AS p25,
       quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75, quantile_disc(x, 0.99) AS p99
FROM ({TRAINING_VALUES_SQL}) GROUP BY feature
"""

FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT feature, x, 1 AS train FROM ({TRAINING_VALUES_SQL})
    UNION ALL
    SELECT feature, x, 0 FROM ({SCORING_VALUES_SQL})
),
gaps AS (
    SELECT *, sum(train) OVER so_far / nullif(sum(train) OVER whole, 0)
              - sum(1 - train) OVER so_far / nullif(sum(1 - train) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY round(x, 9))
)
SELECT feature, avg(x) FILTER (train = 1) AS train_mean, avg(x) FILTER (train = 0) AS scoring_mean,
       max(abs(gap)) AS max_gap
FROM gaps GROUP BY feature
"""

INPUT_COVERAGE_SQL = """
WITH stacked AS (
    SELECT 'ratings' AS input_name, user_id, business_id, stars FROM ratings
    UNION ALL SELECT 'reviews', user_id, business_id, stars FROM reviews
    UNION ALL SELECT 'test_pairs', user_id, business_id, stars FROM test_pairs
)
SELECT input_name, count(user_id) AS n_rows, count(DISTINCT user_id || ',' || business_id) AS n_pairs,
       count(user_id) FILTER (stars IS NULL) AS n_null_stars,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_profiles)) AS n_no_user,
       count(user_id) FILTER (business_id NOT IN (SELECT business_id FROM businesses)) AS n_no_business,
       count(user_id) FILTER (business_id NOT IN (SELECT business_id FROM checkins)) AS n_no_checkin,
       count(user_id) FILTER (business_id NOT IN (SELECT business_id FROM photos)) AS n_no_photo,
       count(rated) AS n_in_ratings
FROM (SELECT unnest(['ratings', 'reviews', 'test_pairs']) AS input_name)
LEFT JOIN stacked USING (input_name)
LEFT JOIN (SELECT DISTINCT user_id, business_id, 1 AS rated FROM ratings) USING (user_id, business_id)
GROUP BY input_name
"""
