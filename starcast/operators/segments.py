"""Reports by city and category.

Rows are pre-aggregated per business before being exploded into segments, so the fan-out scales with the number
of businesses rather than the number of ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.profile_fields import category_entries, normalize_city
from starcast.operators.ordering import latest_per_key

HLL_PRECISION_BITS = 14


def explode_segments(per_business: DataFrame, businesses: DataFrame) -> DataFrame:
    """Explode each business into a row for its city and each distinct category, adding ``dimension`` and ``segment``."""
    latest_businesses = latest_per_key(
        businesses.select("business_id", "line_no", "city", "categories"),
        ["business_id"],
    )
    segments = F.create_map(
        F.lit("city"),
        F.array(normalize_city(F.col("city"))),
        F.lit("category"),
        F.array_distinct(category_entries(F.col("categories"))),
    )
    return (
        per_business.join(latest_businesses, "business_id", "left")
        .select(
            *per_business.columns, F.explode(segments).alias("dimension", "segment")
        )
        .withColumn("segment", F.explode("segment"))
    )


def compute_errors_by_segment(
    predictions: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Compute the per-segment RMSE of both models and their blend, and the blend's bias, against ``stars``."""
    score_cols = {
        "cf_rmse": "cf_score",
        "model_rmse": "model_score",
        "blend_rmse": "prediction",
    }
    error_sums = predictions.groupBy("business_id").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.col("prediction") - F.col("stars")).alias("error"),
        *[
            F.sum(F.pow(F.col(score_col) - F.col("stars"), 2)).alias(
                f"squared_{score_col}"
            )
            for score_col in score_cols.values()
        ],
    )
    n_rows = F.sum("n_rows")
    return (
        explode_segments(error_sums, businesses)
        .groupBy("dimension", "segment")
        .agg(
            n_rows.alias("n_rows"),
            *[
                F.sqrt(F.sum(f"squared_{score_col}") / n_rows).alias(metric)
                for metric, score_col in score_cols.items()
            ],
            (F.sum("error") / n_rows).alias("blend_bias"),
        )
    )


def count_raters_by_segment(rating_log: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count ratings per segment exactly, and estimate distinct raters with HyperLogLog (0.8% standard error)."""
    sketches = rating_log.groupBy("business_id").agg(
        F.count("*").alias("n_ratings"),
        F.hll_sketch_agg("user_id", HLL_PRECISION_BITS).alias("raters"),
    )
    n_raters = F.hll_sketch_estimate(F.hll_union_agg("raters"))
    return (
        explode_segments(sketches, businesses)
        .groupBy("dimension", "segment")
        .agg(F.sum("n_ratings").alias("n_ratings"), n_raters.alias("approx_raters"))
    )
