"""Point-in-time review counts and mean ratings, for training without leaking labels or future data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scoring import NEUTRAL_STARS
from starcast.operators.joins import salted_lookup_join
from starcast.operators.ordering import with_running_totals
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize

_STAT_COLUMNS_BY_KEY = {
    "user_id": ("user_review_count", "user_avg_stars"),
    "business_id": ("biz_review_count", "biz_stars"),
}


def _compute_prior_review_stats(
    reviews: DataFrame, key: str, count_col: str, mean_col: str
) -> DataFrame:
    """Compute the count and mean of strictly earlier reviews per key and timestamp. Hot keys are split across tasks."""
    per_timestamp = reviews.groupBy(key, "reviewed_at").agg(
        F.count("*").alias("n"), F.sum("stars").alias("stars")
    )
    totals = with_running_totals(
        per_timestamp,
        ["reviewed_at"],
        {"n_so_far": F.col("n"), "stars_so_far": F.col("stars")},
        [key],
    )
    prior_count = F.col("n_so_far") - F.col("n")
    prior_mean = F.coalesce(
        F.try_divide(F.col("stars_so_far") - F.col("stars"), prior_count),
        F.lit(NEUTRAL_STARS),
    )
    return totals.select(
        key, "reviewed_at", prior_count.alias(count_col), prior_mean.alias(mean_col)
    )


def compute_point_in_time_features(reviews: DataFrame) -> DataFrame:
    """Return one feature row per review with stars and a timestamp, using only strictly earlier reviews."""
    valid_reviews = reviews.select(
        "review_id", *PAIR_KEY, "stars", "reviewed_at"
    ).dropna(subset=["stars", "reviewed_at"])
    features = valid_reviews = materialize(valid_reviews.distinct())
    for key, stat_cols in _STAT_COLUMNS_BY_KEY.items():
        features = materialize(
            salted_lookup_join(
                features,
                _compute_prior_review_stats(valid_reviews, key, *stat_cols),
                [key, "reviewed_at"],
                ["review_id"],
            )
        )
    return features.selectExpr(
        "review_id",
        *PAIR_KEY,
        "stars AS label",
        "user_review_count",
        "user_avg_stars",
        "biz_review_count",
        "biz_stars",
        "user_avg_stars * biz_stars AS cross_stars",
        "user_review_count * biz_review_count AS cross_review_counts",
    )
