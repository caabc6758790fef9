"""Streaming jobs for reviews. Late and duplicate reviews can arrive with unbounded delay, so no watermark is used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import semi_join
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.sources.commits import KeyedTable
from starcast.sources.json_lines import check_review_lines
from starcast.sources.schemas import PAIR_KEY
from starcast.streaming.runner import StreamJob, deduplicate_stream


def track_review_months(reviews_df: DataFrame, path: str) -> StreamJob:
    """Maintain review counts and mean stars per business and month. Late reviews update their event-time month."""
    month_start = F.trunc(F.col("reviewed_at").cast("date"), "month").alias(
        "month_start"
    )
    dated_df = reviews_df.filter(F.col("reviewed_at").isNotNull()).select(
        "review_id", "business_id", month_start, "stars"
    )
    keys = ["business_id", "month_start"]
    monthly_stats_df = (
        deduplicate_stream(dated_df, ["review_id"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_reviews"),
            F.count("stars").alias("n_labelled"),
            F.avg("stars").alias("mean_stars"),
        )
    )
    table = KeyedTable(reviews_df.sparkSession, f"{path}/review_months", keys)
    return StreamJob(monthly_stats_df, path, table.upsert, table.read)


def monitor_errors(
    lines_df: DataFrame, model: NeighbourhoodModel, path: str
) -> StreamJob:
    """Maintain the model's error metrics per review date from raw review lines. Skip invalid or incomplete lines."""
    valid_df = (
        check_review_lines(lines_df)
        .filter("is_good")
        .dropna(subset=["stars", "reviewed_at"])
    )
    digest = F.unhex(F.sha2("raw_line", 256))
    review_day = F.col("reviewed_at").cast("date")
    reviews_df = valid_df.select(
        digest.alias("digest"), *PAIR_KEY, "stars", review_day.alias("review_day")
    )
    daily_errors = KeyedTable(
        lines_df.sparkSession, f"{path}/daily_errors", ["review_day"]
    )
    error = F.col("prediction") - F.col("stars")
    sum_terms = {
        "n_reviews": F.lit(1),
        "n_cold": (F.col("strategy") != "cf").cast("int"),
        "error_sum": error,
        "squared_error_sum": error * error,
    }

    def store_batch(batch_df: DataFrame, label: str) -> None:
        scored_df = model.narrowed_to(batch_df).predict(batch_df)
        terms_df = scored_df.select(
            "review_day", *[term.alias(name) for name, term in sum_terms.items()]
        )
        if daily_errors.exists:
            terms_df = terms_df.unionByName(
                semi_join(daily_errors.read(), batch_df, "review_day").select(
                    *terms_df.columns
                )
            )
        totals_df = terms_df.groupBy("review_day").agg(
            *[F.sum(name).alias(name) for name in sum_terms]
        )
        n_reviews = F.col("n_reviews")
        metrics = {
            "rmse": F.sqrt(F.col("squared_error_sum") / n_reviews),
            "bias": F.col("error_sum") / n_reviews,
        }
        daily_errors.upsert(totals_df.withColumns(metrics), label)

    return StreamJob(
        deduplicate_stream(reviews_df, ["digest"]).drop("digest"),
        path,
        store_batch,
        lambda: daily_errors.read().drop("error_sum", "squared_error_sum"),
    )
