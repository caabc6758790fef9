"""Deduplicate the rating log to the latest rating per (user, business) pair and compute rating statistics.

The global mean and business means cover every row of the log, including superseded ratings. A user's mean and
history length, and a business's support, cover only the latest ratings.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starcast.functions.scoring import DEFAULT_GLOBAL_MEAN
from starcast.operators.numbering import PairIndexer
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize

HISTORY_LIMIT_RANGE = (64, 4096)
PAIRS_PER_RATING = 8


def get_latest_ratings(
    rating_log: DataFrame, order: str = "line_no", *extra_keys: str
) -> DataFrame:
    """Return the latest ``stars`` and ``order`` for each pair, with the count and sum of all its ratings."""
    return rating_log.groupBy(*PAIR_KEY, *extra_keys).agg(
        F.max_by("stars", order).alias("stars"),
        F.max(order).alias(order),
        F.count("*").alias("n_ratings"),
        F.sum("stars").alias("stars_sum"),
    )


def global_mean(rating_log: DataFrame) -> Column:
    """Return the mean rating of the whole log as a scalar subquery."""
    return rating_log.agg(
        F.coalesce(F.avg("stars"), F.lit(DEFAULT_GLOBAL_MEAN))
    ).scalar()


def mean_rating_agg() -> Column:
    """Return an aggregate expression for the mean rating from pre-aggregated ``stars_sum`` and ``n_ratings``."""
    return F.coalesce(
        F.sum("stars_sum") / F.sum("n_ratings"), F.lit(DEFAULT_GLOBAL_MEAN)
    )


def compute_user_stats(latest_ratings: DataFrame) -> DataFrame:
    """Compute each user's log row count, distinct business count (``history``) and mean of latest ratings."""
    return latest_ratings.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.count("*").alias("history"),
        F.avg("stars").alias("user_mean"),
    )


def business_stats(latest_ratings: DataFrame) -> DataFrame:
    """Compute each business's log row count, distinct rater count (``support``) and mean over all log rows."""
    return latest_ratings.groupBy("business_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.count("*").alias("support"),
        mean_rating_agg().alias("business_mean"),
    )


def _rating_total_aggs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_ratings", "stars_sum")]


def summarize_matrix(rating_log: DataFrame) -> DataFrame:
    """Return a one-row summary of the rating matrix's size, sparsity, skew and number of co-ratings."""
    users_and_businesses = get_latest_ratings(rating_log).groupingSets(
        [[key] for key in PAIR_KEY], *PAIR_KEY
    )
    is_user = F.col("business_id").isNull()
    history = F.when(is_user, F.col("n"))
    support = F.when(~is_user, F.col("n"))
    summary = users_and_businesses.agg(
        F.count("*").alias("n"), *_rating_total_aggs()
    ).agg(
        F.sum(F.when(is_user, F.col("n_ratings"))).alias("n_ratings"),
        F.sum(history).alias("n_pairs"),
        F.count(history).alias("n_users"),
        F.count(support).alias("n_businesses"),
        mean_rating_agg().alias("global_mean"),
        F.try_divide(
            F.sum(history), F.count(history).cast("double") * F.count(support)
        ).alias("density"),
        F.max(history).alias("max_history"),
        F.max(support).alias("max_support"),
        F.sum(F.shiftright(history * (history - 1), 1)).alias("n_co_ratings"),
    )
    return summary.fillna(0, [name for name in summary.columns if name != "density"])


@dataclass(frozen=True)
class RatingMatrix:
    """The latest ratings, for workloads that read them repeatedly. Derived tables are built on first use and reused.

    ``rows`` is a materialized result of ``get_latest_ratings`` or, if ``is_log`` is set, the raw rating log.
    ``is_numbered`` means that its ids are small non-negative integers. ``long_history`` overrides ``history_limit``,
    which affects the execution strategy but never the results.
    """

    rows: DataFrame
    long_history: int | None = None
    is_log: bool = False
    is_numbered: bool = False

    @classmethod
    def from_log(cls, rating_log: DataFrame, long_history: int | None = None) -> Self:
        """Build from a log of ``line_no``, ``user_id``, ``business_id`` and ``stars``, in which pairs may repeat."""
        return cls(
            rating_log.select("line_no", *PAIR_KEY, "stars"), long_history, is_log=True
        )

    @classmethod
    def from_logs(cls, *rating_logs: DataFrame) -> Self:
        """Build from logs with independent line numbers. Later logs take precedence over earlier ones."""
        ordered_logs = (
            rating_log.select(
                *PAIR_KEY,
                "stars",
                F.struct(F.lit(log_index).alias("log"), "line_no").alias("line_no")
            )
            for log_index, rating_log in enumerate(rating_logs)
        )
        return cls.from_log(reduce(DataFrame.union, ordered_logs))

    @classmethod
    def from_current(cls, ratings: DataFrame, long_history: int | None = None) -> Self:
        """Build from a materialized table that is already deduplicated to one rating per pair."""
        return cls(
            ratings.withColumns({"n_ratings": F.lit(1), "stars_sum": F.col("stars")}),
            long_history,
        )

    @cached_property
    def current(self) -> DataFrame:
        """The latest rating for each pair."""
        return (
            materialize(get_latest_ratings(self.rows).drop("line_no"))
            if self.is_log
            else self.rows
        )

    @cached_property
    def users(self) -> DataFrame:
        """``history`` and ``user_mean`` per user."""
        return compute_user_stats(self.current).drop("n_ratings")

    @cached_property
    def businesses(self) -> DataFrame:
        """``support`` and ``business_mean`` per business."""
        return business_stats(self.current).drop("n_ratings")

    @cached_property
    def numbers(self) -> PairIndexer:
        """The indexer that maps user and business ids to integer indices."""
        return PairIndexer() if self.is_numbered else PairIndexer.of_pairs(self.rows)

    @cached_property
    def numbered(self) -> Self:
        """This matrix with its ids replaced by the indices from ``numbers``."""
        if self.is_numbered:
            return self
        encoded = self.numbers.encode_own(self.rows)
        return replace(
            self,
            rows=encoded if self.is_log else materialize(encoded),
            is_numbered=True,
        )

    @property
    def business_span(self) -> int:
        """The exclusive upper bound on business indices. Valid only for an indexed matrix."""
        return self.totals.last_business + 1

    @cached_property
    def totals(self) -> Row:
        """The global mean and the statistics used to plan joins on user, computed in one pass."""
        max_business_id = F.max("business_id").alias("business_id")
        per_user = self.current.groupBy("user_id").agg(
            F.count("*").alias("history"), max_business_id, *_rating_total_aggs()
        )
        stats = per_user.agg(
            F.max("business_id").alias("last_business"),
            mean_rating_agg().alias("global_mean"),
            F.sum("history").alias("n_pairs"),
            F.max("history").alias("max_history"),
            F.sum(F.pow("history", 2)).alias("squared_histories"),
        )
        return stats.fillna(0).first()

    @property
    def global_mean(self) -> float:
        return self.totals.global_mean

    @property
    def history_limit(self) -> int:
        """The maximum history length worth self-joining. A longer one alone yields several times the matrix's rows.

        No history exceeds the limit if the full self-join yields no more pairs per rating than the minimum limit allows.
        """
        (min_limit, max_limit), totals = HISTORY_LIMIT_RANGE, self.totals
        full_join_limit = (
            totals.max_history
            if totals.squared_histories <= min_limit * totals.n_pairs
            else 0
        )
        return self.long_history or max(
            min_limit,
            full_join_limit,
            min(max_limit, math.isqrt(PAIRS_PER_RATING * totals.n_pairs)),
        )
