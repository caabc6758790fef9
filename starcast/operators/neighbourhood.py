"""Item-based collaborative filtering.

A user's rating of a business is predicted as the business's mean, adjusted by how far the user's ratings of
similar businesses deviate from those businesses' means. Pairs with an unseen user or business fall back to means.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.functions.numeric import clip
from starcast.functions.scoring import (
    FULL_CONFIDENCE_RATERS,
    adjusted_mean,
    cold_start_score,
    confidence,
)
from starcast.operators.joins import (
    fan_out_join,
    semi_join,
    narrow_lookup_join,
    estimate_task_count,
    tiled_join,
)
from starcast.operators.numbering import PAIR_INDEX_COLUMNS
from starcast.operators.ratings import RatingMatrix
from starcast.operators.similarity import (
    collect_user_histories,
    build_neighbour_weights,
    compute_indexed_similarities,
)
from starcast.sources.buckets import SMALL_BATCH_ROWS, BucketedTable
from starcast.sources.filesystem import read_text, write_text
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize

# A probe checks whether one business in a user's history is linked to the business being scored.
PROBES_PER_TASK = (100_000, 2_000_000)

# The bucketing and lookup key of each model table.
_TABLE_KEYS = {
    "ratings": "user_id",
    "users": "user_id",
    "businesses": "business_id",
    "links": "business_id",
}
_INDEX_COLUMNS = {"users": "user_no", "businesses": "business_no"}
_SCALAR_FIELDS = ("global_mean", "max_history", "history_limit", "business_span")
_LINK_VALUE_COLUMNS = ("n_common", "weight", "neighbour_mean")


def strategy() -> Column:
    """Return the name of the scoring strategy for a row of ``NeighbourhoodModel.with_baselines``."""
    is_known_user = F.col("user_mean").isNotNull()
    is_known_business = F.col("business_mean").isNotNull()
    return (
        F.when(is_known_user & is_known_business, "cf")
        .when(is_known_user, "new_business")
        .when(is_known_business, "new_user")
        .otherwise("both_new")
    )


def prediction(
    global_mean: Column | float,
    saturation: int = FULL_CONFIDENCE_RATERS,
    adjustment: Column | str = "adjustment",
) -> Column:
    """Score a row of ``NeighbourhoodModel.evidence`` using the first formula whose inputs are non-null."""
    cf_score = adjusted_mean(
        F.col("business_mean"),
        F.col("support"),
        F.coalesce(adjustment, F.lit(0.0)),
        saturation,
    )
    return F.coalesce(
        F.when(F.col("user_mean").isNotNull(), cf_score),
        cold_start_score(F.coalesce("user_mean", "business_mean"), global_mean),
        clip(F.lit(global_mean)),
    )


def weighted_deviation(weight: Column) -> Column:
    """Return an aggregate expression for the weighted mean of ``deviation``. Weights must be positive."""
    return F.sum(weight * F.col("deviation")) / F.sum(weight)


def _read_model_table(
    saved: Mapping[str, BucketedTable], name: str, near: DataFrame | None = None
) -> DataFrame:
    """Read a table of a saved model. If the model was saved without index columns, use the ids as indices."""
    df = saved[name].read(near)
    index_col = _INDEX_COLUMNS.get(name)
    return (
        df.withColumn(index_col, F.col(_TABLE_KEYS[name]))
        if index_col and index_col not in df.columns
        else df
    )


def _explode_histories(histories: DataFrame) -> DataFrame:
    """Explode ``collect_user_histories`` arrays into ``number`` and ``stars``, keeping rows without a history."""
    exploded = histories.selectExpr("*", "posexplode_outer(numbers) AS (place, number)")
    return exploded.withColumn("stars", F.expr("stars[place]")).drop("numbers", "place")


@dataclass(frozen=True)
class NeighbourhoodModel:
    """The latest ratings, user and business statistics, and weighted ``links`` between similar businesses.

    The id columns of ``ratings`` and ``links`` hold indices: ``users.user_no`` and ``businesses.business_no``.
    """

    ratings: DataFrame
    users: DataFrame
    businesses: DataFrame
    links: DataFrame
    global_mean: float
    max_history: int
    history_limit: int
    business_span: int | None = None
    saved: Mapping[str, BucketedTable] = field(default_factory=dict)

    @classmethod
    def fit(cls, matrix: RatingMatrix, target_pairs: DataFrame | None = None) -> Self:
        """Fit the model by linking similar businesses. Links not needed for ``target_pairs``, if given, may be omitted."""
        indexer = matrix.numbers
        indexed_matrix = matrix.numbered
        businesses = materialize(indexer.businesses.with_ids(indexed_matrix.businesses))
        neighbour_means = businesses.selectExpr(
            "business_no AS neighbour_id", "business_mean AS neighbour_mean"
        )
        weights = build_neighbour_weights(
            compute_indexed_similarities(matrix, target_pairs)
        ).drop("similarity")
        return cls(
            ratings=indexed_matrix.current.select(*PAIR_KEY, "stars"),
            users=materialize(indexer.users.with_ids(indexed_matrix.users)),
            businesses=businesses,
            links=materialize(
                narrow_lookup_join(weights, neighbour_means, "neighbour_id")
            ),
            global_mean=indexed_matrix.global_mean,
            max_history=indexed_matrix.totals.max_history,
            history_limit=indexed_matrix.history_limit,
            business_span=indexed_matrix.business_span,
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory that ``load`` can read."""
        for name, key in _TABLE_KEYS.items():
            BucketedTable.write(getattr(self, name), f"{path}/{name}", key)
        metadata = {name: getattr(self, name) for name in _SCALAR_FIELDS}
        write_text(self.links.sparkSession, f"{path}/model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = {
            name: BucketedTable.open(spark, f"{path}/{name}") for name in _TABLE_KEYS
        }
        tables = {name: _read_model_table(saved, name) for name in _TABLE_KEYS}
        return cls(
            **tables, **json.loads(read_text(spark, f"{path}/model.json")), saved=saved
        )

    def narrowed_to(self, pairs: DataFrame) -> Self:
        """Prune a loaded model to the rows that a small batch needs, reading only the matching buckets."""
        if pairs.count() > SMALL_BATCH_ROWS:
            return self

        def read_pruned(name: str, near: DataFrame) -> DataFrame:
            return semi_join(
                _read_model_table(self.saved, name, near), near, _TABLE_KEYS[name]
            )

        users = read_pruned("users", pairs)
        businesses = read_pruned("businesses", pairs)
        ratings = materialize(
            read_pruned("ratings", users.selectExpr("user_no AS user_id"))
        )
        links = read_pruned(
            "links", businesses.selectExpr("business_no AS business_id")
        )
        return replace(
            self, ratings=ratings, users=users, businesses=businesses, links=links
        )

    def neighbours(self, pairs: DataFrame) -> DataFrame:
        """For each distinct pair, return the businesses its user rated that are linked to its business, as indices.

        This is the intersection of the user's history and the business's links. When there are long histories,
        each pair scans the shorter of the two lists and probes the other.
        """
        return self.neighbours_by_number(self.with_baselines(pairs.select(*PAIR_KEY)))

    def neighbours_by_number(self, indexed_pairs: DataFrame) -> DataFrame:
        """Like ``neighbours``, but takes the output of ``with_baselines``."""
        pairs = materialize(
            indexed_pairs.select(*PAIR_INDEX_COLUMNS, "history")
            .dropna()
            .toDF(*PAIR_KEY, "history")
            .distinct()
        )
        neighbour_ratings = self.ratings.withColumnRenamed(
            "business_id", "neighbour_id"
        )

        def join_via_history(subset: DataFrame) -> DataFrame:
            candidates = fan_out_join(
                subset, neighbour_ratings, "user_id", self.max_history
            )
            link_keys = ["business_id", "neighbour_id"]
            if self.business_span is None:
                return narrow_lookup_join(candidates, self.links, link_keys, "inner")
            link_no = F.col("business_id") * self.business_span + F.col("neighbour_id")
            probes = candidates.withColumn("link_no", link_no).drop(*link_keys)
            links = self.links.withColumn("link_no", link_no)
            return narrow_lookup_join(probes, links, "link_no", "inner").drop("link_no")

        def join_via_links(subset: DataFrame) -> DataFrame:
            return narrow_lookup_join(
                tiled_join(subset, self.links, "business_id"),
                neighbour_ratings,
                ["user_id", "neighbour_id"],
                "inner",
            )

        if self.max_history <= self.history_limit:
            n_probes = pairs.agg(F.sum("history")).first()[0] or 0
            use_arrays = self.business_span is not None and n_probes > min(
                PROBES_PER_TASK
            )
            matches = (
                self._by_lists(pairs, n_probes)
                if use_arrays
                else join_via_history(pairs.select(*PAIR_KEY))
            )
        else:
            degrees = self.links.groupBy("business_id").agg(
                F.count("*").alias("n_links")
            )
            with_degrees = narrow_lookup_join(pairs, degrees, "business_id", "inner")
            routed = materialize(
                with_degrees.selectExpr(*PAIR_KEY, "n_links < history AS fewer_links")
            )
            matches = join_via_history(
                routed.filter("NOT fewer_links").select(*PAIR_KEY)
            ).unionByName(
                join_via_links(routed.filter("fewer_links").select(*PAIR_KEY))
            )
        matches = matches.withColumnsRenamed(
            dict(zip(PAIR_KEY, PAIR_INDEX_COLUMNS, strict=True))
        )
        return matches.selectExpr(
            *PAIR_INDEX_COLUMNS,
            "neighbour_id AS neighbour_no",
            "n_common",
            "weight",
            "stars - neighbour_mean AS deviation",
        )

    def _by_lists(self, pairs: DataFrame, n_probes: int) -> DataFrame:
        """Shuffle each pair's short user history as arrays, co-partitioned with the links by business, and match them.

        A hot business, whose histories would overload a task, has its probes exploded before the shuffle instead.
        There are never more hot businesses than tasks.
        """
        n_tasks = estimate_task_count(
            pairs.sparkSession, n_probes + self.links.count(), PROBES_PER_TASK
        )
        probe_counts = pairs.groupBy("business_id").agg(F.sum("history").alias("load"))
        hot_businesses = probe_counts.filter(
            F.col("load") > n_probes / n_tasks
        ).collect()
        is_hot = F.col("business_id").isin([row.business_id for row in hot_businesses])
        histories = collect_user_histories(
            self.ratings.repartition(n_tasks, "user_id"), self.business_span
        )
        pair_histories = narrow_lookup_join(
            pairs.select(*PAIR_KEY), histories, "user_id", "inner"
        )
        link_keys = ["neighbour_id", "business_id"]
        columns = [*PAIR_KEY, "neighbour_id", "stars", *_LINK_VALUE_COLUMNS]

        histories_and_links = pair_histories.unionByName(
            self.links, allowMissingColumns=True
        ).filter(~is_hot)
        exploded = _explode_histories(
            histories_and_links.repartition(n_tasks, "business_id")
        )
        exploded = exploded.withColumn(
            "neighbour_id", F.coalesce("number", "neighbour_id")
        )
        linked = exploded.withColumns(
            {
                name: F.max(name).over(Window.partitionBy(*link_keys))
                for name in _LINK_VALUE_COLUMNS
            }
        )
        hot_probes = _explode_histories(pair_histories.filter(is_hot)).withColumn(
            "neighbour_id", F.col("number").cast("long")
        )
        hot_matches = narrow_lookup_join(
            hot_probes, self.links.filter(is_hot), link_keys, "inner"
        )
        return (
            linked.dropna(subset=["user_id", "weight"])
            .select(*columns)
            .union(hot_matches.select(*columns))
        )

    def with_baselines(self, rows: DataFrame) -> DataFrame:
        """Add ``history``, ``user_mean``, ``support``, ``business_mean`` and both indices, null for unseen ids."""
        return narrow_lookup_join(
            narrow_lookup_join(rows, self.users, "user_id"),
            self.businesses,
            "business_id",
        )

    def evidence(self, rows: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add the baselines and the neighbour ``adjustment``, which is null for pairs without neighbours.

        The rows are materialized, which prevents column pruning. Use ``keep`` to list the input columns to retain.
        """
        unused_columns = [
            name for name in rows.columns if keep is not None and name not in keep
        ]
        adjustment = weighted_deviation(F.col("weight")).alias("adjustment")
        rows = materialize(self.with_baselines(rows).drop(*unused_columns))
        adjustments = (
            self.neighbours_by_number(rows).groupBy(*PAIR_INDEX_COLUMNS).agg(adjustment)
        )
        return narrow_lookup_join(rows, adjustments, PAIR_INDEX_COLUMNS).drop(
            *PAIR_INDEX_COLUMNS
        )

    def predict(
        self,
        rows: DataFrame,
        name: str = "prediction",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``strategy`` and the predicted rating to each row. Duplicate pairs are computed only once."""
        keep = rows.columns if keep is None else keep
        return self.evidence(rows, keep).select(
            *keep,
            strategy().alias("strategy"),
            prediction(self.global_mean).alias(name),
        )

    def explain(self, pairs: DataFrame) -> DataFrame:
        """Return each neighbour's ``contribution``, in stars, to the prediction's offset from the business mean."""
        neighbours = materialize(self.neighbours(pairs))
        total_weights = neighbours.groupBy(*PAIR_INDEX_COLUMNS).agg(
            F.sum("weight").alias("total_weight")
        )
        scales = narrow_lookup_join(
            narrow_lookup_join(total_weights, self.businesses, "business_no"),
            self.users,
            "user_no",
        ).select(
            *PAIR_INDEX_COLUMNS,
            *PAIR_KEY,
            (confidence(F.col("support")) / F.col("total_weight")).alias("scale"),
        )
        # After ``narrowed_to``, ``self.businesses`` may not include the neighbours, so read the full table.
        all_businesses = (
            _read_model_table(self.saved, "businesses")
            if self.saved
            else self.businesses
        )
        neighbour_ids = all_businesses.selectExpr(
            "business_no AS neighbour_no", "business_id AS neighbour_id"
        )
        return narrow_lookup_join(
            narrow_lookup_join(neighbours, neighbour_ids, "neighbour_no"),
            scales,
            PAIR_INDEX_COLUMNS,
        ).selectExpr(
            *PAIR_KEY,
            "neighbour_id",
            "n_common",
            "weight",
            "deviation",
            "scale * weight * deviation AS contribution",
        )


def predict_ratings(
    rating_log: DataFrame,
    rows: DataFrame,
    name: str = "prediction",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Fit a model on ``rating_log``, limited to the links that ``rows`` need, and score them."""
    return NeighbourhoodModel.fit(RatingMatrix.from_log(rating_log), rows).predict(
        rows, name, keep
    )
