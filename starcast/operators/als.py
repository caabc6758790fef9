"""User and business embeddings from MLlib's alternating least squares, with support for string ids and skewed data.

ALS processes all pairs of an id in a single task, so each hot id is salted into several shards, each holding a random
subset of its pairs. After fitting, a single vector is solved for over all of the id's pairs, using distributed partial
sums. The vectors of its neighbors, which were fitted against the shards, are then recomputed.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starcast.functions.matrices import matrix_to_arrow, arrow_to_matrix
from starcast.operators.graphs import compute_degrees
from starcast.operators.joins import (
    deterministic_task_count,
    semi_join,
    narrow_lookup_join,
    lookup_join,
)
from starcast.operators.ordering import upsert_rows, with_running_totals
from starcast.operators.vector_search import SEED, dot
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize

PAIRS_PER_BLOCK = (50_000, 10_000_000)
# Each iteration shuffles a vector to every block that holds one of its pairs, so fill blocks before adding more.
TARGET_BLOCKS = 8
PAIRS_PER_SHARD = 1_000_000
EMBEDDING_DIM = 16


@dataclass(frozen=True)
class Factors:
    """Materialized latent factors, with one ``vector`` per user and per business."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls,
        interactions: DataFrame,
        pairs_per_shard: int = PAIRS_PER_SHARD,
        **als_params: object,
    ) -> Self:
        """Fit factors to one ``value`` per pair. ``als_params`` are passed to ``pyspark.ml.recommendation.ALS``."""
        interactions = materialize(interactions)
        n_pairs = interactions.count()
        if not n_pairs:
            return cls(
                *(
                    interactions.select(
                        key, F.lit(None).cast("array<float>").alias("vector")
                    )
                    for key in PAIR_KEY
                )
            )

        shards = _assign_shard_ids(interactions, pairs_per_shard)
        indexed = interactions
        for key, ids in shards.items():
            indexed = _with_shard_id(indexed, ids, key)

        als = ALS(
            userCol="user_id_no",
            itemCol="business_id_no",
            ratingCol="value",
            seed=SEED,
            **als_params,
        )
        model = als.setNumBlocks(
            deterministic_task_count(n_pairs, PAIRS_PER_BLOCK, TARGET_BLOCKS)
        ).fit(indexed)
        vectors = {
            key: materialize(
                shards[key]
                .join(factors.toDF("last_no", "vector"), "last_no")
                .select(key, "vector")
            )
            for key, factors in (
                ("user_id", model.userFactors),
                ("business_id", model.itemFactors),
            )
        }

        def refit_vectors(key: str, partner_key: str, ids: DataFrame) -> None:
            shard_counts = semi_join(shards[key], ids, key).select(key, "n_shards")
            solved = _solve(
                materialize(
                    narrow_lookup_join(interactions, shard_counts, key, "inner")
                ),
                key,
                vectors[partner_key],
                als,
            )
            vectors[key] = materialize(
                upsert_rows(vectors[key], materialize(solved), [key])
            )

        for key, partner_key in (PAIR_KEY, PAIR_KEY[::-1]):
            hot_ids = shards[key].filter(F.col("n_shards") > 1)
            if n_pairs > pairs_per_shard and not hot_ids.isEmpty():
                refit_vectors(key, partner_key, hot_ids)
                refit_vectors(partner_key, key, semi_join(interactions, hot_ids, key))
        return cls(vectors["user_id"], vectors["business_id"])

    @classmethod
    def fit_preferences(cls, interactions: DataFrame) -> Self:
        """Fit implicit-feedback ALS, where ``value`` sets each pair's confidence (Hu, Koren and Volinsky, 2008)."""
        return cls.fit(
            interactions,
            implicitPrefs=True,
            rank=EMBEDDING_DIM,
            alpha=5.0,
            regParam=0.1,
            maxIter=10,
        )

    def with_affinity(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the dot product of the user and business vectors, or null if either id was not seen in training."""
        joined = lookup_join(rows, self.users.toDF("user_id", "_user"), "user_id")
        joined = lookup_join(
            joined, self.businesses.toDF("business_id", "_business"), "business_id"
        )
        return joined.select(*rows.columns, dot("_user", "_business").alias(name))


def _assign_shard_ids(pairs: DataFrame, pairs_per_shard: int) -> dict[str, DataFrame]:
    """Assign each user and each business ``n_shards`` consecutive integer ids, ending at ``last_no``.

    ALS rejects ids that do not fit in 32 bits, and 32-bit hashes would collide.
    """
    shard_counts = compute_degrees(pairs, "n").withColumn(
        "n_shards", F.ceil(F.col("n") / pairs_per_shard)
    )
    ids = materialize(
        with_running_totals(
            shard_counts, ["entity_id"], {"last_no": F.col("n_shards")}, ["entity_kind"]
        )
    )
    return {
        f"{kind}_id": ids.filter(ids.entity_kind == kind).selectExpr(
            f"entity_id AS {kind}_id", "n_shards", "last_no"
        )
        for kind in ("user", "business")
    }


def _with_shard_id(pairs: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Add each pair's shard id. The join is skipped if every id is unsharded and already equals its shard id."""
    is_integral = isinstance(pairs.schema[key].dataType, IntegralType)
    if (
        is_integral
        and ids.filter(f"n_shards > 1 OR last_no IS DISTINCT FROM {key}").isEmpty()
    ):
        return pairs.withColumn(f"{key}_no", F.col(key))
    shard_id = F.col("last_no") - F.pmod(
        F.xxhash64(F.lit(key), *PAIR_KEY), F.col("n_shards")
    )
    return (
        narrow_lookup_join(pairs, ids, key)
        .withColumn(f"{key}_no", shard_id)
        .drop("last_no", "n_shards")
    )


def _normal_equations(weight: Column | float, target: Column | float) -> Column:
    """Aggregate the augmented matrix ``[sum(weight * v vᵀ) | sum(target * v)]``, flattened in row-major order."""
    vector = F.col("vector").cast("array<double>")
    rows = F.transform(
        vector,
        lambda x: F.concat(
            F.transform(vector, lambda y: weight * x * y), F.array(target * x)
        ),
    )
    return vector_to_array(Summarizer.sum(array_to_vector(F.flatten(rows))))


def _solve(pairs: DataFrame, key: str, partners: DataFrame, als: ALS) -> DataFrame:
    """Solve for the ``vector`` per ``key`` that minimizes the ``als`` loss, holding the ``partners`` vectors fixed.

    An id's normal equations are much larger than a vector, so only ids with ``n_shards`` above 1 use map-side
    aggregation. For the rest, the partner vectors are shuffled first and aggregated afterwards.
    """
    rank = als.getRank()
    reg_param = als.getRegParam()
    value = F.col("value")
    if als.getImplicitPrefs():
        observed_term = _normal_equations(
            als.getAlpha() * value, 1 + als.getAlpha() * value
        )
        gram_term = np.array(partners.agg(_normal_equations(1.0, 0.0)).first()[0])
    else:
        observed_term, gram_term = _normal_equations(1.0, value), 0.0

    @F.arrow_udf("array<float>")
    def solve_ridge(sums: pa.Array, n_pairs: pa.Array) -> pa.Array:
        lhs, rhs = np.split(
            (arrow_to_matrix(sums) + gram_term).reshape(-1, rank, rank + 1),
            [rank],
            axis=2,
        )
        ridge = reg_param * n_pairs.to_numpy()[:, None, None] * np.eye(rank)
        return matrix_to_arrow(
            np.linalg.solve(lhs + ridge, rhs)[:, :, 0].astype(np.float32)
        )

    joined = narrow_lookup_join(pairs, partners, partners.columns[0])
    is_sharded = F.col("n_shards") > 1
    unsharded, sharded = (
        rows.groupBy(key).agg(
            observed_term.alias("sums"), F.count("*").alias("n_pairs")
        )
        for rows in (
            joined.filter(~is_sharded).repartition(key),
            joined.filter(is_sharded),
        )
    )
    return unsharded.union(sharded).select(
        key, solve_ridge("sums", "n_pairs").alias("vector")
    )
