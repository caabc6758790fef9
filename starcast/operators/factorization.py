"""User and business bias models, and matrix factorization with alternating least squares (ALS)."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numeric import clip
from starcast.operators import neighbourhood
from starcast.operators.als import Factors
from starcast.operators.joins import narrow_lookup_join
from starcast.operators.numbering import PairIndexer
from starcast.operators.ratings import RatingMatrix
from starcast.operators.recommend import LIST_LENGTH
from starcast.operators.vector_search import VectorIndex, dot, normalize_vectors
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize

SWEEPS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class BiasModel:
    """Baseline model that predicts stars as the global mean plus a user bias and a business bias."""

    users: DataFrame
    businesses: DataFrame
    global_mean: float

    @classmethod
    def fit(cls, matrix: RatingMatrix, sweeps: int = 10, damping: float = 5) -> Self:
        """Fit the biases as mean residuals shrunk towards 0. Each sweep updates businesses, then users.

        Several sweeps share one query plan between checkpoints, so Spark can reuse the two shuffles of the ratings.
        """
        centred = matrix.current.select(
            *PAIR_KEY, (F.col("stars") - matrix.global_mean).alias("residual")
        )

        def fit_biases(key: str, fixed_biases: DataFrame | None) -> DataFrame:
            if fixed_biases is None:
                df = centred.withColumn("bias", F.lit(0.0))
            else:
                df = narrow_lookup_join(centred, fixed_biases, fixed_biases.columns[0])
            bias = F.sum(F.col("residual") - F.col("bias")) / (F.count("*") + damping)
            return df.groupBy(key).agg(bias.alias("bias"))

        business_biases = fit_biases("business_id", None)
        for remaining in reversed(range(sweeps - 1)):
            business_biases = fit_biases(
                "business_id", fit_biases("user_id", business_biases)
            )
            if remaining % SWEEPS_PER_CHECKPOINT == 0:
                business_biases = materialize(business_biases)
        user_biases = materialize(
            fit_biases("user_id", business_biases).toDF("user_id", "user_bias")
        )
        return cls(
            user_biases,
            business_biases.toDF("business_id", "business_bias"),
            matrix.global_mean,
        )

    def with_offsets(self, df: DataFrame) -> DataFrame:
        """Add ``user_bias`` and ``business_bias``, defaulting to 0 for unseen IDs."""
        joined = narrow_lookup_join(
            narrow_lookup_join(df, self.users, "user_id"),
            self.businesses,
            "business_id",
        )
        bias_cols = ["user_bias", "business_bias"]
        return joined.select(*df.columns, *bias_cols).fillna(0.0, bias_cols)

    def baseline(self) -> Column:
        """Return the unclipped prediction expression. Requires the columns added by ``with_offsets``."""
        return self.global_mean + F.col("user_bias") + F.col("business_bias")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add both biases and the clipped ``prediction`` to each row."""
        return self.with_offsets(df).withColumn("prediction", clip(self.baseline()))


def predict_with_factorization(
    matrix: RatingMatrix, df: DataFrame, rank: int = 8, regularization: float = 0.3
) -> DataFrame:
    """Predict stars from biases plus ALS factors fitted to the residuals. Unseen IDs use the neighbourhood fallbacks."""
    indexer = matrix.numbers
    indexed_matrix = matrix.numbered
    bias_model = BiasModel.fit(indexed_matrix, sweeps=3)
    residual = F.col("stars") - bias_model.baseline()
    residuals = bias_model.with_offsets(indexed_matrix.current).select(
        *PAIR_KEY, residual.alias("value")
    )
    factors = Factors.fit(residuals, rank=rank, regParam=regularization, maxIter=10)

    scored = df
    for id_indexer, vectors, biases, stats in (
        (indexer.users, factors.users, bias_model.users, indexed_matrix.users),
        (
            indexer.businesses,
            factors.businesses,
            bias_model.businesses,
            indexed_matrix.businesses,
        ),
    ):
        key = id_indexer.key
        lookup_df = stats.join(biases, key, "left").join(
            vectors.toDF(key, f"_{key}_vector"), key, "left"
        )
        scored = narrow_lookup_join(scored, id_indexer.decode(lookup_df), key)
    scored = scored.fillna(0.0, ["user_bias", "business_bias"])
    scored = scored.withColumn(
        "affinity", dot("_user_id_vector", "_business_id_vector")
    )
    affinity = F.col("affinity")
    fallback = neighbourhood.prediction(
        indexed_matrix.global_mean, adjustment=F.lit(0.0)
    )
    return scored.select(
        *df.columns,
        F.when(affinity.isNotNull(), "factors")
        .otherwise(neighbourhood.strategy())
        .alias("strategy"),
        F.coalesce(clip(bias_model.baseline() + affinity), fallback).alias(
            "prediction"
        ),
    )


def find_embedding_neighbours(matrix: RatingMatrix, k: int = LIST_LENGTH) -> DataFrame:
    """Return each business's ``embedding`` and its ``k`` nearest neighbours by cosine similarity, nearest first."""
    factors = Factors.fit_preferences(
        matrix.numbered.current.select(*PAIR_KEY, F.col("stars").alias("value"))
    )
    embeddings = materialize(matrix.numbers.businesses.decode(factors.businesses))
    unit_vectors = normalize_vectors(embeddings)
    self_matches = embeddings.select(
        F.col("business_id").alias("query_id"), "business_id"
    )
    nearest = VectorIndex.build(unit_vectors).search(
        unit_vectors.toDF("query_id", "vector"), self_matches, k
    )
    neighbour_lists = nearest.groupBy(F.col("query_id").alias("business_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank_no", "business_id")))[
            "business_id"
        ].alias("neighbour_ids")
    )
    return (
        matrix.numbers.businesses.decode(matrix.numbered.businesses)
        .join(embeddings, "business_id")
        .join(neighbour_lists, "business_id", "left")
        .select(
            "business_id",
            "support",
            F.col("vector").cast("array<double>").alias("embedding"),
            F.coalesce("neighbour_ids", F.array()).alias("neighbour_ids"),
        )
    )


def _with_popularity(factors: Factors, visits: DataFrame) -> Factors:
    """Append a popularity dimension that adds the fraction of users who visited the business to each score.

    Factorization dedicates a latent dimension to a business that most users visit, and so learns that the
    remaining users never will. In practice it is the most likely next visit for most of them.
    """
    popularity = visits.groupBy("business_id").agg(
        F.try_divide(F.count("*"), F.lit(factors.users.count())).alias("share")
    )
    businesses = factors.businesses.join(popularity, "business_id")
    return Factors(
        factors.users.selectExpr("user_id", "array_append(vector, float(1)) AS vector"),
        materialize(
            businesses.selectExpr(
                "business_id", "array_append(vector, float(share)) AS vector"
            )
        ),
    )


def recommend_from_visits(reviews: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Recommend ``k`` unvisited businesses per user, treating reviews as implicit feedback and ignoring stars."""
    visits = materialize(
        reviews.groupBy(*PAIR_KEY).agg(F.count_distinct("review_id").alias("n_visits"))
    )
    indexer = PairIndexer.of_pairs(visits)
    visits = materialize(indexer.encode(visits))
    factors = Factors.fit_preferences(
        visits.select(*PAIR_KEY, F.log2(F.col("n_visits") + 1).alias("value"))
    )
    factors = _with_popularity(factors, visits)
    recommendations = VectorIndex.build(factors.businesses).search(
        factors.users.toDF("query_id", "vector"),
        visits.select(*PAIR_KEY).toDF("query_id", "business_id"),
        k,
    )
    return indexer.decode(
        recommendations.select(
            F.col("query_id").alias("user_id"), "rank_no", "business_id", "score"
        )
    )
