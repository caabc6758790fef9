"""Queries for bias and latent factor models, which train on ratings alone without engineered features."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.factorization import (
    BiasModel,
    find_embedding_neighbours,
    predict_with_factorization,
)
from starcast.plans.ratings import rating_matrix
from starcast.sources.tables import TableReader


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from regularized user and business biases, as a baseline for more complex models."""
    pairs = TableReader(spark, data_dir).read("test_pairs").drop("stars")
    return BiasModel.fit(rating_matrix(spark, data_dir)).predict(pairs)


def factor_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from user and business latent factors, with the standard cold-start fallbacks."""
    pairs = TableReader(spark, data_dir).read("test_pairs").drop("stars")
    return predict_with_factorization(rating_matrix(spark, data_dir), pairs)


def business_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 16-dimensional embedding and ten nearest neighbours for candidate retrieval."""
    return find_embedding_neighbours(rating_matrix(spark, data_dir))
