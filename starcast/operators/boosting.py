"""Distributed training and scoring of MLlib gradient-boosted regression trees on pair features."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.entities import AS_OF_YEAR, Vocabulary
from starcast.operators.features import FeatureStore, select_labelled_pairs
from starcast.operators.joins import deterministic_task_count, semi_join
from starcast.operators.numbering import PairIndexer
from starcast.sources.buckets import SMALL_BATCH_ROWS, BucketedTable
from starcast.sources.filesystem import read_text, write_text
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import checkpoint, materialize, new_scratch_path
from starcast.sources.tables import InputSource

EXAMPLES_PER_TASK = (20_000, 1_000_000)
# Each task adds launch overhead and a histogram shuffle per tree level, so prefer larger partitions to more tasks.
TARGET_TASKS = 12
# Each fit caches its own binned copy of the examples. A copy that spills to disk is re-read for every tree level.
CACHED_EXAMPLES_PER_CORE = 500_000
_FEATURE_TABLES = {"users": "user_id", "businesses": "business_id"}


@dataclass(frozen=True)
class TreeSettings:
    """GBT hyperparameters. MLlib has no leaf penalties, so ``min_leaf_examples`` provides regularization instead.

    A nonzero ``held_out_percent`` reserves that percentage of pairs for validation and enables early stopping:
    training ends before the first tree that does not reduce the validation error.
    """

    n_trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.1
    row_share: float = 0.9
    feature_share: float = 0.6
    min_leaf_examples: int = 10
    seed: int = 42
    held_out_percent: int = 0

    def is_held_out(self) -> Column:
        """Return a predicate that is true for ``TrainingExamples`` rows in the validation set."""
        return F.col("percentile") < self.held_out_percent

    def estimator(self) -> GBTRegressor:
        # MLlib fits each tree to twice the residual, so halve the learning rate to get the step size.
        return GBTRegressor(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_examples,
            seed=self.seed,
            weightCol="weight",
        )


FULL_MODEL_SETTINGS = TreeSettings()
SMALL_MODEL_SETTINGS = TreeSettings(n_trees=20)
EARLY_STOPPING_SETTINGS = TreeSettings(held_out_percent=15)


@dataclass(frozen=True)
class TrainingExamples:
    """Checkpointed training data with a ``features`` vector, ``label`` and ``weight``, representing ``n_rows`` input rows.

    The ``percentile`` column is a hash bucket (0 to 99) of the pair key, used for the validation split.
    """

    rows: DataFrame
    n_rows: int

    @classmethod
    def build(cls, store: FeatureStore, ratings: DataFrame) -> Self:
        """Aggregate duplicate ratings into weighted examples, which preserves the loss and avoids hot keys.

        Partitioning and row order depend only on the data, so seeded sampling is reproducible on any cluster.
        Checkpointing truncates the lineage, keeping the joins out of the thousands of small jobs that training runs.
        """
        weighted_pairs = materialize(
            select_labelled_pairs(ratings)
            .groupBy(*PAIR_KEY, "label")
            .agg(F.count("*").alias("weight"))
        )
        n_rows, n_examples = weighted_pairs.agg(F.sum("weight"), F.count("*")).first()
        n_partitions = deterministic_task_count(
            n_examples, EXAMPLES_PER_TASK, TARGET_TASKS
        )
        sorted_df = (
            store.attach_array(weighted_pairs)
            .repartition(n_partitions, *PAIR_KEY)
            .sortWithinPartitions(*PAIR_KEY, "label")
        )
        percentile = F.pmod(F.xxhash64(*PAIR_KEY), F.lit(100)).alias("percentile")
        examples_df = sorted_df.select(
            array_to_vector("features").alias("features"), "label", "weight", percentile
        )
        return cls(checkpoint(examples_df), n_rows or 0)

    def held_out(self, settings: TreeSettings) -> Self:
        """Return the validation set for the given settings."""
        validation_df = self.rows.filter(settings.is_held_out())
        return replace(
            self,
            rows=validation_df,
            n_rows=validation_df.agg(F.sum("weight")).first()[0] or 0,
        )

    def with_features(self, indices: Sequence[int]) -> Self:
        """Return the examples with only the features at ``indices``."""
        slicer = VectorSlicer(
            inputCol="all_features", outputCol="features", indices=list(indices)
        )
        return replace(
            self,
            rows=slicer.transform(
                self.rows.withColumnRenamed("features", "all_features")
            ),
        )

    def fit(self, settings: TreeSettings) -> GBTRegressionModel:
        n_held_out = self.held_out(settings).n_rows if settings.held_out_percent else 0
        if self.n_rows == n_held_out:
            raise ValueError("There are no rows with stars to train on.")
        if not n_held_out:
            return settings.estimator().fit(self.rows)
        estimator = settings.estimator().setParams(
            validationIndicatorCol="held_out", validationTol=0.0
        )
        return estimator.fit(self.rows.withColumn("held_out", settings.is_held_out()))

    def rmse_by_tree(self, model: GBTRegressionModel) -> list[float | None]:
        """Compute the RMSE after each boosting iteration in a single pass."""
        if not self.n_rows:
            return [None] * model.getNumTrees
        return [mse**0.5 for mse in model.evaluateEachIteration(self.rows, "squared")]

    def rmse_by_model(self, models: Sequence[GBTRegressionModel]) -> list[float | None]:
        """Compute the RMSE of each model in a single pass."""
        df = self.rows
        weight = F.col("weight")
        rmse_exprs = []
        for i, model in enumerate(models):
            df = model.transform(df, {model.predictionCol: f"_score_{i}"})
            error = F.col(f"_score_{i}") - F.col("label")
            rmse_exprs.append(F.sqrt(F.sum(weight * error * error) / F.sum(weight)))
        return list(df.agg(*rmse_exprs).first())


def max_concurrent_fits(spark: SparkSession, n_examples: int) -> int:
    """Return how many models can train concurrently on ``n_examples`` each within the cache budget."""
    return max(
        1,
        CACHED_EXAMPLES_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(1, n_examples),
    )


def extract_tree_nodes(spark: SparkSession, model: GBTRegressionModel) -> DataFrame:
    """Return all tree nodes with their ``tree_no`` and ``tree_weight``. MLlib only exposes them in the saved model."""
    path = new_scratch_path(spark, "trees")
    model.save(path)
    weights = (
        spark.read.parquet(f"{path}/treesMetadata")
        .toDF("tree_no", "metadata", "tree_weight")
        .drop("metadata")
    )
    return (
        spark.read.parquet(f"{path}/data")
        .selectExpr("treeID AS tree_no", "nodeData.*")
        .join(weights, "tree_no")
    )


def apply_trees(model: GBTRegressionModel, df: DataFrame, output_col: str) -> DataFrame:
    """Score the ``features`` array column and add the prediction as ``output_col``."""
    vectorized_df = df.withColumn("_vector", array_to_vector("features"))
    return model.transform(
        vectorized_df, {model.featuresCol: "_vector", model.predictionCol: output_col}
    ).drop("_vector")


@dataclass(frozen=True)
class BoostedModel:
    """A trained GBT model and the feature store that builds its input for each (user, business) pair."""

    trees: GBTRegressionModel
    store: FeatureStore
    saved: Mapping[str, BucketedTable] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        inputs: InputSource,
        settings: TreeSettings = FULL_MODEL_SETTINGS,
        as_of_year: int = AS_OF_YEAR,
    ) -> Self:
        """Train a model to predict review stars from pair features."""
        store = FeatureStore.build(inputs, as_of_year=as_of_year).materialized()
        return cls(
            TrainingExamples.build(store, inputs.read("reviews")).fit(settings), store
        )

    def narrowed_to(self, pairs: DataFrame) -> Self:
        """Prune the feature tables to the buckets and rows needed for a small batch of ``pairs``.

        The model must have been loaded with its saved feature tables. Larger batches return it unchanged.
        """
        if pairs.count() > SMALL_BATCH_ROWS:
            return self
        pruned_tables = {
            name: semi_join(self.saved[name].read(pairs), pairs, key)
            for name, key in _FEATURE_TABLES.items()
        }
        return replace(self, store=replace(self.store, **pruned_tables))

    def by_number(self, indexer: PairIndexer) -> Self:
        """Return a model that scores pairs whose IDs were encoded by ``indexer``."""
        users = indexer.users.encode(self.store.users).dropna(subset="user_id")
        businesses = indexer.businesses.encode(self.store.businesses).dropna(
            subset="business_id"
        )
        return type(self)(
            self.trees,
            replace(self.store, users=users, businesses=businesses).materialized(),
        )

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unclipped predicted star rating to each row."""
        return apply_trees(self.trees, self.store.attach_array(df), output_col).drop(
            "features"
        )

    def save(self, path: str) -> None:
        """Save the trees and their feature definition: vocabularies, feature order and as-of year."""
        self.trees.save(f"{path}/trees")
        definition = {
            "vocabulary": asdict(self.store.vocabulary),
            "as_of_year": self.store.as_of_year,
            "features": self.store.names,
        }
        write_text(
            self.store.users.sparkSession,
            f"{path}/features.json",
            json.dumps(definition, indent=2),
        )

    def save_with_feature_tables(self, path: str) -> None:
        """Save the model with a snapshot of its feature tables, so it scores reproducibly without metadata inputs."""
        self.save(path)
        for name, key in _FEATURE_TABLES.items():
            BucketedTable.write(getattr(self.store, name), f"{path}/{name}", key)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: InputSource | None = None
    ) -> Self:
        """Load a model, rebuilding features from ``metadata`` with the saved definition or reading the saved tables."""
        definition = json.loads(read_text(spark, f"{path}/features.json"))
        vocabulary = Vocabulary(**definition["vocabulary"])
        as_of_year = definition["as_of_year"]
        if metadata is None:
            saved_tables = {
                name: BucketedTable.open(spark, f"{path}/{name}")
                for name in _FEATURE_TABLES
            }
            store = FeatureStore(
                saved_tables["users"].read(),
                saved_tables["businesses"].read(),
                vocabulary,
                as_of_year,
            )
        else:
            saved_tables = {}
            store = FeatureStore.build(metadata, vocabulary, as_of_year)
        if store.names != definition["features"]:
            raise ValueError(
                f"The model in {path} was trained on other features than this version builds."
            )
        return cls(GBTRegressionModel.load(f"{path}/trees"), store, saved_tables)
