"""Exact per-feature Shapley (SHAP) values for gradient-boosted tree predictions.

An excluded feature follows both branches of its splits, in proportion to the training weight on each
(Lundberg et al., "Consistent Individualized Feature Attribution for Tree Ensembles", 2018). A leaf's
contributions then depend only on which of its path conditions a row satisfies, so they are precomputed once per
bit pattern of satisfied conditions and looked up per row.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starcast.operators.boosting import BoostedModel, apply_trees, extract_tree_nodes
from starcast.operators.joins import estimate_task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = (2_000, 500_000)
_DEFAULT_CONDITION = (-math.inf, math.inf, 1.0)


@dataclass(frozen=True)
class TreeLeaves:
    """One tree's leaf values and path conditions, with the condition arrays shaped (leaves, conditions).

    Each condition is ``low < x[feature] <= high``, and ``share`` is the fraction of training weight that satisfies it.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def expected_value(self) -> float:
        """Return the tree's mean output over its training rows."""
        return float(self.value @ self.share.prod(axis=1))

    def pattern_table(self) -> np.ndarray:
        """Build the contribution lookup table, shaped (leaves, patterns, conditions).

        Each leaf defines a product game. Its Shapley values are integrals over [0, 1] of a polynomial of degree less
        than the depth, which Gauss-Legendre quadrature evaluates exactly.
        """
        depth = self.feature.shape[1]
        satisfied = (np.arange(2**depth)[:, None] >> np.arange(depth)) & 1
        share = self.share[:, None, :]
        nodes, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
        integral = 0.0
        for t, weight in zip((nodes + 1) / 2, weights / 2, strict=True):
            factors = t * satisfied + (1 - t) * share
            integral = integral + weight * factors.prod(axis=2, keepdims=True) / factors
        return self.value[:, None, None] * (satisfied - share) * integral

    def add_contributions(self, feature_matrix: np.ndarray, totals: np.ndarray) -> None:
        """Add this tree's contributions to ``totals`` in place. Both arguments are shaped (features, rows)."""
        bits = 1 << np.arange(self.feature.shape[1])
        for feature, low, high, table in zip(
            self.feature, self.low, self.high, self.pattern_table(), strict=True
        ):
            values = feature_matrix[feature]
            patterns = bits @ ((values > low[:, None]) & (values <= high[:, None]))
            for feature_index, by_pattern in zip(feature, table.T, strict=True):
                totals[feature_index] += by_pattern[patterns]


def _iter_leaf_paths(
    nodes: dict[int, Row], node_id: int, conditions: dict
) -> Iterator[tuple[float, dict]]:
    """Yield the value and path conditions of each leaf under a node, merging conditions on the same feature."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield node.tree_weight * node.prediction, conditions
        return
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    low, high, share = conditions.get(feature, _DEFAULT_CONDITION)
    children = {
        node.leftChild: (low, min(high, threshold)),
        node.rightChild: (max(low, threshold), high),
    }
    for child, bounds in children.items():
        child_share = nodes[child].impurityStats[0] / node.impurityStats[0]
        yield from _iter_leaf_paths(
            nodes, child, conditions | {feature: (*bounds, share * child_share)}
        )


def extract_leaves(spark: SparkSession, trees: GBTRegressionModel) -> list[TreeLeaves]:
    """Collect each tree as ``TreeLeaves``. Their size is bounded by the hyperparameters, regardless of data volume."""
    nodes_by_tree: list[dict[int, Row]] = [{} for _ in range(trees.getNumTrees)]
    for node in extract_tree_nodes(spark, trees).collect():
        nodes_by_tree[node.tree_no][node.id] = node

    ensemble = []
    for tree in nodes_by_tree:
        values, conditions = zip(*_iter_leaf_paths(tree, 0, {}), strict=True)
        padded_conditions = np.tile(
            (0, *_DEFAULT_CONDITION), (len(values), max(1, *map(len, conditions)), 1)
        )
        for leaf, path_conditions in enumerate(conditions):
            for slot, (feature, condition) in enumerate(path_conditions.items()):
                padded_conditions[leaf, slot] = (feature, *condition)
        feature, low, high, share = np.moveaxis(padded_conditions, 2, 0)
        ensemble.append(
            TreeLeaves(np.array(values), feature.astype(int), low, high, share)
        )
    return ensemble


def compute_attributions(model: BoostedModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``, ``base_value``, and the arrays ``features`` and ``contributions`` to each row.

    Each row's prediction equals the base value plus the sum of its contributions.
    """
    spark = df.sparkSession
    ensemble = extract_leaves(spark, model.trees)

    @F.pandas_udf("array<double>")
    def compute_contributions(features: pd.Series) -> pd.Series:
        feature_matrix = np.stack(features, axis=1)
        totals = np.zeros_like(feature_matrix)
        for tree in ensemble:
            tree.add_contributions(feature_matrix, totals)
        return pd.Series(list(totals.T))

    repartitioned = model.store.attach_array(df).repartition(
        estimate_task_count(spark, df.count(), ROWS_PER_TASK)
    )
    return apply_trees(model.trees, repartitioned, "prediction").withColumns(
        {
            "base_value": F.lit(sum(tree.expected_value() for tree in ensemble)),
            "contributions": compute_contributions.asNondeterministic()("features"),
        }
    )


def explode_attributions(
    attributions: DataFrame, feature_names: list[str]
) -> DataFrame:
    """Explode the output of ``compute_attributions`` into one row per input row and feature."""
    entries = F.arrays_zip(
        F.lit(feature_names).alias("feature"),
        F.col("features").alias("feature_value"),
        F.col("contributions").alias("contribution"),
    )
    return attributions.select("*", F.inline(entries)).drop("features", "contributions")
