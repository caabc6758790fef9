import inspect
import json
import math
import threading
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from starcast.operators import attributions
from starcast.operators.boosting import (
    SMALL_MODEL_SETTINGS,
    BoostedModel,
    TrainingExamples,
    TreeSettings,
    extract_tree_nodes,
)
from starcast.operators.features import FeatureStore
from starcast.operators.numbering import PairIndexer
from starcast.sources.tables import TableReader
from tests.support import assert_same_rows, get_executed_plan, records, rms, table

SMALL_TREE_SETTINGS = TreeSettings(n_trees=2, max_depth=3)


@pytest.fixture(scope="module")
def tables(spark, learnable_dir):
    return TableReader(spark, learnable_dir)


@pytest.fixture(scope="module")
def store(tables):
    return FeatureStore.build(tables).materialized()


@pytest.fixture(scope="module")
def training(store, tables):
    return TrainingExamples.build(store, tables.read("reviews"))


@pytest.fixture(scope="module")
def validation(store, tables):
    return TrainingExamples.build(store, tables.read("test_pairs"))


@pytest.fixture(scope="module")
def model(training, store):
    return BoostedModel(training.fit(SMALL_MODEL_SETTINGS), store)


@pytest.fixture(scope="module")
def few_trees(training, store):
    return BoostedModel(training.fit(SMALL_TREE_SETTINGS), store)


@pytest.fixture(scope="module")
def labels(learnable_dir):
    return [row["stars"] for row in records(learnable_dir, "reviews") if row["stars"]]


def model_rmse(model, df):
    return rms(
        row.prediction - row.stars
        for row in model.predict(df.dropna(subset=["stars"])).collect()
    )


def test_model_beats_mean_baseline_on_held_out_pairs(model, tables, labels):
    mean = fmean(labels)
    baseline_rmse = rms(mean - row.stars for row in tables.rated_test_pairs().collect())
    assert model_rmse(model, tables.read("test_pairs")) < 0.97 * baseline_rmse


def test_training_rmse_decreases_with_each_tree(model, training):
    errors = training.rmse_by_tree(model.trees)
    assert len(errors) == SMALL_MODEL_SETTINGS.n_trees and all(np.diff(errors) < -1e-4)


def test_example_partitioning_is_independent_of_core_count(store, tables, monkeypatch):
    monkeypatch.setattr(
        "starcast.operators.boosting.EXAMPLES_PER_TASK", (1000, 1_000_000)
    )
    layouts = []
    for n_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        examples = TrainingExamples.build(
            store, tables.read("reviews").repartition(n_cores)
        )
        layouts.append(
            examples.rows.selectExpr(
                "spark_partition_id()", "percentile", "label"
            ).collect()
        )
    assert layouts[0] == layouts[1] and layouts[0][-1][0] > 4


def test_partition_count_is_capped_until_max_examples_per_task(
    store, tables, monkeypatch
):
    monkeypatch.setattr(
        "starcast.operators.boosting.EXAMPLES_PER_TASK", (100, 1_000_000)
    )
    assert (
        TrainingExamples.build(
            store, tables.read("reviews")
        ).rows.rdd.getNumPartitions()
        == 12
    )


def test_feature_join_does_not_use_hashed_join_key(store, tables):
    assert "_key_hash" not in get_executed_plan(
        store.attach_array(tables.read("test_pairs"))
    )


def test_all_rows_are_scored_and_duplicates_get_same_prediction(model, tables):
    pairs = tables.read("test_pairs")
    scored = model.predict(pairs).filter("prediction BETWEEN -10 AND 10").collect()
    assert len(scored) == len({row.line_no for row in scored}) == pairs.count()
    assert (
        len({(*row[1:3], row.prediction) for row in scored})
        == len({row[1:3] for row in scored})
        < len(scored)
    )


def test_second_tree_fits_residual_scaled_by_learning_rate(spark):
    rows = [([float(a), float(b)], 10 * a + b, 1) for a in (0, 1) for b in (0, 1)]
    df = table(spark, "features array<double>, label double, weight long", rows)
    examples = TrainingExamples(
        df.withColumn("features", array_to_vector("features")), 4
    )
    stump_settings = TreeSettings(
        n_trees=2, max_depth=1, row_share=1, feature_share=1, min_leaf_examples=1
    )
    assert examples.rmse_by_tree(examples.fit(stump_settings)) == pytest.approx(
        [0.5, 0.5 * (1 - 0.1)]
    )


def test_training_without_labels_raises(spark, empty_dir, store):
    with pytest.raises(ValueError, match="no rows with stars"):
        TrainingExamples.build(
            store, TableReader(spark, empty_dir).read("reviews")
        ).fit(SMALL_TREE_SETTINGS)


def expected_tree_output(nodes, node, features, coalition):
    """Return a tree's expected output over the training rows when only the features in ``coalition`` are fixed."""
    if node.leftChild < 0:
        return node.tree_weight * node.prediction
    children = [nodes[node.leftChild], nodes[node.rightChild]]
    if node.split.featureIndex in coalition:
        children = [
            children[
                features[node.split.featureIndex]
                > node.split.leftCategoriesOrThreshold[0]
            ]
        ]
    outputs = [
        expected_tree_output(nodes, child, features, coalition) for child in children
    ]
    return fmean(outputs, [child.impurityStats[0] for child in children])


def shapley_values(nodes, features):
    split_features = {
        node.split.featureIndex for node in nodes.values() if node.leftChild >= 0
    }
    values = np.zeros(len(features))
    for feature in split_features:
        for size in range(len(split_features)):
            for coalition in combinations(split_features - {feature}, size):
                before, after = (
                    expected_tree_output(nodes, nodes[0], features, x)
                    for x in (coalition, (*coalition, feature))
                )
                values[feature] += (
                    (after - before)
                    / len(split_features)
                    / math.comb(len(split_features) - 1, size)
                )
    return values


def test_attributions_match_brute_force_shapley_values(spark, few_trees, tables):
    all_nodes = extract_tree_nodes(spark, few_trees.trees).collect()
    trees = [
        {node.id: node for node in all_nodes if node.tree_no == n}
        for n in range(SMALL_TREE_SETTINGS.n_trees)
    ]
    for row in attributions.compute_attributions(
        few_trees, tables.read("test_pairs")
    ).collect()[::400]:
        assert row.contributions == pytest.approx(
            sum(shapley_values(tree, row.features) for tree in trees), abs=1e-9
        )


def test_attributions_sum_to_prediction(model, tables):
    pairs = tables.read("test_pairs")
    exploded_df = attributions.explode_attributions(
        attributions.compute_attributions(model, pairs), model.store.names
    )
    totals = (
        exploded_df.groupBy("line_no", "prediction", "base_value")
        .sum("contribution")
        .collect()
    )
    assert len(totals) == pairs.count()
    assert all(
        prediction == pytest.approx(base + contribution)
        for _, prediction, base, contribution in totals
    )


def test_load_restores_vocabulary_and_validates_features(
    spark, few_trees, tiny_dir, tmp_path
):
    few_trees.save(str(tmp_path / "model"))
    other_tables = TableReader(spark, tiny_dir)
    loaded = BoostedModel.load(spark, str(tmp_path / "model"), other_tables)
    assert (
        loaded.store.names
        == few_trees.store.names
        != FeatureStore.build(other_tables).names
    )

    definition = json.loads((tmp_path / "model" / "features.json").read_text())
    definition["features"].reverse()
    (tmp_path / "features.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="other features"):
        BoostedModel.load(spark, str(tmp_path), other_tables)


def test_predictions_match_for_indexed_and_raw_ids(few_trees, tables):
    pairs = tables.read("test_pairs").drop("stars")
    indexer = PairIndexer.of_pairs(pairs)
    scored = few_trees.by_number(indexer).predict(indexer.encode(pairs))
    assert_same_rows(indexer.decode(scored), few_trees.predict(pairs))
