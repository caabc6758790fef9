import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.functions import profile_fields as fields
from starcast.functions.numeric import clip
from starcast.operators import entities, profiling
from starcast.operators.features import FeatureStore
from starcast.plans.features import photo_counts, training_matrix
from starcast.sources.tables import TableReader
from tests.support import assert_same_rows, get_executed_plan, numbered, table


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (fields.is_true, {"True": 1, "true": 0, "False": 0, None: 0}),
        (fields.is_elite, {None: 0, "None": 0, "none": 1, "": 1, "2012": 1}),
        (
            fields.small_count,
            {
                "3": 3,
                "007": 7,
                "$$": None,
                "": None,
                "3\n": None,
                "-1": None,
                "1234567890": None,
            },
        ),
        (
            fields.category_entries,
            {"a, b,c": ["a", "b,c"], "a, ": ["a", ""], "": None, None: None},
        ),
        (
            lambda col: fields.tenure_years(col, 2025),
            {"2011-03": 14, "03/04/2011": 25, "unknown": 25, None: 25},
        ),
        (
            lambda col: fields.encode_ordinal(col, entities.NOISE_LEVELS),
            {"LOUD": 2, "very_loud": 3, " loud": None},
        ),
        (
            lambda col: clip(col.cast("double")),
            {"0": 1.0, "2.5": 2.5, "9": 5.0, None: None},
        ),
        (
            lambda col: fields.has_parking_type(col, "lot"),
            {
                "{'lot': True}": 1,
                '{"lot":True,"x":1}': 1,
                "{'lot': 'True'}": 0,
                "{'lot': True, 'va": 0,
                "None": 0,
            },
        ),
    ],
)
def test_field_parsing(spark, function, cases):
    input_df = table(spark, "text string", [(text,) for text in cases])
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == cases


def test_vocabulary_counts_duplicates_and_breaks_ties_by_name(spark):
    rows = [
        {"business_id": "x", "categories": "d, c, b"},
        {"business_id": "x", "categories": "z, z", "city": "Oslo"},
    ]
    businesses_df = numbered(spark, "businesses", [*rows, {"business_id": "y"}])
    vocabulary = entities.Vocabulary.learn(businesses_df, n_categories=2)
    assert vocabulary == entities.Vocabulary(["z", "b"], ["", "Oslo"])
    assert_same_rows(
        entities.vocabulary_flags(businesses_df, vocabulary),
        [("x", [1, 0], [0, 1]), ("y", [0, 0], [0, 0])],
    )


def test_pair_features_match_hand_computed_values(spark, odd_dir):
    store = FeatureStore.build(TableReader(spark, odd_dir)).materialized()
    pairs_df = table(
        spark,
        "user_id string, business_id string",
        [("ann", "flat"), ("nobody", "nowhere")],
    )
    known, unknown = sorted(store.attach(pairs_df).collect())
    assert (
        known.user_fans,
        known.user_useful,
        known.cross_price_fans,
        known.user_is_elite,
    ) == (0, 0, 0, 1)
    assert (
        known.noise_level,
        known.has_food_category,
        known.has_parking_garage,
        known.user_tenure,
    ) == (3, 1, 1, 25)

    vector = dict(
        zip(
            store.names,
            max(store.attach_array(pairs_df).collect()).features,
            strict=True,
        )
    )
    assert len(vector) == 65
    assert all(
        vector[name] == value
        for name, value in unknown.asDict().items()
        if name in vector
    )
    assert {name: value for name, value in vector.items() if value} == {
        "user_avg_stars": 3.5,
        "biz_stars": 3.5,
        "is_open": 1,
        "price_range": 2,
        "checkin_count": pytest.approx(math.log1p(2**33)),
        "noise_level": 1,
        "cross_stars": 12.25,
    }


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    assert "ReadSchema: struct<business_id:string>" in get_executed_plan(
        photo_counts(spark, tiny_dir)
    )
    plan = get_executed_plan(training_matrix(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(stars)]" in plan
    assert "review_text" not in plan and "Python" not in plan


FEATURE_NAMES = ["normal", "related", "far_from_zero", "flag", "constant"]


@pytest.fixture(scope="module")
def matrix():
    noise = np.random.default_rng(0).normal(size=(3, 500))
    return np.column_stack(
        [
            noise[0],
            noise[0] + noise[1],
            1e5 + noise[1] / 10,
            noise[2] > 1,
            np.full(500, 36.1),
        ]
    )


def create_feature_df(spark, matrix):
    return table(spark, "features array<double>", [(row,) for row in matrix.tolist()])


def test_correlations_match_numpy_and_are_null_for_constants(spark, matrix):
    numpy_corr = np.corrcoef(matrix[:, :4], rowvar=False)
    expected = [
        (FEATURE_NAMES[a], FEATURE_NAMES[b], numpy_corr[a, b] if b < 4 else None)
        for b in range(5)
        for a in range(b)
    ]
    assert_same_rows(
        profiling.compute_correlations(
            create_feature_df(spark, matrix).repartition(3), FEATURE_NAMES
        ),
        expected,
    )


def test_quantiles_match_numpy_inverted_cdf(spark, matrix):
    numpy_quantiles = np.percentile(
        matrix, [1, 25, 50, 75, 99], axis=0, method="inverted_cdf"
    ).T
    expected = [
        (name, 500, *values)
        for name, values in zip(FEATURE_NAMES, numpy_quantiles, strict=True)
    ]
    assert_same_rows(
        profiling.compute_quantiles(create_feature_df(spark, matrix), FEATURE_NAMES),
        expected,
    )


def test_profiling_handles_empty_training_set(spark, matrix):
    empty_df = create_feature_df(spark, matrix[:0])
    assert [
        row.correlation
        for row in profiling.compute_correlations(empty_df, FEATURE_NAMES).collect()
    ] == [None] * 10
    assert profiling.compute_quantiles(empty_df, FEATURE_NAMES).isEmpty()
    expected = [
        (name, None, mean, None)
        for name, mean in zip(FEATURE_NAMES, matrix.mean(axis=0), strict=True)
    ]
    assert_same_rows(
        profiling.compute_drift(
            empty_df, create_feature_df(spark, matrix), FEATURE_NAMES
        ),
        expected,
    )
