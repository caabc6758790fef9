"""Check that shuffles carry only the data needed downstream."""

import pytest
from pyspark.sql import functions as F

from starcast.operators import neighbourhood, numbering, similarity
from starcast.operators.neighbourhood import NeighbourhoodModel
from starcast.operators.ratings import RatingMatrix
from starcast.plans import cf_quality
from starcast.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    collect_with_shuffle_count,
    get_executed_plan,
    measure_shuffle_bytes,
)

N_USERS, HISTORY = 30, 100


@pytest.fixture(scope="module")
def log(spark):
    """Return synthetic ratings with long string IDs. Auto-broadcast joins are disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    ratings_df = session.range(N_USERS * HISTORY).selectExpr(
        "id AS line_no",
        f"md5(string(id div {HISTORY})) AS user_id",
        "md5(string(pmod(xxhash64(id), 2000))) AS business_id",
        "1.1D * (1 + pmod(hash(id), 4)) AS stars",
    )
    return materialize(ratings_df)


@pytest.fixture(scope="module")
def matrix(log):
    return RatingMatrix.from_log(log)


@pytest.fixture(scope="module")
def model(matrix):
    return NeighbourhoodModel.fit(matrix)


def test_partner_stars_add_little_shuffle_overhead(matrix):
    partners_df = similarity._with_partner_lists(
        matrix.numbered, matrix.numbered.current
    )
    bytes_with_stars, bytes_without_stars = (
        measure_shuffle_bytes(df.repartition(200, "business_a"))
        for df in (partners_df, partners_df.drop("partner_stars"))
    )
    assert (
        bytes_with_stars - bytes_without_stars
        < 1.5 * matrix.numbered.totals.squared_histories / 2
    )


def test_partner_lists_exclude_self_pairs(matrix):
    indexed_matrix = matrix.numbered
    n_partners = (
        similarity._with_partner_lists(indexed_matrix, indexed_matrix.current)
        .agg(F.sum(F.size("partners")))
        .first()[0]
    )
    assert (
        n_partners
        == (indexed_matrix.totals.squared_histories - indexed_matrix.totals.n_pairs) / 2
    )


def test_ratings_are_indexed_without_shuffling_string_ids(log, matrix):
    baseline_df = matrix.numbers.encode(log)
    assert measure_shuffle_bytes(matrix.numbered.rows) < 0.7 * measure_shuffle_bytes(
        baseline_df
    )
    assert_same_rows(matrix.numbered.rows, baseline_df)


def test_ids_with_hash_collisions_keep_distinct_indices(log, matrix, monkeypatch):
    monkeypatch.setattr(numbering, "_short_form", lambda key: F.xxhash64(key) % 7)
    assert_same_rows(matrix.numbers.encode_own(log), matrix.numbers.encode(log))


def test_neighbour_join_shuffles_each_history_as_one_row(log, model, monkeypatch):
    neighbour_rows, n_shuffled = collect_with_shuffle_count(model.neighbours(log))
    assert neighbour_rows and n_shuffled < 4 * N_USERS * HISTORY + model.links.count()
    monkeypatch.setattr(neighbourhood, "PROBES_PER_TASK", (10**9, 10**9))
    assert_same_rows(neighbour_rows, model.neighbours(log))


def test_scoring_prunes_common_rater_count_column(log, model):
    assert "n_common" not in get_executed_plan(
        model.neighbours(log).select("weight", "deviation")
    )


def test_candidate_pairs_are_enumerated_only_when_fewer_than_ratings(
    log, matrix, model, monkeypatch
):
    calls = []
    original_needed_pairs = similarity._needed_pairs
    monkeypatch.setattr(
        similarity,
        "_needed_pairs",
        lambda *args: calls.append(1) or original_needed_pairs(*args),
    )
    for stride, expected_calls in ((HISTORY // 4, 0), (4 * HISTORY, 1)):
        pairs_df = log.filter(F.col("line_no") % stride == 0)
        assert_same_rows(
            NeighbourhoodModel.fit(matrix, pairs_df).predict(pairs_df),
            model.predict(pairs_df),
        )
        assert len(calls) == expected_calls


@pytest.mark.parametrize(
    ("report", "needed"),
    [
        (cf_quality.cf_ranking_quality, {"user_id", "business_id", "stars"}),
        (cf_quality.rmse_confidence_interval, {"user_id", "stars"}),
        (cf_quality.cf_error_by_sparsity, {"stars"}),
        (cf_quality.cf_calibration, {"stars"}),
        (cf_quality.approx_error_quantiles, {"stars"}),
    ],
)
def test_report_materializes_only_required_test_columns(
    spark, tiny_dir, model, monkeypatch, report, needed
):
    materialized_columns = []
    monkeypatch.setattr(NeighbourhoodModel, "fit", lambda *_: model)
    monkeypatch.setattr(
        neighbourhood,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    assert report(spark, tiny_dir).collect()
    assert {"line_no", "user_id", "business_id", "stars"}.intersection(
        materialized_columns[0]
    ) == needed


def test_saved_model_is_filtered_without_key_hash_column(log, model, tmp_path):
    model.save(str(tmp_path))
    filtered_model = NeighbourhoodModel.load(
        log.sparkSession, str(tmp_path)
    ).narrowed_to(log)
    assert "_key_hash" not in get_executed_plan(filtered_model.links)
    assert_same_rows(filtered_model.predict(log), model.predict(log))


def test_filtering_saved_model_to_large_batch_avoids_shuffle(log, model, tmp_path):
    model.save(str(tmp_path))
    batch_df = log.withColumn("copy", F.expr("explode(sequence(1, 40))"))
    assert (
        measure_shuffle_bytes(
            NeighbourhoodModel.load(log.sparkSession, str(tmp_path))
            .narrowed_to(batch_df)
            .links
        )
        == 0
    )
