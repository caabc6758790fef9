"""Check model-based queries against the models' raw predictions. Training is seeded, so refits give identical trees."""

from itertools import groupby

import pandas as pd
import pytest
from starcast.operators.boosting import BoostedModel, TreeSettings
from starcast.plans import cf_quality
from starcast.plans.ingestion import DELIVERED_PAIRS_SQL
from starcast.plans.neighbourhood import CF_PREDICT_SQL, cf_cross_validation
from starcast.sources.tables import TableReader
from tests.support import records, rms, run_sql, table

SINGLE_TREE_SETTINGS = TreeSettings(n_trees=1, max_depth=4)


@pytest.fixture(scope="module")
def predict(spark, odd_dir):
    """Return a function that scores a list of (user, business) pairs with a single-tree model."""
    model = BoostedModel.fit(TableReader(spark, odd_dir), SINGLE_TREE_SETTINGS)

    def predict_pairs(pairs):
        rows = model.predict(
            table(spark, "user_id string, business_id string", pairs)
        ).collect()
        prediction_by_pair = {row[:2]: row.prediction for row in rows}
        return [prediction_by_pair[pair] for pair in pairs]

    return predict_pairs


@pytest.fixture(scope="module")
def scores(odd_dir, predict):
    """Return all test rows in line order, with the CF and tree predictions and each pair's ground-truth rating."""
    _, rows = run_sql(odd_dir, f"FROM ({CF_PREDICT_SQL}) ORDER BY line_no")
    scores_pdf = pd.DataFrame(
        rows, columns=["line_no", "user_id", "business_id", "strategy", "cf"]
    )
    scores_pdf["trees"] = predict([row[1:3] for row in rows])
    scores_pdf["stars"] = [row["stars"] for row in records(odd_dir, "test_pairs")]
    return scores_pdf.assign(
        truth=scores_pdf.groupby(["user_id", "business_id"])
        .stars.transform("last")
        .fillna(3.5)
    )


@pytest.fixture(scope="module")
def rated(scores):
    return scores.dropna().assign(truth=lambda pdf: pdf.stars)


@pytest.fixture(scope="module")
def global_mean(odd_dir):
    return pd.DataFrame(records(odd_dir, "ratings")).stars.mean()


def blend_rmses(scores_pdf, *alphas):
    return [
        rms(alpha * scores_pdf.cf + (1 - alpha) * scores_pdf.trees - scores_pdf.truth)
        for alpha in alphas
    ]


def test_error_quantiles(spark, odd_dir, rated):
    errors = (rated.cf - rated.stars).abs()
    overall = (
        cf_quality.approx_error_quantiles(spark, odd_dir)
        .where("strategy = 'all'")
        .first()
    )
    assert (overall.n_rows, overall.max_error) == (
        len(rated),
        pytest.approx(errors.max()),
    )
    assert (
        errors.quantile(0.495, "lower") - 1e-9
        <= overall.p50
        <= errors.quantile(0.505, "higher") + 1e-9
    )


def test_confidence_intervals_contain_exact_values(spark, odd_dir, rated, global_mean):
    cf_rmse = rms(rated.cf - rated.stars)
    global_rmse = rms(global_mean - rated.stars)
    rows = cf_quality.rmse_confidence_interval(spark, odd_dir).collect()
    expected = {
        "cf_rmse": cf_rmse,
        "global_rmse": global_rmse,
        "gain": global_rmse - cf_rmse,
    }
    assert {row.metric: row.estimate for row in rows} == pytest.approx(expected)
    assert all(row.lower_bound < row.estimate < row.upper_bound for row in rows)
