from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from starcast.operators import segments
from starcast.plans.ratings import (
    approx_heavy_raters_and_businesses,
    approx_segment_raters,
)
from tests.support import (
    assert_same_rows,
    numbered,
    records,
    rms,
    table,
    read_rating_tuples,
)


@pytest.fixture(scope="module")
def scores():
    """Generate ratings with noisy CF and model scores, skewed so that one user has a third of the rows."""
    rng, n = np.random.default_rng(0), 6000
    stars = rng.integers(1, 6, n).astype(float)
    users = np.where(np.arange(n) % 3, rng.integers(1, 2000, n), 0)
    ratings_pdf = pd.DataFrame({"user_id": users.astype(str), "stars": stars})
    return ratings_pdf.assign(
        business_id=rng.choice(["bar", "cafe", "unlisted"], n),
        strategy=rng.choice(["cf", "new_user"], n),
        cf_score=stars + rng.normal(0, 1.2, n),
        model_score=stars + rng.normal(0.2, 0.9, n),
        prediction=lambda pdf: 0.1 * pdf.cf_score + 0.9 * pdf.model_score,
    )


@pytest.fixture(scope="module")
def scored(spark, scores, tmp_path_factory):
    path = tmp_path_factory.mktemp("scores") / "scores.parquet"
    scores.to_parquet(path)
    return spark.read.parquet(str(path))


def blend_rmse(pdf, alpha):
    return rms(alpha * pdf.cf_score + (1 - alpha) * pdf.model_score - pdf.stars)


def group_by_strategy_with_total(scores):
    return [*scores.groupby("strategy"), ("all", scores)]


def test_errors_by_segment_use_latest_business_record(spark, scored, scores):
    businesses = [
        {"business_id": "bar", "city": "Replaced"},
        {"business_id": "bar", "city": "Oslo", "categories": "Food, Bars, Food"},
        {"business_id": "cafe", "categories": "Food"},
    ]
    businesses_by_segment = {
        ("city", "Oslo"): ["bar"],
        ("city", ""): ["cafe", "unlisted"],
        ("category", "Food"): ["bar", "cafe"],
        ("category", "Bars"): ["bar"],
    }
    expected = []
    for segment, business_ids in businesses_by_segment.items():
        segment_pdf = scores[scores.business_id.isin(business_ids)]
        errors = [blend_rmse(segment_pdf, alpha) for alpha in (1, 0, 0.1)]
        expected.append(
            (
                *segment,
                len(segment_pdf),
                *errors,
                (segment_pdf.prediction - segment_pdf.stars).mean(),
            )
        )
    assert_same_rows(
        segments.compute_errors_by_segment(
            scored, numbered(spark, "businesses", businesses)
        ),
        expected,
    )


def test_heavy_hitter_counts_are_within_error_bounds(spark, learnable_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3000)
    ratings = read_rating_tuples(learnable_dir, "ratings")
    counts = Counter(
        entity
        for user, business, _ in ratings
        for entity in (("user", user), ("business", business))
    )
    actual = {
        row[:2]: row
        for row in approx_heavy_raters_and_businesses(session, learnable_dir).collect()
    }
    assert {
        entity for entity, n in counts.items() if n > 0.002 * len(ratings)
    } <= actual.keys()
    for entity, row in actual.items():
        assert row.n_total == len(ratings)
        assert (
            abs(row.approx_count - counts[entity])
            <= 0.001 * len(ratings)
            <= counts[entity]
        )


def test_approx_segment_raters_are_close_to_exact_counts(spark, learnable_dir):
    latest_businesses = {
        row["business_id"]: row for row in records(learnable_dir, "businesses")
    }
    raters = defaultdict(list)
    for user, business, _ in read_rating_tuples(learnable_dir, "ratings"):
        record = latest_businesses.get(business, {})
        raters["city", record.get("city") or ""].append(user)
        for category in set(
            record["categories"].split(", ") if record.get("categories") else []
        ):
            raters["category", category].append(user)
    actual = {
        row[:2]: row[2:]
        for row in approx_segment_raters(spark, learnable_dir).collect()
    }
    assert actual == {
        key: (len(users), pytest.approx(len(set(users)), 0.03, 1))
        for key, users in raters.items()
    }
