import math
from statistics import fmean

import pytest
from starcast.operators.neighbourhood import NeighbourhoodModel, predict_ratings
from starcast.operators.ratings import RatingMatrix
from starcast.plans.neighbourhood import cf_time_backtest
from tests.brute_force import ReferenceModel, generate_rating_log
from tests.support import assert_same_rows, numbered, records, rms, table

PAIR_SCHEMA = "user_id string, business_id string"


def error_summary(train_ratings, test_ratings):
    reference = ReferenceModel(train_ratings)
    scored = [
        (*reference.score(user, business), stars)
        for user, business, stars in test_ratings
    ]
    errors = [prediction - stars for _, prediction, stars in scored]
    n_cold_start = sum(strategy != "cf" for strategy, *_ in scored)
    return (
        len(train_ratings),
        len(test_ratings),
        n_cold_start,
        rms(errors),
        fmean(map(abs, errors)),
    )


def test_each_strategy_matches_hand_computed_values(spark):
    ratings = [
        ("ann", "bar", 1),
        ("ann", "bar", 5),
        ("ann", "cafe", 4),
        ("bob", "bar", 3),
        ("bob", "cafe", 2),
    ]
    ratings.append(("cy", "bar", 5))
    global_mean, bar_mean = 20 / 6, 14 / 4
    expected = [
        ("cy", "cafe", "cf", 3 + math.log(3, 51) * (5 - bar_mean)),
        ("ann", "new", "new_business", 0.7 * 4.5 + 0.3 * global_mean),
        ("new", "bar", "new_user", 0.7 * bar_mean + 0.3 * global_mean),
        ("new", "new", "both_new", global_mean),
    ]
    pairs_df = table(spark, PAIR_SCHEMA, [row[:2] for row in expected])
    assert_same_rows(
        predict_ratings(numbered(spark, "ratings", ratings), pairs_df), expected
    )


def test_empty_ratings_fall_back_to_default_mean(spark):
    predictions_df = predict_ratings(
        numbered(spark, "ratings", []), table(spark, PAIR_SCHEMA, [("ann", "bar")])
    )
    assert_same_rows(predictions_df, [("ann", "bar", "both_new", 3.77)])


@pytest.mark.parametrize(
    ("long_history", "n_pairs"), [(None, 200), (3, 200), (None, 3)]
)
def test_predictions_match_reference(spark, long_history, n_pairs):
    ratings = generate_rating_log(5, n_users=50, n_businesses=30)
    pairs = [row[:2] for row in generate_rating_log(6, n_users=54, n_businesses=33)][
        :n_pairs
    ]
    pairs_df = table(spark, PAIR_SCHEMA, pairs)
    reference = ReferenceModel(ratings)
    model = NeighbourhoodModel.fit(
        RatingMatrix.from_log(numbered(spark, "ratings", ratings), long_history),
        pairs_df,
    )
    assert_same_rows(
        model.predict(pairs_df), [(*pair, *reference.score(*pair)) for pair in pairs]
    )


@pytest.mark.parametrize("n_crowd", [0, 300])
def test_predictions_from_history_arrays_match_reference(spark, monkeypatch, n_crowd):
    monkeypatch.setattr("starcast.operators.neighbourhood.PROBES_PER_TASK", (200, 200))
    ratings = generate_rating_log(5, n_users=50, n_businesses=30) + [
        (f"u{n}", "b17", 1.1 + n % 4) for n in range(n_crowd)
    ]
    pairs = [row[:2] for row in generate_rating_log(6, n_users=54, n_businesses=33)] + [
        (f"u{n}", "b3") for n in range(n_crowd)
    ]
    predictions_df = predict_ratings(
        numbered(spark, "ratings", ratings), table(spark, PAIR_SCHEMA, pairs)
    )
    reference = ReferenceModel(ratings)
    assert_same_rows(
        predictions_df, [(*pair, *reference.score(*pair)) for pair in pairs]
    )


def test_backtest_trains_only_on_earlier_years(spark, odd_dir):
    valid_reviews = [
        row
        for row in records(odd_dir, "reviews")
        if row["stars"] and row["reviewed_at"]
    ]
    reviews = sorted(
        {
            (
                r["reviewed_at"],
                r["review_id"],
                (r["user_id"], r["business_id"], r["stars"]),
            )
            for r in valid_reviews
        }
    )
    expected = []
    for year in sorted({reviewed_at.year for reviewed_at, *_ in reviews})[1:]:
        train_ratings = [
            rating for reviewed_at, _, rating in reviews if reviewed_at.year < year
        ]
        test_ratings = [
            rating for reviewed_at, _, rating in reviews if reviewed_at.year == year
        ]
        expected.append((year, *error_summary(train_ratings, test_ratings)))
    assert_same_rows(cf_time_backtest(spark, odd_dir), expected)
