from collections import Counter

import pytest
from starcast.operators import audiences, graphs, similarity
from starcast.operators.ratings import RatingMatrix
from starcast.plans.ratings import dense_rating_core, rating_matrix
from tests.brute_force import ReferenceModel, generate_rating_log
from tests.support import (
    assert_same_rows,
    collect_with_shuffle_count,
    numbered,
    table,
    read_rating_tuples,
)


def build_rating_matrix(spark, ratings, long_history=None):
    return RatingMatrix.from_log(numbered(spark, "ratings", ratings), long_history)


def spy_on_joins(monkeypatch, module):
    """Return a list that records the result of each ``tiled_join`` in ``module``, i.e. the joins that can fan out."""
    joined_dfs, original_join = [], module.tiled_join
    monkeypatch.setattr(
        module,
        "tiled_join",
        lambda *args, **kwargs: joined_dfs.append(original_join(*args, **kwargs))
        or joined_dfs[-1],
    )
    return joined_dfs


def test_similarities_match_hand_computed_values(spark):
    stars = {
        "rising": [1, 2, 3],
        "shifted": [3, 4, 5],
        "falling": [5, 3, 1],
        "flat": [3.3] * 3,
        "once": [4],
    }
    ratings = [
        (f"u{n}", business, value)
        for business, values in stars.items()
        for n, value in enumerate(values)
    ]
    actual = {
        (a, b): (n, r)
        for a, b, n, r in similarity.similarities(
            build_rating_matrix(spark, ratings)
        ).collect()
    }
    assert actual["rising", "shifted"] == actual["rising", "rising"] == (3, 1.0)
    assert actual["falling", "rising"] == (3, -1.0)
    assert actual["flat", "rising"] == actual["flat", "flat"] == (3, 0.0)
    assert not any("once" in pair for pair in actual)


@pytest.mark.parametrize("long_history", [None, 1, 6])
def test_similarities_are_independent_of_long_history_threshold(spark, long_history):
    ratings = generate_rating_log(1, n_businesses=40)
    assert_same_rows(
        similarity.similarities(build_rating_matrix(spark, ratings, long_history)),
        ReferenceModel(ratings).similarity_table(),
    )


def test_pairs_spanning_multiple_tasks_are_not_shuffled_individually(spark):
    ratings = [
        (f"u{n}", f"b{130 * n + k}", 1 + n * k % 9 / 2)
        for n in range(10)
        for k in range(140)
    ]
    matrix = build_rating_matrix(spark, ratings, 140)
    actual, n_shuffled = collect_with_shuffle_count(similarity.similarities(matrix))
    rater_counts = Counter(business for _, business, _ in ratings)
    assert_same_rows(
        actual,
        ReferenceModel(
            [row for row in ratings if rater_counts[row[1]] > 1]
        ).similarity_table(),
    )
    assert n_shuffled < 5 * len(ratings)


@pytest.mark.parametrize("n_crowd", [0, 300])
def test_similarities_from_partner_lists_match_reference(spark, monkeypatch, n_crowd):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", (100, 100))
    ratings = generate_rating_log(1, n_businesses=40) + [
        (f"u{n}", "b17", 1.1 + n % 4) for n in range(n_crowd)
    ]
    assert_same_rows(
        similarity.similarities(build_rating_matrix(spark, ratings)),
        ReferenceModel(ratings).similarity_table(),
    )


def test_most_active_user_is_excluded_from_self_join(spark, monkeypatch):
    joined_dfs = spy_on_joins(monkeypatch, similarity)
    ratings = [("omnivore", f"b{n}", 1 + n % 5) for n in range(500)] + [
        ("other", "b0", 2),
        ("other", "b1", 5),
    ]
    actual_df = similarity.similarities(build_rating_matrix(spark, ratings))
    assert_same_rows(
        actual_df, [("b0", "b0", 2, 1.0), ("b0", "b1", 2, 1.0), ("b1", "b1", 2, 1.0)]
    )
    assert joined_dfs[0].count() == 2 * 2


@pytest.mark.parametrize("n_pairs", [2, 60])
def test_candidate_similarities_include_pairs_without_common_raters(spark, n_pairs):
    ratings = generate_rating_log(2, n_users=40, n_businesses=60)
    pairs = generate_rating_log(3, n_businesses=70)[:n_pairs]
    reference = ReferenceModel(ratings)
    candidates = {
        (min(b, o), max(b, o))
        for user, b, _ in pairs
        if b in reference.mean
        for o in reference.history(user)
    }
    actual_df = similarity.compute_candidate_similarities(
        build_rating_matrix(spark, ratings, 4), numbered(spark, "test_pairs", pairs)
    )
    assert candidates
    assert_same_rows(
        actual_df, [(a, b, *reference.similarity(a, b)) for a, b in candidates]
    )


@pytest.mark.parametrize("long_history", [None, 6])
def test_candidate_similarities_from_partner_lists_match_reference(
    spark, monkeypatch, long_history
):
    monkeypatch.setattr(similarity, "PAIRS_PER_TASK", (100, 100))
    ratings = generate_rating_log(2, n_users=40, n_businesses=60) + [
        (f"u{n}", "b17", 1.1 + n % 4) for n in range(300)
    ]
    pairs = generate_rating_log(3, n_businesses=70)[:60]
    reference = ReferenceModel(ratings)
    candidates = {
        (min(b, o), max(b, o))
        for user, b, _ in pairs
        if b in reference.mean
        for o in reference.history(user)
    }
    actual_df = similarity.compute_candidate_similarities(
        build_rating_matrix(spark, ratings, long_history),
        numbered(spark, "test_pairs", pairs),
    )
    assert_same_rows(
        actual_df, [(a, b, *reference.similarity(a, b)) for a, b in candidates]
    )


def test_two_heavy_users_are_joined_only_on_candidate_pairs(spark, monkeypatch):
    joined_dfs = spy_on_joins(monkeypatch, similarity)
    heavy_user_ratings = [
        (user, f"b{n}", 1 + n * step % 5)
        for user, step in (("ann", 1), ("bob", 2))
        for n in range(1000)
    ]
    light_user_ratings = [(f"u{n}", f"b{n}", 3) for n in range(200)]
    pairs_df = numbered(
        spark, "test_pairs", [(f"u{n}", f"b{n + 1}", None) for n in range(200)]
    )
    assert (
        similarity.similarities(
            build_rating_matrix(spark, heavy_user_ratings + light_user_ratings),
            pairs_df,
        )
        .filter("n_common = 2")
        .count()
        == 200
    )
    assert sum(df.count() for df in joined_dfs) == len(light_user_ratings) + 2 * 200


@pytest.mark.parametrize("n_businesses", [200, 400])
def test_single_heavy_user_adds_no_candidate_audience_pairs(
    spark, monkeypatch, n_businesses
):
    joined_dfs = spy_on_joins(monkeypatch, audiences)
    ratings = [
        (user, f"b{n}", 3)
        for n in range(n_businesses)
        for user in ("omnivore", f"u{n}", f"v{n}")
    ]
    assert audiences.find_similar_audiences(
        numbered(spark, "ratings", ratings)
    ).isEmpty()
    assert sum(df.count() for df in joined_dfs) == 2 * n_businesses


def test_connected_components_of_path_and_star_graphs(spark):
    path_edges = [(n * 37 % 101, (n + 1) * 37 % 101) for n in range(60)]
    star_edges = [(900, n) for n in range(500, 550)]
    components_df = graphs.connected_components(
        table(
            spark, "a int, b int", [*path_edges, *star_edges, *star_edges, (999, 999)]
        )
    )
    expected = [(node, 0) for _, node in path_edges] + [
        (node, 500) for node in (900, *range(501, 550))
    ]
    assert_same_rows(components_df, expected)


def test_clusters_are_connected_components_of_high_similarity_edges(spark, odd_dir):
    reference = ReferenceModel(read_rating_tuples(odd_dir, "ratings"))
    edges = [
        (a, b)
        for a, b, n, r in reference.similarity_table()
        if a != b and n >= 5 and round(r, 9) >= 0.8
    ]
    clusters = {business: {business} for business in reference.businesses}
    for a, b in edges:
        clusters |= dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
    expected = [
        (b, min(members), len(members), sum(b in edge for edge in edges))
        for b, members in clusters.items()
    ]
    assert edges
    assert_same_rows(
        graphs.similarity_clusters(rating_matrix(spark, odd_dir)), expected
    )


def test_dense_core_matches_reference_k_core(spark, odd_dir):
    core_edges = {
        (("user", user), ("business", business))
        for user, business, _ in read_rating_tuples(odd_dir, "ratings")
    }
    degrees = core_degrees = Counter(node for edge in core_edges for node in edge)
    while core_edges and min(core_degrees.values()) < 5:
        core_edges = {
            edge for edge in core_edges if all(core_degrees[node] >= 5 for node in edge)
        }
        core_degrees = Counter(node for edge in core_edges for node in edge)
    assert core_edges
    assert_same_rows(
        dense_rating_core(spark, odd_dir),
        [(*node, n, degrees[node]) for node, n in core_degrees.items()],
    )


def test_k_core_of_path_graph_is_empty(spark):
    path_edges = [(f"u{n}", f"b{n + offset}", 3) for n in range(6) for offset in (0, 1)]
    assert graphs.compute_k_core(
        numbered(spark, "ratings", path_edges), min_links=2
    ).isEmpty()
