from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from starcast.operators import als, two_tower, vector_search
from starcast.operators.als import Factors
from starcast.operators.factorization import recommend_from_visits
from starcast.operators.features import FeatureStore
from starcast.operators.two_tower import N_CITIES, build_city_input, fit_encoders
from starcast.operators.vector_search import VectorIndex
from starcast.plans.factors import (
    bias_baseline,
    business_embedding_neighbours,
    factor_model_predict,
)
from starcast.plans.neighbourhood import CF_PREDICT_SQL
from starcast.sources.tables import TableReader
from tests.brute_force import ReferenceModel, generate_rating_log, clamp_stars
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    records,
    rms,
    run_sql,
    measure_shuffle_bytes,
    table,
    read_rating_tuples,
)
from tests.test_similarity import build_rating_matrix


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the minimum mean cell size so that a small index has enough cells to exercise pruning."""
    monkeypatch.setattr(vector_search, "MIN_MEAN_CELL_ROWS", 1)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def validate_recommendations(result, seen):
    """Check ranks, score order and that no business is duplicated or already seen; return business IDs by user."""
    rows_by_user = group_by_key(
        (row.user_id, row) for row in sorted(result, key=lambda row: row.rank_no)
    )
    for user, rows in rows_by_user.items():
        assert [row.rank_no for row in rows] == list(range(1, len(rows) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert len({row.business_id for row in rows} - set(seen[user])) == len(rows)
    return {
        user: [row.business_id for row in rows] for user, rows in rows_by_user.items()
    }


def assert_beats_popularity(recommendations, seen, data_dir):
    held_out = {row[:2] for row in read_rating_tuples(data_dir, "test_pairs")}
    most_popular = [
        business
        for business, _ in Counter(
            b for visits in seen.values() for b in set(visits)
        ).most_common()
    ]
    baseline = {
        user: [business for business in most_popular if business not in seen[user]][:10]
        for user in recommendations
    }
    hits = [
        sum((user, b) in held_out for user in recommendations for b in top_k[user])
        for top_k in (recommendations, baseline)
    ]
    assert hits[0] > hits[1]


def test_bias_baseline_matches_ten_alternating_iterations(spark, odd_dir):
    reference = ReferenceModel(read_rating_tuples(odd_dir, "ratings"))
    centred = [
        (*pair, stars - reference.overall) for pair, stars in reference.current.items()
    ]

    def compute_damped_means(residuals):
        return Counter(
            {
                key: sum(values) / (len(values) + 5)
                for key, values in group_by_key(residuals).items()
            }
        )

    user_biases = Counter()
    for _ in range(10):
        business_biases = compute_damped_means(
            (b, value - user_biases[u]) for u, b, value in centred
        )
        user_biases = compute_damped_means(
            (u, value - business_biases[b]) for u, b, value in centred
        )
    pairs = [
        (row["line_no"], row["user_id"], row["business_id"])
        for row in records(odd_dir, "test_pairs")
    ]
    bias_rows = [
        (line_no, u, b, user_biases[u], business_biases[b]) for line_no, u, b in pairs
    ]
    expected = [
        (*row, clamp_stars(reference.overall + sum(row[3:]))) for row in bias_rows
    ]
    assert_same_rows(bias_baseline(spark, odd_dir), expected)


def test_factor_model_beats_business_means_and_matches_cf_fallbacks(
    spark, learnable_dir
):
    scored = factor_model_predict(spark, learnable_dir).collect()
    _, fallbacks = run_sql(
        learnable_dir, f"FROM ({CF_PREDICT_SQL}) WHERE strategy <> 'cf'"
    )
    assert_same_rows([row for row in scored if row.strategy != "factors"], fallbacks)

    labels = {
        row["line_no"]: row["stars"] for row in records(learnable_dir, "test_pairs")
    }
    means = {
        b: fmean(stars)
        for b, stars in group_by_key(
            row[1:] for row in read_rating_tuples(learnable_dir, "ratings")
        ).items()
    }
    labelled = [
        (row, labels[row.line_no])
        for row in scored
        if row.strategy == "factors" and labels[row.line_no]
    ]
    assert len(scored) == len(labels)
    baseline_rmse = rms(means[row.business_id] - stars for row, stars in labelled)
    assert rms(row.prediction - stars for row, stars in labelled) < baseline_rmse


@pytest.mark.parametrize("implicit", [False, True])
def test_sharded_business_fit_matches_unsharded_fit(spark, implicit):
    pairs = [
        (f"u{n}", business, 1.0 + n % 3)
        for n in range(120)
        for business in ("hot", f"b{n % 6}")
    ]
    interactions = table(
        spark, "user_id string, business_id string, value double", pairs
    )

    def compute_affinities(pairs_per_shard):
        als_params = {
            "rank": 8,
            "regParam": 0.01,
            "alpha": 0.1,
            "maxIter": 5,
            "implicitPrefs": implicit,
        }
        scored = Factors.fit(interactions, pairs_per_shard, **als_params).with_affinity(
            interactions, "affinity"
        )
        return [row.affinity for row in sorted(scored.collect())]

    assert compute_affinities(40) == pytest.approx(compute_affinities(1000), abs=0.1)


@pytest.mark.parametrize("first_cells", [1, 4])
def test_search_is_exact_on_unclustered_vectors(
    spark, small_cells, monkeypatch, first_cells
):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_search, "FIRST_CELLS", first_cells)
    rng = np.random.default_rng(0)
    businesses = rng.normal(size=(100, 4))
    queries = rng.normal(size=(20, 4))
    scores = queries @ businesses.T
    order = np.argsort(-scores, axis=1)

    def to_vector_df(id_col, matrix):
        rows = [(str(n), list(row)) for n, row in enumerate(matrix)]
        return table(spark, f"{id_col} string, vector array<double>", rows)

    # Query q excludes its q highest-scoring businesses.
    excluded_pairs = [(str(q), str(b)) for q in range(20) for b in order[q, :q]]
    excluded_df = table(spark, "query_id string, business_id string", excluded_pairs)
    index = vector_search.VectorIndex.build(to_vector_df("business_id", businesses))
    actual = index.search(to_vector_df("query_id", queries), excluded_df, k=3)
    expected = [
        (str(q), str(b), scores[q, b], n)
        for q in range(20)
        for n, b in enumerate(order[q, q : q + 3], 1)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("tile_side", "copies"), [(1000, 1), (20, 3)])
def test_query_is_shuffled_once_per_catalogue_partition(
    spark, small_cells, monkeypatch, tile_side, copies
):
    monkeypatch.setattr(vector_search, "VALUES_PER_TILE_SIDE", 4 * tile_side)
    monkeypatch.setattr(vector_search, "BOUNDS_AT_ONCE", 64)
    tiled_dfs, assign_tiles = [], vector_search._dealt
    monkeypatch.setattr(
        vector_search,
        "_dealt",
        lambda *args, **kw: tiled_dfs.append(assign_tiles(*args, **kw))
        or tiled_dfs[-1],
    )
    points = np.random.default_rng(0).normal(size=(60, 4))
    vectors = table(
        spark, "business_id long, vector array<double>", enumerate(points.tolist())
    )
    self_pairs = vectors.selectExpr("business_id AS query_id", "business_id")
    actual = vector_search.VectorIndex.build(vectors).search(
        vectors.toDF("query_id", "vector"), self_pairs, k=3
    )

    scores = np.where(np.eye(60), -np.inf, points @ points.T)
    expected = [
        (q, int(b), scores[q, b], n)
        for q in range(60)
        for n, b in enumerate(np.argsort(-scores[q])[:3], 1)
    ]
    assert_same_rows(actual, expected)
    assert tiled_dfs[0].count() == 60 * copies


def test_catalogue_replication_is_capped_at_core_count(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SCORES_PER_TASK", (100, 100))
    tiled_dfs, assign_tiles = [], vector_search._dealt
    monkeypatch.setattr(
        vector_search,
        "_dealt",
        lambda *args, **kw: tiled_dfs.append(assign_tiles(*args, **kw))
        or tiled_dfs[-1],
    )
    points = np.random.default_rng(0).normal(size=(60, 4))
    vectors = table(
        spark, "business_id long, vector array<double>", enumerate(points.tolist())
    )
    self_pairs = vectors.selectExpr("business_id AS query_id", "business_id")
    assert (
        VectorIndex.build(vectors)
        .search(vectors.toDF("query_id", "vector"), self_pairs, k=3)
        .count()
        == 60 * 3
    )
    assert tiled_dfs[-1].count() == 60 * spark.sparkContext.defaultParallelism


def test_solve_for_raters_of_sharded_business_shuffles_vectors_not_matrices(
    spark, monkeypatch
):
    solved_dfs, solve = [], als._solve
    monkeypatch.setattr(
        als, "_solve", lambda *args: solved_dfs.append(solve(*args)) or solved_dfs[-1]
    )
    pairs = [
        (f"u{n}", business, 1.0 + n % 3)
        for n in range(120)
        for business in ("hot", f"b{n}")
    ]
    interactions = table(
        spark, "user_id string, business_id string, value double", pairs
    )
    assert Factors.fit(interactions, 40, rank=16, maxIter=1).users.count() == 120
    assert measure_shuffle_bytes(solved_dfs[-1]) < len(pairs) * 2 * 16 * 4


def test_contiguous_ids_are_not_reindexed(spark, monkeypatch):
    training_dfs, fit = [], als.ALS.fit
    monkeypatch.setattr(
        als.ALS, "fit", lambda self, df: training_dfs.append(df) or fit(self, df)
    )

    def compute_affinities(id_step):
        pairs = [
            (id_step * (1 + n // 2), id_step * (1 + n % 7), 1.0 + n % 3)
            for n in range(40)
        ]
        interactions = table(
            spark, "user_id long, business_id long, value double", pairs
        )
        scored = Factors.fit(interactions, rank=2, maxIter=1).with_affinity(
            interactions, "affinity"
        )
        return [row.affinity for row in sorted(scored.collect())]

    assert compute_affinities(1) == pytest.approx(compute_affinities(3))
    assert ["Join" in get_executed_plan(df) for df in training_dfs] == [False, True]


def test_als_block_count_is_capped_until_max_pairs_per_block(spark, monkeypatch):
    monkeypatch.setattr(als, "PAIRS_PER_BLOCK", (1, 1000))
    block_counts = []
    set_blocks = als.ALS.setNumBlocks
    monkeypatch.setattr(
        als.ALS,
        "setNumBlocks",
        lambda self, n: block_counts.append(n) or set_blocks(self, n),
    )
    pairs = [(f"u{n}", f"b{n % 7}", 1.0) for n in range(40)]
    Factors.fit(
        table(spark, "user_id string, business_id string, value double", pairs),
        rank=2,
        maxIter=1,
    )
    assert block_counts == [8]


def test_cell_with_upper_bound_below_score_threshold_is_pruned():
    cells = vector_search.IndexCells(
        np.arange(2), np.array([[1.0, 0], [0, 1.0]]), np.full(2, 0.1), np.full(2, 1.1)
    )
    probe_mask = cells.to_visit(
        np.array([[1.0, 0]] * 2), np.array([0.5, 0.05]), first_round=False
    )
    assert probe_mask.tolist() == [[True, False], [True, True]]


def test_embedding_neighbours_match_exact_nearest_neighbours(
    spark, learnable_dir, small_cells
):
    rows = business_embedding_neighbours(spark, learnable_dir).collect()
    supports = Counter(
        business
        for _, business in {
            row[:2] for row in read_rating_tuples(learnable_dir, "ratings")
        }
    )
    assert {row.business_id: row.support for row in rows} == supports

    index_by_id = {row.business_id: n for n, row in enumerate(rows)}
    embeddings = np.array([row.embedding for row in rows])
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    assert np.unique(embeddings, axis=0).shape == (len(rows), 16)
    in_top_k = []
    for n, row in enumerate(rows):
        cosines = unit_vectors @ unit_vectors[n]
        neighbour_cosines = cosines[
            [index_by_id[neighbour_id] for neighbour_id in row.neighbour_ids]
        ]
        assert len(set(row.neighbour_ids) - {row.business_id}) == 10 and all(
            np.diff(neighbour_cosines) < 1e-12
        )
        in_top_k.extend(neighbour_cosines > np.sort(np.delete(cosines, n))[-10] - 1e-6)
    assert all(in_top_k)


def test_returns_full_top_k_when_first_probed_cells_have_too_few_candidates(
    spark, small_cells, monkeypatch
):
    monkeypatch.setattr(vector_search, "FIRST_CELLS", 1)
    seen = {f"u{n}": [f"b{b}" for b in range(n)] for n in range(1, 17)}
    visits = [
        (user + business, user, business) for user in seen for business in seen[user]
    ]
    reviews = table(
        spark, "review_id string, user_id string, business_id string", visits * 2
    )
    recommendations = validate_recommendations(
        recommend_from_visits(reviews).collect(), seen
    )
    assert {user: len(top_k) for user, top_k in recommendations.items()} == {
        f"u{n}": min(10, 16 - n) for n in range(1, 16)
    }


def test_city_encoding_is_unique_per_normalized_name(spark):
    n_cities = N_CITIES + 72
    rows = [
        (number, name)
        for number in range(n_cities)
        for name in (f"St. Town {number}", f" st  TOWN {number} ")
    ]
    businesses = table(spark, "number int, city string", rows)
    city_col, input_dim = build_city_input(businesses)
    encodings = {
        (number, tuple(values))
        for number, values in businesses.select("number", city_col).collect()
    }
    assert len(encodings) == len({values for _, values in encodings}) == n_cities
    assert all(
        len(values) == input_dim and np.linalg.norm(values) == pytest.approx(1)
        for _, values in encodings
    )


def test_encoders_are_independent_of_partition_count(spark):
    rng = np.random.default_rng(0)
    users = rng.normal(size=(300, 3))
    businesses = users[:, :2] + rng.normal(size=(300, 2))
    visits = table(
        spark,
        "user_input array<float>, input array<float>",
        zip(users, businesses, strict=True),
    )
    encoders = [fit_encoders(visits.repartition(n), 3, 2) for n in (1, 32)]
    single_partition, multi_partition = (
        user.weights @ business.weights.T for user, business in encoders
    )
    assert single_partition == pytest.approx(multi_partition, abs=1e-9)
    assert single_partition == pytest.approx(np.eye(3, 2) / 2, abs=0.15)


def test_encoders_fitted_on_aggregates_match_per_visit_fit(spark, tiny_dir):
    ratings = [*generate_rating_log(3), ("loner", "b1", 4)]
    rng, input_dim = np.random.default_rng(0), 6
    pairs = sorted({row[:2] for row in ratings})
    inputs = {
        b: rng.integers(0, 3, input_dim) + np.eye(input_dim)[0]
        for b in sorted({b for _, b in pairs})
    }
    businesses = table(
        spark,
        "business_id string, input array<float>",
        [(b, x.tolist()) for b, x in inputs.items()],
    )
    store = FeatureStore.build(TableReader(spark, tiny_dir))
    users, *encoders = two_tower._train(
        build_rating_matrix(spark, ratings, 6), store, businesses, input_dim
    )

    profiles = {
        row.user_id: np.float32(row.profile).tolist() for row in users.collect()
    }
    visits = []
    for user, business in pairs:
        history = [inputs[b] for u, b in pairs if u == user and b != business]
        mean = np.mean(history or [np.zeros(input_dim)], axis=0)
        visits.append(
            (
                [*profiles[user], *mean, np.log1p(len(history)), float(bool(history))],
                inputs[business].tolist(),
            )
        )
    visits_df = table(spark, "user_input array<double>, input array<double>", visits)
    expected = fit_encoders(visits_df, len(visits[0][0]), input_dim)

    def compute_scores(encoder_pair):
        left, right = (
            (np.array(features) - e.mean) @ e.weights
            for features, e in zip(zip(*visits), encoder_pair)
        )
        return left @ right.T

    assert np.allclose(
        compute_scores(encoders), compute_scores(expected), rtol=0, atol=1e-9
    )


@pytest.mark.parametrize(("stretch", "all_settled"), [(1, False), (1000, True)])
def test_low_norm_vectors_are_searched_only_if_they_can_reach_top_k(
    spark, monkeypatch, stretch, all_settled
):
    monkeypatch.setattr(vector_search, "VALUES_PER_TILE_SIDE", 240)
    search_calls, search = [], VectorIndex.search
    monkeypatch.setattr(
        VectorIndex,
        "search",
        lambda *args, **kw: search_calls.append(args) or search(*args, **kw),
    )
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 4))
    queries = rng.normal(size=(20, 4))
    vectors[:28] *= stretch
    scores = queries @ vectors.T
    order = np.argsort(-scores).tolist()
    actual = vector_search.search_by_descending_norm(
        table(
            spark, "business_id long, vector array<double>", enumerate(vectors.tolist())
        ),
        table(
            spark, "query_id long, vector array<double>", enumerate(queries.tolist())
        ),
        table(
            spark,
            "query_id long, business_id long",
            [(query, ranking[0]) for query, ranking in enumerate(order)],
        ),
        3,
    )
    expected = [
        (q, ranking[n], float(scores[q, ranking[n]]), n)
        for q, ranking in enumerate(order)
        for n in (1, 2, 3)
    ]
    assert_same_rows(actual, expected)
    assert (len(search_calls) == 1) == all_settled
