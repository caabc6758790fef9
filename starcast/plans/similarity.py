"""Queries that compute item-item similarity between businesses."""

from pyspark.sql import DataFrame, SparkSession

from starcast.jobs.rating_store import RatingStore
from starcast.operators import audiences, graphs, recommend
from starcast.operators.ratings import RatingMatrix, get_latest_ratings
from starcast.operators.similarity import (
    get_recent_ratings,
    compute_candidate_similarities,
    similarities,
)
from starcast.plans.ratings import LATEST_RATINGS_SQL, rating_matrix
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize, new_scratch_path
from starcast.sources.tables import TableReader


def business_similarity(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store and return the Pearson similarity of each pair of businesses with at least two common raters."""
    rating_store = RatingStore(spark, store or new_scratch_path(spark, "store"))
    rating_store.load(TableReader(spark, data_dir).read("ratings"))
    return rating_store.similarities()


def candidate_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the similarities needed to score the test pairs, including those with no common raters."""
    return compute_candidate_similarities(
        rating_matrix(spark, data_dir), TableReader(spark, data_dir).read("test_pairs")
    )


def capped_history_similarity(
    spark: SparkSession, data_dir: str, per_user: int = 50
) -> DataFrame:
    """Compute similarities from each user's most recent ratings to limit the influence of very active users."""
    ratings = get_latest_ratings(TableReader(spark, data_dir).read("ratings"))
    recent_ratings = get_recent_ratings(ratings, per_user).select(*PAIR_KEY, "stars")
    return similarities(RatingMatrix.from_current(materialize(recent_ratings)))


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 20 nearest neighbours, down-weighting similarities based on few common raters."""
    return recommend.similar_businesses(rating_matrix(spark, data_dir))


def similarity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of businesses linked by a similarity of at least 0.8 over five or more raters."""
    return graphs.similarity_clusters(rating_matrix(spark, data_dir))


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of businesses whose rater sets have a Jaccard similarity of at least 0.3."""
    return audiences.find_similar_audiences(
        TableReader(spark, data_dir).read("ratings")
    )


# The enclosing statement must define a ``rated`` table with one rating per user-business pair.
PEARSON_SQL = """
SELECT business_a, business_b, n_common,
       CASE WHEN var_a * var_b = 0 THEN 0 ELSE cov / sqrt(var_a * var_b) END AS similarity
FROM (
    SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_common,
           count(*) * sum(a.stars * b.stars) - sum(a.stars) * sum(b.stars) AS cov,
           count(*) * sum(a.stars * a.stars) - sum(a.stars) * sum(a.stars) AS var_a,
           count(*) * sum(b.stars * b.stars) - sum(b.stars) * sum(b.stars) AS var_b
    FROM rated a JOIN rated b USING (user_id) GROUP BY ALL
)
"""

SIMILARITY_TABLE_SQL = (
    f"SELECT * FROM ({PEARSON_SQL}) WHERE business_a <= business_b AND n_common >= 2"
)

BUSINESS_SIMILARITY_SQL = f"WITH rated AS ({LATEST_RATINGS_SQL}) {SIMILARITY_TABLE_SQL}"

CAPPED_HISTORY_SIMILARITY_SQL = f"""
WITH rated AS (
    SELECT * FROM ({LATEST_RATINGS_SQL}) QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) <= 50
)
{SIMILARITY_TABLE_SQL}
"""

CANDIDATE_SIMILARITY_SQL = f"""
WITH rated AS ({LATEST_RATINGS_SQL}),
needed AS (
    SELECT DISTINCT least(t.business_id, r.business_id) AS business_a,
                    greatest(t.business_id, r.business_id) AS business_b
    FROM test_pairs t JOIN rated r USING (user_id) WHERE t.business_id IN (SELECT business_id FROM rated)
)
SELECT business_a, business_b, coalesce(n_common, 0) AS n_common, coalesce(similarity, 0) AS similarity
FROM needed LEFT JOIN ({PEARSON_SQL}) USING (business_a, business_b)
"""

NEIGHBOUR_WEIGHTS_SQL = f"""
WITH rated AS ({LATEST_RATINGS_SQL})
SELECT business_a AS business_id, business_b AS neighbour_id, n_common, similarity,
       similarity * ln(1 + n_common) / ln(6) AS weight
FROM ({PEARSON_SQL}) WHERE similarity > 0
"""

SIMILAR_BUSINESSES_SQL = f"""
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY round(weight, 9) DESC, neighbour_id)::INT AS rank_no,
       neighbour_id, n_common, similarity, weight
FROM ({NEIGHBOUR_WEIGHTS_SQL}) WHERE business_id <> neighbour_id QUALIFY rank_no <= 20
"""

SIMILAR_AUDIENCES_SQL = """
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS n FROM (SELECT DISTINCT user_id, business_id FROM ratings)
)
SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM links a JOIN links b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id, a.n, b.n HAVING jaccard >= 0.3e0
"""
