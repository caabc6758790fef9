"""Two-tower retrieval: the dot product of two embeddings estimates how likely a user is to visit a business.

The business encoder uses metadata only, so it also embeds cold-start businesses with no ratings. The user encoder uses
the profile and the mean input of the rated businesses. Both are linear projections onto the directions in which user and
business inputs are most correlated (canonical correlation analysis; Hotelling, 1936). Their dot product is then the
least-squares estimate of how much more likely this user is to visit the business than the average user.

Training is a single pass that accumulates the inputs' Gram matrix over all visits, so it does not depend on partitioning.
The matrix is derived from one summary row per user and one per business, so no visit is joined to both sides' inputs.
Inputs are mostly zeros, so they are shuffled as sparse vectors of indices (``places``) and ``values``.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.matrices import matrix_to_arrow, arrow_to_matrix
from starcast.functions.profile_fields import normalize_city
from starcast.operators.entities import top_cities
from starcast.operators.features import (
    SCALAR_FEATURES,
    FeatureStore,
    feature_side,
    feature_sql,
)
from starcast.operators.joins import narrow_lookup_join, estimate_task_count
from starcast.operators.ordering import latest_per_key
from starcast.operators.ratings import RatingMatrix
from starcast.operators.recommend import LIST_LENGTH
from starcast.operators.vector_search import search_by_descending_norm
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_CITIES = 128
CITY_CODE_BITS = 64
VECTOR_LENGTH = 64
# Ridge regularization, so that features seen in few visits get less weight than common ones.
PRIOR_VISITS = 10.0
VISITS_PER_TASK = (20_000, 100_000)
ROWS_PER_CHUNK = 2048

_USER_FEATURES = [name for name in SCALAR_FEATURES if feature_side(name) == "user"]
_BUSINESS_FEATURES = [
    name for name in SCALAR_FEATURES if feature_side(name) == "business"
]

# Log-transform this count: unlike tree models, a linear model is sensitive to its long tail.
_FEATURE_SQL_OVERRIDES = {"biz_review_count": "log1p(greatest(biz_review_count, 0))"}


@dataclass(frozen=True)
class Encoder:
    """Linear encoder that outputs a bias term of 1, for the average visit, followed by ``(input - mean) @ weights``."""

    mean: np.ndarray
    weights: np.ndarray

    def vectors(self, inputs: np.ndarray) -> pa.Array:
        """Return the embedding of each row of ``inputs``."""
        return matrix_to_arrow(
            np.insert((inputs - self.mean) @ self.weights, 0, 1, axis=1).astype(
                np.float32
            )
        )

    def column(self, inputs: Column | str) -> Column:
        """Encode a column of input arrays as a column of embeddings."""

        @F.arrow_udf("array<float>")
        def encode(rows: pa.Array) -> pa.Array:
            return self.vectors(arrow_to_matrix(rows))

        return encode(inputs)


def _to_dense_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Convert sparse rows of ``places`` and ``values`` to a dense matrix."""
    matrix = np.zeros((len(batch), width))
    col_indices = batch["places"]
    row_indices = np.repeat(
        np.arange(len(batch)), col_indices.value_lengths().fill_null(0).to_numpy()
    )
    matrix[row_indices, col_indices.flatten().to_numpy()] = (
        batch["values"].flatten().to_numpy()
    )
    return matrix


def _build_user_inputs(
    profiles: np.ndarray, input_sums: np.ndarray, n_rated: np.ndarray
) -> np.ndarray:
    """Build user inputs from profiles, the summed inputs of rated businesses, and a column vector of rating counts."""
    return np.hstack(
        [
            profiles.astype(np.float32),
            input_sums / np.maximum(n_rated, 1),
            np.log1p(n_rated),
            n_rated > 0,
        ]
    )


def _visit_gram_matrix(visits: pa.RecordBatch) -> np.ndarray:
    design = np.hstack(
        [
            np.ones((len(visits), 1)),
            arrow_to_matrix(visits["user_input"]),
            arrow_to_matrix(visits["input"]),
        ]
    )
    return design.T @ design


def _summary_gram_matrix(summaries: pa.RecordBatch, width: int) -> np.ndarray:
    """Compute the contribution of a batch of ``_summarize_visits`` rows to the ``_visit_gram_matrix`` of all visits.

    The visited business is left out of the user's history to avoid target leakage. A visit is therefore its user's mean
    visit plus a deviation d on the business side and -d times the leave-one-out weight, 1 / (history - 1), on the user side.
    The Gram matrix of the deviations is that of the business inputs minus that of the users' mean inputs.
    """
    n_rated = summaries["history"].fill_null(0).to_numpy()[:, None]
    inputs, moments = _to_dense_matrix(summaries, width) / np.maximum(
        n_rated, 1
    ), arrow_to_matrix(summaries["moments"])
    business_gram, cross_gram, history_gram = (
        (inputs.T * weights) @ inputs for weights in moments.T
    )
    history = slice(-2 * width - 2, -width - 2)
    business = slice(-width, None)
    gram = np.zeros((1 + len(_USER_FEATURES) + 2 * width + 2,) * 2)
    (
        gram[business, business],
        gram[business, history],
        gram[history, business],
        gram[history, history],
    ) = (business_gram, -cross_gram, -cross_gram, history_gram)
    if (is_user := n_rated[:, 0] > 0).any():
        profiles, inputs, n_rated = (
            arrow_to_matrix(summaries["profile"].filter(is_user)),
            inputs[is_user],
            n_rated[is_user],
        )
        mean_user = _build_user_inputs(profiles, inputs * (n_rated - 1), n_rated - 1)
        mean_visits = np.sqrt(n_rated) * np.hstack(
            [np.ones_like(n_rated), mean_user, inputs]
        )
        gram += mean_visits.T @ mean_visits
    return gram


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, ROWS_PER_CHUNK)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_CHUNK)
    )


def _sum_gram_matrices(
    batches: Iterator[pa.RecordBatch], products: Callable
) -> Iterator[pa.RecordBatch]:
    totals = np.ravel(sum(map(products, _pieces(batches)), 0.0))
    positions = np.flatnonzero(totals)
    yield pa.record_batch({"position": positions, "total": totals[positions]})


def _encode_users(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, width: int
) -> Iterator[pa.RecordBatch]:
    for users in _pieces(batches):
        inputs = _build_user_inputs(
            arrow_to_matrix(users["profile"]),
            _to_dense_matrix(users, width),
            users["history"].to_numpy()[:, None],
        )
        yield pa.record_batch(
            {
                "query_id": users["user_id"],
                "vector": encoder.vectors(inputs.astype(np.float32)),
            }
        )


def fit_encoders(
    visits: DataFrame,
    user_width: int,
    business_width: int,
    products: Callable[[pa.RecordBatch], np.ndarray] = _visit_gram_matrix,
) -> tuple[Encoder, Encoder]:
    """Fit both encoders on rows of ``user_input`` and business ``input``, or rows whose ``products`` sum to the same matrix.

    Only the Gram matrix, one sum per pair of features, is collected to the driver.
    """
    partial_sums = visits.mapInArrow(
        partial(_sum_gram_matrices, products=products), "position long, total double"
    )
    totals = partial_sums.groupBy("position").sum("total").toArrow()
    gram = np.zeros((1 + user_width + business_width,) * 2)
    gram.flat[totals[0].to_numpy()] = totals[1].to_numpy()

    n_visits = max(gram[0, 0], 1)
    mean = gram[0, 1:] / n_visits
    covariance = (
        gram[1:, 1:] + PRIOR_VISITS * np.eye(len(mean))
    ) / n_visits - np.outer(mean, mean)
    user = slice(user_width)
    business = slice(user_width, None)
    whiten_user, whiten_business = (
        np.linalg.inv(np.linalg.cholesky(covariance[s, s])).T for s in (user, business)
    )
    left, correlations, right = np.linalg.svd(
        whiten_user.T @ covariance[user, business] @ whiten_business, False
    )
    return (
        Encoder(mean[user], (whiten_user @ left * correlations)[:, :VECTOR_LENGTH]),
        Encoder(mean[business], (whiten_business @ right.T)[:, :VECTOR_LENGTH]),
    )


def _concat_float_arrays(*arrays: Column) -> Column:
    return F.concat(*[array.cast("array<float>") for array in arrays])


def _scalar_feature_array(names: list[str]) -> Column:
    return F.array(
        *[
            F.expr(_FEATURE_SQL_OVERRIDES.get(name) or feature_sql(name))
            for name in names
        ]
    )


def _normalize_city(city: Column) -> Column:
    """Lowercase and trim a city name, collapsing each run of whitespace and punctuation to a single space."""
    return F.trim(
        F.regexp_replace(F.lower(normalize_city(city)), r"[\s\p{Z}\p{P}]+", " ")
    )


def build_city_input(records: DataFrame) -> tuple[Column, int]:
    """Return the feature array that encodes a business's ``city``, and its width.

    The ``N_CITIES`` most frequent cities in ``records`` are one-hot encoded. Every other city gets a unit-norm vector
    with one sign per bit of its hash, which keeps cities distinguishable without the width growing with cardinality.
    """
    name = _normalize_city(F.col("city"))
    frequent_cities = sorted(
        row.city
        for row in top_cities(records.select(name.alias("city")), N_CITIES).collect()
    )
    cities = F.lit(frequent_cities).cast("array<string>")
    one_hot = F.zip_with(
        cities,
        F.array_repeat(name, len(frequent_cities)),
        lambda city, business_city: city == business_city,
    )
    hashes = F.array_repeat(F.xxhash64(name), CITY_CODE_BITS)
    signs = F.transform(
        hashes,
        lambda hashed, bit: (2 * F.getbit(hashed, bit) - 1) / CITY_CODE_BITS**0.5,
    )
    hash_encoding = F.when(
        F.array_contains(cities, name), F.array_repeat(F.lit(0.0), CITY_CODE_BITS)
    ).otherwise(signs)
    return (
        _concat_float_arrays(one_hot, hash_encoding),
        len(frequent_cities) + CITY_CODE_BITS,
    )


def _build_business_inputs(
    matrix: RatingMatrix, store: FeatureStore, records: DataFrame, city_input: Column
) -> DataFrame:
    """Build the ``input`` and ``visitors`` count of every business with a record or a rating.

    For an unrated business, ``visitors`` is imputed from its review count and the visitors per review of rated ones.
    """
    cities = latest_per_key(
        records.select("business_id", "line_no", "city"), ["business_id"]
    )
    businesses = cities.join(matrix.businesses, "business_id", "full").join(
        store.businesses, "business_id", "left"
    )
    inputs = _concat_float_arrays(
        _scalar_feature_array(_BUSINESS_FEATURES),
        F.expr(store.flag_lists()["category_flags"]),
        city_input,
    )
    review_count = F.greatest("biz_review_count", F.lit(1)).alias("stated")
    businesses = materialize(
        businesses.select("business_id", "support", review_count, inputs.alias("input"))
    )
    visitors_per_review = (
        businesses.dropna(subset=["support"])
        .agg(F.sum("support") / F.sum("stated"))
        .first()[0]
        or 1.0
    )
    return businesses.withColumn(
        "visitors", F.coalesce("support", visitors_per_review * F.col("stated"))
    )


def _to_sparse_inputs(businesses: DataFrame) -> DataFrame:
    indices_expr = "array_compact(transform(input, (value, place) -> if(value != 0, smallint(place), NULL))) AS places"
    return materialize(
        businesses.selectExpr(
            "business_id", indices_expr, "filter(input, value -> value != 0) AS values"
        )
    )


def _build_user_states(
    matrix: RatingMatrix, visits: DataFrame, inputs: DataFrame, store: FeatureStore
) -> DataFrame:
    """Return the ``profile`` and the count and sum of rated business inputs for every user with a record or a rating.

    Short histories are repartitioned by user and then aggregated. Long ones are partially aggregated before the shuffle.
    """

    def sum_inputs_by_user(visit_inputs: DataFrame) -> DataFrame:
        entries = visit_inputs.select(
            "user_id", "history", F.inline(F.arrays_zip("places", "values"))
        )
        sums = entries.groupBy("user_id", "history", "places").agg(
            F.sum("values").alias("values")
        )
        sparse_sums = sums.groupBy("user_id", "history").agg(
            F.collect_list(F.struct("places", "values")).alias("sums")
        )
        return sparse_sums.select("user_id", "history", "sums.places", "sums.values")

    is_heavy_user = F.col("history") > matrix.history_limit
    light_visits, heavy_visits = (
        narrow_lookup_join(visits.filter(condition), inputs, "business_id")
        for condition in (~is_heavy_user, is_heavy_user)
    )
    n_tasks = estimate_task_count(
        visits.sparkSession, matrix.totals.n_pairs, VISITS_PER_TASK
    )
    histories = materialize(
        sum_inputs_by_user(light_visits.repartition(n_tasks, "user_id"))
    )
    if matrix.totals.max_history > matrix.history_limit:
        histories = histories.unionByName(sum_inputs_by_user(heavy_visits))
    users = store.users.join(histories, "user_id", "full").fillna(0, "history")
    return materialize(
        users.select(
            *histories.columns, _scalar_feature_array(_USER_FEATURES).alias("profile")
        )
    )


def _summarize_visits(
    visits: DataFrame, inputs: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per business and per user with visits. ``moments`` sums 1, ``weight`` and its square, negated for users."""
    weight = 1 / F.greatest(F.col("history") - 1, F.lit(1))
    powers = F.lit(1.0), weight, weight * weight
    business_moments = visits.groupBy("business_id").agg(
        F.array(*map(F.sum, powers)).alias("moments")
    )
    user_summaries = users.filter("history > 0").withColumn(
        "moments", F.array(*[-F.col("history") * x for x in powers])
    )
    business_summaries = business_moments.join(inputs, "business_id").drop(
        "business_id"
    )
    return user_summaries.drop("user_id").unionByName(
        business_summaries, allowMissingColumns=True
    )


def _train(
    matrix: RatingMatrix, store: FeatureStore, businesses: DataFrame, width: int
) -> tuple[DataFrame, Encoder, Encoder]:
    """Train on each business's ``input`` and return the user states, the user encoder and the business encoder."""
    history_lengths = matrix.users.select("user_id", "history")
    inputs = _to_sparse_inputs(businesses)
    visits = materialize(
        narrow_lookup_join(matrix.current.select(*PAIR_KEY), history_lengths, "user_id")
    )
    users = _build_user_states(matrix, visits, inputs, store)
    gram_fn = partial(_summary_gram_matrix, width=width)
    return users, *fit_encoders(
        _summarize_visits(visits, inputs, users),
        len(_USER_FEATURES) + width + 2,
        width,
        gram_fn,
    )


def retrieve_top_k(
    matrix: RatingMatrix, store: FeatureStore, records: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Retrieve the top ``k`` businesses that the user has not rated, for every user with a rating or a profile.

    ``new_business`` flags businesses with no ratings. ``records`` are the business records, which supply the cities.
    """
    city_input, city_width = build_city_input(records)
    business_width = (
        len(_BUSINESS_FEATURES) + len(store.vocabulary.categories) + city_width
    )
    businesses = _build_business_inputs(matrix, store, records, city_input)
    rated_pairs = matrix.current.select(*PAIR_KEY)
    users, user_encoder, business_encoder = _train(
        matrix, store, businesses, business_width
    )

    # Scale by the business's visitor count to convert the relative likelihood to an absolute one.
    encoded = businesses.select(
        "business_id", "visitors", business_encoder.column("input").alias("vector")
    )
    weighted = F.transform("vector", lambda x: x * F.col("visitors"))
    catalogue = materialize(encoded.select("business_id", weighted.alias("vector")))
    query_schema = users.selectExpr(
        "user_id AS query_id", "CAST(NULL AS array<float>) AS vector"
    ).schema
    queries = users.mapInArrow(
        partial(_encode_users, encoder=user_encoder, width=business_width), query_schema
    )
    results = search_by_descending_norm(
        catalogue, queries, rated_pairs.toDF("query_id", "business_id"), k
    )
    return narrow_lookup_join(
        results, businesses.select("business_id", "support"), "business_id"
    ).selectExpr(
        "query_id AS user_id",
        "rank_no",
        "business_id",
        "score",
        "support IS NULL AS new_business",
    )
