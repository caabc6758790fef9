"""Pearson similarity between businesses over their common raters, computed from six sums per business pair.

Ratings are self-joined on the user, so a business that everybody rated is not a hot key: its pairs are partially
aggregated before the shuffle. Skew comes from users who rated nearly everything, whose pair count is quadratic.

For the full table, almost all of those pairs are discarded, since a correlation needs two raters. So each business
holds out one rating, its *anchor*: that of its most active rater, if that user's history is long. Of any two common
raters of two businesses, the less active is the anchor of neither, so every qualifying pair is still found. The anchor's
contribution is then added with a lookup join. The result is exact, and the most active user is never self-joined.

When only some pairs are needed, long histories are not self-joined. Those raters are looked up per required pair.

Pairs far outnumber ratings, so they are aggregated on the matrix's integer indices and decoded to ids at the end.
When they need more than one task, they are not shuffled individually: each rating is partitioned by business with the
rest of its user's history as an array, and the pairs are exploded and aggregated within that partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.once import with_pushdown_barrier
from starcast.functions.scoring import pearson, significance_weight
from starcast.operators.joins import (
    JOINED_ROWS_PER_TASK,
    JoinSizeEstimate,
    fan_out_join,
    semi_join,
    lookup_join,
    estimate_task_count,
    tiled_join,
)
from starcast.operators.ordering import top_k_per_group
from starcast.operators.ratings import RatingMatrix
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize

BUSINESS_PAIR = ("business_a", "business_b")
MIN_COMMON_RATERS = 2
# Use per-pair lookups only when ratings outnumber pairs by at least this factor.
RATINGS_PER_LOOKUP = 8
# Bounded because each task holds the sums of all its pairs in memory.
PAIRS_PER_TASK = (50_000, 1_000_000)

_SUM_COLUMNS = ("n_common", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def pearson_from_sums(sums: DataFrame) -> DataFrame:
    """Return ``n_common`` and the Pearson ``similarity`` for each business pair."""
    return sums.select(
        *BUSINESS_PAIR,
        "n_common",
        pearson(*map(F.col, _SUM_COLUMNS)).alias("similarity"),
    )


def similarities(matrix: RatingMatrix, for_pairs: DataFrame | None = None) -> DataFrame:
    """Compute the similarity of every business pair with at least two common raters, ``business_a <= business_b``.

    With ``for_pairs``, return only those needed to score these (user, business) pairs, still computed over all raters.
    """
    if for_pairs is None:
        return _decode_business_ids(matrix, compute_indexed_similarities(matrix))
    return compute_candidate_similarities(matrix, for_pairs).filter(
        F.col("n_common") >= MIN_COMMON_RATERS
    )


def compute_indexed_similarities(
    matrix: RatingMatrix, for_pairs: DataFrame | None = None
) -> DataFrame:
    """Compute ``similarities`` keyed by the matrix's integer indices.

    If ``for_pairs`` is large and no history is long, all similarities are returned: enumerating the required ones would
    cost more than computing the rest. The enumeration has one row per pair and entry in its user's history, and the
    cost estimate assumes that users are queried in proportion to their rating counts.
    """
    indexed = matrix.numbered
    totals = matrix.numbered.totals
    all_short = totals.max_history <= indexed.history_limit
    cost_per_pair = max(
        RATINGS_PER_LOOKUP, totals.squared_histories / max(1, totals.n_pairs)
    )
    if for_pairs is None or (
        all_short and cost_per_pair * for_pairs.count() > totals.n_pairs
    ):
        return pearson_from_sums(_compute_indexed_pair_sums(indexed))
    return pearson_from_sums(
        _compute_scoring_sums(matrix, for_pairs).filter(
            F.col("n_common") >= MIN_COMMON_RATERS
        )
    )


def compute_candidate_similarities(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute the similarity of each pair's business to each business its user rated, with no minimum rater count."""
    return _decode_business_ids(
        matrix, pearson_from_sums(_compute_scoring_sums(matrix, pairs))
    )


def compute_pair_sums(matrix: RatingMatrix) -> DataFrame:
    """Compute the Pearson sums for every business pair with at least two common raters."""
    return _decode_business_ids(matrix, _compute_indexed_pair_sums(matrix.numbered))


def _compute_indexed_pair_sums(matrix: RatingMatrix) -> DataFrame:
    ratings = matrix.current.select(*PAIR_KEY, "stars")
    totals = matrix.totals
    if totals.max_history <= matrix.history_limit:
        sums = _aggregate_history_pairs(
            matrix,
            ratings,
            JoinSizeEstimate(totals.squared_histories, totals.max_history),
        )
    else:
        heavy_ratings = materialize(
            lookup_join(ratings, _get_heavy_users(matrix), "user_id", "inner")
        )
        most_active = F.max(F.struct("history", "user_id", "stars"))
        anchors = materialize(
            heavy_ratings.groupBy("business_id").agg(most_active.alias("anchor"))
        )
        non_anchors = materialize(
            lookup_join(
                ratings,
                anchors.select("anchor.user_id", "business_id"),
                PAIR_KEY,
                "left_anti",
            )
        )
        sums = _add_anchor_ratings(
            _sum_by_packed_key(matrix, _self_join_ratings(non_anchors)),
            anchors,
            heavy_ratings,
        )
    return sums.filter(F.col("n_common") >= MIN_COMMON_RATERS)


def lookup_co_ratings(ratings: DataFrame, business_pairs: DataFrame) -> DataFrame:
    """Return one row with the stars ``x`` and ``y`` per common rater of each of the distinct ``business_pairs``.

    Each pair scans the raters of the business with fewer ratings and probes the other. A hot business is therefore
    scanned only when paired with an even hotter one, and no user's ratings are self-joined.
    """
    rating_counts = ratings.groupBy("business_id").count()
    pairs_with_counts = business_pairs.select(*BUSINESS_PAIR)
    for side in "ab":
        pairs_with_counts = lookup_join(
            pairs_with_counts,
            rating_counts.toDF(f"business_{side}", f"n_{side}"),
            f"business_{side}",
            "inner",
        )
    lookup_keys = pairs_with_counts.selectExpr(
        *BUSINESS_PAIR,
        "if(n_a <= n_b, business_a, business_b) AS walked_id",
        "if(n_a <= n_b, business_b, business_a) AS business_id",
    )
    raters = ratings.selectExpr(
        "business_id AS walked_id", "user_id", "stars AS walked_stars"
    )
    joined = lookup_join(
        tiled_join(materialize(lookup_keys), raters, "walked_id"),
        ratings.select(*PAIR_KEY, "stars"),
        PAIR_KEY,
        "inner",
    )
    return joined.selectExpr(
        *BUSINESS_PAIR,
        "if(walked_id = business_a, walked_stars, stars) AS x",
        "if(walked_id = business_a, stars, walked_stars) AS y",
    )


def compute_sum_deltas(histories: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the per-pair sum deltas caused by new or updated ratings, given their users' stored ``histories``."""
    merged = histories.selectExpr(*PAIR_KEY, "stars AS before").join(
        changes.select(*PAIR_KEY, "stars"), list(PAIR_KEY), "full"
    )
    merged = materialize(
        merged.selectExpr(
            *PAIR_KEY,
            "before",
            "nvl(stars, before) AS after",
            "stars IS NOT NULL AS changed",
        )
    )
    rating = F.struct("business_id", "before", "after", "changed")
    changed = merged.filter("changed").select("user_id", rating.alias("first"))
    joined = tiled_join(
        changed, merged.select("user_id", rating.alias("second")), "user_id"
    )
    # Two changed ratings match in both orders, so keep only one to avoid double counting.
    rating_pairs = joined.filter("first <= second OR NOT second.changed")
    rating_pairs = rating_pairs.selectExpr(
        "least(first, second) AS a", "greatest(first, second) AS b"
    )
    old, new = (
        _pearson_terms(F.col(f"a.{state}"), F.col(f"b.{state}"))
        for state in ("before", "after")
    )
    keys = F.col("a.business_id").alias("business_a"), F.col("b.business_id").alias(
        "business_b"
    )
    return rating_pairs.groupBy(*keys).agg(
        *[F.sum(new[name] - old[name]).alias(name) for name in _SUM_COLUMNS]
    )


def apply_sum_deltas(
    deltas: DataFrame, stored_sums: DataFrame, stored_ratings: DataFrame
) -> DataFrame:
    """Apply the output of ``compute_sum_deltas`` to that of ``compute_pair_sums`` and return only the updated rows.

    A pair missing from the stored table had at most one common rater, who is looked up in the stored ratings.
    """
    stored = stored_sums.select(*BUSINESS_PAIR, F.struct(*_SUM_COLUMNS).alias("stored"))
    total_exprs = [f"{name} + nvl(stored.{name}, 0) AS {name}" for name in _SUM_COLUMNS]
    joined = deltas.join(stored, list(BUSINESS_PAIR), "left")
    merged = materialize(
        joined.selectExpr(*BUSINESS_PAIR, *total_exprs, "stored IS NULL AS unlisted")
    )
    backfilled_sums = _lookup_pair_sums(
        stored_ratings, merged.filter("unlisted").select(*BUSINESS_PAIR)
    )
    partial_sums = merged.drop("unlisted").unionByName(backfilled_sums)
    sums = partial_sums.groupBy(*BUSINESS_PAIR).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )
    return sums.filter(F.col("n_common") >= MIN_COMMON_RATERS)


def get_recent_ratings(
    ratings: DataFrame, max_per_user: int, order: str = "line_no"
) -> DataFrame:
    """Return the latest ``max_per_user`` ratings for each user."""
    return top_k_per_group(ratings, ["user_id"], [F.desc(order)], max_per_user).drop(
        "rank_no"
    )


def build_neighbour_weights(similarity_table: DataFrame) -> DataFrame:
    """Convert positive similarities to weighted edges from ``business_id`` to ``neighbour_id``, in both directions."""
    a, b = (F.col(name) for name in BUSINESS_PAIR)
    positive = similarity_table.filter(F.col("similarity") > 0)
    return positive.withColumn(
        "business_id", F.explode(F.when(a == b, F.array(a)).otherwise(F.array(a, b)))
    ).select(
        "business_id",
        F.when(F.col("business_id") == a, b).otherwise(a).alias("neighbour_id"),
        "n_common",
        "similarity",
        significance_weight(F.col("similarity"), F.col("n_common")).alias("weight"),
    )


def collect_user_histories(ratings: DataFrame, business_span: int) -> DataFrame:
    """Collect each user's rated business indices (``numbers``) and ``stars``, sorted by stars for better compression."""
    business_index = (
        F.col("business_id")
        .cast("int" if business_span <= 1 << 31 else "long")
        .alias("number")
    )
    histories = ratings.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("stars", business_index))).alias("rated")
    )
    return histories.select(
        "user_id",
        with_pushdown_barrier(
            {"numbers": F.col("rated.number"), "stars": F.col("rated.stars")}
        ),
    )


def _get_heavy_users(matrix: RatingMatrix) -> DataFrame:
    return matrix.users.select("user_id", "history").filter(
        F.col("history") > matrix.history_limit
    )


def _decode_business_ids(matrix: RatingMatrix, business_pairs: DataFrame) -> DataFrame:
    return matrix.numbers.businesses.decode(business_pairs, *BUSINESS_PAIR)


def _compute_scoring_sums(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute the sums between each pair's business and each business its user rated, keyed by integer index."""
    indexed = matrix.numbered
    pairs = materialize(
        matrix.numbers.encode(pairs.select(*PAIR_KEY)).dropna().distinct()
    )
    business_ids = (
        semi_join(indexed.current, pairs, "user_id")
        .select("business_id")
        .union(pairs.select("business_id"))
    )
    return _compute_candidate_sums(indexed, _needed_pairs(indexed, pairs), business_ids)


def _needed_pairs(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Return the required business pairs, with duplicates. Partitions are sized for the join output, which AQE cannot predict."""
    n_tasks = estimate_task_count(
        pairs.sparkSession, matrix.totals.squared_histories, JOINED_ROWS_PER_TASK
    )
    known_pairs = semi_join(pairs, matrix.current, "business_id").repartition(
        n_tasks, *PAIR_KEY
    )
    neighbours = matrix.current.selectExpr("user_id", "business_id AS neighbour_id")
    pair_cols = "business_id", "neighbour_id"
    required_pairs = fan_out_join(
        known_pairs, neighbours, "user_id", matrix.totals.max_history
    ).select(F.least(*pair_cols), F.greatest(*pair_cols))
    return required_pairs.toDF(*BUSINESS_PAIR)


def _compute_candidate_sums(
    matrix: RatingMatrix, required_pairs: DataFrame, business_ids: DataFrame
) -> DataFrame:
    """Compute the sums for the ``required_pairs`` among ``business_ids``, including pairs with no common raters.

    Short histories are cheaper to self-join and filter than to look up, and their cost per rating is bounded.
    """
    light_ratings = matrix.current.select(*PAIR_KEY, "stars")
    totals = matrix.totals
    if totals.max_history <= matrix.history_limit:
        extra_pairs = required_pairs.withColumn("needed", F.lit(True))
    else:
        flagged = materialize(
            lookup_join(light_ratings, _get_heavy_users(matrix), "user_id")
        )
        required_pairs = materialize(required_pairs.distinct())
        light_ratings = flagged.filter("history IS NULL")
        heavy_co_ratings = lookup_co_ratings(
            flagged.filter("history IS NOT NULL"), required_pairs
        )
        extra_pairs = heavy_co_ratings.unionByName(
            required_pairs.withColumn("needed", F.lit(True)), allowMissingColumns=True
        )
    max_history = min(totals.max_history, matrix.history_limit)
    ratings = materialize(
        semi_join(light_ratings.select(*PAIR_KEY, "stars"), business_ids, "business_id")
    )
    size = JoinSizeEstimate(
        min(totals.squared_histories, ratings.count() * max_history), max_history
    )
    sums = _aggregate_history_pairs(
        matrix, ratings, size, extra_pairs, F.max("needed").alias("needed")
    )
    return sums.filter("needed").drop("needed")


def _lookup_pair_sums(ratings: DataFrame, business_pairs: DataFrame) -> DataFrame:
    """Compute the sums for ``business_pairs`` that have a common rater. The pairs must be materialized and distinct."""
    if RATINGS_PER_LOOKUP * business_pairs.count() <= ratings.count():
        return (
            lookup_co_ratings(ratings, business_pairs)
            .groupBy(*BUSINESS_PAIR)
            .agg(*_pearson_sum_aggs())
        )
    matrix = RatingMatrix.from_current(ratings)
    required_pairs = materialize(
        matrix.numbers.businesses.encode(business_pairs, *BUSINESS_PAIR).dropna()
    )
    business_ids = required_pairs.select(
        F.explode(F.array(*BUSINESS_PAIR)).alias("business_id")
    )
    return _decode_business_ids(
        matrix,
        _compute_candidate_sums(matrix.numbered, required_pairs, business_ids).filter(
            "n_common > 0"
        ),
    )


def _aggregate_history_pairs(
    matrix: RatingMatrix,
    ratings: DataFrame,
    size: JoinSizeEstimate,
    extra_pairs: DataFrame | None = None,
    *extra_aggs: Column,
) -> DataFrame:
    """Aggregate the business pairs within the short histories in ``ratings``, together with any ``extra_pairs``.

    A hot business, whose partner lists would skew a partition, has its pairs partially aggregated before the shuffle
    instead. There are never more hot businesses than tasks.
    """

    def union_extra_pairs(df: DataFrame) -> DataFrame:
        return (
            df
            if extra_pairs is None
            else df.unionByName(extra_pairs, allowMissingColumns=True)
        )

    n_tasks = estimate_task_count(ratings.sparkSession, size.rows / 2, PAIRS_PER_TASK)
    if n_tasks == 1:
        return _sum_by_packed_key(
            matrix, union_extra_pairs(_self_join_ratings(ratings, size)), *extra_aggs
        )
    ratings_per_task = ratings.count() / n_tasks
    ratings = ratings.dropna(subset=list(PAIR_KEY))
    hot_keys = (
        ratings.groupBy("business_id")
        .count()
        .filter(F.col("count") > ratings_per_task)
        .collect()
    )
    is_hot_key = F.col("business_a").isin([row.business_id for row in hot_keys])
    partner_lists = union_extra_pairs(
        _with_partner_lists(matrix, ratings.repartition(n_tasks, "user_id"))
    )
    partitioned = partner_lists.filter(~is_hot_key).repartition(n_tasks, "business_a")
    sums = (
        _explode_partner_lists(partitioned)
        .groupBy(*BUSINESS_PAIR)
        .agg(*_pearson_sum_aggs(), *extra_aggs)
    )
    return sums.unionByName(
        _sum_by_packed_key(
            matrix,
            _explode_partner_lists(partner_lists.filter(is_hot_key)),
            *extra_aggs,
        )
    )


def _with_partner_lists(matrix: RatingMatrix, ratings: DataFrame) -> DataFrame:
    """Return each rating as ``business_a`` and ``x``, with its user's higher-indexed businesses (``partners``) and their stars."""
    histories = collect_user_histories(ratings, matrix.business_span)
    return histories.selectExpr(
        "*", "posexplode(numbers) AS (place, number)"
    ).selectExpr(
        "bigint(number) AS business_a",
        "bigint(NULL) AS business_b",
        "stars[place] AS x",
        "double(NULL) AS y",
        "filter(numbers, other -> other > number) AS partners",
        "filter(stars, (value, slot) -> numbers[slot] > number) AS partner_stars",
    )


def _explode_partner_lists(partner_lists: DataFrame) -> DataFrame:
    """Pair each ``_with_partner_lists`` row with itself and its partners. Rows with null lists are already pairs."""
    exploded = partner_lists.selectExpr(
        "*", "posexplode_outer(concat(array(business_a), partners)) AS (place, partner)"
    )
    stars = F.expr("if(place = 0, x, partner_stars[place - 1])")
    partner_cols = {
        "business_b": F.coalesce("partner", "business_b"),
        "y": F.coalesce(stars, "y"),
    }
    return exploded.withColumns(partner_cols).drop(
        "partners", "partner_stars", "place", "partner"
    )


def _self_join_ratings(
    ratings: DataFrame, size: JoinSizeEstimate | None = None
) -> DataFrame:
    a, b = (
        ratings.selectExpr(
            "user_id", f"business_id AS business_{side}", f"stars AS {alias}"
        )
        for side, alias in ("ax", "by")
    )
    return (
        tiled_join(a, b, "user_id", size=size)
        .filter("business_a <= business_b")
        .select(*BUSINESS_PAIR, "x", "y")
    )


def _pearson_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return one rater's contribution to each of a pair's sums, or zero if either rating is null."""
    terms = zip(_SUM_COLUMNS, (1, x, y, x * x, y * y, x * y), strict=True)
    return {
        name: F.when(x.isNotNull() & y.isNotNull(), term).otherwise(0)
        for name, term in terms
    }


def _pearson_sum_aggs() -> list[Column]:
    return [
        F.sum(term).alias(name)
        for name, term in _pearson_terms(F.col("x"), F.col("y")).items()
    ]


def _sum_by_packed_key(
    matrix: RatingMatrix, co_ratings: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate by business index pair. Packing the pair into one integer key halves the compressed shuffle size."""
    span = matrix.business_span
    sums = co_ratings.groupBy(
        F.expr(f"business_a * {span} + business_b AS pair_no")
    ).agg(*_pearson_sum_aggs(), *extra_aggs)
    return sums.selectExpr(
        f"pair_no div {span} AS business_a",
        f"pair_no % {span} AS business_b",
        *sums.columns[1:],
    )


def _add_anchor_ratings(
    sums: DataFrame, anchors: DataFrame, heavy_ratings: DataFrame
) -> DataFrame:
    """Add the only common rater that a pair's sums can be missing: the less active of its two anchors.

    The more active one cannot have rated the other business, or it would be the anchor there too.
    """
    for side in "ab":
        sums = lookup_join(
            sums, anchors.toDF(f"business_{side}", f"anchor_{side}"), f"business_{side}"
        )
    from_a = F.col("from_a")
    probes = sums.withColumn("from_a", F.col("anchor_a") <= F.col("anchor_b")).select(
        *BUSINESS_PAIR,
        *_SUM_COLUMNS,
        from_a,
        F.when(from_a, F.col("anchor_a"))
        .when(~from_a, F.col("anchor_b"))
        .alias("anchor"),
        F.when(from_a, F.col("business_b"))
        .otherwise(F.col("business_a"))
        .alias("business_id"),
    )
    joined = lookup_join(
        probes.select("*", "anchor.user_id"),
        heavy_ratings.select(*PAIR_KEY, "stars"),
        PAIR_KEY,
    )

    anchor_stars = F.col("anchor.stars")
    other_stars = F.col("stars")
    terms = _pearson_terms(
        F.when(from_a, anchor_stars).otherwise(other_stars),
        F.when(from_a, other_stars).otherwise(anchor_stars),
    )
    return joined.select(
        *BUSINESS_PAIR,
        with_pushdown_barrier(
            {name: F.col(name) + term for name, term in terms.items()}
        ),
    )
