"""Exact maximum inner product search over business vectors.

Businesses are clustered into k-means cells. A cell's centroid, radius and maximum norm give an upper bound on its members'
scores. Each query first probes the cells with the highest centroid scores, then every other cell whose bound exceeds
its k-th score so far. How much this prunes depends on how well the vectors cluster; the result does not.

Queries and businesses are hash-partitioned into a grid of bounded-size tiles, and a query probes the cells within each
of its tiles. It is therefore shuffled once per catalogue partition, regardless of how many cells it probes.
"""

import math
import sys
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starcast.functions.matrices import arrow_to_matrix
from starcast.operators.joins import (
    MAX_TASKS,
    deterministic_task_count,
    semi_join,
    lookup_join,
    estimate_task_count,
)
from starcast.operators.ordering import top_k_per_group
from starcast.sources.scratch import checkpoint, materialize
from starcast.sources.tables import create_small_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Caps the cell metadata sent to each task. Past this limit, cells grow larger and are scored block by block.
MAX_CELLS = 16_384
MIN_MEAN_CELL_ROWS = 1024
FIRST_CELLS = 4
BLOCK_ROWS = 2048
QUERIES_PER_BLOCK = 256
BOUNDS_AT_ONCE = 1 << 21
VALUES_PER_TILE_SIDE = 1 << 24
EXCLUSIONS_PER_TILE = 2_000_000
VECTORS_PER_TASK = (50_000, 2_000_000)
SCORES_PER_TASK = (2_000_000, 50_000_000_000)
SEED = 42
ROUNDING_MARGIN = 1 + 1e-9


def dot(a: Column | str, b: Column | str) -> Column:
    """Return the dot product of two array columns."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize ``vector`` so that dot products are cosine similarities. Zero vectors stay zero."""
    scaled = F.transform(
        "vector", lambda x: F.coalesce(F.try_divide(x, F.col("_length")), F.lit(0.0))
    )
    return (
        vectors.withColumn("_length", F.sqrt(dot("vector", "vector")))
        .withColumn("vector", scaled)
        .drop("_length")
    )


@dataclass(frozen=True)
class IndexCells:
    """Metadata of the non-empty cells: ids (``numbers``), ``centres``, ``radii`` and maximum norms (``lengths``)."""

    numbers: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray

    def to_visit(
        self, vectors: np.ndarray, thresholds: np.ndarray, first_round: bool
    ) -> np.ndarray:
        """Return a mask of cells to probe per query: the top-scoring in the first round, then all that may beat its threshold."""
        centroid_scores = vectors @ self.centres.T
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if not first_round:
            return (
                np.minimum(centroid_scores + norms * self.radii, norms * self.lengths)
                > thresholds[:, None]
            )
        top_cells = np.argpartition(
            -centroid_scores, min(FIRST_CELLS, len(self.numbers)) - 1, axis=1
        )[:, :FIRST_CELLS]
        mask = np.zeros(centroid_scores.shape, bool)
        np.put_along_axis(mask, top_cells, True, axis=1)
        return mask


class _TopKAccumulator:
    """Running top ``k`` ``columns`` and their ``scores`` for each query in a batch. Ties go to the lower column index."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.scores = np.full((n_queries, k), -np.inf)
        self.columns = np.zeros((n_queries, k), np.int64)

    def offer(
        self, queries: np.ndarray, columns: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a block of ``scores``, with one row for each of ``queries``, into the running top k."""
        thresholds = np.maximum(self.scores[queries, -1], np.finfo(float).min)
        has_candidate = scores.max(axis=1) >= thresholds
        if not has_candidate.any():
            return
        queries = queries[has_candidate]
        scores = scores[has_candidate]
        k = self.k
        is_candidate = scores >= thresholds[has_candidate, None]
        if np.count_nonzero(is_candidate) > k * len(queries):
            is_candidate &= scores >= np.partition(scores, -k, axis=1)[:, [-k]]
        rows, cols = np.divmod(np.flatnonzero(is_candidate), len(columns))
        slots = k + np.arange(len(rows)) - np.searchsorted(rows, rows)
        merged_scores = np.full((len(queries), slots.max() + 1), -np.inf)
        merged_columns = np.zeros(merged_scores.shape, np.int64)
        merged_scores[:, :k], merged_columns[:, :k] = (
            self.scores[queries],
            self.columns[queries],
        )
        merged_scores[rows, slots], merged_columns[rows, slots] = (
            scores[rows, cols],
            columns[cols],
        )
        top_indices = (
            np.arange(len(queries))[:, None],
            np.lexsort((merged_columns, -merged_scores))[:, :k],
        )
        self.scores[queries], self.columns[queries] = (
            merged_scores[top_indices],
            merged_columns[top_indices],
        )


class _TileIndex:
    """In-memory index of one tile's businesses, sorted by id and split into blocks that each belong to one cell."""

    def __init__(self, businesses: pa.Table, cells: IndexCells):
        order = pc.sort_indices(businesses["business_id"]).to_numpy()
        self.ids = businesses["business_id"].take(order).combine_chunks()
        self.cells = cells
        vectors = arrow_to_matrix(businesses["vector"])
        cell_indices = np.searchsorted(
            cells.numbers, businesses["cell"].to_numpy()[order]
        )
        self.blocks = []
        self.block_of = np.zeros(len(order), np.int64)
        for cell, members in enumerate(
            np.split(
                np.argsort(cell_indices, kind="stable"),
                np.cumsum(np.bincount(cell_indices)),
            )
        ):
            for start in range(0, len(members), BLOCK_ROWS):
                columns = members[start : start + BLOCK_ROWS]
                self.block_of[columns] = len(self.blocks)
                self.blocks.append(
                    (cell, columns, vectors[order[columns]].astype(float).T)
                )

    def search(
        self, vectors: np.ndarray, exclusions: np.ndarray, k: int
    ) -> _TopKAccumulator:
        """Return the top ``k`` for each query vector. Each row of ``exclusions`` is a (query, column) index pair."""
        top_k = _TopKAccumulator(len(vectors), k)
        probe_mask = np.False_
        exclusions = exclusions[np.argsort(self.block_of[exclusions[:, 1]])]
        exclusions_by_block = np.split(
            exclusions,
            np.searchsorted(
                self.block_of[exclusions[:, 1]], np.arange(1, len(self.blocks))
            ),
        )
        for first_round in (True, False):
            probe_mask = (
                self.cells.to_visit(vectors, top_k.scores[:, -1], first_round)
                & ~probe_mask
            )
            for (cell, columns, block_vectors), excluded in zip(
                self.blocks, exclusions_by_block, strict=True
            ):
                query_indices = np.flatnonzero(probe_mask[:, cell])
                excluded = excluded[probe_mask[excluded[:, 0], cell]]
                batch_ids, rows = np.divmod(
                    np.searchsorted(query_indices, excluded[:, 0]), QUERIES_PER_BLOCK
                )
                cols = np.searchsorted(columns, excluded[:, 1])
                for batch_id, start in enumerate(
                    range(0, len(query_indices), QUERIES_PER_BLOCK)
                ):
                    batch = query_indices[start : start + QUERIES_PER_BLOCK]
                    scores = vectors[batch] @ block_vectors
                    scores[rows[batch_ids == batch_id], cols[batch_ids == batch_id]] = (
                        -np.inf
                    )
                    top_k.offer(batch, columns, scores)
        return top_k


def _search_tile(
    query_rows: pa.Table, businesses: pa.Table, cells: IndexCells, k: int
) -> pa.Table:
    """Return each query's top ``k`` businesses in the tile. Rows of ``query_rows`` with a null vector are exclusions."""
    queries = query_rows.filter(query_rows["vector"].is_valid())
    excluded = query_rows.filter(query_rows["vector"].is_null())
    results = [
        query_rows.select(["query_id", "business_id"])
        .slice(0, 0)
        .append_column("score", pa.array([], pa.float64()))
    ]
    if not (queries.num_rows and businesses.num_rows):
        return results[0]
    tile_index = _TileIndex(businesses, cells)
    query_ids = queries["query_id"].combine_chunks()
    excluded_indices = pc.index_in(excluded["query_id"], query_ids), pc.index_in(
        excluded["business_id"], tile_index.ids
    )
    exclusions = np.column_stack(
        [indices.fill_null(-1).to_numpy() for indices in excluded_indices]
    )
    exclusions = exclusions[(exclusions >= 0).all(axis=1)]
    vectors = arrow_to_matrix(queries["vector"])
    batch_size = max(1, BOUNDS_AT_ONCE // max(k, len(cells.numbers)))
    for start in range(0, len(vectors), batch_size):
        batch_exclusions = exclusions[
            exclusions[:, 0] // batch_size == start // batch_size
        ] - [start, 0]
        top_k = tile_index.search(
            vectors[start : start + batch_size].astype(float), batch_exclusions, k
        )
        filled = np.nonzero(top_k.scores > -np.inf)
        arrays = (
            query_ids.take(start + filled[0]),
            tile_index.ids.take(top_k.columns[filled]),
            top_k.scores[filled],
        )
        results.append(pa.table(list(arrays), schema=results[0].schema))
    return pa.concat_tables(results)


def _dealt(rows: DataFrame, **counts: int) -> DataFrame:
    """Assign a ``tile`` by hashing each key into its count of buckets. If a key column is absent, replicate to all its buckets."""
    for key, count in counts.items():
        bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        rows = rows.withColumn(
            f"{key}_part", bucket if key in rows.columns else all_buckets
        )
    tile = F.col("query_id_part") * counts["business_id"] + F.col("business_id_part")
    return rows.withColumn("tile", tile).drop("query_id_part", "business_id_part")


def _cluster_vectors(
    vectors: DataFrame, n_vectors: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each vector's ``cell`` and up to sqrt(n) centroids. Probing a cell costs as much as scoring a thousand vectors."""
    n_cells = min(MAX_CELLS, math.isqrt(n_vectors), n_vectors // MIN_MEAN_CELL_ROWS)
    if n_cells < 2:
        return vectors.withColumn("cell", F.lit(0)), np.zeros(
            (1, len(vectors.first().vector))
        )
    partitioned = vectors.repartition(
        deterministic_task_count(n_vectors, VECTORS_PER_TASK), "business_id"
    )
    points = checkpoint(
        partitioned.sortWithinPartitions("business_id").withColumn(
            "features", array_to_vector("vector")
        )
    )
    model = KMeans(
        k=n_cells, initMode="random", maxIter=5, seed=SEED, predictionCol="cell"
    ).fit(points)
    return model.transform(points).drop("features"), np.array(model.clusterCenters())


@dataclass(frozen=True)
class VectorIndex:
    """Businesses with their ``vector`` and ``cell``, plus metadata for up to ``MAX_CELLS`` cells (None if the index is empty)."""

    businesses: DataFrame
    cells: IndexCells | None

    @classmethod
    def build(cls, vectors: DataFrame) -> Self:
        """Build an index from rows of ``business_id`` and ``vector``."""
        n_vectors = vectors.count()
        if not n_vectors:
            return cls(vectors, None)
        businesses, centroids = _cluster_vectors(
            vectors.select("business_id", "vector"), n_vectors
        )
        businesses = materialize(businesses)
        centroids_df = create_small_df(
            vectors.sparkSession,
            list(enumerate(centroids.tolist())),
            "cell int, centre array<double>",
        )
        residual = F.zip_with("vector", "centre", lambda x, centroid: x - centroid)
        cell_stats = lookup_join(businesses, centroids_df, "cell").groupBy("cell")
        cell_stats = cell_stats.agg(
            F.sqrt(F.max(dot(residual, residual))),
            F.sqrt(F.max(dot("vector", "vector"))),
        )
        cell_ids, radii, max_norms = map(
            np.array, zip(*sorted(cell_stats.collect()), strict=True)
        )
        return cls(
            businesses, IndexCells(cell_ids, centroids[cell_ids], radii, max_norms)
        )

    def search(
        self, queries: DataFrame, excluded: DataFrame, k: int, stored: bool = False
    ) -> DataFrame:
        """Return each query's top ``k`` businesses, or all if there are fewer, with ``score`` and ``rank_no``.

        ``queries`` has ``query_id`` and ``vector``; ``excluded`` has distinct rows of ``query_id`` and
        ``business_id``. Each exclusion is routed to the one tile that contains both its query and its business. The
        queries are materialized first, unless ``stored`` indicates that they already are.
        """
        if self.cells is None:
            return excluded.limit(0).selectExpr(
                "query_id", "business_id", "0D AS score", "0 AS rank_no"
            )
        queries = queries.select("query_id", "vector")
        queries = queries if stored else materialize(queries)
        n_queries = queries.count()
        n_businesses = self.businesses.count()
        vectors_per_side = max(1, VALUES_PER_TILE_SIDE // self.cells.centres.shape[1])
        n_business_buckets = math.ceil(n_businesses / vectors_per_side)
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        # The catalogue is replicated per query bucket, so use more buckets than cores only when memory requires it.
        n_tiles = min(
            estimate_task_count(
                queries.sparkSession, n_queries * n_businesses, SCORES_PER_TASK
            ),
            n_business_buckets * n_cores,
        )
        n_tiles = max(n_tiles, math.ceil(excluded.count() / EXCLUSIONS_PER_TILE))
        n_query_buckets = max(
            math.ceil(n_queries / vectors_per_side),
            math.ceil(n_tiles / n_business_buckets),
        )

        def group_by_tile(*dfs: DataFrame) -> GroupedData:
            tiled_dfs = [
                _dealt(df, query_id=n_query_buckets, business_id=n_business_buckets)
                for df in dfs
            ]
            combined = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), tiled_dfs
            )
            return combined.repartitionById(
                min(MAX_TASKS, n_query_buckets * n_business_buckets), "tile"
            ).groupBy("tile")

        result_schema = excluded.selectExpr(
            "query_id", "business_id", "0D AS score"
        ).schema.toNullable()
        cogrouped = group_by_tile(
            queries, excluded.select("query_id", "business_id")
        ).cogroup(group_by_tile(self.businesses))
        cells = self.cells
        candidates = cogrouped.applyInArrow(
            lambda query_rows, businesses: _search_tile(
                query_rows, businesses, cells, k
            ),
            result_schema,
        )
        return top_k_per_group(
            candidates, ["query_id"], [F.desc("score"), "business_id"], k
        )


def search_by_descending_norm(
    vectors: DataFrame, queries: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return the same result as ``VectorIndex.search`` over materialized ``vectors``, more cheaply if norms vary widely.

    The highest-norm vectors are searched first, as one catalogue partition. A query is shuffled to the other
    partitions only if a lower-norm vector could reach its k-th score from that first pass.
    """
    norm = F.sqrt(dot("vector", "vector"))
    n_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_vectors or n_vectors * width <= VALUES_PER_TILE_SIDE:
        return VectorIndex.build(vectors).search(queries, excluded, k)
    top_fraction = VALUES_PER_TILE_SIDE / (2 * n_vectors * width)
    norm_cutoff = vectors.agg(F.percentile_approx(norm, 1 - top_fraction)).first()[0]
    high_norm, low_norm = (
        materialize(vectors.filter(condition))
        for condition in (norm > norm_cutoff, norm <= norm_cutoff)
    )

    queries = materialize(queries)
    first_pass = materialize(
        VectorIndex.build(high_norm).search(queries, excluded, k, stored=True)
    )
    upper_bounds = queries.select(
        "query_id", (norm * norm_cutoff * ROUNDING_MARGIN).alias("reach")
    )
    thresholds = upper_bounds.join(
        first_pass.filter(F.col("rank_no") == k), "query_id", "left"
    )
    pending_ids = materialize(
        thresholds.filter("score IS NULL OR score <= reach").select("query_id")
    )
    if pending_ids.isEmpty():
        return first_pass
    pending_queries, exclusions, partial_results = (
        semi_join(df, pending_ids, "query_id") for df in (queries, excluded, first_pass)
    )
    candidates = partial_results.unionByName(
        VectorIndex.build(low_norm).search(pending_queries, materialize(exclusions), k)
    )
    top_k = top_k_per_group(
        materialize(candidates), ["query_id"], [F.desc("score"), "business_id"], k
    )
    return first_pass.join(pending_ids, "query_id", "left_anti").unionByName(
        materialize(top_k)
    )
