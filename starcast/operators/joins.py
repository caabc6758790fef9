"""Skew-tolerant joins for data in which a single key accounts for a large share of the rows."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources.scratch import materialize

TILE_SIDE = 1024
JOINED_ROWS_PER_TASK = (100_000, 4_000_000)
MAX_TASKS = 1_000_000
NOMINAL_CORES = 256
N_SALT_BUCKETS = 4096


class JoinSizeEstimate(NamedTuple):
    """A join's total input and output rows, and the maximum rows per key on either side. Upper bounds suffice."""

    rows: float
    longest_side: int


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has a bounded number of rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, adaptive query execution (AQE) splits skewed
    partitions, but only if the join reads both sides directly from a shuffle and nothing downstream relies on its
    partitioning. A table just aggregated by the key breaks the first condition, and an aggregation after the join
    breaks the second. Adding the key's hash to the join key restores both.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = f"xxhash64({', '.join(keys)}) AS _key_hash"
    joined = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def narrow_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for narrow rows keyed by numbers or random ids. Uses one hash bit, which compresses well."""
    keys = [on] if isinstance(on, str) else list(on)
    key_bit = f"xxhash64({', '.join(keys)}) < 0 AS _key_bit"
    return (
        df.selectExpr("*", key_bit)
        .join(lookup_df.selectExpr("*", key_bit), [*keys, "_key_bit"], how)
        .drop("_key_bit")
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Like ``lookup_join``, but salts the keys with a hash of the ``salt_by`` columns. Reads ``df`` twice.

    Lookup rows are replicated only for the salt values that occur with their key, so a rare key needs one copy.
    """
    keys = [on] if isinstance(on, str) else list(on)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), F.lit(N_SALT_BUCKETS)))
    replicated = salted.select(*keys, "_salt").distinct().join(lookup_df, keys)
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    keys = [on] if isinstance(on, str) else list(on)
    return narrow_lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def estimate_task_count(
    spark: SparkSession, work: float, per_task_bounds: tuple[int, int]
) -> int:
    """Return a task count for ``work`` units that uses the cluster and keeps the load within ``per_task_bounds``."""
    return deterministic_task_count(
        work, per_task_bounds, spark.sparkContext.defaultParallelism
    )


def deterministic_task_count(
    work: float, per_task_bounds: tuple[int, int], cores: int = NOMINAL_CORES
) -> int:
    """Like ``estimate_task_count``, but cluster-independent, for seeded work whose result depends on partitioning."""
    min_per_task, max_per_task = per_task_bounds
    return min(
        MAX_TASKS,
        max(
            1,
            min(cores, math.ceil(work / min_per_task)),
            math.ceil(work / max_per_task),
        ),
    )


def tile(
    left: DataFrame,
    right: DataFrame,
    on: str,
    tile_size: int = TILE_SIDE,
    size: JoinSizeEstimate | None = None,
    per_task_bounds: tuple[int, int] = JOINED_ROWS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Partition both inputs by ``(on, "_tile")`` so that each matching pair of rows shares exactly one tile.

    A key with more than ``tile_size`` rows on either side is split into a grid: each left row is replicated across
    one grid row, and each right row across one grid column. The task count scales with the join's output size, which
    AQE cannot see; it is computed unless ``size`` is given. Both inputs are read more than once and should not
    contain duplicate rows.
    """
    tagged = left.selectExpr(on, "1 AS n_left", "0 AS n_right").union(
        right.selectExpr(on, "0", "1")
    )
    key_counts = tagged.groupBy(on).agg(
        *[F.sum(name).alias(name) for name in ("n_left", "n_right")]
    )
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    max_side_rows = F.greatest(n_left, n_right)
    if size is None:
        n_rows = F.sum(n_left.cast("double") * n_right + n_left + n_right)
        size = JoinSizeEstimate(
            *key_counts.agg(n_rows, F.max(max_side_rows)).fillna(0).first()
        )

    if size.longest_side > tile_size:
        grid_shape = F.ceil(F.greatest(n_left / tile_size, F.lit(1))), F.ceil(
            F.greatest(n_right / tile_size, F.lit(1))
        )
        grids = materialize(
            key_counts.filter(max_side_rows > tile_size)
            .select(on, *grid_shape)
            .toDF(on, "_rows", "_columns")
        )
        left, right = _salt_and_replicate(
            left, grids, on, "_row", "_column"
        ), _salt_and_replicate(right, grids, on, "_column", "_row")
    else:
        left, right = (df.withColumn("_tile", F.xxhash64(on)) for df in (left, right))
    n_tasks = estimate_task_count(left.sparkSession, size.rows, per_task_bounds)
    return left.repartition(n_tasks, on, "_tile"), right.repartition(
        n_tasks, on, "_tile"
    )


def _salt_and_replicate(
    df: DataFrame, grids: DataFrame, on: str, salt_axis: str, replicate_axis: str
) -> DataFrame:
    """Salt each row along one axis of its key's grid and replicate it along the other."""
    return (
        lookup_join(df, grids, on)
        .fillna(1, ["_rows", "_columns"])
        .withColumn(salt_axis, F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_axis}s")))
        .withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)),
        )
        .select(
            *df.columns,
            (F.col("_row") * F.col("_columns") + F.col("_column")).alias("_tile"),
        )
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    tile_size: int = TILE_SIDE,
    size: JoinSizeEstimate | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join with a bounded number of matches per tile.

    Columns present in both inputs can be referenced as ``left.name`` and ``right.name``.
    """
    left, right = tile(left, right, on, tile_size, size)
    return (
        left.alias("left")
        .join(right.alias("right").hint("merge"), [on, "_tile"])
        .drop("_tile")
    )


def fan_out_join(
    left: DataFrame, right: DataFrame, on: str, max_rows_per_key: int
) -> DataFrame:
    """Inner join ``left`` to ``right``, which has up to ``max_rows_per_key`` rows per key, tiling if needed."""
    return (
        lookup_join(left, right, on, "inner")
        if max_rows_per_key <= TILE_SIDE
        else tiled_join(left, right, on)
    )
