"""Latest-row deduplication, top-k and running totals that avoid shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.sources.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, order: str = "line_no"
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, plus any ``aggregates`` over all of the key's rows."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(
        F.max_by(values, order).alias("_latest"), *aggregates
    )
    return latest.select(*keys, "_latest.*", *latest.columns[len(keys) + 1 :])


def upsert_rows(
    existing: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing``. Both must have one row per key."""
    return (
        existing.join(updates, list(keys), "left_anti")
        .select(*existing.columns)
        .unionByName(updates)
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark limits each group to ``k`` rows per task before the shuffle, so hot groups shuffle little data. This
    applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running total column for each entry in ``amounts``, sorted by ``order`` within ``group_cols``.

    Rows are range-partitioned and the partitions are summed in parallel. Only one subtotal per partition and group
    is needed to compute each partition's starting offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_range")
    offsets = subtotals.select(
        *range_keys,
        *[
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"_before_{name}")
            for name in amounts
        ],
    )
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(amount).over(local_window) for name, amount in amounts.items()}
    )
    return lookup_join(local_totals, offsets, range_keys).select(
        *df.columns,
        *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in amounts],
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive global row number, starting at 1."""
    return with_running_totals(df, order, {output_col: F.lit(1)})


def mark_best(results: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``is_best``, true for the first row in ``order``, to tuning results with one row per parameter setting."""
    return results.withColumn(
        "is_best", F.row_number().over(Window.orderBy(*order)) == 1
    )
