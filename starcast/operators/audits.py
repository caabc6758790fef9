"""Data quality audits that report dropped records, missing metadata and key skew in the inputs."""

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.sources.json_lines import identify_metadata
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.tables import InputSource

PAIR_INPUTS = ("ratings", "reviews", "test_pairs")
HEAVY_HITTER_FRACTION = 0.002


def _build_presence_flags(
    inputs: InputSource, key: str, tables: Mapping[str, str]
) -> DataFrame:
    """Return one row per ID with a flag per table: true if the table contains the ID, otherwise null."""
    flag_dfs = (
        inputs.read(table).select(key, F.lit(True).alias(name))
        for name, table in tables.items()
    )
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), flag_dfs)
    return unioned.groupBy(key).agg(*[F.max(name).alias(name) for name in tables])


def audit_coverage(inputs: InputSource) -> DataFrame:
    """For each pair input, count rows with null stars, rows missing metadata and rows whose pair is in the ratings."""
    unioned = reduce(
        DataFrame.union,
        (
            inputs.read(name).select(F.lit(name).alias("input"), *PAIR_KEY, "stars")
            for name in PAIR_INPUTS
        ),
    )
    source = F.col("input")
    pairs = unioned.groupBy(*PAIR_KEY).agg(
        *[F.count_if(source == name).alias(name) for name in PAIR_INPUTS],
        *[
            F.count_if((source == name) & F.col("stars").isNull()).alias(
                f"{name}_unrated"
            )
            for name in PAIR_INPUTS
        ],
    )
    user_tables = {"user": "user_profiles"}
    business_tables = {
        "business": "businesses",
        "checkin": "checkins",
        "photo": "photos",
    }
    pairs = lookup_join(
        pairs, _build_presence_flags(inputs, "user_id", user_tables), "user_id"
    )
    pairs = lookup_join(
        pairs,
        _build_presence_flags(inputs, "business_id", business_tables),
        "business_id",
    )

    def summarize_input(name: str) -> Column:
        row_count = F.col(name)
        counts = {
            "n_rows": row_count,
            "n_pairs": F.when(row_count > 0, 1),
            "n_null_stars": F.col(f"{name}_unrated"),
            **{
                f"n_no_{flag_col}": F.when(F.col(flag_col).isNull(), row_count)
                for flag_col in user_tables | business_tables
            },
            "n_in_ratings": F.when(F.col("ratings") > 0, row_count),
        }
        totals = [
            F.coalesce(F.sum(count), F.lit(0)).alias(column)
            for column, count in counts.items()
        ]
        return F.struct(F.lit(name).alias("input_name"), *totals)

    return pairs.agg(
        F.array(*map(summarize_input, PAIR_INPUTS)).alias("inputs")
    ).select(F.inline("inputs"))


def count_metadata_line_outcomes(lines: DataFrame) -> DataFrame:
    """Count each feed's raw lines by status: kept, superseded by a later record, or dropped (by error type)."""
    entity_counts = (
        identify_metadata(lines)
        .groupBy("feed", "fault", "entity_id")
        .agg(
            F.count("*").alias("n"),
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
        )
    )

    def build_outcome(status: Column, n_lines: Column, line_no_col: str) -> Column:
        return F.struct(
            status.alias("status"),
            n_lines.alias("n_lines"),
            F.col(line_no_col).alias("first_line_no"),
        )

    n = F.col("n")
    is_deduplicated = F.col("fault").isNull() & (F.col("feed") != "photo")
    outcomes = F.when(
        is_deduplicated & (n > 1),
        F.array(
            build_outcome(F.lit("superseded"), n - 1, "first"),
            build_outcome(F.lit("kept"), F.lit(1), "last"),
        ),
    ).otherwise(F.array(build_outcome(F.coalesce("fault", F.lit("kept")), n, "first")))
    totals = (
        entity_counts.select("feed", F.inline(outcomes))
        .groupBy("feed", "status")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_line_no").alias("first_line_no"),
        )
    )
    return totals.withColumn(
        "share", F.col("n_lines") / F.sum("n_lines").over(Window.partitionBy("feed"))
    )


def find_heavy_hitters(
    ratings: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find all users and businesses with more than ``min_fraction`` of the rows, and none below 3/4 of that.

    Each Arrow batch emits only the IDs whose frequency within it exceeds ``min_fraction / 4``. This bounds the
    undercount per ID to that fraction of all rows, regardless of row order, and avoids shuffling the long tail.
    """
    n_total = ratings.count()
    error_bound = min_fraction / 4

    def find_batch_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind in ("user", "business"):
                counts = pc.value_counts(batch[f"{kind}_id"])
                ids, n = counts.filter(
                    pc.greater(counts.field("counts"), error_bound * batch.num_rows)
                ).flatten()
                yield pa.record_batch(
                    {"entity_kind": pa.repeat(kind, len(ids)), "entity_id": ids, "n": n}
                )

    return (
        ratings.select(*PAIR_KEY)
        .mapInArrow(
            find_batch_heavy_hitters, "entity_kind string, entity_id string, n bigint"
        )
        .groupBy("entity_kind", "entity_id")
        .agg(F.sum("n").alias("approx_count"))
        .filter(F.col("approx_count") > (min_fraction - error_bound) * n_total)
        .withColumn("n_total", F.lit(n_total).cast("bigint"))
    )
