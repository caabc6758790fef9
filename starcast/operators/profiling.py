"""Feature statistics. Inputs have a ``features`` array column whose order matches ``feature_names``."""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.matrices import matrix_to_arrow, arrow_to_matrix
from starcast.functions.numeric import round_for_determinism
from starcast.operators.ordering import with_running_totals
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_small_df

N_MERGE_TASKS = 64

# Variation this small relative to a feature's magnitude is rounding error, so the feature is treated as constant.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def _feature_name_column(feature_names: Sequence[str]) -> Column:
    return F.get(F.lit(list(feature_names)), F.col("feature_no")).alias("feature")


def profile(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute each feature's range, moments and correlation with ``label`` in one pass over the feature vectors.

    The covariance is derived from the difference between a feature's label-weighted and unweighted means. Labels
    must therefore be positive, as star ratings are.
    """
    vector, label = F.col("vector"), F.col("label")
    metrics = ("numNonZeros", "mean", "variance", "min", "max")
    # Group by a constant so that an empty input produces no rows.
    summary = (
        df.select(label, array_to_vector("features").alias("vector"))
        .groupBy(F.lit("all"))
        .agg(
            F.count("*").alias("n_rows"),
            F.try_divide(F.avg(label), F.stddev_pop(label)).alias("label_scale"),
            Summarizer.metrics(*metrics).summary(vector).alias("summary"),
            Summarizer.mean(vector, label).alias("tilted_mean"),
        )
        .select("*", "summary.*")
    )
    per_feature = F.arrays_zip(
        *[vector_to_array(name).alias(name) for name in (*metrics, "tilted_mean")]
    )
    feature_stats = summary.select(
        "n_rows", "label_scale", F.posexplode(per_feature).alias("feature_no", "of")
    )

    n_rows, stats = F.col("n_rows"), F.col("of")
    stddev = F.when(
        stats["min"] < stats["max"], F.sqrt(stats["variance"] * (n_rows - 1) / n_rows)
    ).otherwise(0.0)
    return feature_stats.select(
        _feature_name_column(feature_names),
        "feature_no",
        n_rows,
        (n_rows - stats["numNonZeros"].cast("bigint")).alias("n_zero"),
        stats["mean"].alias("mean_value"),
        stddev.alias("std_value"),
        stats["min"].alias("min_value"),
        stats["max"].alias("max_value"),
        F.try_divide(
            F.col("label_scale") * (stats["tilted_mean"] - stats["mean"]), stddev
        ).alias("label_correlation"),
    )


def _compute_r_factor(df: DataFrame, width: int) -> np.ndarray:
    """Compute the R factor of the matrix in the array column ``row``, using tall-skinny QR (TSQR).

    R has the same Gram matrix as its input, so each task reduces its rows to a partial R factor, and those are
    merged in the same way. At most ``N_MERGE_TASKS`` factors are collected to the driver.
    """

    def reduce_to_r_factor(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        r_factor = np.zeros((width, width))
        for batch in batches:
            r_factor = np.linalg.qr(
                np.vstack([r_factor, arrow_to_matrix(batch["row"])]), mode="r"
            )
        return r_factor

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"row": matrix_to_arrow(reduce_to_r_factor(batches))})

    n_tasks = min(
        N_MERGE_TASKS,
        df.sparkSession.sparkContext.defaultParallelism // N_MERGE_TASKS + 1,
    )
    schema = "row array<double>"
    return reduce_to_r_factor(
        df.mapInArrow(reduce_partition, schema)
        .repartition(n_tasks)
        .mapInArrow(reduce_partition, schema)
        .toArrow()
        .to_batches()
    )


def compute_correlations(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass. The correlation is null if either feature is constant.

    Prepending an intercept column to the QR decomposition centres the features without catastrophic cancellation.
    """
    with_intercept = df.select(F.concat(F.array(F.lit(1.0)), "features").alias("row"))
    r_factor = _compute_r_factor(with_intercept, 1 + len(feature_names))[:, 1:]
    centred_gram = r_factor[1:].T @ r_factor[1:]
    centred_norms = np.sqrt(centred_gram.diagonal())
    has_variance = centred_norms > _CONSTANT_FEATURE_TOLERANCE * np.linalg.norm(
        r_factor, axis=0
    )

    def correlation(i: int, j: int) -> float | None:
        return (
            np.clip(centred_gram[i, j] / (centred_norms[i] * centred_norms[j]), -1, 1)
            if has_variance[i] and has_variance[j]
            else None
        )

    records = [
        (feature_names[i], feature_names[j], correlation(i, j))
        for i, j in combinations(range(len(feature_names)), 2)
    ]
    return create_small_df(
        df.sparkSession,
        records,
        "feature_a string, feature_b string, correlation double",
    )


def _value_counts(
    datasets: Mapping[str, DataFrame],
) -> tuple[DataFrame, dict[str, int]]:
    """Return the count of each feature value in each dataset, and the row count of each dataset.

    Most features have low cardinality, so little data is shuffled after map-side aggregation.
    """
    values = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(i).alias("side_no"),
                F.posexplode("features").alias("feature_no", "value"),
            )
            for i, df in enumerate(datasets.values())
        ),
    )
    count_aggs = [
        F.count_if(F.col("side_no") == i).alias(dataset)
        for i, dataset in enumerate(datasets)
    ]
    counts = materialize(values.groupBy("feature_no", "value").agg(*count_aggs))
    row_counts = counts.filter(F.col("feature_no") == 0).agg(
        *[F.sum(dataset).alias(dataset) for dataset in datasets]
    )
    return counts, row_counts.fillna(0).first().asDict()


def compute_quantiles(
    df: DataFrame,
    feature_names: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute each feature's exact quantiles from value counts, which is cheaper than using a quantile sketch."""
    counts, row_counts = _value_counts({"n": df})
    cumulative_counts = with_running_totals(
        counts, ["value"], {"so_far": F.col("n")}, ["feature_no"]
    )

    def quantile_agg(percentile: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("so_far") >= percentile * row_counts["n"], F.col("value")
            )
        ).alias(f"p{percentile:02d}")

    quantiles = cumulative_counts.groupBy("feature_no").agg(
        F.sum("n").alias("n_rows"), *map(quantile_agg, percentiles)
    )
    return quantiles.select(_feature_name_column(feature_names), *quantiles.columns[1:])


def compute_drift(
    train_df: DataFrame, scoring_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean in both datasets and the exact Kolmogorov-Smirnov distance between them."""
    counts, row_counts = _value_counts({"train": train_df, "scoring": scoring_df})
    histogram = counts.groupBy(
        "feature_no", round_for_determinism("value").alias("step")
    ).agg(
        *[F.sum(dataset).alias(dataset) for dataset in row_counts],
        *[
            F.sum(F.col(dataset) * F.col("value")).alias(f"{dataset}_sum")
            for dataset in row_counts
        ],
    )
    cumulative_counts = with_running_totals(
        histogram,
        ["step"],
        {f"{dataset}_so_far": F.col(dataset) for dataset in row_counts},
        ["feature_no"],
    )

    def divide_by_row_count(total: Column, dataset: str) -> Column:
        return F.try_divide(total, F.lit(row_counts[dataset]))

    train_cdf, scoring_cdf = (
        divide_by_row_count(F.col(f"{dataset}_so_far"), dataset)
        for dataset in row_counts
    )
    drift_stats = cumulative_counts.groupBy("feature_no").agg(
        *[
            divide_by_row_count(F.sum(f"{dataset}_sum"), dataset).alias(
                f"{dataset}_mean"
            )
            for dataset in row_counts
        ],
        F.max(F.abs(train_cdf - scoring_cdf)).alias("max_gap"),
    )
    features = create_small_df(
        train_df.sparkSession,
        list(enumerate(feature_names)),
        "feature_no int, feature string",
    )
    return features.join(drift_stats, "feature_no", "left").drop("feature_no")
