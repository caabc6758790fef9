"""Find businesses with similar audiences (sets of raters) using prefix filtering (Bayardo et al., 2007).

Each audience is ordered from its least to its most active user. Two sufficiently similar audiences must share a
user in their prefixes, so only prefixes are joined, and only within a band of sizes. The smaller audience can use a
shorter prefix (Xiao et al., 2008). This excludes the most active users, who generate nearly all co-rated pairs.
There are no false negatives, and all values are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join, tiled_join
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import materialize

_EPSILON = 1e-9


def _with_prefix_cutoffs(interactions: DataFrame, threshold: float) -> DataFrame:
    """Return distinct user-business links with the audience ``size`` and its prefix as the ``small`` and ``large`` side
    of a pair. Each prefix has a ``cutoff`` (its maximum user history length) and ``n_back`` (the suffix length).
    """
    links = materialize(interactions.select(*PAIR_KEY).distinct())
    links = lookup_join(
        links, links.groupBy("user_id").agg(F.count("*").alias("history")), "user_id"
    )

    def prefix_cutoff(min_overlap: float) -> Column:
        is_valid_cutoff = F.col("n_back") < min_overlap * F.col("size") * (1 - _EPSILON)
        return F.min(
            F.when(
                is_valid_cutoff, F.struct(F.col("history").alias("cutoff"), "n_back")
            )
        )

    # Window over distinct history lengths to keep partitions small: n links have fewer than sqrt(2n) of them.
    history_counts = links.groupBy("business_id", "history").agg(
        F.count("*").alias("n")
    )
    business_window = Window.partitionBy("business_id")
    size = F.sum("n").over(business_window)
    cutoffs = (
        history_counts.withColumns(
            {
                "size": size,
                "n_back": size - F.sum("n").over(business_window.orderBy("history")),
            }
        )
        .groupBy("business_id", "size")
        .agg(
            prefix_cutoff(2 * threshold / (1 + threshold)).alias("small"),
            prefix_cutoff(threshold).alias("large"),
        )
    )
    return materialize(lookup_join(links, cutoffs, "business_id"))


def _jaccard(n_common: Column) -> Column:
    return n_common / (F.col("small_size") + F.col("large_size") - n_common)


def _generate_candidate_pairs(links: DataFrame, threshold: float) -> DataFrame:
    """Return one row per user shared by the prefixes of two audiences in compatible size bands."""

    def size_band(size: Column) -> Column:
        return F.floor(F.log2(F.greatest(size, F.lit(1))))

    def select_prefixes(side: str, bands: Column) -> DataFrame:
        prefix_links = links.filter(
            F.col("history") <= F.col(f"{side}.cutoff")
        ).withColumn("band", F.explode(bands))
        column_names = [f"{side}_{name}" for name in ("id", "size", "cutoff", "n_back")]
        return prefix_links.select(
            F.struct("user_id", "band"), "business_id", "size", f"{side}.*"
        ).toDF("venue", *column_names)

    size = F.col("size")
    probe_bands = F.sequence(
        size_band(size * threshold * (1 - _EPSILON)), size_band(size)
    )
    return tiled_join(
        select_prefixes("small", F.array(size_band(size))),
        select_prefixes("large", probe_bands),
        "venue",
    ).drop("venue")


def find_similar_audiences(
    interactions: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Return all pairs of businesses whose sets of raters have a Jaccard similarity of at least ``threshold``."""
    links = _with_prefix_cutoffs(interactions, threshold)
    prefix_matches = _generate_candidate_pairs(links, threshold).filter(
        "(small_size, small_id) < (large_size, large_id)"
    )

    # Any common rater missed by the prefix join is in the suffix of the audience with the lower cutoff.
    def pick_by_cutoff(
        name: str, if_small_lower: str = "small", if_large_lower: str = "large"
    ) -> Column:
        return F.expr(
            f"if(small_cutoff <= large_cutoff, {if_small_lower}_{name}, {if_large_lower}_{name})"
        )

    max_overlap = F.least(F.col("n_front") + pick_by_cutoff("n_back"), "small_size")
    candidates = materialize(
        prefix_matches.filter(_jaccard(F.col("small_size")) >= threshold)
        .groupBy(*prefix_matches.columns)
        .agg(F.count("*").alias("n_front"))
        .filter(_jaccard(max_overlap) >= threshold)
        .withColumns(
            {
                "walked_id": pick_by_cutoff("id"),
                "business_id": pick_by_cutoff("id", "large", "small"),
            }
        )
    )

    join_keys = ["walked_id", "business_id"]
    pairs_to_verify = candidates.filter(pick_by_cutoff("n_back") > 0).select(
        *join_keys, pick_by_cutoff("cutoff").alias("cutoff")
    )
    suffix_links = links.filter("history > small.cutoff").selectExpr(
        "user_id", "history", "business_id AS walked_id"
    )
    suffix_probes = tiled_join(pairs_to_verify, suffix_links, "walked_id").filter(
        "history > cutoff"
    )
    suffix_overlaps = (
        lookup_join(suffix_probes, links.select(*PAIR_KEY), PAIR_KEY, "left_semi")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_back"))
    )
    n_common = F.col("n_front") + F.coalesce("n_back", F.lit(0))
    return (
        candidates.join(suffix_overlaps, join_keys, "left")
        .select(
            F.least(*join_keys), F.greatest(*join_keys), n_common, _jaccard(n_common)
        )
        .toDF("business_a", "business_b", "n_common", "jaccard")
        .filter(F.col("jaccard") >= threshold)
    )
