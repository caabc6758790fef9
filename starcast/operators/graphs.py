"""Graph algorithms on the rating data: k-core extraction and clustering of similar businesses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.numeric import round_for_determinism
from starcast.operators.joins import lookup_join
from starcast.operators.ratings import RatingMatrix
from starcast.operators.similarity import BUSINESS_PAIR, similarities
from starcast.sources.schemas import PAIR_KEY
from starcast.sources.scratch import iterate_materialized, materialize


def compute_degrees(edges: DataFrame, output_col: str) -> DataFrame:
    """Compute the degree of every user and business, keyed by ``entity_kind`` and ``entity_id``."""
    endpoints = F.create_map(
        F.lit("user"), F.col("user_id"), F.lit("business"), F.col("business_id")
    )
    entities = edges.select(F.explode(endpoints).alias("entity_kind", "entity_id"))
    return entities.groupBy("entity_kind", "entity_id").agg(
        F.count("*").alias(output_col)
    )


def compute_k_core(ratings: DataFrame, min_links: int = 5) -> DataFrame:
    """Find the k-core: the largest user-business subgraph in which every node has degree at least ``min_links``.

    Low-degree users and businesses are pruned alternately until an iteration removes no edges.
    """
    all_edges = materialize(ratings.select(*PAIR_KEY).distinct())

    def prune_low_degree_nodes(edges: DataFrame) -> DataFrame:
        for key in PAIR_KEY:
            retained_nodes = (
                edges.groupBy(key).count().filter(F.col("count") >= min_links)
            )
            edges = lookup_join(edges, retained_nodes, key, "left_semi")
        return edges

    n_edges = None
    for core in iterate_materialized(
        prune_low_degree_nodes(all_edges), prune_low_degree_nodes
    ):
        prev_n_edges, n_edges = n_edges, core.count()
        if n_edges in (0, prev_n_edges):
            break
    return compute_degrees(core, "core_links").join(
        compute_degrees(all_edges, "all_links"), ["entity_kind", "entity_id"]
    )


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum ID among the node and its neighbours, to each (node, neighbour) edge."""
    min_ids = edges.groupBy("node").agg(
        F.least(F.col("node"), F.min("neighbour")).alias("least")
    )
    return lookup_join(edges, min_ids, "node")


def _apply_star_operations(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step. Edges point from ``node`` to a ``neighbour`` with a smaller ID."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _link_to_min_neighbour(symmetric_edges).filter(
        F.col("neighbour") > F.col("node")
    )
    edges = larger_neighbours.select("neighbour", "least").toDF("node", "neighbour")
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _link_to_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one outgoing edge, and that its target has no outgoing edges."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("end", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == 0).alias("outgoing"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("outgoing") > 0) & (F.col("all") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the minimum ID in its component.

    Uses the star operations of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so the
    number of iterations grows with the logarithm of a component's size rather than with its diameter.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("neighbour"),
    )
    non_loop_edges = oriented_edges.filter(F.col("node") != F.col("neighbour"))
    return next(
        filter(
            _is_star_forest,
            iterate_materialized(
                _apply_star_operations(non_loop_edges), _apply_star_operations
            ),
        )
    ).toDF("node", "root")


def similarity_clusters(
    matrix: RatingMatrix, min_common: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Cluster businesses by connected components of the thresholded similarity graph, labelled by minimum member ID."""
    meets_thresholds = (F.col("n_common") >= min_common) & (
        round_for_determinism("similarity") >= min_similarity
    )
    edges = similarities(matrix).filter(
        meets_thresholds & (F.col("business_a") != F.col("business_b"))
    )
    edges = materialize(edges.select(*BUSINESS_PAIR))
    degrees = (
        edges.select(F.explode(F.array(*BUSINESS_PAIR)).alias("business_id"))
        .groupBy("business_id")
        .count()
    )

    members = materialize(
        matrix.businesses.join(
            connected_components(edges).toDF("business_id", "root"),
            "business_id",
            "left",
        )
        .join(degrees, "business_id", "left")
        .select(
            "business_id",
            F.coalesce("root", "business_id").alias("cluster_id"),
            F.coalesce("count", F.lit(0)).alias("n_links"),
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(members, cluster_sizes, "cluster_id").select(
        "business_id", "cluster_id", "cluster_size", "n_links"
    )
