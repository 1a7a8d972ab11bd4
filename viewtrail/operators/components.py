"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from viewtrail.operators.joins import join_aggregate
from viewtrail.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`low`, `high`) with the minimum node ID in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star rooted at its minimum node. The
    number of iterations grows with the logarithm of a component's size, not with its diameter, and
    no step collects a node's adjacency list in a single task.
    """
    edges = materialize(_canonicalize_edges(edges, "low", "high"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return edges.selectExpr("high AS node", "low AS component").union(roots)


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered_edges = edges.select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    return ordered_edges.filter("low < high").distinct()


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the minimum neighbour (`least`) of each node that has a smaller neighbour."""
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "low"), "low", "left")
    return joined.select(coalesce("least", "low").alias("low"), "high")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges, "high"), "high")
    child_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(
        joined.withColumn("follower", child_node), "least", "follower"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, low, false, high, true) AS (node, has_lesser)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(has_lesser) AS is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
