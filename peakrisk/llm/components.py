"""Connected components of an arbitrary graph, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakrisk.storage import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's minimum node, ``root``, given (``node``, ``root``) edges.

    The steps shorten paths geometrically and repeat until the graph is a star forest. They use only min aggregations
    and joins, so no task holds a whole component or adjacency list. Each iteration is materialized to shared storage.
    """
    oriented_edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = materialize(oriented_edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple outgoing edges, or both outgoing and incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("points") + F.max(1 - F.col("points"))).alias("roles")
    )
    return role_counts.where("roles > 1").count() == 0


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    """Materialize each node's minimum root, since Spark cannot split a skewed join directly against an aggregate."""
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(
        _min_root_per_node(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_root_per_node(edges), "node")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
