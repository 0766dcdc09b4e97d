"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.intermediates import IntermediateStore
from shelfcast.llm.joins import skew_join_aggregate


def connected_components(
    edges_df: DataFrame, intermediates: IntermediateStore
) -> DataFrame:
    """Given edges ``(node, root)``, map each node to the smallest node in its component.

    The smallest node itself has no output row. The iteration count grows with the logarithm of the
    component size. Each iteration is written to shared storage and uses only aggregations with
    map-side combine and joins that Spark can split, so no task collects all of a node's edges.
    """
    ordered_endpoints = F.greatest("node", "root").alias("node"), F.least(
        "node", "root"
    ).alias("root")
    edges_df = edges_df.where(F.col("node") != F.col("root")).select(*ordered_endpoints)
    while True:
        edges_df = intermediates.store(edges_df.distinct(), "links")
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbor_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined_df = skew_join_aggregate(edges_df, min_neighbor_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbor_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    leaf = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = skew_join_aggregate(edges_df, min_neighbor_df, "node")
    return joined_df.select(leaf.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees_df.where("is_leaf AND n > 1").count() == 0
