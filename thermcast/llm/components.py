"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from thermcast.llm.workspace import Workspace


def connected_components(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in ``links`` (a, b).

    The root is the smallest node in its component. Neighbours are only ever reduced to their
    minimum, before the shuffle, so no task has to collect a high-degree node's adjacency list.
    The number of iterations is logarithmic in the graph size.
    """
    edges = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        edges = workspace.table(edges.filter(col("node") != col("root")).distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of each row's ``node_col`` as ``output_col``."""
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node that points to a smaller one has no other edge."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return endpoints.groupBy("node").count().filter(col("count") > 1).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_min_neighbours(edges).toDF("root", "least"), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbours = _min_neighbours(edges)
    return min_neighbours.union(
        edges.join(min_neighbours, "node").select("root", "least")
    ).toDF("node", "root")
