"""Connected components of an undirected graph.

The algorithm alternates the large-star and small-star steps of Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014). Neither step adds
edges, and long chains shrink by a factor in each iteration rather than by one edge.

Each edge points from a ``node`` to a smaller ``parent``. Each step aggregates the minimum
neighbours and joins them back, so no single task has to process all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from worktrail.operators.skew import SkewedGroups
from worktrail.sources.scratch import Relay


def _with_min_neighbour(edges: DataFrame, endpoint_col: str, n_edges: int) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of ``endpoint_col``; null if none."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("parent")).toDF(endpoint_col, "least")
    )
    return SkewedGroups.probe(edges, endpoint_col, n_rows=n_edges).lookup(
        edges, min_neighbours, "left"
    )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    return _with_min_neighbour(edges, "parent", n_edges).select(
        "node",
        coalesce("least", "parent").alias("parent"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    is_rewired = col("parent") != col("least")
    return _with_min_neighbour(edges, "node", n_edges).select(
        when(is_rewired, col("parent")).otherwise(col("node")).alias("node"),
        col("least").alias("parent"),
        is_rewired.alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``source``, ``target``) with its ``component``.

    A component is identified by its minimum node, which has no row of its own in the result.
    """
    checkpointer = Relay()
    edges = checkpointer.advance(
        edges.where(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("parent"),
        )
        .distinct()
    )
    n_edges = edges.count()
    step, next_step = _small_star, _large_star
    n_unchanged_steps = 0
    while n_unchanged_steps < 2:
        edges = checkpointer.advance(
            step(edges, n_edges)
            .groupBy("node", "parent")
            .agg(bool_or("moved").alias("moved"))
        )
        n_unchanged_steps = (
            n_unchanged_steps + 1 if edges.where("moved").isEmpty() else 0
        )
        step, next_step = next_step, step
    return edges.select("node", col("parent").alias("component"))
