"""Reachability in a directed graph, given as distinct (``source``, ``target``) edges."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from worktrail.functions.columns import all_not_null
from worktrail.operators.ranking import first_per_group
from worktrail.operators.skew import SkewedGroups
from worktrail.sources.scratch import Relay, materialize, scratch_scope

# A search that takes more steps than this has probably run into long chains.
_STEPS_WITHOUT_SHORTCUTS = 12


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair every ``source`` with each ``target`` reachable from it. Cycles are allowed.

    Each iteration doubles the maximum path length. The result lists all connected pairs, so this
    suits hierarchies rather than dense graphs.
    """
    checkpointer = Relay()
    paths = checkpointer.advance(edges.select("source", "target").distinct())
    n_previous_paths = 0
    while (n_paths := paths.count()) > n_previous_paths:
        suffixes = paths.select(
            col("source").alias("target"), col("target").alias("beyond")
        )
        extended_paths = SkewedGroups.probe(paths, "target", n_rows=n_paths).lookup(
            paths, suffixes
        )
        paths = checkpointer.advance(
            paths.union(extended_paths.select("source", "beyond")).distinct()
        )
        n_previous_paths = n_paths
    return paths


def _build_shortcuts(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Build a shortcut edge from the head of each chain to each of its nodes not yet ``visited``.

    Chain nodes have an in-degree of 1. Each iteration doubles the span of their incoming edges
    (pointer jumping).
    """
    checkpointer = Relay()
    chain_edges = checkpointer.advance(
        edges.groupBy("target")
        .agg(F.min("source").alias("source"), F.count("*").alias("length"))
        .where(col("length") == 1)
        .join(visited, col("target") == col("node"), "left_anti")
        .withColumn("via", col("source"))
    )
    n_chain_edges = chain_edges.count()
    for _ in range(n_chain_edges.bit_length()):
        predecessors = chain_edges.select("target", "source", "length").toDF(
            "source", "head", "lead_in"
        )
        joined = SkewedGroups.probe(chain_edges, "source", n_rows=n_chain_edges).lookup(
            chain_edges, predecessors, "left"
        )
        chain_edges = checkpointer.advance(
            joined.select(
                coalesce("head", "source").alias("source"),
                "target",
                (col("length") + zeroifnull("lead_in")).alias("length"),
                "via",
                all_not_null("head").alias("extended"),
            )
        )
        if chain_edges.where("extended").isEmpty():
            break
    return chain_edges.select(*edges.columns)


def _relax_paths(
    edges: DataFrame, visited: DataFrame, checkpointer: Relay
) -> DataFrame:
    """Relax the outgoing edges of nodes whose path just ``improved``, until no path improves."""
    source_groups = SkewedGroups.probe(edges, "source")
    for step in count():
        visited = checkpointer.advance(visited)
        frontier = visited.where("improved")
        if frontier.isEmpty():
            return visited
        if step == _STEPS_WITHOUT_SHORTCUTS:
            edges = edges.union(_build_shortcuts(edges, visited))
            frontier = visited
            source_groups = SkewedGroups.probe(edges, "source")
        frontier_edges = source_groups.lookup(
            edges, frontier.select(col("node").alias("source"), "n_steps")
        )
        candidate_paths = frontier_edges.select(
            "target", col("n_steps") + col("length"), "via", lit(True)
        )
        paths = visited.withColumn("improved", lit(False)).union(candidate_paths)
        visited = first_per_group(paths, ["node"], ["n_steps", "via", "improved"])


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the shortest paths from the nodes in the ``node`` column of ``origins``.

    Returns each reachable ``node`` with its minimum hop count (``n_steps``) and its smallest
    predecessor on a shortest path (``via``).
    """
    weighted_edges = edges.select(
        "source", "target", lit(1).alias("length"), col("source").alias("via")
    )
    null_predecessor = lit(None).cast(weighted_edges.schema["via"].dataType)
    initial_paths = origins.select("node").withColumns(
        {"n_steps": lit(0), "via": null_predecessor, "improved": lit(True)}
    )
    checkpointer = Relay()
    with scratch_scope():
        visited = _relax_paths(materialize(weighted_edges), initial_paths, checkpointer)
    return visited.select("node", col("n_steps").cast("int"), "via")
