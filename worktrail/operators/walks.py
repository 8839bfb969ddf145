"""Random walks on a directed graph, given as rows of ``source``, ``target`` and ``weight``."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    stack,
    when,
)

from worktrail.operators.skew import SkewedGroups, lookup
from worktrail.sources.scratch import Relay, materialize, scratch_scope

_STEPS_PER_WRITE = 10


class RandomWalk:
    """Random walk with transition probabilities proportional to outgoing edge weights.

    Every node also gets a self-loop so that it is never dropped from a step's output. The loop's
    transition probability is ``dead_end_share`` for dangling nodes (no outgoing edges) and zero
    otherwise. A row with a null target only declares its source as a node.

    Node names can be long, so steps use numeric node ids; see ``numbered`` and ``named``.
    """

    def __init__(self, edges: DataFrame, dead_end_share: float):
        has_target = col("target").isNotNull()
        endpoints = stack(lit(2), "source", has_target, "target", lit(False))
        self_loops = materialize(
            edges.select(endpoints.alias("name", "leads_on"))
            .dropna()
            .groupBy("name")
            .agg(
                when(bool_or("leads_on"), 0.0).otherwise(dead_end_share).alias("share")
            )
            .withColumn("node", monotonically_increasing_id())
        )
        self._names = self_loops.select("name", "node")
        self.nodes = self_loops.select("node")
        by_name = SkewedGroups.probe(edges, "source")
        indexed_edges = lookup(
            edges.where(has_target), self._names.toDF("target", "to"), "target"
        )
        edges_with_totals = by_name.with_totals(indexed_edges, total=F.sum("weight"))
        transitions = by_name.lookup(
            edges_with_totals, self._names.toDF("source", "from")
        ).select("from", "to", col("weight") / col("total"), lit(False))
        self._edges = materialize(
            transitions.union(
                self_loops.select("node", "node", "share", lit(True))
            ).toDF("source", "target", "share", "is_loop")
        )
        self._by_source = (
            SkewedGroups.probe(self._edges, "source") if by_name.heavy else by_name
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace the names in the ``node`` column with numeric node ids."""
        return (
            df.withColumnRenamed("node", "name")
            .join(self._names, "name")
            .select(df.columns)
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Replace the numeric ids in the ``node`` column with node names."""
        return (
            df.join(self._names, "node")
            .withColumn("node", col("name"))
            .select(df.columns)
        )

    def step(self, amounts: DataFrame) -> DataFrame:
        """Return the ``amount`` at each ``node`` after one step, passing other columns through.

        The result is already partitioned by the next step's join key, so a chain of steps shuffles
        the edges once and the amounts once per step.
        """
        extra_cols = amounts.drop("node", "amount").columns
        source_amounts = amounts.withColumnRenamed("node", "source")
        return (
            self._by_source.lookup(self._edges, source_amounts)
            .groupBy(col("target").alias("node"))
            .agg(
                F.sum(col("amount") * col("share")).alias("amount"),
                *(
                    F.max(when(col("is_loop"), col(name))).alias(name)
                    for name in extra_cols
                ),
            )
        )


def _weighted_sum(weights: np.ndarray, columns: list[Column]) -> Column:
    return sum(
        float(weight) * column for weight, column in zip(weights, columns, strict=True)
    )


def _extrapolation_weights(df: DataFrame, deltas: list[Column]) -> np.ndarray:
    """Return weights that sum to 1 and minimise the L2 norm of the weighted sum of ``deltas``."""
    rows, columns = np.triu_indices(len(deltas))
    dot_products = df.select(
        *(F.sum(deltas[i] * deltas[j]) for i, j in zip(rows, columns))
    )
    gram = np.zeros((len(deltas), len(deltas)))
    gram[rows, columns] = gram[columns, rows] = dot_products.first()
    gram += np.diag(1e-12 * gram.diagonal() + 1e-100)
    weights = np.linalg.solve(gram, np.ones(len(deltas)))
    return weights / weights.sum()


def _extrapolate(df: DataFrame, iterates: list[Column]) -> tuple[Column, float]:
    """Return the best estimate from successive iterates and its maximum relative residual.

    Reduced rank extrapolation roughly halves the number of steps needed. To guarantee convergence,
    the extrapolated estimate is used only if its L1 residual is smaller than the last iterate's.
    """
    deltas = [after - before for before, after in pairwise(iterates)]
    weights = _extrapolation_weights(df, [delta / iterates[-1] for delta in deltas])

    def residual_norms(estimate: Column, delta: Column) -> list[Column]:
        return [F.sum(F.abs(delta)), F.max(F.abs(delta) / greatest(estimate, lit(1.0)))]

    combined = _weighted_sum(weights, iterates[1:])
    combined_l1, combined_max, last_l1, last_max = df.select(
        *residual_norms(combined, _weighted_sum(weights, deltas)),
        *residual_norms(iterates[-1], deltas[-1]),
    ).first()
    return (
        (combined, combined_max) if combined_l1 < last_l1 else (iterates[-1], last_max)
    )


def _expected_visits(walk: RandomWalk, damping: float, tolerance: float) -> DataFrame:
    """Compute expected visits (``amount``) per ``node``, with one walk starting at every node."""
    amount, checkpointer = col("amount"), Relay()
    visits = checkpointer.advance(walk.nodes.withColumn("amount", lit(1.0)))
    n_nodes = visits.count()

    # The remaining steps amplify a relative residual by at most the mean length of the walks that
    # end at a node.
    max_mean_walk_length = 2 + math.log((n_nodes + 1) / (1 - damping)) / -math.log(
        damping
    )
    residual = math.inf
    while n_nodes and max_mean_walk_length * residual > tolerance:
        iterate_cols = [f"visits_{step}" for step in range(_STEPS_PER_WRITE)]
        for name in iterate_cols:
            visits = walk.step(visits.withColumn(name, amount))
            visits = visits.withColumn("amount", 1 + damping * amount)
        iterates = checkpointer.advance(visits)
        estimate, residual = _extrapolate(iterates, [*map(col, iterate_cols), amount])
        visits = iterates.select("node", estimate.alias("amount"))
    return visits


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, within a relative ``tolerance``.

    Dangling nodes redistribute their score uniformly, just like teleportation. The scores are
    therefore proportional to the expected visits of walks that start once from every node and stop
    at dangling nodes. Iterating on the visits avoids a global aggregation in each step.
    """
    result_checkpointer = Relay()
    with scratch_scope():
        walk = RandomWalk(materialize(edges), dead_end_share=0.0)
        # Normalising by the total can double the error.
        visits = _expected_visits(walk, damping, tolerance / 2)
        score = col("amount") / visits.select(F.sum("amount")).scalar()
        return result_checkpointer.advance(
            walk.named(visits.select("node", score.alias("score")))
        )
