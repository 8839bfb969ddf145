"""Modularity-based community detection on an edge list of ``source``, ``target`` and ``weight``.

The search alternates between two steps, each applied to the whole graph at once: communities merge
into the neighbouring community with the highest modularity gain, and individual nodes move to a
better-fitting community, which corrects poor early merges. It terminates when no merge of two
communities would increase modularity. Edges are treated as undirected.
"""

from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from worktrail.operators.ranking import first_per_group
from worktrail.operators.skew import SkewedGroups
from worktrail.sources.scratch import Relay, materialize, scratch_scope


@dataclass(frozen=True)
class _CommunityAssignment:
    """An assignment of nodes to communities, with its modularity.

    ``members`` holds each ``node``, its ``degree``, its community (``group``) and that community's
    ``volume``. ``ties`` expands it to one row per node and adjacent community (``other``), with the
    total edge ``weight`` and ``other_volume``.
    """

    members: DataFrame
    ties: DataFrame
    modularity: float


class _CommunitySearch:
    """Holds the graph and implements the steps of greedy modularity optimization."""

    def __init__(self, edges: DataFrame):
        both_directions = stack(lit(2), "source", "target", "target", "source")
        self.edges = materialize(
            edges.select(both_directions.alias("node", "neighbour"), "weight")
            .groupBy("node", "neighbour")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        self.n_rows, volume = self.edges.select(F.count("*"), F.sum("weight")).first()
        self.volume = volume or 1.0
        self.by_node = self.groups(self.edges, "node")
        # The edge list is symmetric, so node and neighbour have the same hot keys.
        self.by_neighbour = replace(self.by_node, keys=("neighbour",))

    def groups(self, df: DataFrame, key: str) -> SkewedGroups:
        return SkewedGroups.probe(df, key, n_rows=self.n_rows)

    def evaluate(self, members: DataFrame) -> _CommunityAssignment:
        members = members.select("node", "degree", "group")
        members = materialize(
            self.groups(members, "group").with_totals(members, volume=F.sum("degree"))
        )
        neighbours = members.select("node", "group", "volume").toDF(
            "neighbour", "other", "other_volume"
        )
        internal_weight = when(col("other") == col("group"), col("weight")).otherwise(0)
        expected_weight = col("weight") * col("volume") / self.volume
        weights = (
            self.by_neighbour.lookup(self.edges, neighbours)
            .groupBy("node", "other", "other_volume")
            .agg(F.sum("weight").alias("weight"))
        )
        community_edges = materialize(self.by_node.lookup(weights, members))
        (excess_weight,) = community_edges.select(
            F.sum(internal_weight - expected_weight)
        ).first()
        return _CommunityAssignment(
            members, community_edges, (excess_weight or 0.0) / self.volume
        )

    def singletons(self) -> _CommunityAssignment:
        degrees = self.edges.groupBy("node").agg(F.sum("weight").alias("degree"))
        return self.evaluate(degrees.withColumn("group", col("node")))

    def wishes(self, current: _CommunityAssignment) -> DataFrame:
        """Return each ``group`` whose best merge target (``other``) is larger, with the ``gain``.

        There is at least one candidate whenever any merge has a positive modularity gain.
        """
        gain = col("weight") - col("volume") * col("other_volume") / self.volume
        candidates = (
            current.ties.where(col("other") != col("group"))
            .groupBy("group", "volume", "other", "other_volume")
            .agg(F.sum("weight").alias("weight"))
            .where(gain > 0)
        )

        def size_key(volume: str, group: str) -> Column:
            return struct(col(volume).alias("volume"), xxhash64(group).alias("lot"))

        return materialize(
            first_per_group(
                candidates,
                ["group"],
                [gain.desc(), size_key("other_volume", "other").desc()],
            )
            .where(size_key("other_volume", "other") > size_key("volume", "group"))
            .select("group", "other", gain.alias("gain"))
        )

    def grant(self, candidates: DataFrame, seed: int) -> DataFrame:
        """Select non-conflicting merges, so that no community is both a source and a target.

        A candidate whose target is not itself a source is always selected. Chains are broken by
        randomly assigning source and target roles, so a constant fraction of each chain merges
        regardless of its length.
        """
        by_target = self.groups(candidates, "other")

        def is_source(group: str) -> Column:
            return xxhash64(lit(seed), group) < 0

        def drop_conflicts(merges: DataFrame, sources: DataFrame) -> DataFrame:
            return by_target.lookup(
                merges, sources.select("group").toDF("other"), "left_anti"
            )

        conflict_free = drop_conflicts(candidates, candidates)
        sampled = drop_conflicts(
            candidates.where(is_source("group") & ~is_source("other")), conflict_free
        )
        return conflict_free.unionByName(sampled).distinct()

    def merge_groups(
        self, current: _CommunityAssignment, merges: DataFrame
    ) -> _CommunityAssignment:
        """Apply all merges, falling back to the best per target if modularity does not improve."""
        by_group = self.groups(current.members, "group")

        def apply_merges(selected: DataFrame) -> _CommunityAssignment:
            merged = by_group.lookup(current.members, selected, "left")
            return self.evaluate(merged.withColumn("group", coalesce("other", "group")))

        proposal = apply_merges(merges)
        if proposal.modularity > current.modularity:
            return proposal
        return apply_merges(first_per_group(merges, ["other"], [desc("gain"), "group"]))

    def move_nodes(self, current: _CommunityAssignment) -> _CommunityAssignment | None:
        """Move each node to the adjacent community with the highest modularity gain."""
        is_current = col("other") == col("group")
        volume_without_node = col("other_volume") - when(
            is_current, col("degree")
        ).otherwise(0)
        gain = col("weight") - col("degree") * volume_without_node / self.volume
        moves = first_per_group(
            current.ties, ["node"], [gain.desc(), is_current.desc(), "other"]
        )
        if moves.where(~is_current).isEmpty():
            return None
        return self.evaluate(moves.withColumn("group", col("other")))

    def climb(self) -> _CommunityAssignment:
        """Hill-climb from singleton communities, accepting each step that increases modularity."""
        best = self.singletons()
        seeds = count()
        while not (candidates := self.wishes(best)).isEmpty():
            best = self.merge_groups(best, self.grant(candidates, next(seeds)))
            proposal = self.move_nodes(best)
            if proposal is not None and proposal.modularity > best.modularity:
                best = proposal
        return best


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its weighted ``degree`` and ``community`` (the minimum member node)."""
    checkpoint = Relay()
    with scratch_scope():
        search = _CommunitySearch(edges)
        members = search.climb().members
        labelled = search.groups(members, "group").with_totals(
            members, community=F.min("node")
        )
        return checkpoint.advance(labelled.select("node", "degree", "community"))
