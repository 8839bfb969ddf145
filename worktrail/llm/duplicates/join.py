"""N-gram Jaccard self-join using vertical partitioning (based on FS-Join; Rong et al., 2017).

The global shingle order is partitioned into fragments, which splits each text into segments. The
overlap of two texts is counted per fragment, and the partial counts are summed per pair.

Prefix filtering limits candidates to texts whose prefixes share a shingle, but thousands of near
duplicates all pass that filter. To find components without enumerating their pairs, each text is
first compared with one *anchor* per prefix shingle, which takes linear work and connects most
components. After that, only pairs that span two components are compared. If there are too many, a
sample is processed first, and the resulting merges eliminate most of the rest. In the end, every
similar pair has either been found or is already within one component, so the components are
exactly those of the full join.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bit_count,
    coalesce,
    col,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from worktrail.functions.columns import integer_divide
from worktrail.llm.duplicates.global_order import PARITY_WORDS
from worktrail.operators.components import connected_components
from worktrail.operators.skew import SkewedGroups, lookup
from worktrail.sources.scratch import materialize

# Candidate budget per posting for the first cross-component pass. The budget grows with each pass.
_CANDIDATES_PER_POSTING = 64
_GROWTH_PER_PASS = 4


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the ``components`` (``node``, ``component``) that are connected by new ``edges``."""
    if edges.isEmpty():
        return components
    for side in ("source", "target"):
        edges = lookup(
            edges, components.withColumnRenamed("node", side), side, how="left"
        )
        edges = edges.withColumn(side, coalesce("component", side)).drop("component")
    merges = connected_components(edges)
    relabelled = lookup(
        components, merges.toDF("component", "merged"), "component", how="left"
    )
    return materialize(
        merges.union(relabelled.select("node", coalesce("merged", "component")))
    )


@dataclass(frozen=True)
class VerticalJoin:
    """Similarity self-join over materialized ``rank_texts`` output, keyed by a unique ``node``."""

    texts: DataFrame
    threshold: Fraction

    def _reaches(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        union = left_size + right_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _may_link(self, left: Column, right: Column) -> Column:
        """Check whether two texts could match if this is their first shared shingle (positional filter)."""
        return self._reaches(
            least(left["rest"], right["rest"]), left["size"], right["size"]
        )

    def _prefixes(self) -> DataFrame:
        """Return each ``node`` with ``size``, ``n_unique`` and the shared ranks in its ``prefix``."""
        max_distance = 1 - self.threshold
        max_unmatched = integer_divide(
            col("size") * max_distance.numerator, max_distance.denominator
        )
        length = max_unmatched + 1 - col("n_unique")
        prefix = F.slice(flatten("segments.ranks"), 1, length.cast("int"))
        return (
            self.texts.where(length > 0).withColumn("prefix", prefix).drop("segments")
        )

    @staticmethod
    def _postings(prefixes: DataFrame, *extra_cols: str) -> DataFrame:
        """Explode prefixes into (``rank``, ``text``); ``text.rest`` counts shingles from this one on."""
        n_remaining = col("size") - col("n_unique") - col("place")
        return prefixes.select("*", posexplode("prefix").alias("place", "rank")).select(
            "rank",
            struct("node", "size", n_remaining.alias("rest"), *extra_cols).alias(
                "text"
            ),
        )

    def _pairs(self, matches: DataFrame, other_col: str) -> DataFrame:
        nodes = col("text.node"), col(other_col)["node"]
        return (
            matches.where(
                (nodes[0] != nodes[1]) & self._may_link(col("text"), col(other_col))
            )
            .select(least(*nodes).alias("source"), greatest(*nodes).alias("target"))
            .distinct()
        )

    def _anchor_pairs(self, by_rank: SkewedGroups) -> DataFrame:
        """Pair each text with each prefix shingle's anchor: the text where its position is lowest."""
        text = col("text")
        sort_key = struct((text["size"] - text["rest"]).alias("before"), text)
        matches = by_rank.with_totals(
            self._postings(self._prefixes()), anchor=F.min(sort_key)
        )
        return self._pairs(matches, "anchor.text")

    def _rivals(self, components: DataFrame, by_rank: SkewedGroups) -> DataFrame:
        """Return the postings of shingles that occur in the prefixes of multiple ``components``.

        Each has the shingle's ``largest`` component and ``n_outside``, its text count in the others.
        """
        prefixes = self._prefixes().join(components, "node", "left")
        prefixes = prefixes.withColumn("component", coalesce("component", "node"))
        postings = self._postings(prefixes, "component", "n_unique", "parities")
        cross_component_ranks = (
            postings.groupBy("rank", "text.component")
            .count()
            .groupBy("rank")
            .agg(
                F.max(struct("count", "component")).component.alias("largest"),
                (F.sum("count") - F.max("count")).alias("n_outside"),
            )
            .where(col("n_outside") > 0)
        )
        return materialize(by_rank.lookup(postings, cross_component_ranks))

    def _pairs_across(
        self, postings: DataFrame, by_rank: SkewedGroups, fraction: float = 1
    ) -> DataFrame:
        """Return cross-component candidate pairs from ``postings`` that pass the parity filter.

        Every such pair has a text outside the shingle's largest component, so only those texts, or
        a sampled ``fraction`` of them, are used as the probe side.
        """
        text = col("text")
        probe = col("probe")
        largest = col("largest")
        is_sampled = pmod(xxhash64(text["node"]), 2**53) < fraction * 2**53
        probes = postings.where((text["component"] != largest) & is_sampled)
        hamming_distance = sum(
            bit_count(text["parities"][word].bitwiseXOR(probe["parities"][word]))
            for word in range(PARITY_WORDS)
        )
        max_overlap = (
            sum(side["size"] - side["n_unique"] for side in (text, probe))
            - hamming_distance
        ) / 2
        matches = (
            by_rank.lookup(postings, probes.select("rank", text.alias("probe")))
            .where(
                (text["component"] == largest)
                | (text["component"] < probe["component"])
            )
            .where(self._reaches(max_overlap, text["size"], probe["size"]))
        )
        return self._pairs(matches, "probe")

    def _segments(self, side: str) -> DataFrame:
        return self.texts.select("node", "size", inline("segments")).toDF(
            side, f"{side}_size", "fragment", f"{side}_ranks"
        )

    def links_among(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep pairs that meet the threshold."""
        pairs = materialize(pairs)
        n_pairs = pairs.count()
        if not n_pairs:
            return pairs.withColumn("similarity", lit(0.0))
        by_source, by_target = (
            SkewedGroups.probe(pairs, side, n_rows=n_pairs) for side in pairs.columns
        )
        with_source_segments = by_source.lookup(pairs, self._segments("source"))
        partial_overlaps = by_target.lookup(
            with_source_segments, self._segments("target"), also=["fragment"]
        )
        overlap = col("overlap")
        sizes = (col("source_size"), col("target_size"))
        return materialize(
            partial_overlaps.groupBy("source", "target", "source_size", "target_size")
            .agg(
                F.sum(size(array_intersect("source_ranks", "target_ranks"))).alias(
                    "overlap"
                )
            )
            .where(self._reaches(overlap, *sizes))
            .select(
                "source",
                "target",
                (overlap / (sum(sizes) - overlap)).alias("similarity"),
            )
        )

    def _by_rank(self) -> SkewedGroups:
        return SkewedGroups.probe(self._postings(self._prefixes()), "rank")

    def links(self) -> DataFrame:
        """Return all similar pairs as ``source``, ``target`` and ``similarity``."""
        singletons = self.texts.select("node", col("node").alias("component"))
        by_rank = self._by_rank()
        return self.links_among(
            self._pairs_across(self._rivals(singletons, by_rank), by_rank)
        )

    def components(self) -> DataFrame:
        """Map each connected ``node`` to its ``component``: the minimum node, which has no row itself."""
        by_rank = self._by_rank()
        components = connected_components(self.links_among(self._anchor_pairs(by_rank)))
        budget, fraction = _CANDIDATES_PER_POSTING, 0.0
        while fraction < 1:
            postings = self._rivals(components, by_rank)
            (avg_candidates,) = postings.agg(avg("n_outside")).first()
            if avg_candidates is None:
                break
            fraction = min(1, budget / avg_candidates)
            budget = budget * _GROWTH_PER_PASS
            components = _merge_components(
                components,
                self.links_among(self._pairs_across(postings, by_rank, fraction)),
            )
        return components
