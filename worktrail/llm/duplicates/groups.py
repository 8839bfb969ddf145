"""Find groups and pairs of near-duplicate documents, and deduplicate a corpus."""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    left,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from worktrail.functions.columns import named, unique_column_name
from worktrail.llm.duplicates.global_order import rank_texts
from worktrail.llm.duplicates.join import VerticalJoin
from worktrail.operators.ranking import first_per_group
from worktrail.operators.skew import SkewedGroups, lookup
from worktrail.sources.scratch import Relay, materialize, scratch_scope

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _text_key(text: Column) -> Column:
    """Return a 16-byte content hash of the text."""
    return unhex(left(sha2(coalesce(text, lit("")), 256), lit(32)))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each step's shuffle files as soon as its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class _Corpus(NamedTuple):
    """``members`` holds each row's ``id`` and text ``key``; ``nodes`` maps keys to node and size."""

    n_docs: int
    members: DataFrame
    nodes: DataFrame
    join: VerticalJoin


@contextmanager
def _prepare_corpus(
    docs: DataFrame, doc_id: str, text: str, width: int, threshold: float
) -> Iterator[_Corpus]:
    """Prepare the distinct texts for the join, in scratch tables that last until the context exits."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(named(doc_id).alias("id"), named(text).alias("text"))
    texts = texts.withColumn("key", _text_key(col("text")))
    with scratch_scope(), _shuffle_cleanup_enabled(docs.sparkSession):
        members = materialize(
            texts.select("id", "key", octet_length("text").alias("n_bytes"))
        )
        n_docs, n_bytes = members.agg(count("*"), F.sum("n_bytes")).first()
        ranked = materialize(
            rank_texts(texts.select("key", "text"), n_bytes or 0, width, ratio)
        )
        nodes = materialize(
            ranked.groupBy("key", "size").agg(F.min("node").alias("node"))
        )
        candidates = materialize(
            ranked.where(size("segments") > 0).join(nodes, "node", "semi")
        )
        yield _Corpus(n_docs, members, nodes, VerticalJoin(candidates, ratio))


def _assign_groups(
    docs: DataFrame, doc_id: str, text: str, width: int, threshold: float
) -> DataFrame:
    """Materialize a row per ``doc`` (id and key) with its group's ``first`` and ``n_members``."""
    result = Relay()
    with _prepare_corpus(docs, doc_id, text, width, threshold) as (
        n_docs,
        members,
        nodes,
        join,
    ):
        key_components = nodes.join(join.components(), "node", "left").select(
            "key", "size", coalesce("component", "node").alias("component")
        )
        doc_components = materialize(
            SkewedGroups.probe(members, "key", n_rows=n_docs)
            .lookup(members, key_components)
            .select(struct("id", "key").alias("doc"), "size", "component")
        )
        nulls_last_key = struct(col("doc.id").isNull().alias("lacks_id"), "doc")
        component_stats = doc_components.groupBy("component").agg(
            F.min(nulls_last_key).alias("first"), count("*").alias("n_members")
        )
        grouped = SkewedGroups.probe(doc_components, "component", n_rows=n_docs).lookup(
            doc_components, materialize(component_stats)
        )
        has_words = col("size") > 0
        return result.advance(
            grouped.select(
                "doc",
                "size",
                when(has_words, col("first.doc")).otherwise(col("doc")).alias("first"),
                when(has_words, col("n_members")).otherwise(1).alias("n_members"),
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_members`` for each row of ``docs``.

    Each document is represented by its set of ``width``-word shingles; see ``shingle_hashes``. Two
    documents match if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    minimum id in the document's connected component, and ``n_members`` is that component's row count.

    Null texts and texts without words never match. Null and duplicate ids do not affect matching,
    and ``component_id`` is null only if every id in the component is null. Other columns are
    ignored.
    """
    return _assign_groups(docs, doc_id, text, width, threshold).select(
        col("doc.id").alias(doc_id),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        "n_members",
    )


def find_similar_pairs(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    A text is identified by the minimum id among its exact duplicates. The first result has
    ``left_id``, ``right_id`` and ``similarity``; the second maps each row's id to its ``text_id``.
    A group of n near duplicates has about n * n / 2 pairs; ``find_near_duplicate_groups`` finds the
    groups without enumerating them.
    """
    pairs, membership = Relay(), Relay()
    with _prepare_corpus(docs, doc_id, text, width, threshold) as (
        _,
        members,
        nodes,
        join,
    ):
        min_ids = members.groupBy("key").agg(F.min("id").alias("text_id"))
        text_ids = materialize(min_ids.join(nodes, "key"))
        edges_with_ids = edges = join.links()
        for side in ("source", "target"):
            id_lookup = text_ids.select(
                col("node").alias(side), col("text_id").alias(f"{side}_id")
            )
            edges_with_ids = SkewedGroups.probe(edges, side).lookup(
                edges_with_ids, id_lookup
            )
        ids = sort_array(array("source_id", "target_id"))
        similar_pairs = edges_with_ids.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )
        doc_text_ids = lookup(members, text_ids, "key").select(
            col("id").alias(doc_id), "text_id"
        )
        return pairs.advance(similar_pairs), membership.advance(doc_text_ids)


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the document with the minimum id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Ties on id are broken by text hash; of rows tied on both, one is kept.
    """
    groups = _assign_groups(docs, doc_id, text, width, threshold)
    doc_col = unique_column_name(docs, "_doc")
    representatives = groups.where(col("doc") == col("first")).select(
        col("doc").alias(doc_col)
    )
    doc_key = struct(named(doc_id).alias("id"), _text_key(named(text)).alias("key"))
    tiebreakers = [named(name).cast("string") for name in docs.columns if name != text]
    deduplicated = first_per_group(
        docs.withColumn(doc_col, doc_key), [doc_col], tiebreakers
    )
    return deduplicated.join(representatives.distinct(), doc_col, "semi").drop(doc_col)
