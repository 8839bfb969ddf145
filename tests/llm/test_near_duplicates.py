"""Compare the near-duplicate groups from the Jaccard join with a brute-force reference."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import md5, unhex

from tests.llm.support import corpus, random_words, spaced_words
from tests.support import assert_rows_equal, make_df, read_table_rows
from worktrail.llm import queries
from worktrail.llm.duplicates import global_order
from worktrail.llm.duplicates.groups import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from worktrail.llm.duplicates.join import VerticalJoin
from worktrail.operators.skew import shuffle_partitions


def shingles(text: str | None, width: int) -> set[tuple]:
    words = spaced_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def exact_groups(
    docs: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    sets, labels = [shingles(text, width) for _, text in docs], list(range(len(docs)))
    sets = [set(map(hash, s)) for s in sets]
    for a, b in combinations(range(len(docs)), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and labels[a] != labels[b] and 100 * small >= threshold_pct * large:
            if 100 * (overlap := len(sets[a] & sets[b])) >= threshold_pct * (
                small + large - overlap
            ):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    ids = sorted(
        (doc_id, label)
        for (doc_id, _), label in zip(docs, labels)
        if doc_id is not None
    )
    min_ids = {label: doc_id for doc_id, label in reversed(ids)}
    sizes = Counter(labels)
    return [
        (doc[0], len(s), min_ids.get(label), sizes[label])
        for doc, s, label in zip(docs, sets, labels)
    ]


def generate_near_duplicates(rng: Random) -> list[str]:
    """Generate clusters of chained edits near the similarity threshold, with a shared passage."""
    passage, texts = random_words(rng, 30), []
    for _ in range(12):
        cluster = [random_words(rng, rng.choice([3, 20, 90])) + passage]
        for _ in range(20):
            words = list(rng.choice(cluster))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = random_words(
                    rng, rng.randrange(3), 5
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, 200)


@pytest.fixture
def n_compared():
    """Record the number of candidate pairs passed to each overlap verification call."""
    original_links_among = VerticalJoin.links_among
    counts = []

    def links_among_spy(join, pairs):
        counts.append(pairs.count())
        return original_links_among(join, pairs)

    with patch.object(VerticalJoin, "links_among", links_among_spy):
        yield counts


@pytest.fixture
def tiny_buckets(spark):
    """Force hundreds of buckets even for a small corpus, with one task per core."""
    spark.conf.set(global_order.BUCKET_BYTES_SETTING, "200")
    with patch.object(global_order, "_TASKS_PER_CORE", 1):
        yield
    spark.conf.unset(global_order.BUCKET_BYTES_SETTING)


def test_query_matches_brute_force_groups(spark, any_corpus):
    docs = read_table_rows(any_corpus, "documents", "doc_id", "text")
    assert_rows_equal(queries.near_duplicates(spark, any_corpus), exact_groups(docs))


def test_groups_transitive_matches_near_threshold(spark, either_route):
    texts = generate_near_duplicates(Random(5))
    assert_rows_equal(
        find_near_duplicate_groups(corpus(spark, texts)),
        exact_groups(list(enumerate(texts))),
    )


def test_buckets_share_partitions_when_they_outnumber_tasks(spark, tiny_buckets):
    texts = generate_near_duplicates(Random(11))
    docs = corpus(spark, texts)
    n_bytes = sum(map(len, texts))
    keyed = docs.select(unhex(md5("text")).alias("key"), "text")
    ranked = global_order.rank_texts(keyed, n_bytes, 5, Fraction(4, 5))
    n_cores = spark.sparkContext.defaultParallelism
    assert ranked.rdd.getNumPartitions() == max(n_cores, shuffle_partitions(spark))
    assert_rows_equal(
        find_near_duplicate_groups(docs), exact_groups(list(enumerate(texts)))
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark, either_route):
    texts = [*generate_near_duplicates(Random(9)), "", ""]
    sets = {texts.index(text): shingles(text, 5) for text in texts if text}
    all_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    pairs, membership = find_similar_pairs(corpus(spark, texts))
    assert assert_rows_equal(pairs, [pair for pair in all_pairs if pair[2] >= 0.8]) > 50
    assert_rows_equal(membership, enumerate(map(texts.index, texts)))


def test_finds_matches_not_connected_through_an_anchor(spark):
    rng = Random(6)
    texts = [" ".join(random_words(rng, rng.randint(6, 12), 24)) for _ in range(300)]
    groups = find_near_duplicate_groups(corpus(spark, texts), width=1, threshold=0.6)
    assert_rows_equal(groups, exact_groups(list(enumerate(texts)), 1, 60))


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(random_words(Random(0), length)) for length in (104, 84)]
    texts += [" ".join(random_words(Random(1), length)) for length in (104, 83)]
    groups = find_near_duplicate_groups(
        corpus(spark, [*texts, "One\ttwo", "one  TWO ", "one two x"])
    )
    assert_rows_equal(
        groups, enumerate([0, 0, 2, 3, 4, 4, 6]), "doc_id", "component_id"
    )


def test_comparisons_stay_linear_for_large_cluster_and_shared_passage(
    spark, n_compared
):
    base, passage = (" ".join(random_words(Random(seed), 40)) for seed in (7, 8))
    texts = [f"{base} edit{n}" for n in range(6_000)] + [base] * 3_000
    texts += [
        " ".join(random_words(Random(n), 20)) + " " + passage for n in range(100, 8_100)
    ]
    groups = find_near_duplicate_groups(corpus(spark, texts))
    assert_rows_equal(groups.groupBy("n_members").count(), [(9_000, 9_000), (1, 8_000)])
    assert sum(n_compared) <= 6_000


def test_cluster_without_central_document_avoids_all_pairs_comparison(
    spark, n_compared
):
    rng, texts = Random(10), []
    base = random_words(rng, 104)
    for i in range(1_000):
        edits = {rng.randrange(4, 50): f"a{i}", rng.randrange(54, 100): f"b{i}"}
        texts.append(" ".join(edits.get(pos, word) for pos, word in enumerate(base)))
    assert_rows_equal(
        find_near_duplicate_groups(corpus(spark, texts)),
        exact_groups(list(enumerate(texts))),
    )
    assert sum(n_compared) < 20 * len(texts)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [(5, "a b", "x"), (2, "A B", "y"), (2, "A B", "z"), (None, "a b", "w")]
    distinct_rows = [(None, "c", "v"), (2, "d", None), (7, None, "u"), (8, None, "t")]
    docs = make_df(
        spark, rows + distinct_rows * 2, "doc_id long, text string, _doc string"
    )
    assert_rows_equal(drop_near_duplicates(docs), [rows[1], *distinct_rows])
    with pytest.raises(ValueError):
        drop_near_duplicates(docs, threshold=0)
