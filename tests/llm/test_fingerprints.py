"""Tests that fingerprint collision rates approximate weighted Jaccard similarity."""

import math
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, corpus, random_words
from tests.support import assert_rows_equal, make_df, collect_rows
from worktrail.llm.fingerprints import (
    WeightedSampler,
    fingerprint_similarity,
    with_fingerprints,
)

WEIGHTS = {"count": float, "log_count": lambda count: 1 + math.log(count)}


def generalised_jaccard(left: str, right: str, weighting: str) -> float:
    left, right = (
        Counter(
            {word: WEIGHTS[weighting](n) for word, n in Counter(text.split()).items()}
        )
        for text in (left, right)
    )
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize("weighting", WEIGHTS)
def test_collision_rate_approximates_generalised_jaccard_similarity(weighting):
    rng, n_samples = Random(1), 4_096
    texts = ["a", "a a", "a a a b", "a b b b", "a " * 90, "a " * 1_000, "b", "c"]
    texts += [
        " ".join(random_words(rng, 200, size)) for size in (5, 50, 500) for _ in "ab"
    ]
    signatures = WeightedSampler(n_samples, weighting=weighting).signatures(
        pa.array(texts)
    )
    for i in range(0, len(texts), 2):
        expected = generalised_jaccard(*texts[i : i + 2], weighting)
        collision_rate = (signatures[i] == signatures[i + 1]).mean()
        assert abs(collision_rate - expected) <= 4 * math.sqrt(
            expected * (1 - expected) / n_samples
        )


def test_fingerprint_depends_only_on_text(spark):
    unbatched = [
        WeightedSampler()(pa.array([text], pa.string()))[0][0].as_py()
        for text in EDGE_CASE_TEXTS
    ]
    batched_df = with_fingerprints(corpus(spark, EDGE_CASE_TEXTS))
    assert_rows_equal(batched_df, enumerate(unbatched), "doc_id", "fingerprint")
    assert (
        unbatched[:3] == ["0" * 1024] * 3 and len(set(unbatched)) == len(unbatched) - 3
    )
    assert with_fingerprints(corpus(spark, [])).isEmpty()


def test_long_text_is_not_truncated_and_bigrams_are_order_sensitive():
    prefix, *suffixes = (
        " ".join(random_words(Random(seed), 50_000, 10**9)) for seed in range(3)
    )
    left, right = WeightedSampler().signatures(
        pa.array([f"{prefix} {suffix}" for suffix in suffixes])
    )
    assert (left == right).mean() == pytest.approx(1 / 3, abs=0.15)
    left, right = WeightedSampler(term_words=2).signatures(pa.array(["a b c", "c b a"]))
    assert not (left == right).any()


def test_similarity_is_fraction_of_matching_samples(spark):
    pairs = [("A b", "b  a"), ("a", "b"), (None, ""), (None, "a")]
    fingerprints_df = with_fingerprints(
        make_df(spark, pairs, "x string, y string"), {"x": "x", "y": "y"}
    )
    assert collect_rows(fingerprints_df.select(fingerprint_similarity("x", "y"))) == [
        (1,),
        (0,),
        (1,),
        (0,),
    ]
    precomputed_df = make_df(
        spark, [("0" * 32, "0" * 31 + "1"), (None, "0" * 32)], "x string, y string"
    )
    assert collect_rows(precomputed_df.select(fingerprint_similarity("x", "y"))) == [
        (0.75,),
        (None,),
    ]
