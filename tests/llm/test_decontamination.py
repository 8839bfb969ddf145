"""Tests for benchmark contamination detection against a brute-force n-gram reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    plain_words,
    random_words,
)
from tests.support import assert_rows_equal, make_df
from worktrail.llm.decontamination import BLOCK_BYTES, find_contamination
from worktrail.llm.wu_manber import WuManber


def overlap(text: str | None, items: list[tuple]) -> tuple[int, list[int], list[int]]:
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = plain_words(item)
        ngram_size = min(13, len(item))
        ngrams = {
            tuple(item[pos : pos + ngram_size])
            for pos in range(len(item) - ngram_size + 1)
        }
        for pos, word in enumerate(words):
            if word in item and tuple(words[pos : pos + ngram_size]) in ngrams:
                matched_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


@given(st.integers(1, 9), st.integers(2, 6), st.integers(0, 900), st.integers(0, 99))
def test_search_finds_every_occurrence(pattern_len, n_symbols, text_len, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(n_symbols, size=(20, pattern_len)), axis=0)
    text = np.append(
        rng.integers(-1, n_symbols, text_len), patterns[: seed % 3]
    ).astype(np.int32)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    matches = (
        (pos, pattern_ids.get(tuple(text[pos : pos + pattern_len])))
        for pos in range(len(text))
    )
    assert sorted(zip(*WuManber(patterns).search(text))) == [
        m for m in matches if m[1] is not None
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 400])
def test_overlap_matches_brute_force(spark, block_bytes):
    rng = Random(4)
    items = [random_words(rng, size, 40) for size in (1, 2, 5, 12, 13, 14, 30, 60, 60)]
    texts = [
        " ".join(random_words(rng, 9, 40) + item[rng.randrange(3) : rng.randrange(70)])
        for item in items * 8
    ]
    texts += [", ".join(items[6] + items[7]).upper(), *EDGE_CASE_TEXTS, texts[-1]]
    items = [
        *enumerate(map(" ".join, items + items[-1:])),
        (None, "twice"),
        (3, "x"),
        (50, None),
    ]
    result_df = find_contamination(
        corpus(spark, texts),
        make_df(spark, items * 2, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    expected = [(doc_id, *overlap(text, items)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(result_df, expected, "doc_id", "n_words", "hit_words", "item_ids")


def test_threshold_is_five_percent_and_matches_do_not_span_documents(spark):
    texts = ["red fox" + " x" * 38, "red fox" + " x" * 39, "the red", "fox ran", None]
    docs = make_df(spark, enumerate(texts), "doc_id long, text string").coalesce(1)
    result_df = find_contamination(
        docs, make_df(spark, [("q1", "Red fox?")], "item_id string, text string")
    )
    expected = [
        (0, 2, True),
        (1, 2, False),
        (2, 0, False),
        (3, 0, False),
        (4, 0, False),
    ]
    assert_rows_equal(result_df, expected, "doc_id", "n_hit", "contaminated")
    assert (
        find_contamination(docs, make_df(spark, [], ITEM_SCHEMA))
        .where("n_hit = 0")
        .count()
        == 5
    )


def test_invalid_utf8_is_decoded_consistently_in_benchmark_and_documents(spark):
    # Deliberately invalid UTF-8: Latin-1 bytes in a string column.
    df = make_df(spark, [(1, b"caf\xe9 au lait")], "item_id long, text binary")
    df = df.selectExpr("item_id", "CAST(text AS string) AS text")
    assert_rows_equal(find_contamination(df, df), [(3, [1])], "n_hit", "item_ids")
