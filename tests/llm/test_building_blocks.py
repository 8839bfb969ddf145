"""Tests for the array helpers shared by all operators."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import plain_words, spaced_words
from tests.support import assert_rows_equal, make_df, get_query_plan
from worktrail.llm.arrays import run_in_lanes
from worktrail.llm.batches import slice_by_size
from worktrail.llm.storage import created
from worktrail.llm.tokens.counts import count_tokens
from worktrail.llm.tokens.memo import ChunkCache
from worktrail.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, split_words


@given(st.lists(st.none() | st.text("aZé9 \n\x1f_. ")))
def test_split_words_matches_regex_reference(texts):
    for translation_table, reference_split in (
        (PUNCTUATION_TABLE, plain_words),
        (WHITESPACE_TABLE, spaced_words),
    ):
        words = split_words(
            pa.array(["cut off", *texts], pa.string())[1:], translation_table
        )
        word_lists = pa.LargeListArray.from_arrays(
            words.offsets, words.strings.cast(pa.string())
        )
        assert word_lists.to_pylist() == list(map(reference_split, texts))


@given(st.lists(st.integers(0, 9), min_size=24, max_size=24))
def test_run_in_lanes_matches_sequential_scan(numbers):
    def step(acc, x):
        return (acc + x) * (x > 0)

    states = run_in_lanes(step, np.reshape(numbers, (8, 3)).T, np.zeros(8, int))
    assert states.T.ravel().tolist() == list(accumulate(numbers, step))


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_rows_within_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes, int), 10)
    ]
    assert sum(batches, []) == sizes and all(
        batch and sum(batch[:-1]) <= 10 for batch in batches
    )


def test_cache_returns_correct_values_after_eviction():
    cache = ChunkCache(lambda chunks: map(int, chunks), pa.int64(), capacity=4)
    for start in (0, 5, 0, 3):
        numbers = [*range(start, start + 9)] * 2
        assert (
            cache(pa.array([b"%d" % number for number in numbers])).to_pylist()
            == numbers
        )


def test_cache_stores_short_chunks_and_recomputes_long_chunks():
    computed_chunks, long_chunk = [], b"x" * 200_000

    def compute_lengths(chunks: list[bytes]) -> list[int]:
        computed_chunks.extend(chunks)
        return list(map(len, chunks))

    cache = ChunkCache(compute_lengths, pa.int64())
    for batch in (
        [],
        [b"ab", long_chunk, b"", b"ab"],
        [b""],
        [long_chunk, b"c", b"ab"],
    ):
        assert cache(pa.array(batch, pa.binary())).to_pylist() == list(map(len, batch))
    assert computed_chunks == [b"ab", long_chunk, b"", long_chunk, b"c"]


def test_outputs_overwrite_existing_columns_and_are_computed_once_without_shuffle(
    spark, piece_model
):
    schema = "`my.text` string, n_tokens string, _found string"
    counts_df = count_tokens(
        make_df(spark, [("a b", "old", "kept")], schema), piece_model, "my.text"
    )
    assert counts_df.columns == ["my.text", "n_tokens", "_found", "n_bytes"]
    assert_rows_equal(counts_df, [("a b", 2, "kept", 3)])
    plan = get_query_plan(counts_df.where("n_tokens > 1"))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_invalid_utf8_and_untyped_nulls_are_read_as_text(spark, piece_model):
    # The first input is synthetic, deliberately invalid UTF-8.
    for text_expr, n_bytes in (("string(X'61FF')", 4), ("NULL", 0)):
        counts_df = count_tokens(spark.sql(f"SELECT {text_expr} AS text"), piece_model)
        assert_rows_equal(counts_df, [(n_bytes,)], "n_bytes")


def test_failed_write_leaves_no_visible_file_and_retry_overwrites_output(tmp_path):
    target = tmp_path / "with space"
    with pytest.raises(ZeroDivisionError), created(target.as_uri()) as file:
        file.write(b"half" * (1 // 0))
    assert not list(tmp_path.glob("[!.]*"))
    for content in (b"first", b"again"):
        with created(target.as_uri()) as file:
            file.write(content)
    assert target.read_bytes() == b"again"
