"""Test that token ids round-trip through the shards and index and match the tokenizers library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import corpus
from tests.support import assert_rows_equal, make_df, collect_rows, read_table_rows
from worktrail.llm import queries, tables
from worktrail.llm.tokens import perfect_hash
from worktrail.llm.tokens.encoder import IdEncoder
from worktrail.llm.tokens.store import TokenStore, write_token_store

FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "'",
    "s",
    "'LL",
    "Word",
    "ΟΣ",
    "́",
    "<",
    "̸",
    "7",
    "!",
    "|",
]
PIECES = st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"]) | st.text(
    max_size=2
)


@pytest.fixture(scope="module", params=[tables.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = tables.tokenizer_file(request.param)
    return IdEncoder(path), Tokenizer.from_file(path)


@pytest.fixture
def many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def encode_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n_keys", [1, 2, 3, 4, 7, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, (n_keys, 2), np.uint64)
    keys[:2, 0] = 5
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.bucket_of(keys, n_keys)]
    assert sorted(perfect_hash.slot_of(keys, pilots, n_keys)) == list(range(n_keys))


@given(st.lists(st.none() | st.lists(PIECES).map("".join)))
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids = encoder(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert ids == [encode_reference(tokenizer, text) for text in texts]


def test_shards_store_raw_ids_in_key_order(
    spark, tmp_path, word_tokenizer, many_shards
):
    texts = [f"text number {i} " * (i % 5) for i in range(300)]
    path = tmp_path / "a store"
    write_token_store(
        corpus(spark, texts), str(path), word_tokenizer, 1, keys_per_index_file=64
    )
    tokenizer = Tokenizer.from_file(word_tokenizer)
    store = TokenStore.open(str(path))
    expected = [[*encode_reference(tokenizer, text), 1] for text in texts]
    shards = sorted(path.glob("*.ids"))
    assert len(shards) > 1 and len(list(path.glob("*.mph"))) == 5
    assert (
        b"".join(map(Path.read_bytes, shards))
        == np.array(sum(expected, []), "<u2").tobytes()
    )
    assert [store.get(key)[0].tolist() for key in range(300)] == expected
    assert not any(store.get(key) for key in [None, "x", *range(300, 1_000)])
    fetched = store.fetch(
        make_df(spark, [(7,), (7,), (299,), (300,), (None,)], "doc_id int")
    )
    expected_rows = [
        (n, sum(map(len, expected[:n])), len(expected[n]), expected[n])
        for n in (7, 299)
    ]
    assert_rows_equal(fetched, expected_rows)
    with pytest.raises(FileExistsError):
        write_token_store(corpus(spark, texts), str(path), word_tokenizer, 1)


def test_shard_count_scales_with_corpus_and_fetch_returns_subset(
    spark, tmp_path, word_tokenizer
):
    texts = [f"text {i} " * (i % 7) for i in range(600)]
    docs = corpus(spark, texts)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    store = write_token_store(
        docs, str(tmp_path / "store"), word_tokenizer, 1, docs_per_shard=50
    )
    assert len(store.shard_starts) == 12
    expected = [
        (n, [*encode_reference(tokenizer, text), 1])
        for n, text in enumerate(texts)
        if n * n % 11 < 5
    ]
    assert_rows_equal(
        store.fetch(docs.where("doc_id * doc_id % 11 < 5")), expected, "doc_id", "ids"
    )


def test_skewed_key_is_split_across_shards_and_fully_fetched(
    spark, tmp_path, word_tokenizer, many_shards
):
    rows = [(None, f"text {i}") for i in range(200)] + [("é", "one"), ("", None)]
    docs = make_df(spark, rows, "url string, body string")
    tokenizer = Tokenizer.from_file(word_tokenizer)
    store = write_token_store(
        docs, str(tmp_path / "store"), word_tokenizer, 1, "url", "body"
    )
    assert (
        len(store.shard_starts) > 4
        and len(store.get(None)) == 200
        and len(store.get("é")) == 1
    )
    expected = [(key, [*encode_reference(tokenizer, text), 1]) for key, text in rows]
    assert_rows_equal(store.fetch(docs, "url"), expected, "url", "ids")


def test_query_reads_every_document_back(spark, any_corpus, word_tokenizer):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    stored = queries.token_store(spark, any_corpus)
    docs = read_table_rows(any_corpus, "documents", "doc_id", "text")
    encoded = [
        (doc_id, np.array([*encode_reference(tokenizer, text), 1], "<u4"))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        stored.drop("start"), [(n, len(ids), zlib.crc32(ids)) for n, ids in encoded]
    )
    offset = 0
    for start, n_tokens in collect_rows(
        stored.orderBy("doc_id", "start"), "start", "n_tokens"
    ):
        assert start == offset
        offset += n_tokens
