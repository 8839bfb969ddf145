"""Compare token counts, encoding and decoding with the sentencepiece library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import EDGE_CASE_TEXTS, corpus
from tests.support import assert_rows_equal, make_df, read_table_rows
from worktrail.llm import queries
from worktrail.llm.tokens.counts import TokenCounter, count_merges
from worktrail.llm.tokens.lattice import suffix_array
from worktrail.llm.tokens.piece_model import PieceModel
from worktrail.llm.tokens.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)

FRAGMENTS = [*" \n▁=é\0\U0001f9ff", "  ", "the", "ing", "aa", "--", "ла", "<s>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def workers(piece_model):
    model = PieceModel(piece_model)
    return TokenCounter(model), PieceEncoder(model), PieceDecoder(model)


@pytest.fixture
def proto(piece_model):
    return ModelProto.FromString(Path(piece_model).read_bytes())


def save_model(proto: ModelProto, output_dir: Path) -> str:
    (output_dir / "altered.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "altered.model")


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 1}) == 1
    assert count_merges("abcd", {"bc": 1, "ab": 1, "cd": 1}) == 2
    assert count_merges("aaaaa", {"aa": 0, "aaaa": 1}) == 3
    assert count_merges("", {}) == 0


@given(st.text("ab", min_size=1, max_size=60))
def test_suffix_array_sorts_suffixes(text):
    content = text.encode() + b"\xff"
    order = suffix_array(np.frombuffer(content, np.uint8), 64).tolist()
    assert order == sorted(range(len(content)), key=lambda start: content[start:])


@given(TEXTS)
def test_count_encode_and_decode_match_sentencepiece(library, workers, texts):
    count, encode, decode = workers
    expected = library.encode(texts, num_threads=1)
    (ids,) = encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert count(pa.array(texts))[1].tolist() == list(map(len, expected))
    assert decode(ids)[0] == [text.replace("▁", " ") for text in texts]


@given(st.lists(st.integers(0, 300) | st.integers(0, 31_999), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(library, workers, ids):
    assert workers[2](pa.array([ids]))[0] == [library.decode(ids)]


def test_unigram_model_finds_highest_scoring_segmentation(
    proto, tmp_path, sample_corpus
):
    # Reuse the existing vocabulary with synthetic scores.
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -1 - piece_id * 7919 % 13
    model = PieceModel(path := save_model(proto, tmp_path))
    texts = [
        text for (text,) in read_table_rows(sample_corpus, "documents", "text")[:40]
    ]
    texts += EDGE_CASE_TEXTS[1:9]
    (actual,) = PieceEncoder(model)(pa.array(texts))
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert [model.scores[ids].sum() for ids in actual.to_pylist()] == [
        model.scores[ids].sum() for ids in expected
    ]
    assert PieceDecoder(model)(actual)[0] == texts
    with pytest.raises(ValueError, match="BPE"):
        TokenCounter(model)


def test_encoder_applies_model_normalisation(proto, tmp_path):
    proto.normalizer_spec.remove_extra_whitespaces = True
    path = save_model(proto, tmp_path)
    texts = ["  two   words ", " ", ""]
    (ids,) = PieceEncoder(PieceModel(path))(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_rejects_model_with_user_defined_pieces(proto, tmp_path):
    proto.pieces[500].type = ModelProto.SentencePiece.USER_DEFINED
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(save_model(proto, tmp_path))


def test_edge_case_texts_round_trip(spark, piece_model):
    decoded = decode_pieces(
        encode_pieces(corpus(spark, EDGE_CASE_TEXTS), piece_model), piece_model
    )
    assert_rows_equal(
        decoded, enumerate(text or "" for text in EDGE_CASE_TEXTS), "doc_id", "decoded"
    )


def test_decodes_null_and_out_of_range_ids(spark, piece_model):
    df = make_df(spark, [(None,), ([],), ([None, -1, 32_000],)], "ids array<int>")
    assert_rows_equal(
        decode_pieces(df, piece_model), [("",), ("",), (" ⁇ " * 3,)], "decoded"
    )


def test_queries_match_sentencepiece(spark, library, any_corpus):
    docs = read_table_rows(any_corpus, "documents", "doc_id", "coalesce(text, '')")
    docs = [(doc_id, len(text.encode()), library.encode(text)) for doc_id, text in docs]
    counts = [
        (doc_id, n_bytes, len(ids), len(ids) > 4096) for doc_id, n_bytes, ids in docs
    ]
    assert_rows_equal(queries.token_counts(spark, any_corpus), counts)
    pieces = [(doc_id, len(ids), ids, True) for doc_id, _, ids in docs]
    assert_rows_equal(queries.sentence_pieces(spark, any_corpus), pieces)
