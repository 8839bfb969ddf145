"""Encode text and decode token ids with a SentencePiece model."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from worktrail.functions.columns import named
from worktrail.llm.arrays import RaggedArray, lengths_to_offsets
from worktrail.llm.batches import SLICE_SIZE, annotate, sizes_of
from worktrail.llm.tokens.lattice import Segmenter
from worktrail.llm.tokens.memo import ChunkCache
from worktrail.llm.tokens.piece_model import PieceModel

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceEncoder:
    """Encodes a batch of texts as lists of token ids."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = ChunkCache(Segmenter(model), pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[pa.Array]:
        chunks = self._model.chunks(texts)
        ids = RaggedArray.of_bytes(self._ids(chunks.strings), np.int32)
        return (ids.merged(chunks.offsets).to_lists(),)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", content.decode(errors="surrogateescape"))


class PieceDecoder:
    """Decodes a batch of token id lists into texts."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._unknown_id = model.unknown_id
        self._has_added_space = np.zeros(len(model.surfaces), bool)
        if model.adds_space:
            self._has_added_space[
                [idx for text, idx in model.ids.items() if text[0] == " "]
            ] = True

    def __call__(self, id_lists: pa.Array) -> tuple[list[str]]:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        pieces = RaggedArray.of_bytes(self._surfaces.take(ids))
        texts = pieces.merged(lengths_to_offsets(sizes_of(id_lists)))
        non_empty = np.flatnonzero(texts.lengths)
        prefix_lens = np.zeros(len(texts), int)
        prefix_lens[non_empty] = self._has_added_space[
            ids[pieces.owners_at(texts.offsets[non_empty])]
        ]
        return (
            [
                _decode_utf8(texts[row][start:].tobytes())
                for row, start in enumerate(prefix_lens)
            ],
        )


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without BOS or EOS tokens.

    Unigram models produce the highest-scoring segmentation; BPE models follow their merge order.
    Out-of-vocabulary characters fall back to byte pieces, and strings such as ``<s>`` are treated
    as plain text. Null and empty texts produce an empty list.
    """
    return annotate(
        docs, [text], "ids array<int>", PieceEncoder(PieceModel(model_path))
    )


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids.

    The result is the original text after model normalisation, with U+2581 replaced by a space.
    Control ids are skipped, null or out-of-range ids decode as the unknown piece, and each invalid
    UTF-8 byte becomes U+FFFD. A null list decodes to an empty string.
    """
    decoder = PieceDecoder(PieceModel(model_path))
    return annotate(df, [named(ids)], "decoded string", decoder, SLICE_SIZE // 4)


def _check_round_trip(
    encoder: PieceEncoder, decoder: PieceDecoder, texts: pa.Array
) -> tuple:
    (ids,) = encoder(texts)
    (decoded,) = decoder(ids)
    return (
        ids,
        sizes_of(ids),
        pc.equal(pa.array(decoded, texts.type), texts.fill_null("")),
    )


def encode_and_verify(
    docs: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add ``ids`` as in ``encode_pieces``, an ``n_tokens`` count and a ``round_trip`` flag.

    ``round_trip`` is true if decoding reproduces the input text, treating null as empty. Encoding
    and decoding run in the same Python worker to avoid passing the ids through the JVM in between.
    """
    model = PieceModel(model_path)
    batch_fn = partial(_check_round_trip, PieceEncoder(model), PieceDecoder(model))
    return annotate(
        docs, [text], "ids array<int>, n_tokens long, round_trip boolean", batch_fn
    )
