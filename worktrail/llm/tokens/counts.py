"""Count BPE tokens using a heap and a linked list, without materialising token ids."""

from collections.abc import Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from worktrail.llm.arrays import RaggedArray
from worktrail.llm.batches import annotate, sizes_of
from worktrail.llm.tokens.memo import ChunkCache
from worktrail.llm.tokens.piece_model import PieceModel


def count_merges(text: str, ranks: Mapping[str, int]) -> int:
    """Count BPE merges, always merging the lowest-ranked, leftmost pair of adjacent symbols first.

    A symbol is identified by the index of its first character. The heap holds (rank, start, end) for
    each pair, and an entry is stale once its span no longer consists of exactly two symbols.
    """
    n_chars, get_rank = len(text), ranks.get
    next_pos = list(range(1, n_chars + 2))
    prev_pos = list(range(-1, n_chars))
    heap = [
        (rank, left, left + 2)
        for left in range(n_chars - 1)
        if (rank := get_rank(text[left : left + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        if next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], prev_pos[end], next_pos[right] = end, left, n_chars
        if left and (rank := get_rank(text[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < n_chars and (rank := get_rank(text[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return n_merges


def _count_chunks(
    ranks: Mapping[str, int], alphabet: frozenset, chunks: list[bytes]
) -> list[int]:
    counts = []
    for text in map(bytes.decode, chunks):
        n_symbols = len(text)
        if not alphabet.issuperset(text):
            n_symbols = sum(
                1 if char in alphabet else len(char.encode()) for char in text
            )
        counts.append(n_symbols - count_merges(text, ranks))
    return counts


class TokenCounter:
    """Counts the bytes and tokens of each text in a batch."""

    def __init__(self, model: PieceModel):
        if not model.is_bpe:
            raise ValueError("counting by merges needs a BPE model")
        alphabet = frozenset(piece for piece in model.ids if len(piece) == 1)
        self._model = model
        self._counts = ChunkCache(
            partial(_count_chunks, model.ranks, alphabet), pa.int64()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = self._model.chunks(texts)
        counts = self._counts(chunks.strings).to_numpy()
        return sizes_of(texts), RaggedArray(counts, chunks.offsets).sums()


def count_tokens(docs_df: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, using the given SentencePiece BPE model.

    The token count is the number of initial symbols minus the number of merges. Out-of-vocabulary
    characters fall back to one symbol per byte. BOS and EOS tokens are not counted, and strings such
    as ``<s>`` are treated as plain text. Null and empty texts have zero bytes and zero tokens.
    """
    counter = TokenCounter(PieceModel(model_path))
    return annotate(docs_df, [text], "n_bytes long, n_tokens long", counter)
