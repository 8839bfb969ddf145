"""Split a batch of texts into words, lowercasing ASCII letters."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from worktrail.llm.arrays import RaggedArray, code_points, lengths_to_offsets

SPACE = ord(" ")


def _build_byte_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


# Split on ASCII whitespace, or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TABLE = _build_byte_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_byte_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@cache
def _build_character_table(belongs: Callable[[str], bool]) -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, "<u4")
    word_chars = list(filter(belongs, map(chr, range(len(table)))))
    table[list(map(ord, word_chars))] = [
        ord(character.lower()[0]) for character in word_chars
    ]
    return table


def fold_characters(text: str, belongs: Callable[[str], bool]) -> np.ndarray:
    """Map each character to its lowercase code point, or to a space if ``belongs`` rejects it."""
    return _build_character_table(belongs).take(code_points(text))


def byte_pairs(content: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a uint16, with the first as the high byte."""
    return (content[:-1].astype(np.uint16) << 8) | content[1:]


@dataclass(frozen=True)
class Words:
    """The words of a batch as a flat binary array; ``offsets`` marks each text's first word."""

    strings: pa.Array
    offsets: np.ndarray

    @classmethod
    def cut(cls, texts: RaggedArray, split_table: np.ndarray) -> Words:
        """Split byte rows between adjacent bytes flagged in ``split_table`` (see ``byte_pairs``)."""
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = split_table.take(byte_pairs(texts.values))
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return cls(
            RaggedArray(texts.values, bounds).to_binary(),
            np.searchsorted(bounds, texts.offsets),
        )

    def numbered(self, vocabulary: pa.Array) -> RaggedArray:
        """Map each text's words to ``vocabulary`` indices, with -1 for out-of-vocabulary words."""
        indices = pc.index_in(self.strings, value_set=vocabulary).fill_null(-1)
        return RaggedArray(indices.to_numpy(), self.offsets)

    def hashed(self) -> tuple[RaggedArray, np.ndarray]:
        """Dictionary-encode words; return per-text indices and each distinct word's 64-bit hash."""
        encoded = self.strings.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )
        return RaggedArray(encoded.indices.to_numpy(), self.offsets), hashes


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Apply ``translation_table`` and split on runs of spaces. Null texts produce no words."""
    raw = RaggedArray.of_bytes(texts)
    translated = np.frombuffer(
        raw.values.tobytes().translate(translation_table), np.uint8
    )
    in_word = translated != SPACE
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[raw.offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1][in_word])
    word_bytes = translated[in_word]
    strings = RaggedArray(
        word_bytes, np.append(word_starts, len(word_bytes))
    ).to_binary()
    text_starts = lengths_to_offsets(RaggedArray(in_word, raw.offsets).sums())
    return Words(strings, np.searchsorted(word_starts, text_starts))
