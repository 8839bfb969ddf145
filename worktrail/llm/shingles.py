"""Word n-grams as 64-bit hashes."""

import numpy as np
import pyarrow as pa

from worktrail.llm.arrays import RaggedArray, mix64, lengths_to_offsets, concat_ranges
from worktrail.llm.words import WHITESPACE_TABLE, split_words

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_hashes(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Hash every ``shingle_size`` consecutive words of each text, preserving order and duplicates.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words yields a
    single shingle containing all of them, and a text with no words yields none.
    """
    words, word_hashes = split_words(texts, WHITESPACE_TABLE).hashed()
    n_words = words.lengths
    pad_lengths = np.where(n_words > 0, np.maximum(shingle_size - n_words, 0), 0)
    padded = np.insert(
        word_hashes[words.values], np.repeat(words.offsets[1:], pad_lengths), 0
    )
    hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for offset in range(shingle_size):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    n_shingles = np.maximum(n_words + pad_lengths - shingle_size + 1, 0)
    valid_starts = concat_ranges(
        lengths_to_offsets(n_words + pad_lengths)[:-1], n_shingles
    )
    return RaggedArray(mix64(hashes[valid_starts]), lengths_to_offsets(n_shingles))
