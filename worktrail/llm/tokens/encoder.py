"""Encode texts as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

import json
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from worktrail.llm.arrays import RaggedArray
from worktrail.llm.tokens.memo import ChunkCache
from worktrail.llm.words import Words, split_words

# Pre-tokenizer pattern for word-level BPE: contractions, letters, single digits and other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACES_ONLY = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def _steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether the tokenizer drops whitespace and encodes each word independently."""
    pre_tokenizers = _steps(config["pre_tokenizer"], "pretokenizers")
    normalizers = _steps(config["normalizer"], "normalizers")
    return (
        pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not config["model"].get("dropout")
        and not any(
            token["single_word"]
            or token["normalized"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _word_ends(config: dict) -> np.ndarray:
    """Flag byte pairs that are word boundaries: an ASCII letter then non-letter, unless in an added token."""
    is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
    is_boundary = np.outer(is_letter, ~is_letter & (np.arange(256) < 128))
    for token in config["added_tokens"]:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        is_boundary[token_bytes[:-1], token_bytes[1:]] = False
    return is_boundary.ravel()


class IdEncoder:
    """Encodes full texts, without special tokens, truncation or padding.

    If the tokenizer encodes words independently, each distinct word is encoded once and cached.
    Otherwise full texts are passed to the tokenizer. Both paths produce the same ids.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        max_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._word_ends = _word_ends(config) if _encodes_word_by_word(config) else None
        self._word_ids = ChunkCache(self._encode, pa.large_binary(), capacity=650_000)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        encode = self._tokenizer.encode
        typecode = self.id_type.char
        return [
            array(
                typecode, encode(text.decode(), add_special_tokens=False).ids
            ).tobytes()
            for text in texts
        ]

    def _words(self, texts: pa.Array) -> Words:
        whitespace_chunks = split_words(texts, _SPACES_ONLY)
        words = Words.cut(
            RaggedArray.of_bytes(whitespace_chunks.strings), self._word_ends
        )
        return Words(words.strings, words.offsets[whitespace_chunks.offsets])

    def __call__(self, texts: pa.Array) -> RaggedArray:
        if self._word_ends is None:
            full_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            return RaggedArray.of_bytes(
                pa.array(self._encode(full_texts), pa.large_binary()), self.id_type
            )
        words = self._words(texts)
        return RaggedArray.of_bytes(self._word_ids(words.strings), self.id_type).merged(
            words.offsets
        )
