"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

ITEM_SCHEMA = "item_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Twice the same",
    "Twice the same",
    "12345 !?",
    "İstanbul ΟΔΟΣ straße é \U00020bb7\U0001f600 日本語  \x00\x1f\x7f",
    "<s> </s> <unk> <0x41> <|endoftext|> don't",
    "a" * 20_000,
    "a very long text, " * 30_000,
]


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with ids starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string").repartition(3)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_words(rng: Random, count: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]
