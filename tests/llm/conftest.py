"""Corpus and tokenizer fixtures, and a deterministic Hypothesis profile."""

import pytest
from hypothesis import settings
from pyspark.sql.types import StructType

from tests.llm.support import ITEM_SCHEMA, EDGE_CASE_TEXTS
from tests.support import data_folder, write_parquet
from worktrail.llm import tables

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")

# The column names after n_chars deliberately collide with operator output and temporary columns.
DOCUMENT_SCHEMA = """
    doc_id long, text string, lang string, source string, n_chars long,
    score string, key string, row string, _found string, _doc string, `a.b` string
"""
# Synthetic license notices and PII.
NOTICES = [
    "Under the MIT\n * License, not the Apache-License; the GENERAL public license, mit licensed",
    "“mit license” and the mit mit license license",
    "Write to kim@example.org or call +1 (202) 555-0100 about it",
]


def _write_tables(output_dir, documents: list[tuple], items: list[tuple]) -> str:
    write_parquet(
        output_dir / "documents.parquet", documents, StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    write_parquet(
        output_dir / "benchmark.parquet", items, StructType.fromDDL(ITEM_SCHEMA)
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory):
    """Write a corpus with nulls, edge-case texts, duplicate ids and rows, and colliding columns."""
    texts = [
        *enumerate(EDGE_CASE_TEXTS + NOTICES),
        (None, "no id here"),
        (3, "a second third"),
    ]
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None, *"abcdef")
        for doc_id, text in texts
    ]
    items = [
        (9, "TWICE the"),
        *[(10, "the same")] * 2,
        (11, None),
        (None, "x"),
        (12, "?"),
    ]
    return _write_tables(tmp_path_factory.mktemp("corpus"), [*rows, rows[-1]], items)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_tables(tmp_path_factory.mktemp("corpus"), [], [])


@pytest.fixture(scope="session")
def sample_corpus():
    return data_folder("sf0.01")


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_corpus(request):
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture(scope="session")
def piece_model():
    return tables.tokenizer_file(tables.PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer():
    return tables.tokenizer_file(tables.WORD_TOKENIZER)
