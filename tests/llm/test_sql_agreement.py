"""Compare the corpus queries with their reference SQL on the columns that SQL can express."""

import pytest

from tests.support import assert_matches_sql
from worktrail import catalog
from worktrail.llm import queries

STATEMENTS = catalog.load_sql_statements("worktrail.llm")


@pytest.mark.parametrize(
    ("name", "query", "beyond_sql"),
    [
        ("benchmark_overlap", queries.benchmark_overlap, ()),
        ("license_mentions", queries.license_notices, ("labels", "score")),
    ],
)
def test_query_matches_reference_sql(spark, any_corpus, name, query, beyond_sql):
    assert_matches_sql(
        query(spark, any_corpus).drop(*beyond_sql), STATEMENTS[name], any_corpus
    )
