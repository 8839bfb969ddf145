"""Check that every query with a SQL equivalent matches that SQL on all test datasets."""

import re

import pytest

from tests.support import assert_matches_sql, get_query_plan
from worktrail import catalog

QUERIES = catalog.queries()
STATEMENTS = catalog.load_sql_statements()
SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, any_folder, name):
    result = QUERIES[name](spark, any_folder)
    assert not SLOW_OPERATORS.search(get_query_plan(result))
    assert_matches_sql(result, STATEMENTS[name], any_folder)
