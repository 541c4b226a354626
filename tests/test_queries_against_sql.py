"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import pytest

from candleflow.cli import get_all_queries
from candleflow.queries import sql
from tests.background import started
from tests.compare import assert_tables_equal, connect, run_sql

QUERY_NAMES = [name for name in get_all_queries() if sql.has_statement(name)]


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with started(spark, data_dir, QUERY_NAMES) as results:
        yield results


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_reference_sql(result_of, data_dir, name):
    expected = run_sql(connect(data_dir), sql.load_statement(name))
    assert expected.num_rows > 0
    assert_tables_equal(result_of(name), expected)
