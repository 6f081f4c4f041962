"""Check that every query with a reference SQL file matches the result of running that SQL in DuckDB."""

import pytest

from millbook import catalog
from tests.support import (
    SQL_FILES,
    assert_same_table,
    run_sql,
    read_sql,
    started_together,
)

QUERIES = catalog.queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, messy):
    def run_query_and_sql(data, name):
        folder = {"sample": sample, "messy": messy}[data]
        return QUERIES[name](spark, folder).toArrow(), run_sql(read_sql(name), folder)

    with started_together(request, run_query_and_sql) as futures:
        yield futures


@pytest.mark.parametrize("name", SQL_FILES)
@pytest.mark.parametrize("data", ["sample", "messy"])
def test_query_matches_reference_sql(comparisons, data, name):
    actual, expected = comparisons[data, name].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
