"""Tests that every query expressible in SQL matches its brute-force reference SQL."""

from functools import partial

import pytest

from playlore.queries.registry import QUERIES
from tests.support import assert_rows, run_sql, submit_concurrently, get_reference_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark, tiny_tables):
    def run_query(name):
        return QUERIES[name](spark, tiny_tables).toArrow()

    selected_queries = [
        test.callspec.id
        for test in request.session.items
        if test.module is request.module
    ]
    return submit_concurrently(
        {name: partial(run_query, name) for name in selected_queries}
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, tiny_tables, name):
    actual = results[name].result()
    expected = run_sql(tiny_tables, get_reference_sql(QUERIES[name]))
    assert actual.column_names == expected.column_names
    assert actual.num_rows > 0
    assert_rows(actual, expected)
