"""Check each query that has a SQL equivalent against DuckDB's result for that SQL."""

import importlib

import pytest

from riskspark.plans.catalogue import discover_queries
from tests.support import assert_same_rows, run_sql


def _queries_with_sql():
    for name, query in discover_queries().items():
        sql = getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_queries_with_sql()))
def test_query_matches_reference_sql(spark, small, query, sql):
    expected = run_sql(sql, small)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, small), expected)
