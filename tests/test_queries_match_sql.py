"""Tests that every query with reference SQL returns the same columns, types and rows as DuckDB."""

import sys

import pytest

from cabinpulse.cli.reports import named_queries
from tests.helpers import assert_matches_sql

WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in named_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), WITH_SQL)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
