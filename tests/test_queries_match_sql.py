"""Tests that each built-in query with an equivalent SQL statement returns the same rows as that statement."""

import pytest

from lakegauge.equivalent_sql import load_equivalent_sql
from lakegauge.reports import discover_queries
from tests.support import assert_matches_sql

parametrize_queries = pytest.mark.parametrize(
    "query",
    [query for query in discover_queries().values() if load_equivalent_sql(query)],
)


@parametrize_queries
def test_matches_sql_on_typical_data(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), query, medium_dir)


@parametrize_queries
@pytest.mark.usefixtures("at_scale")
def test_matches_sql_on_edge_cases_with_large_table_plans(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), query, odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), query, empty_dir)
