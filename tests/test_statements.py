"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from musterline import catalog
from musterline.statements import load_library_statements
from tests.support import assert_same_table, run_sql

STATEMENTS = load_library_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_small_export(spark, small_export, name):
    expected = run_sql(small_export, STATEMENTS[name])
    assert_same_table(catalog.ALL[name](spark, small_export), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_large_table_plans(
    spark, odd_export, at_scale, name
):
    expected = run_sql(odd_export, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_table(catalog.ALL[name](spark, odd_export), expected)
