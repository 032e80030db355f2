"""Test that queries return the same rows as their SQL definitions."""

import pytest

from depotbook.cli import discover_commands
from depotbook.definitions import load_sql_definition, has_sql_definition
from tests.comparing import assert_same_table, run_sql

QUERIES = {
    name: query
    for name, query in discover_commands().items()
    if has_sql_definition(name)
}


@pytest.mark.parametrize(
    "name", ["basket_rules", "similar_assortments", "duplicate_invoices"]
)
def test_query_matches_sql_definition_with_many_tasks(spark, sample, many_tasks, name):
    expected = run_sql(load_sql_definition(name), sample)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, sample), expected)
