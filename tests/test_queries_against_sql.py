"""Compare each named query with its reference SQL on sample, edge-case, extreme and empty tables."""

import inspect

import pytest

from closebook.plans.catalog import discover_queries
from tests.comparing import assert_no_cross_join, assert_query_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.mark.parametrize("name", [name for name in QUERIES if SQL_STATEMENTS[name]])
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, extreme_dir, empty_dir, name
):
    assert_query_matches_sql(
        spark,
        QUERIES[name],
        SQL_STATEMENTS[name],
        [sample_dir, awkward_dir, extreme_dir, empty_dir],
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not SQL_STATEMENTS[name]])
def test_query_without_sql_handles_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    result = QUERIES[name](spark, awkward_dir)
    rows = result.toPandas()
    assert len(rows) > 0 and not rows.isna().any(axis=None)
    assert_no_cross_join(result)
    assert QUERIES[name](spark, empty_dir).collect() == []
