"""Compare each catalog query that has reference SQL with the result of running that SQL in DuckDB."""

import pytest

from tallyline.plans.catalog import QUERIES
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_generated_tables(spark, small_tables, name):
    assert_matches_sql(
        QUERIES[name].run(spark, small_tables), small_tables, QUERIES[name].sql
    )


@pytest.mark.usefixtures("tiny_slices", "tiny_blocks")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_tables, name):
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_tables), awkward_tables, QUERIES[name].sql
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_tables, name):
    result = QUERIES[name].run(spark, empty_tables)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, empty_tables, QUERIES[name].sql)
    else:
        assert result.collect() == (
            [("all", 0, 0)] if name == "approx_vocabulary" else []
        )
