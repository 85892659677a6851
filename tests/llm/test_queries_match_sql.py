"""Test the corpus queries that have a SQL equivalent against DuckDB."""

import pytest

from sparkmarts.llm import duckdb_sql, queries
from tests.comparing import assert_matches_sql

REFERENCE_SQL = {
    queries.benchmark_overlap: duckdb_sql.BENCHMARK_OVERLAP,
    queries.url_verdicts: duckdb_sql.URL_VERDICTS,
    queries.repeated_passages: duckdb_sql.REPEATED_PASSAGES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql(spark, corpus, query):
    assert_matches_sql(query(spark, corpus), REFERENCE_SQL[query], corpus)
