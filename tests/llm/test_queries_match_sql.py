"""Check the corpus reports against their DuckDB reference queries."""

from __future__ import annotations

import duckdb
import pytest

from clickloom.llm import queries, queries_sql
from tests.compare import assert_same_rows

SQL_BY_QUERY = {
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES_SQL,
    queries.license_labels: queries_sql.BASE_LICENSE_PHRASES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(query(spark, medium_dir).select(*expected.column_names), expected)
