"""Check the queries that can be expressed in SQL against DuckDB."""

from collections import Counter

import duckdb
import pytest

from castlake.llm import definitions, queries


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, definitions.NEAREST_EMBEDDINGS),
        (queries.archived_pages, definitions.ARCHIVED_PAGES),
        (queries.benchmark_contamination, definitions.BENCHMARK_CONTAMINATION),
    ],
    ids=["nearest_embeddings", "archived_pages", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement)
        result = query(spark, sample_dir)
        assert result.columns[: len(expected.columns)] == expected.columns
        assert Counter(
            map(tuple, result.select(expected.columns).collect())
        ) == Counter(expected.fetchall())
