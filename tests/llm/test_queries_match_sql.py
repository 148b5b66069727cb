"""Test corpus queries against reference SQL on the sample tables, and check empty inputs."""

import pyarrow.parquet as pq
import pytest

from camtally.llm import queries, queries_sql
from camtally.queries.catalog import get_public_functions
from tests.compare import assert_matches_sql

QUERY_SQL_PAIRS = [
    (queries.archived_pages, queries_sql.RESPONSES_AND_REVISITS_SQL),
    (queries.duplicate_embeddings, queries_sql.VECTOR_GROUPS_SQL),
    (queries.repeated_passages, queries_sql.REPEATED_PASSAGES_SQL),
    (queries.near_duplicate_documents, queries_sql.SHINGLE_GROUPS_SQL),
]


@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.parametrize("query", get_public_functions(queries).values())
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, folder, query):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), f"{folder}/{name}.parquet")
    assert query(spark, folder).collect() == []
