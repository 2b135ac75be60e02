"""Tests that queries with a plain SQL equivalent return the same rows as DuckDB."""

import duckdb
import pytest

from spendlens.llm import queries, sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
    ],
    ids=["nearest_embeddings", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(
            f"create view {table} as from '{sample_dir}/{table}.parquet'"
        )
    expected = sorted(connection.sql(statement).fetchall())
    assert (
        expected and sorted(map(tuple, query(spark, sample_dir).collect())) == expected
    )
