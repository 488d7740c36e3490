import duckdb
import pytest

from jobsieve.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["classes", "vectors", "lines", "contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
