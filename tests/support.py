"""Helpers for building test input and comparing results."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from jobsieve.operators import ingest
from jobsieve.sources.schemas import INPUT_SCHEMAS
from jobsieve.sources.store import JobStore, read_jobs
from tests import brute_force

# Disable automatic broadcast joins and AQE partition coalescing so small tables get the same plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def job(
    job_id: int,
    title: str,
    company: str = "Acme",
    source: str = "Mural Anil",
    **overrides,
) -> dict:
    """Build a row for the jobs table."""
    created_at = overrides.get("created_at", at("2019-01-15 12:00:00"))
    row = {
        "id": job_id,
        "source": source,
        "title": title,
        "company": company,
        "link": None,
    }
    timestamps = {"created_at": created_at, "updated_at": created_at}
    return {
        **row,
        "job_hash": brute_force.job_hash(source, title, company),
        **timestamps,
        **overrides,
    }


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted columns are null."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def submissions(
    spark: SparkSession, *titles: str, source: str = "s", day: str = "2019-03-01"
) -> DataFrame:
    """Create a job_submissions DataFrame with one row per title."""
    common_fields = {"source": source, "company": "c", "submitted_at": at(day)}
    rows = [
        {"submission_id": i, "title": title, **common_fields}
        for i, title in enumerate(titles)
    ]
    return make_input_df(spark, "job_submissions", rows)


def submit(store: JobStore, *titles: str, **kwargs) -> DataFrame:
    return ingest.insert_jobs(store, submissions(store.spark, *titles, **kwargs))


def titles_by_id(spark: SparkSession, location: str) -> dict[int, str]:
    rows = read_jobs(spark, location).collect()
    assert (
        len(rows)
        == len({row.id for row in rows})
        == len({row.job_hash for row in rows})
    )
    return {row.id: row.title for row in rows}


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_to_comparable, row.items())) for row in rows)
        for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert list(map(_column_type, actual.schema)) == list(
        map(_column_type, expected.schema)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_comparable(item: tuple) -> tuple:
    name, value = item
    if isinstance(value, float):
        return name, float(f"{value:.9g}")
    if isinstance(value, datetime):
        return name, value.astimezone(UTC)
    return name, tuple(value) if isinstance(value, list) else value


def _column_type(field: pa.Field) -> tuple[str, str]:
    if pa.types.is_list(field.type):
        return field.name, f"list of {field.type.value_type}"
    return field.name, "instant" if getattr(field.type, "tz", None) else str(field.type)
