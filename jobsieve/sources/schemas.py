"""Explicit table schemas. Schemas are never inferred, so a read can start without opening any files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


JOBS_SCHEMA = _build_schema(
    id=_LONG,
    source=_TEXT,
    title=_TEXT,
    company=_TEXT,
    link=_TEXT,
    job_hash=_TEXT,
    created_at=_TIME,
    updated_at=_TIME,
)
JOB_COLUMNS = JOBS_SCHEMA.fieldNames()

# The first column of each table is its key. Pages, cards and submissions have at-least-once
# delivery, so a row may arrive twice. Rows with the same key are exact duplicates.
INPUT_SCHEMAS = {
    "boards": _build_schema(source=_TEXT, base_url=_TEXT),
    "crawl_runs": _build_schema(
        run_id=_LONG,
        source=_TEXT,
        keywords=ArrayType(_TEXT),
        page_limit=_INT,
        started_at=_TIME,
    ),
    "listing_pages": _build_schema(
        page_id=_LONG,
        run_id=_LONG,
        source=_TEXT,
        keyword_index=_INT,
        keyword=_TEXT,
        page=_INT,
        status=_INT,
        error=_TEXT,
        html=_TEXT,
        fetched_at=_TIME,
    ),
    "job_cards": _build_schema(
        seq=_LONG,
        run_id=_LONG,
        source=_TEXT,
        keyword=_TEXT,
        page=_INT,
        title_raw=_TEXT,
        company_raw=_TEXT,
        href=_TEXT,
        error=_TEXT,
        fetched_at=_TIME,
    ),
    "jobs": JOBS_SCHEMA,
    "peer_jobs": JOBS_SCHEMA,
    "job_submissions": _build_schema(
        submission_id=_LONG,
        source=_TEXT,
        title=_TEXT,
        company=_TEXT,
        link=_TEXT,
        submitted_at=_TIME,
    ),
    "export_lines": _build_schema(line_id=_LONG, file_name=_TEXT, line_text=_TEXT),
    "export_files": _build_schema(file_id=_LONG, file_name=_TEXT, content=_TEXT),
    "saved_searches": _build_schema(search_id=_LONG, keyword=_TEXT, source=_TEXT),
    "job_labels": _build_schema(job_id=_LONG, relevant=BooleanType(), labeled_at=_TIME),
    "pages": _build_schema(page_id=_LONG, url=_TEXT, html=_TEXT),
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with this schema, built so that the optimizer can eliminate joins against it."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class SchemaError(ValueError):
    """Raised when a table does not match its expected schema."""


def validate_jobs_schema(schema: StructType) -> None:
    """Raise `SchemaError` unless the schema has exactly the columns and types of the jobs table."""
    expected, actual = (
        {field.simpleString() for field in fields} for fields in (JOBS_SCHEMA, schema)
    )
    if expected != actual:
        raise SchemaError(
            f"not a jobs table: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
