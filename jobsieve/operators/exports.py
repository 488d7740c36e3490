"""CSV export and import for the job store, including the spreadsheet report."""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    count_if,
    element_at,
    get,
    input_file_name,
    lit,
    posexplode,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    when,
    xxhash64,
)

from jobsieve.functions.csv_records import parse_csv_record, format_csv_record
from jobsieve.functions.text import job_hash
from jobsieve.functions.times import LOCAL_ZONE, parse_utc_timestamp, time_text
from jobsieve.operators.csv_splitting import assemble_csv_records
from jobsieve.operators.ingest import insert_jobs, with_insert_timestamps
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.views import newest_first
from jobsieve.sources.csv_files import (
    list_input_files,
    read_lines,
    write_csv,
    write_csv_folders,
)
from jobsieve.sources.files import Location
from jobsieve.sources.schemas import INPUT_SCHEMAS
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import JobStore

# Column headers, in Portuguese: source, title, company, link, and date or creation date.
EXPORT_HEADER = "Fonte,Título,Empresa,Link,Data"
REPORT_HEADER = "Fonte,Título,Empresa,Link,Data Criação"
UNDATED_FOLDER = "undated"
# A worksheet holds 1,048,576 rows, including the header row.
MAX_REPORT_ROWS_PER_FILE = 1_048_575

# Spreadsheet programs need the BOM to detect that a CSV file is UTF-8.
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_TEXT_COLUMNS = ["source", "title", "company", "link"]
_EXPORT_COLUMNS = ["id", *_TEXT_COLUMNS, "created_at"]

_log = logging.getLogger(__name__)


def export_csv(jobs: DataFrame, output_dir: str) -> int:
    """Write all jobs as CSV with UTC timestamps, newest first, overwriting any previous export. Return the job count."""
    return write_csv(
        jobs.select(_EXPORT_COLUMNS),
        _format_csv_record("UTC"),
        newest_first(),
        EXPORT_HEADER,
        output_dir,
    )


def export_report(
    jobs: DataFrame,
    output_dir: str,
    time_zone: str = LOCAL_ZONE,
    rows_per_file: int = MAX_REPORT_ROWS_PER_FILE,
) -> int:
    """Like `export_csv`, but with local timestamps and files that each fit in a worksheet."""
    header = _BYTE_ORDER_MARK + REPORT_HEADER
    n_jobs = write_csv(
        jobs.select(_EXPORT_COLUMNS),
        _format_csv_record(time_zone),
        newest_first(),
        header,
        output_dir,
        rows_per_file,
    )
    _log.info("%d jobs exported to %s", n_jobs, output_dir)
    return n_jobs


def month_folder() -> Column:
    """Return the name of a job's partition folder in the monthly export."""
    return coalesce(
        substring_index(time_text("created_at"), "-", 2), lit(UNDATED_FOLDER)
    )


def update_monthly_export(jobs: DataFrame, export_dir: str) -> list[str]:
    """Incrementally update an export partitioned by UTC month, and return the folders written.

    A manifest records each folder's row count and checksum, and a folder is rewritten only when these
    differ from the store's. The manifest is written last, so the next update repairs an interrupted one.
    """
    rows = jobs.select(*_EXPORT_COLUMNS, month_folder().alias("folder"))
    folder_stats = rows.groupBy("folder").agg(
        F.count("*"), bit_xor(xxhash64(*_EXPORT_COLUMNS))
    )
    current_stats = {
        folder: [count, checksum] for folder, count, checksum in folder_stats.collect()
    }
    manifest = Location(jobs.sparkSession, export_dir) / "_months.json"
    exported_stats = json.loads(manifest.read_text()) if manifest.exists() else {}
    changed_folders = sorted(
        folder
        for folder in {*current_stats, *exported_stats}
        if current_stats.get(folder) != exported_stats.get(folder)
    )
    if changed_folders:
        write_csv_folders(
            rows,
            _format_csv_record("UTC"),
            newest_first(),
            EXPORT_HEADER,
            export_dir,
            changed_folders,
        )
    if changed_folders or not manifest.exists():
        manifest.write_text(json.dumps(current_stats), replace=True)
    return changed_folders


def read_export(
    spark: SparkSession, path: str, time_column: str = "created_at"
) -> DataFrame:
    """Read an export or report written by this module as string columns. For other files, see `restore_exports`."""
    schema = ", ".join(f"{name} string" for name in [*_TEXT_COLUMNS, time_column])
    files = list_input_files(Location(spark, path), only_exported=True)
    # With CRLF as the line separator, the reader would convert every CRLF inside a field to LF.
    records = spark.read.csv(
        files,
        schema,
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        charToEscapeQuoteEscaping='"',
    )
    return records.withColumn(time_column, rtrim(time_column, lit("\r"))).fillna("")


def count_records_per_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return `n_records` per `folder` of a monthly export by reading its files."""
    folder = element_at(split(input_file_name(), "/"), -2)
    records = read_export(spark, export_dir).select(folder.alias("folder"))
    return records.groupBy("folder").agg(F.count("*").alias("n_records"))


def import_exports(
    store: JobStore, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Insert the new jobs from CSV export records, preserving their exported timestamps.

    Returns each line's `outcome` ('header', 'rejected', 'duplicate' or 'saved'), `job_hash`,
    `created_at` and `id`. Rejected lines are appended once each to the Parquet table at `quarantine_path`.
    """
    parsed = materialize(_parse_lines(lines))
    _write_quarantine(
        parsed.where(col("problem") == "rejected").select(
            INPUT_SCHEMAS["export_lines"].names
        ),
        quarantine_path,
    )
    valid_records = parsed.where(col("problem").isNull())
    insert_results = insert_jobs(store, valid_records, key="line_id", time="created_at")
    return parsed.join(insert_results, "line_id", "left").select(
        "line_id",
        coalesce("problem", "outcome").alias("outcome"),
        "job_hash",
        when(col("problem").isNull(), col("created_at")).alias("created_at"),
        "id",
    )


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the file at `path`, or of every file under it, for `restore_exports`. Files may be any size."""
    return read_lines(Location(spark, path))


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Like `read_files`, but for a table with one row per file: `file_id`, `file_name` and `content`."""
    lines = posexplode(split(coalesce("content", lit("")), "\n")).alias(
        "line_no", "line"
    )
    return materialize(
        files.select("file_id", "file_name", lines).withColumn(
            "line_no", col("line_no") + 1
        )
    )


def restore_exports(
    store: JobStore, lines: DataFrame, quarantine_path: str
) -> DataFrame:
    """Insert the new jobs from CSV file lines with new ids, oldest first and null timestamps last.

    Returns `has_header` and the `saved`, `duplicates` and `rejected` record counts per `file_name`.
    A valid record has five well-formed fields, a source, and a UTC or empty timestamp. Other records are
    rejected and appended once each, with their starting `line_no`, to the Parquet table at `quarantine_path`.
    A file without the export header is rejected entirely. This includes reports, whose timestamps are not UTC.
    """
    file_columns = [
        column for column in lines.columns if column not in ("line_no", "line")
    ]
    is_first_line = col("line_no") == 1
    line_without_bom = when(
        is_first_line, regexp_replace("line", rf"\A{_BYTE_ORDER_MARK}", "")
    ).otherwise(col("line"))
    lines = lines.withColumn("line", line_without_bom)
    files = materialize(
        lines.where(is_first_line).select(
            *file_columns, _is_header("line").alias("has_header")
        )
    )
    records = lookup_join(
        assemble_csv_records(lines, file_columns, 5),
        files,
        file_columns,
        count_on=lines,
    )
    records = materialize(_parse_record_fields(records.where(~_is_header("record"))))
    _write_quarantine(
        records.where(~col("is_job")).select("file_name", "line_no", "record"),
        quarantine_path,
    )
    candidates = with_insert_timestamps(
        records.where("is_job"), "created_at"
    ).withColumns(
        {
            "job_hash": job_hash("source", "title", "company"),
            "is_undated": col("created_at").isNull(),
        }
    )
    saved = store.prepare_insert(
        candidates, ["is_undated", "created_at", *_TEXT_COLUMNS, "file_name"]
    ).commit()
    saved = saved.select("file_name", lit(True).alias("is_saved"))
    combined = records.unionByName(saved, allowMissingColumns=True).unionByName(
        files, allowMissingColumns=True
    )
    return combined.groupBy("file_name").agg(
        bool_and("has_header").alias("has_header"),
        count_if("is_saved").alias("saved"),
        (count_if("is_job") - count_if("is_saved")).alias("duplicates"),
        count_if(~col("is_job")).alias("rejected"),
    )


def _is_header(column: str) -> Column:
    header_pattern = ",".join(f'"?{name}"?' for name in EXPORT_HEADER.split(","))
    return col(column).rlike(rf"\A{header_pattern}\r?\z")


def _parse_record_fields(records: DataFrame) -> DataFrame:
    """Parse each record's fields and flag valid ones with `is_job`. Only invalid records keep their raw text."""
    source, title, company, link, timestamp = (
        get("fields", index) for index in range(5)
    )
    is_valid = (
        col("has_header")
        & (source != "")
        & ((timestamp == "") | parse_utc_timestamp(timestamp).isNotNull())
    )
    is_job = coalesce(is_valid, lit(False))
    return records.withColumn("fields", parse_csv_record(col("record"), 5)).select(
        "file_name",
        col("line_no").cast("long"),
        when(~is_job, col("record")).alias("record"),
        is_job.alias("is_job"),
        *map(
            Column.alias,
            (source, title, company, when(link != "", link)),
            _TEXT_COLUMNS,
        ),
        parse_utc_timestamp(timestamp).alias("created_at"),
    )


def _format_csv_record(time_zone: str) -> Column:
    return format_csv_record(
        [*map(col, _TEXT_COLUMNS), time_text("created_at", time_zone)]
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into fields and add `problem`: 'header', 'rejected', or null for a valid job."""
    source, title, company, link, timestamp = (
        get("fields", index) for index in range(5)
    )
    records = lines.withColumn("fields", parse_csv_record(col("line_text"), 5)).select(
        "line_id",
        "file_name",
        "line_text",
        source.alias("source"),
        title.alias("title"),
        company.alias("company"),
        when(link != "", link).alias("link"),
        parse_utc_timestamp(timestamp).alias("created_at"),
    )
    is_malformed = col("created_at").isNull() | (col("source") == "")
    problem = when(col("line_text") == EXPORT_HEADER, "header").when(
        is_malformed, "rejected"
    )
    return records.withColumns(
        {"problem": problem, "line_text": when(is_malformed, col("line_text"))}
    )


def _write_quarantine(rejected: DataFrame, path: str) -> None:
    spark = rejected.sparkSession
    schema = rejected.schema
    if Location(spark, path).names():
        rejected = rejected.subtract(spark.read.schema(schema).parquet(path))
    rejected.hint("rebalance").write.mode("append").parquet(path)
