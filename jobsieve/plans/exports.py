"""CSV export and import queries. Export results are read back from the written files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from jobsieve.operators import exports, ingest
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.scratch import scratch_path
from jobsieve.sources.store import JobStore
from jobsieve.sources.tables import TableReader


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all jobs as CSV with UTC times, newest first."""
    export_folder = scratch_path(spark, "export")
    exports.export_csv(TableReader(spark, data_dir).read("jobs"), export_folder)
    return exports.read_export(spark, export_folder)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all jobs for spreadsheet users, with local times, newest first."""
    report_folder = scratch_path(spark, "report")
    exports.export_report(TableReader(spark, data_dir).read("jobs"), report_folder)
    return exports.read_export(spark, report_folder, time_column="created_local")


def export_monthly_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store partitioned by month, insert the submissions, and rewrite only the months with new rows."""
    tables = TableReader(spark, data_dir)
    store = create_scratch_store(tables)
    export_root = scratch_path(spark, "monthly-export")
    exports.update_monthly_export(store.read(), export_root)
    inserted_jobs = ingest.prepare_submissions(
        store, tables.spread("job_submissions")
    ).commit()
    rewritten_folders = exports.update_monthly_export(store.read(), export_root)
    inserted_counts = inserted_jobs.groupBy(exports.month_folder().alias("folder")).agg(
        count("*").alias("n_added")
    )
    return (
        exports.count_records_per_folder(spark, export_root)
        .join(inserted_counts, "folder", "left")
        .fillna(0, "n_added")
        .withColumn("rewritten", col("folder").isin(rewritten_folders))
    )


def import_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import exports from other installations, quarantining malformed records and skipping existing jobs."""
    tables = TableReader(spark, data_dir)
    return exports.import_exports(
        create_scratch_store(tables),
        tables.spread("export_lines"),
        scratch_path(spark, "quarantine"),
    )


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a store from a folder of CSV backups, quarantining malformed records and corrupt files."""
    store = JobStore.create(spark, scratch_path(spark, "store"))
    lines = exports.split_files_into_lines(
        TableReader(spark, data_dir).spread("export_files")
    )
    exports.restore_exports(store, lines, scratch_path(spark, "quarantine"))
    return store.read()
