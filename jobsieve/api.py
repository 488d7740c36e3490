"""Path-based entry points that operate on an input directory, a job store or an export directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobsieve.functions.markup import CardLayout
from jobsieve.functions.text import job_hash
from jobsieve.functions.times import LOCAL_ZONE
from jobsieve.operators import cards, exports, ingest, views
from jobsieve.operators.extraction import JOB_CARD_LAYOUT
from jobsieve.operators.ordering import NumberedRows
from jobsieve.sources.layout import JobFilter
from jobsieve.sources.scratch import leaves_only_result
from jobsieve.sources.store import JobStore, read_jobs
from jobsieve.sources.tables import TableReader

DEFAULT_LATEST_JOBS_LIMIT = 10


@leaves_only_result
def ingest_pages(
    spark: SparkSession,
    input_dir: str,
    store_location: str,
    layout: CardLayout = JOB_CARD_LAYOUT,
) -> DataFrame:
    """Ingest new jobs from crawled pages, creating the store if needed. Return a per-run report."""
    reader = TableReader(spark, input_dir)
    store = JobStore.create(spark, store_location)
    runs_df = reader.read("crawl_runs")
    result = ingest.ingest_pages(
        store, reader.spread("listing_pages"), runs_df, reader.read("boards"), layout
    )
    return result.run_report(runs_df)


@leaves_only_result
def ingest_cards(spark: SparkSession, input_dir: str, store_location: str) -> DataFrame:
    """Like `ingest_pages`, but for crawl runs that provide pre-extracted cards."""
    reader = TableReader(spark, input_dir)
    store = JobStore.create(spark, store_location)
    runs_df = reader.read("crawl_runs")
    return ingest.ingest_cards(
        store, reader.spread("job_cards"), runs_df, reader.read("boards")
    ).run_report(runs_df)


@leaves_only_result
def insert_jobs(
    spark: SparkSession, store_location: str, submissions: DataFrame
) -> DataFrame:
    """Insert submitted jobs that do not exist yet, creating the store if needed. Return a per-request report."""
    return ingest.insert_jobs(JobStore.create(spark, store_location), submissions)


def check_jobs_exist(
    spark: SparkSession, store_location: str, raw_cards: DataFrame | cards.HashedCards
) -> DataFrame:
    """Look up each complete card in the store, returning whether the job exists and its id.

    To look up the same cards repeatedly, precompute their hashes with `cards.hash_cards`.
    """
    return cards.find_in_store(raw_cards, read_jobs(spark, store_location))


def find_job(
    spark: SparkSession, store_location: str, source: str, title: str, company: str
) -> DataFrame:
    """Return the job matching the normalized title and company, if any. A bucketed store scans only one bucket."""
    target_hash = job_hash(lit(source), lit(title), lit(company))
    return read_jobs(spark, store_location).where(col("job_hash") == target_hash)


def count_jobs(
    spark: SparkSession,
    store_location: str,
    source: str | None = None,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Count jobs, optionally filtered by source and time range. Uses partition pruning on a partitioned store."""
    return views.count_jobs(
        read_jobs(spark, store_location, JobFilter(source or None, since, before))
    )


def search_jobs(
    spark: SparkSession, store_location: str, keyword: str, source: str | None = None
) -> DataFrame:
    """Return all columns of the jobs whose title or company contains the keyword."""
    return views.search_jobs(
        read_jobs(spark, store_location, JobFilter(source or None)), keyword
    )


def export_csv(spark: SparkSession, store_location: str, export_dir: str) -> int:
    """Export all jobs as CSV, overwriting any previous export in the directory. Return the row count."""
    return exports.export_csv(read_jobs(spark, store_location), export_dir)


def crawl_and_export(
    spark: SparkSession,
    input_dir: str,
    store_location: str,
    export_dir: str,
    report_path: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline: `ingest_pages`, then export the store as CSV. Safe to rerun.

    Return the per-run report, and append it to the Parquet table at `report_path` if given.
    """
    report_df = ingest_pages(spark, input_dir, store_location)
    if report_path:
        report_df.write.mode("append").parquet(report_path)
    export_csv(spark, store_location, export_dir)
    return report_df


def get_latest_jobs(
    spark: SparkSession,
    store_location: str,
    limit: int | None = DEFAULT_LATEST_JOBS_LIMIT,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return the most recent jobs in the store, or all jobs if `limit` is None, zero or negative."""
    return views.list_jobs(read_jobs(spark, store_location), limit, zone)


def search(
    spark: SparkSession,
    store_location: str,
    keyword: str,
    source: str | None = None,
    zone: str = LOCAL_ZONE,
) -> NumberedRows:
    """Return the jobs whose title or company contains the keyword, along with the match count."""
    return views.search_listing(
        read_jobs(spark, store_location, JobFilter(source or None)), keyword, zone=zone
    )


def summary(
    spark: SparkSession, store_location: str, now: datetime | None = None
) -> DataFrame:
    """Return summary statistics for the store. Raises `StoreError` eagerly if it is missing or unreadable."""
    return views.summary(read_jobs(spark, store_location), now)
