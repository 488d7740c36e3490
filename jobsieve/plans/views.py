"""Queries that list, search and count the stored jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from jobsieve import api
from jobsieve.functions.links import link_or_placeholder
from jobsieve.operators import saved_searches, views
from jobsieve.sources.layout import JobFilter
from jobsieve.sources.store import read_jobs
from jobsieve.sources.tables import TableReader

REPORT_TIME = datetime(2019, 2, 28, 12, tzinfo=UTC)


def scan_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the jobs table schema and return the stored jobs with all eight columns."""
    return read_jobs(spark, TableReader(spark, data_dir).path("jobs"))


def filter_source(
    spark: SparkSession, data_dir: str, source: str | None = "Mural Anil"
) -> DataFrame:
    """Return the stored jobs whose source exactly matches `source`."""
    return _jobs(spark, data_dir, source)


def listing_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored jobs to the user-facing columns."""
    return views.listing_view(_jobs(spark, data_dir))


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's insertion timestamp in local time."""
    return views.listing_view(_jobs(spark, data_dir)).select("id", "created_local")


def link_or_na(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's link, or a placeholder if it is null or empty."""
    return _jobs(spark, data_dir).select(
        "id", link_or_placeholder(col("link")).alias("link")
    )


def list_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all jobs newest first, with row numbers for pagination."""
    return views.list_jobs(_jobs(spark, data_dir))


def latest_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent jobs."""
    return api.get_latest_jobs(spark, TableReader(spark, data_dir).path("jobs"))


def latest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compact preview of the 20 most recent jobs."""
    return views.preview(_jobs(spark, data_dir))


def search_jobs(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "Sênior",
    source: str | None = "Mural Anil",
) -> DataFrame:
    """Return the stored jobs whose title or company contains `keyword`, newest first."""
    return views.search_jobs(_jobs(spark, data_dir, source), keyword)


def search_listing(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "sistema_",
    source: str | None = None,
) -> DataFrame:
    """Return wildcard search results as a numbered listing with local timestamps."""
    return views.search_listing(_jobs(spark, data_dir, source), keyword).rows


def saved_search_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and the 10 most recent matches for each saved search."""
    tables = TableReader(spark, data_dir)
    return saved_searches.digest(tables.spread("jobs"), tables.read("saved_searches"))


def count_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored jobs."""
    return views.count_jobs(_jobs(spark, data_dir))


def count_for_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs per known board, plus the total across all sources."""
    tables = TableReader(spark, data_dir)
    return views.count_per_board(tables.read("jobs"), tables.read("boards"))


def count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored jobs per source, in descending order of count."""
    return views.count_by(_jobs(spark, data_dir), "source").orderBy(
        desc("n_jobs"), "source"
    )


def count_last_24h(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Count the jobs stored in the last 24 hours."""
    jobs_df = TableReader(spark, data_dir).read(
        "jobs", views.recent_jobs_selection(now)
    )
    return views.count_jobs(jobs_df.where(views.is_recent(now)))


def recency_cutoff(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Flag whether each job was created after the 24-hour cutoff."""
    is_recent = coalesce(views.is_recent(now), lit(False))
    return _jobs(spark, data_dir).select(
        "id", "created_at", is_recent.alias("is_recent")
    )


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by stored job count."""
    return views.top_companies(_jobs(spark, data_dir))


def summary_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report job counts overall, for the last 24 hours, per source and for the top 10 companies."""
    return api.summary(spark, TableReader(spark, data_dir).path("jobs"), now)


def _jobs(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Read the jobs for `source`, or for all sources if it is None or empty."""
    return TableReader(spark, data_dir).read("jobs", JobFilter(source or None))
