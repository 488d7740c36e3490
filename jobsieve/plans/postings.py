"""Posting lifecycle queries based on crawled job cards."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.operators import postings
from jobsieve.sources.tables import TableReader


def weekly_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, relisted and delisted jobs per board and week."""
    return postings.weekly_changes(TableReader(spark, data_dir).spread("job_cards"))


def open_jobs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open jobs per board and day."""
    return postings.open_jobs_daily(TableReader(spark, data_dir).spread("job_cards"))


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs reposted under a different link, which the store drops as duplicates."""
    return postings.find_reposted_jobs(TableReader(spark, data_dir).spread("job_cards"))


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each posting link."""
    return postings.link_history(TableReader(spark, data_dir).spread("job_cards"))


def posting_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs that represent the same opening across edits, reposts and cross-posts."""
    return postings.group_posting_families(
        TableReader(spark, data_dir).spread("job_cards")
    )
