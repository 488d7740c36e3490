"""Job market queries over the stored jobs: growth trends, companies and job similarity."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.operators import companies, similarity, trends
from jobsieve.sources.tables import TableReader


def daily_new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new jobs per source and local date, with rolling 7-day and cumulative totals."""
    return trends.daily_new_jobs(TableReader(spark, data_dir).read("jobs"))


def top_companies_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 companies by job count per source and month, with their previous month's rank."""
    return trends.top_companies_monthly(TableReader(spark, data_dir).read("jobs"))


def board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the openings shared by each pair of boards and how often each board lists them first."""
    return trends.board_overlap(TableReader(spark, data_dir).spread("jobs"))


def company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a company directory that merges the spelling variants counted separately in the summary."""
    return companies.company_spellings(TableReader(spark, data_dir).read("jobs"))


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company names that differ only by case, accents, legal suffixes or typos."""
    return companies.group_company_aliases(TableReader(spark, data_dir).read("jobs"))


def near_duplicate_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs with nearly identical titles that hash-based deduplication misses."""
    return similarity.find_near_duplicates(TableReader(spark, data_dir).spread("jobs"))


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each job to one with a highly similar title at a different company."""
    return similarity.find_similar_jobs(TableReader(spark, data_dir).spread("jobs"))
