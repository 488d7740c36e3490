"""Keyword queries for search yield and skill demand."""

from pyspark.sql import DataFrame, SparkSession

from jobsieve.models.relevance import label_jobs
from jobsieve.operators import covering, search_yield, vocabulary
from jobsieve.sources.tables import TableReader


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards by outcome for each search keyword, along with the new jobs found only by that keyword."""
    tables = TableReader(spark, data_dir)
    return search_yield.keyword_yield(
        tables.spread("job_cards"), tables.read("crawl_runs"), tables.read("jobs")
    )


def page_depth_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and cumulative share of new jobs by page depth for each board."""
    tables = TableReader(spark, data_dir)
    return search_yield.page_depth_yield(
        tables.spread("job_cards"), tables.read("crawl_runs"), tables.read("jobs")
    )


def keyword_result_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the search results of each keyword pair."""
    return search_yield.result_overlap(TableReader(spark, data_dir).spread("job_cards"))


def sponsored_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that boards repeatedly list under unrelated searches."""
    return search_yield.find_sponsored_jobs(
        TableReader(spark, data_dir).spread("job_cards")
    )


def filtered_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in filtered-out titles for each search keyword."""
    tables = TableReader(spark, data_dir)
    return search_yield.filtered_title_words(
        tables.spread("job_cards"), tables.read("crawl_runs")
    )


def backfill_keyword_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that the short-keyword rule incorrectly excluded or included, such as C# openings."""
    tables = TableReader(spark, data_dir)
    return search_yield.short_rule_effects(
        tables.spread("job_cards"), tables.read("crawl_runs"), tables.read("jobs")
    )


def covering_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each board's keywords by greedy set cover, so that a few searches cover most of its jobs."""
    return covering.select_covering_keywords(
        TableReader(spark, data_dir).spread("job_cards")
    )


def keyword_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new jobs and companies that mention each skill per week."""
    tables = TableReader(spark, data_dir)
    return vocabulary.weekly_keyword_demand(
        tables.spread("jobs"), tables.read("crawl_runs")
    )


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of skills that co-occur in job titles."""
    tables = TableReader(spark, data_dir)
    return vocabulary.cooccurrence(tables.spread("jobs"), tables.read("crawl_runs"))


def keyword_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's precision against user relevance labels, and the impact of removing the keyword."""
    tables = TableReader(spark, data_dir)
    return vocabulary.precision(
        label_jobs(tables.spread("jobs"), tables.read("job_labels")),
        tables.read("crawl_runs"),
    )
