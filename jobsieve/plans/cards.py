"""Queries that run individual ingest steps on raw cards without modifying the store."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions.keywords import is_short, usable_keywords
from jobsieve.functions.text import normalize_whitespace, folded
from jobsieve.operators import cards
from jobsieve.sources.lookups import filter_new_jobs
from jobsieve.sources.tables import TableReader


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace in each card's title and company. Nulls become empty strings."""
    raw_cards = TableReader(spark, data_dir).spread("job_cards")
    return raw_cards.select(
        "seq",
        normalize_whitespace("title_raw").alias("title"),
        normalize_whitespace("company_raw").alias("company"),
    ).distinct()


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each card's title and company to the form used to compare jobs."""
    raw_cards = TableReader(spark, data_dir).spread("job_cards")
    return raw_cards.select(
        "seq",
        folded("title_raw").alias("title"),
        folded("company_raw").alias("company"),
    ).distinct()


def default_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's cleaned title and company, with placeholders for missing values."""
    return (
        cards.with_job_identity(TableReader(spark, data_dir).spread("job_cards"))
        .select("seq", "title", "company")
        .distinct()
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the cards that were parsed without error and have both a title and a company."""
    complete_cards = cards.filter_complete_cards(
        TableReader(spark, data_dir).spread("job_cards")
    )
    return complete_cards.select("seq", "source", "title", "company").distinct()


def job_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job hash (the deduplication key) of each complete card."""
    return (
        cards.filter_complete_cards(TableReader(spark, data_dir).spread("job_cards"))
        .select("seq", "job_hash")
        .distinct()
    )


def absolute_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each card's absolute URL from its board's base URL and its href."""
    tables = TableReader(spark, data_dir)
    hrefs = tables.read("job_cards").select("seq", "source", "href")
    return (
        cards.with_links(hrefs, tables.read("boards")).select("seq", "link").distinct()
    )


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each card and add its link, completeness flag and job hash."""
    tables = TableReader(spark, data_dir)
    return cards.clean_cards(tables.spread("job_cards"), tables.read("boards"))


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards whose title has a whole-word match on their run's keywords, with the matched keywords."""
    tables = TableReader(spark, data_dir)
    return cards.filter_keywords(tables.spread("job_cards"), tables.read("crawl_runs"))


def match_short_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `filter_keywords` using only keywords of one or two characters, such as 'ti' and 'c#'."""
    return _filter_by_keyword_subset(TableReader(spark, data_dir), is_short)


def match_long_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `filter_keywords` using only keywords and phrases of three or more characters."""
    return _filter_by_keyword_subset(
        TableReader(spark, data_dir), lambda keyword: ~is_short(keyword)
    )


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cards by job hash, keeping the first occurrence."""
    return cards.deduplicate_cards(TableReader(spark, data_dir).spread("job_cards"))


def jobs_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each card's job is already in the store, and return its id if so."""
    tables = TableReader(spark, data_dir)
    return cards.find_in_store(tables.spread("job_cards"), tables.read("jobs"))


def new_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each crawled job that is not in the store, without keyword filtering."""
    tables = TableReader(spark, data_dir)
    return filter_new_jobs(
        cards.deduplicate_cards(tables.spread("job_cards")), tables.read("jobs")
    )


def card_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ingest and return the outcome of every card."""
    tables = TableReader(spark, data_dir)
    return cards.card_outcomes(
        tables.spread("job_cards"), tables.read("crawl_runs"), tables.read("jobs")
    )


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten companies with the most distinct jobs matching the crawl's keywords."""
    tables = TableReader(spark, data_dir)
    return cards.top_hiring_companies(
        tables.spread("job_cards"), tables.read("crawl_runs")
    )


def _filter_by_keyword_subset(
    tables: TableReader, predicate: Callable[[Column], Column]
) -> DataFrame:
    runs = tables.read("crawl_runs").withColumn(
        "keywords", F.filter(usable_keywords("keywords"), predicate)
    )
    return cards.filter_keywords(tables.spread("job_cards"), runs)
