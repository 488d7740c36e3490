"""Read queries over the job store: listings, searches, counts and the summary report."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    row_number,
)

from jobsieve.functions.links import link_or_placeholder
from jobsieve.functions.search import contains_text
from jobsieve.functions.times import LOCAL_ZONE, instant, recent_cutoff, time_text
from jobsieve.operators.ordering import (
    NumberedRows,
    number_rows_lazily,
    number_rows,
    top_rows,
)
from jobsieve.sources.layout import JobFilter

TOP_COMPANIES_LIMIT = 10
PREVIEW_ROWS = 20

_log = logging.getLogger(__name__)


def newest_first(time_column: str = "created_at") -> list[Column]:
    """Return the sort order for all listings and exports. Many jobs share a timestamp, so `id` breaks ties."""
    return [desc_nulls_last(time_column), asc("id")]


def filter_by_source(jobs: DataFrame, source: str | None) -> DataFrame:
    """Filter jobs by exact source. Return all jobs if `source` is None or empty."""
    return jobs.where(col("source") == source) if source else jobs


def listing_view(jobs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Select the user-facing columns, with `created_at` formatted as local time."""
    return jobs.select(
        "id",
        "source",
        "title",
        "company",
        "link",
        time_text("created_at", zone).alias("created_local"),
    )


def list_jobs(
    jobs: DataFrame, limit: int | None = None, zone: str = LOCAL_ZONE
) -> DataFrame:
    """List jobs with a 1-based row number (`place`) for pagination, assigned by descending local time.

    Return all jobs if `limit` is None, zero or negative.
    """
    listing = listing_view(jobs, zone).withColumn(
        "link", link_or_placeholder(col("link"))
    )
    if limit is None or limit <= 0:
        return number_rows_lazily(
            listing, {"created_local": True, "id": False}, "place"
        )
    return top_rows(listing, newest_first("created_local"), limit).withColumn(
        "place", col("place").cast("long")
    )


def preview(
    jobs: DataFrame, limit: int = PREVIEW_ROWS, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the latest jobs as a compact table with Portuguese column names and no links."""
    return top_rows(
        jobs.select("id", "source", "title", "company", "created_at"),
        newest_first(),
        limit,
    ).select(
        "place",
        "id",
        col("source").alias("fonte"),
        col("title").alias("titulo"),
        col("company").alias("empresa"),
        time_text("created_at", zone).alias("data"),
    )


def search_jobs(jobs: DataFrame, keyword: str, source: str | None = None) -> DataFrame:
    """Return the jobs whose title or company contains the keyword, newest first."""
    return _filter_search_matches(jobs, keyword, source).orderBy(*newest_first())


def search_listing(
    jobs: DataFrame, keyword: str, source: str | None = None, zone: str = LOCAL_ZONE
) -> NumberedRows:
    """Return the `search_jobs` results as a listing with `place` and local times, along with the row count."""
    hits = number_rows(
        listing_view(_filter_search_matches(jobs, keyword, source), zone),
        newest_first("created_local"),
        "place",
    )
    _log.info("%d jobs found for %r", hits.count, keyword)
    return hits


def count_jobs(jobs: DataFrame, source: str | None = None) -> DataFrame:
    """Return a single row with the job count, optionally filtered by source."""
    return filter_by_source(jobs, source).agg(count("*").alias("n_jobs"))


def count_by(jobs: DataFrame, column: str) -> DataFrame:
    """Count jobs per value of `column`, without normalizing the values."""
    return jobs.groupBy(column).agg(count("*").alias("n_jobs"))


def count_per_board(jobs: DataFrame, boards: DataFrame) -> DataFrame:
    """Count jobs per board, including boards with none, and add a grand total row with an empty `source`."""
    counts = count_by(jobs, "source")
    per_board = (
        boards.select("source")
        .where(col("source") != "")
        .join(counts, "source", "left")
    )
    grand_total = counts.select(
        lit("").alias("source"), F.sum("n_jobs").alias("n_jobs")
    )
    return per_board.unionByName(grand_total).fillna(0, "n_jobs")


def is_recent(now: datetime | None = None) -> Column:
    """Return a predicate for jobs created less than 24 hours before `now`, or at any later time."""
    return col("created_at") > recent_cutoff(instant(now or datetime.now(UTC)))


def recent_jobs_selection(now: datetime | None = None) -> JobFilter:
    """Return a store filter that selects a superset of the jobs matching `is_recent`."""
    return JobFilter(since=(now or datetime.now(UTC)) - timedelta(hours=26))


def top_companies(jobs: DataFrame, limit: int = TOP_COMPANIES_LIMIT) -> DataFrame:
    """Return the companies with the most jobs. Spelling variants are counted separately."""
    return top_rows(count_by(jobs, "company"), [desc("n_jobs"), "company"], limit)


def summary(jobs: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build the summary report in four sections: 'total', 'last_24h', 'source' and 'company' (top ten)."""
    totals = (
        jobs.agg(count("*").alias("total"), count_if(is_recent(now)).alias("last_24h"))
        .unpivot([], ["total", "last_24h"], "section", "n_jobs")
        .withColumn("label", lit(None).cast("string"))
    )
    source_counts, company_counts = (
        count_by(jobs, column).select(
            lit(column).alias("section"), col(column).alias("label"), "n_jobs"
        )
        for column in ("source", "company")
    )
    return rank_summary_lines(
        totals.unionByName(source_counts).unionByName(company_counts)
    )


def rank_summary_lines(counts: DataFrame) -> DataFrame:
    """Limit the company section to the top companies, then rank the rows of each section by job count."""
    sort_order = [desc("n_jobs"), asc("label")]
    is_company = col("section") == "company"
    report_rows = counts.where(~is_company).unionByName(
        counts.where(is_company).orderBy(*sort_order).limit(TOP_COMPANIES_LIMIT)
    )
    rank = row_number().over(Window.partitionBy("section").orderBy(*sort_order))
    return report_rows.select("section", rank.alias("place"), "label", "n_jobs")


def _filter_search_matches(
    jobs: DataFrame, keyword: str, source: str | None
) -> DataFrame:
    return filter_by_source(jobs, source).where(
        contains_text("title", keyword) | contains_text("company", keyword)
    )
