"""Crawl monitoring: detect board outages and layout changes that break the card selectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    min_by,
    size,
    struct,
)

from jobsieve.functions.markup import CardLayout
from jobsieve.functions.times import local_date
from jobsieve.operators.extraction import (
    JOB_CARD_LAYOUT,
    materialize_parsed,
    page_failed,
    parse_pages,
)
from jobsieve.operators.ordering import aggregate_consecutive_runs

MIN_OUTAGE_PAGES = 3


def daily_crawl_health(
    pages: DataFrame, layout: CardLayout = JOB_CARD_LAYOUT
) -> DataFrame:
    """Count failed pages, empty pages and cards missing a title or company element, per board and UTC day.

    `layout_suspect` is true when more than half of the day's cards are missing the same element.
    """
    page_stats = parse_pages(
        pages, "page_id", "source", "fetched_at", layout=layout
    ).select(
        "page_id",
        "source",
        local_date("fetched_at").alias("day"),
        "failed",
        size("cards").alias("n_cards"),
        _count_cards_missing_field("title_raw").alias("n_no_title"),
        _count_cards_missing_field("company_raw").alias("n_no_company"),
    )
    return (
        materialize_parsed(page_stats)
        .distinct()
        .groupBy("source", "day")
        .agg(
            count("*").alias("n_pages"),
            count_if("failed").alias("n_failed"),
            count_if(~col("failed") & (col("n_cards") == 0)).alias("n_empty"),
            *(
                F.sum(name).alias(name)
                for name in ("n_cards", "n_no_title", "n_no_company")
            ),
        )
        .withColumn(
            "layout_suspect",
            2 * greatest("n_no_title", "n_no_company") > col("n_cards"),
        )
    )


def find_fetch_outages(
    pages: DataFrame, min_pages: int = MIN_OUTAGE_PAGES
) -> DataFrame:
    """Find periods in which a board failed at least `min_pages` consecutive requests, across crawl runs."""
    requests = pages.select(
        "source", "fetched_at", "page_id", "run_id", page_failed().alias("failed")
    )
    streaks = aggregate_consecutive_runs(
        requests,
        ["source"],
        "fetched_at",
        "page_id",
        "failed",
        min_by("page_id", struct("fetched_at", "page_id")).alias("first_page_id"),
        count_distinct("run_id").alias("n_runs"),
    )
    return streaks.where(col("failed") & (col("n_rows") >= min_pages)).select(
        "source",
        "first_page_id",
        "started_at",
        "ended_at",
        col("n_rows").alias("n_pages"),
        "n_runs",
        col("followed_at").alias("recovered_at"),
    )


def _count_cards_missing_field(field: str) -> Column:
    return size(F.filter("cards", lambda card: card[field].isNull()))
