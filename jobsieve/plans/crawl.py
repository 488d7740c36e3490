"""Queries on crawl runs and captured pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobsieve.functions import links
from jobsieve.functions.markup import CardLayout, Field, Selector
from jobsieve.operators import crawl_health, extraction, requests
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.tables import TableReader

# Layouts for generic web pages: navigation list items and article headlines.
WEB_PAGE_LAYOUTS = {
    "menu": CardLayout(
        Selector("li"),
        {"field_text": Field(Selector("a")), "href": Field(Selector("a"), "href")},
    ),
    "story": CardLayout(
        Selector("article"),
        {"field_text": Field(Selector("h1")), "href": Field(Selector("h1"), "href")},
    ),
}


def normalize_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, lowercase and number each run's search keywords, dropping blank ones."""
    return requests.searches(TableReader(spark, data_dir).read("crawl_runs")).select(
        "run_id", "keyword_index", "keyword"
    )


def search_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL that each captured page was fetched from."""
    tables = TableReader(spark, data_dir)
    pages = lookup_join(
        tables.read("listing_pages").drop("html"),
        tables.read("boards"),
        ["source"],
        "left",
    )
    url = links.build_search_url(col("base_url"), col("keyword"), col("page"))
    return pages.select("page_id", url.alias("url")).distinct()


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result pages that each run must fetch."""
    tables = TableReader(spark, data_dir)
    return requests.build_request_plan(tables.read("crawl_runs"), tables.read("boards"))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing or failed requests that interrupted or failing runs need to retry."""
    tables = TableReader(spark, data_dir)
    return requests.build_refetch_plan(
        *map(tables.read, ("crawl_runs", "boards", "listing_pages", "job_cards"))
    )


def wasted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that could not have returned new results, per board and keyword."""
    return requests.count_wasted_requests(
        TableReader(spark, data_dir).spread("listing_pages")
    )


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each captured page as failed, empty or usable, and count its cards."""
    return extraction.classify_pages(
        TableReader(spark, data_dir).spread("listing_pages")
    )


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaned title, cleaned company and href of every job card on the captured pages."""
    return extraction.extract_cards(
        TableReader(spark, data_dir).spread("listing_pages")
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw fields of every job card, without cleaning."""
    return extraction.extract_raw_cards(
        TableReader(spark, data_dir).spread("listing_pages")
    ).distinct()


def extract_with_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run card extraction on generic web pages, changing only the selectors."""
    return extraction.extract_with_layouts(
        TableReader(spark, data_dir).spread("pages"), WEB_PAGE_LAYOUTS
    )


def crawl_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed pages, empty pages and missing card fields per board and day."""
    return crawl_health.daily_crawl_health(
        TableReader(spark, data_dir).spread("listing_pages")
    )


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed requests for each board."""
    return crawl_health.find_fetch_outages(
        TableReader(spark, data_dir).read("listing_pages")
    )
