"""Plan the result page requests for crawl runs. The crawler is responsible for fetching them."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from jobsieve.functions.keywords import usable_keywords
from jobsieve.functions.links import SEARCH_PATH, build_search_url
from jobsieve.functions.markup import CardLayout, Selector
from jobsieve.operators.extraction import JOB_CARD_LAYOUT, page_failed, parse_pages
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.schemas import INPUT_SCHEMAS
from jobsieve.sources.scratch import materialize

DEFAULT_PAGE_LIMIT = 1

_REQUEST_KEY = ["run_id", "keyword_index", "page"]


def create_run(
    spark: SparkSession,
    run_id: int,
    source: str,
    keywords: str | Sequence[str],
    page_limit: int = DEFAULT_PAGE_LIMIT,
) -> DataFrame:
    """Create a `crawl_runs` row that starts at the current time. A single keyword is wrapped in a list."""
    keyword_list = [keywords] if isinstance(keywords, str) else list(keywords)
    return spark.createDataFrame(
        [(run_id, source, keyword_list, page_limit, datetime.now(UTC))],
        INPUT_SCHEMAS["crawl_runs"],
    )


def pages_per_keyword() -> Column:
    """Return a run's page limit, or the default if it is null. Negative limits are clamped to 0."""
    return greatest(coalesce("page_limit", lit(DEFAULT_PAGE_LIMIT)), lit(0))


def searches(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per usable `keyword`, with a 1-based `keyword_index`.

    `keywords` may be an array, or a string that holds a single keyword.
    """
    is_single_keyword = isinstance(runs.schema["keywords"].dataType, StringType)
    keywords = usable_keywords(array("keywords") if is_single_keyword else "keywords")
    exploded = runs.select(
        "*", posexplode(keywords).alias("keyword_index", "keyword")
    ).drop("keywords")
    return exploded.withColumn("keyword_index", col("keyword_index") + 1)


def build_request_plan(
    runs: DataFrame, boards: DataFrame, search_path: str = SEARCH_PATH
) -> DataFrame:
    """Return one request per run, usable keyword and page number, with its URL if the board is known."""
    runs_with_boards = lookup_join(
        runs.where(pages_per_keyword() > 0), boards, ["source"], "left"
    )
    requests = searches(runs_with_boards).withColumn(
        "page", explode(sequence(lit(1), pages_per_keyword()))
    )
    url = build_search_url(col("base_url"), col("keyword"), col("page"), search_path)
    return requests.select(*_REQUEST_KEY, "keyword", url.alias("url"))


def build_refetch_plan(
    runs: DataFrame, boards: DataFrame, pages: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return the planned requests with no successful fetch yet, labeled 'missing' or 'failed'.

    Runs that delivered pre-extracted cards store no pages, so they are excluded.
    """
    page_runs = runs.join(cards.select("run_id").distinct(), "run_id", "left_anti")
    fetch_results = pages.groupBy(*_REQUEST_KEY).agg(
        bool_and(page_failed()).alias("all_failed"),
        max_by("status", "page_id").alias("last_status"),
    )
    reason = when(col("all_failed").isNull(), "missing").when(
        col("all_failed"), "failed"
    )
    return (
        build_request_plan(page_runs, boards)
        .join(fetch_results, _REQUEST_KEY, "left")
        .select(*_REQUEST_KEY, "keyword", "url", reason.alias("reason"), "last_status")
        .where(col("reason").isNotNull())
    )


def count_wasted_requests(
    pages: DataFrame, card_selector: Selector = JOB_CARD_LAYOUT.card
) -> DataFrame:
    """Count the fetched pages that the crawler could have skipped, per board and search keyword.

    Each page is counted under the first reason that applies: `n_repeated` (the run had already searched
    the keyword), `n_unpaged` (a '#' in the keyword cut the page number off the URL) or `n_past_end`
    (an earlier page of the search was empty).
    """
    parsed = parse_pages(
        pages,
        "page_id",
        "source",
        "keyword",
        *_REQUEST_KEY,
        layout=CardLayout(card_selector, {}),
    )
    is_empty = ~col("failed") & (size("cards") == 0)
    fetched_pages = materialize(
        parsed.withColumn("is_empty", is_empty).drop("failed", "cards").distinct()
    )
    empty_request = when(col("is_empty"), struct("keyword_index", "page"))
    search_stats = fetched_pages.groupBy("run_id", "keyword").agg(
        F.min("keyword_index").alias("first_index"),
        F.min(empty_request).alias("first_empty"),
    )
    reasons = {
        "n_repeated": col("keyword_index") > col("first_index"),
        "n_unpaged": col("keyword").contains("#") & (col("page") > 1),
        "n_past_end": struct("keyword_index", "page") > col("first_empty"),
    }
    reason = coalesce(*(when(condition, name) for name, condition in reasons.items()))
    return (
        lookup_join(fetched_pages, search_stats, ["run_id", "keyword"])
        .groupBy("source", "keyword")
        .agg(
            count("*").alias("n_pages"),
            *(count_if(reason == name).alias(name) for name in reasons),
            (count(reason) / count("*")).alias("wasted_share"),
        )
    )
