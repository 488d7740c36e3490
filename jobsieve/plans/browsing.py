"""End-to-end store lifecycle query: after each write, every read operation reopens the store."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from jobsieve import api
from jobsieve.operators import companies, exports, maintenance
from jobsieve.operators.cards import HashedCards, hash_cards
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.scratch import leaves_only_result, scratch_path
from jobsieve.sources.store import JobStore, read_jobs
from jobsieve.sources.tables import TableReader

REPORT_TIME = datetime(2019, 4, 30, 12, tzinfo=UTC)
SEARCH_PARAMS = {"keyword": "Sênior", "source": "Mural Anil"}


def crawl_and_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing, search, summary and export results after each stage: crawl, insert, merge and clear."""
    tables = TableReader(spark, data_dir)
    location = create_scratch_store(tables).location
    stages = {
        "crawled": lambda: api.ingest_pages(spark, data_dir, location),
        "inserted": lambda: api.insert_jobs(
            spark, location, tables.spread("job_submissions")
        ),
        "merged": lambda: maintenance.merge_stores(
            JobStore.open(spark, location), tables.read("peer_jobs")
        ),
        "cleared": lambda: JobStore.open(spark, location).clear(),
    }
    cards = hash_cards(tables.spread("job_cards"))
    overviews = []
    for stage, run_stage in stages.items():
        run_stage()
        overview = _build_overview(
            spark, location, cards, scratch_path(spark, "export")
        )
        overviews.append(overview.select(lit(stage).alias("stage"), "*"))
    return reduce(DataFrame.union, overviews)


@leaves_only_result
def _build_overview(
    spark: SparkSession, location: str, cards: HashedCards, export_folder: str
) -> DataFrame:
    api.export_csv(spark, location, export_folder)
    summary = api.summary(spark, location, REPORT_TIME)
    listing = api.get_latest_jobs(spark, location, limit=None)

    def get_top_value(section: str, column: str) -> Column:
        return F.max(
            when((col("section") == section) & (col("place") == 1), col(column))
        )

    def count_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.agg(count("*").alias(alias))

    latest_jobs = sort_array(
        collect_list(when(col("place") <= 10, struct("place", "id")))
    )
    # Aggregate each result only once, since every additional aggregation would rescan the store.
    metrics = [
        summary.where(col("section").isin("total", "last_24h", "company")).agg(
            get_top_value("total", "n_jobs").alias("n_jobs"),
            get_top_value("last_24h", "n_jobs").alias("n_last_24h"),
            get_top_value("company", "label").alias("top_company"),
        ),
        listing.agg(
            count("*").alias("n_listed"), latest_jobs["id"].alias("latest_ids")
        ),
        count_rows(api.search_jobs(spark, location, **SEARCH_PARAMS), "n_hits"),
        count_rows(
            api.check_jobs_exist(spark, location, cards).where("is_stored"), "n_known"
        ),
        count_rows(
            companies.company_spellings(read_jobs(spark, location)), "n_companies"
        ),
        count_rows(exports.read_export(spark, export_folder), "n_exported"),
    ]
    combined_metrics = reduce(lambda acc, df: acc.unionByName(df, True), metrics)
    return combined_metrics.agg(
        *(F.max(name).alias(name) for name in combined_metrics.columns)
    )
