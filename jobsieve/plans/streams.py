"""Queries that replay the input tables through a streaming job, with restarts, and return the final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobsieve.functions.text import folded
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.scratch import scratch_path
from jobsieve.sources.store import read_jobs
from jobsieve.sources.tables import TableReader
from jobsieve.streaming import crawl_monitors, ingest, store_monitors
from jobsieve.streaming.replay import replay


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listing pages incrementally and return the stored jobs with an `is_new` flag."""
    tables = TableReader(spark, data_dir)
    location = scratch_path(spark, "page-ingest")
    store = create_scratch_store(tables)
    streaming_job = partial(
        ingest.ingest_arriving_pages,
        tables=tables,
        store_location=store.location,
        location=location,
    )
    replay(tables, ["listing_pages"], streaming_job)
    return read_jobs(spark, store.location).select(
        "job_hash",
        "source",
        folded("title").alias("title_folded"),
        folded("company").alias("company_folded"),
        (col("id") > store.last_id).alias("is_new"),
        "id",
        "link",
        "created_at",
    )


def stream_insert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a stream of insert requests and count their outcomes per source."""
    tables = TableReader(spark, data_dir)
    location = scratch_path(spark, "inserts")
    store_location = create_scratch_store(tables).location
    streaming_job = partial(
        ingest.insert_arriving_jobs, store_location=store_location, location=location
    )
    replay(tables, ["job_submissions"], streaming_job)
    return ingest.read_insert_counters(spark, store_location, location)


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the total job count, counts per source and top companies."""
    location = scratch_path(spark, "summary")
    replay(
        TableReader(spark, data_dir),
        ["jobs"],
        partial(store_monitors.watch_summary, location=location),
    )
    return store_monitors.read_latest_summary(spark, location)


def stream_last_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new jobs per source over a 24-hour window that slides hourly."""
    location = scratch_path(spark, "last-24h")
    replay(
        TableReader(spark, data_dir),
        ["jobs"],
        partial(store_monitors.watch_last_24h, location=location),
    )
    return store_monitors.last_24h(spark, location)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming job and matching saved search."""
    tables = TableReader(spark, data_dir)
    location = scratch_path(spark, "alerts")
    streaming_job = partial(
        store_monitors.watch_saved_searches,
        saved_searches=tables.read("saved_searches"),
        location=location,
    )
    replay(tables, ["jobs"], streaming_job)
    return store_monitors.alerts(spark, location)


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly fetch error rate for each board."""
    location = scratch_path(spark, "fetch-errors")
    streaming_job = partial(crawl_monitors.watch_fetch_errors, location=location)
    replay(
        TableReader(spark, data_dir), ["listing_pages"], streaming_job, unused=["html"]
    )
    return crawl_monitors.fetch_errors(spark, location)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the progress of each crawl run."""
    tables = TableReader(spark, data_dir)
    location = scratch_path(spark, "run-progress")
    streaming_job = partial(crawl_monitors.watch_run_progress, location=location)
    replay(tables, ["crawl_runs", "listing_pages"], streaming_job, unused=["html"])
    return crawl_monitors.run_progress(spark, location)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize job cards into the periods during which each job was continuously listed."""
    location = scratch_path(spark, "listing-spells")
    replay(
        TableReader(spark, data_dir),
        ["job_cards"],
        partial(crawl_monitors.watch_listing_spells, location=location),
    )
    return crawl_monitors.listing_spells(spark, location)
