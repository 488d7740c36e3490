"""Queries that ingest jobs into a scratch copy of the store."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from jobsieve import api
from jobsieve.operators import exports, ingest
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.schemas import JOB_COLUMNS
from jobsieve.sources.scratch import scratch_path
from jobsieve.sources.store import JobStore, read_jobs
from jobsieve.sources.tables import TableReader

INTERRUPTED_AT = datetime(2019, 4, 1, tzinfo=UTC)


def crawl_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all captured pages, write run reports, export the whole store, and read the export back."""
    store = create_scratch_store(TableReader(spark, data_dir))
    export_folder = scratch_path(spark, "export")
    api.crawl_and_export(
        spark,
        data_dir,
        store.location,
        export_folder,
        scratch_path(spark, "run-reports"),
    )
    return exports.read_export(spark, export_folder)


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest jobs from the captured pages and return the five ingest counters per run."""
    return api.ingest_pages(
        spark, data_dir, create_scratch_store(TableReader(spark, data_dir)).location
    )


def ingest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new jobs from the raw cards and return the updated store."""
    tables = TableReader(spark, data_dir)
    store = create_scratch_store(tables)
    ingest.save_cards(
        store,
        tables.spread("job_cards"),
        tables.read("crawl_runs"),
        tables.read("boards"),
    )
    return store.read()


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw cards and return the five ingest counters per run."""
    return api.ingest_cards(
        spark, data_dir, create_scratch_store(TableReader(spark, data_dir)).location
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, interrupted_at: datetime = INTERRUPTED_AT
) -> DataFrame:
    """Simulate an interrupted ingest, then recover by rerunning it twice over the full input.

    Each attempt reopens the store from disk. Returns the counters per attempt and source.
    """
    tables = TableReader(spark, data_dir)
    location = create_scratch_store(tables).location
    cards = tables.spread("job_cards")
    reports, last_ids = [], []
    for attempt, batch in enumerate(
        [cards.where(col("fetched_at") < interrupted_at), cards, cards], start=1
    ):
        store = JobStore.open(spark, location)
        result = ingest.ingest_cards(
            store, batch, tables.read("crawl_runs"), tables.read("boards")
        )
        reports.append(
            result.counters("source").withColumn("reported_by", lit(attempt))
        )
        last_ids.append(store.last_id)
    # Ids increase monotonically, so they identify the first attempt to include a job, and one scan gives all totals.
    first_attempt = (
        sum(when(col("id") > last_id, 1).otherwise(0) for last_id in last_ids) + 1
    )
    incremental_counts = (
        store.read()
        .groupBy("source", first_attempt.alias("reported_by"))
        .agg(count("*").alias("n_jobs"), F.max("id").alias("max_id"))
    )
    # A source with cards in any attempt gets a row for every attempt. Counts are zero for a null source.
    attempts = explode(sequence(lit(1), lit(len(reports))))
    is_current_attempt = (col("reported_by") == col("attempt")) & col(
        "source"
    ).isNotNull()
    is_current_or_earlier = (col("reported_by") <= col("attempt")) & col(
        "source"
    ).isNotNull()
    counter_columns = ["saved", "duplicates", "filtered", "errors"]
    attempt_stats = (
        reduce(DataFrame.unionByName, reports)
        .unionByName(incremental_counts, allowMissingColumns=True)
        .withColumn("attempt", attempts)
        .groupBy("attempt", "source")
        .agg(
            bool_or(col("saved").isNotNull()).alias("has_cards"),
            *(
                F.max(when(is_current_attempt, col(name))).alias(name)
                for name in counter_columns
            ),
            F.sum(when(is_current_or_earlier, col("n_jobs"))).alias("total"),
            F.max(when(is_current_or_earlier, col("max_id"))).alias("max_id"),
        )
    )
    return (
        attempt_stats.where("has_cards")
        .drop("has_cards")
        .fillna(0, [*counter_columns, "total"])
    )


def insert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert submitted jobs that are not already stored, and return the outcome of each submission."""
    tables = TableReader(spark, data_dir)
    return ingest.insert_jobs(
        create_scratch_store(tables), tables.spread("job_submissions")
    ).drop("source")


def ingest_concurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate concurrent writers by committing direct inserts between a crawl's prepare and commit steps.

    Returns the stored jobs with each job's `writer` and a `contested` flag, set when both writers saw it as new.
    """
    tables = TableReader(spark, data_dir)
    location = create_scratch_store(tables).location
    crawl_store = JobStore.open(spark, location)
    insert_store = JobStore.open(spark, location)
    pending_crawl = ingest.prepare_card_ingest(
        crawl_store,
        tables.spread("job_cards"),
        tables.read("crawl_runs"),
        tables.read("boards"),
    )
    pending_hashes = pending_crawl.insert.rows.select(
        "job_hash", lit(True).alias("was_found")
    )
    inserted_jobs = ingest.insert_jobs(
        insert_store, tables.spread("job_submissions")
    ).where(col("outcome") == "saved")
    crawled_jobs = pending_crawl.commit().saved
    writers = inserted_jobs.selectExpr("job_hash", "'insert' AS writer").union(
        crawled_jobs.selectExpr("job_hash", "'crawl'")
    )
    has_conflict = coalesce(col("was_found") & (col("writer") == "insert"), lit(False))
    stored_jobs = (
        read_jobs(spark, location)
        .join(pending_hashes, "job_hash", "left")
        .join(writers, "job_hash", "left")
    )
    return stored_jobs.select(*JOB_COLUMNS, "writer", has_conflict.alias("contested"))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that would be assigned to the new jobs in the submissions, without inserting them."""
    tables = TableReader(spark, data_dir)
    pending_insert = ingest.prepare_submissions(
        create_scratch_store(tables), tables.spread("job_submissions")
    )
    return pending_insert.rows.select("id", "submission_id", "job_hash")


def stamp_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `created_at` and `updated_at` timestamps that each submission would be stored with."""
    submissions = TableReader(spark, data_dir).read("job_submissions")
    timestamped = ingest.with_insert_timestamps(submissions, "submitted_at")
    return timestamped.select("submission_id", "created_at", "updated_at").distinct()
