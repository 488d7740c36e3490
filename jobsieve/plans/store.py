"""Queries that create, truncate and maintain a copy of the store."""

import uuid
from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, percentile_approx

from jobsieve.functions.text import job_hash
from jobsieve.functions.times import instant
from jobsieve.operators import exports, ingest, maintenance, views
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.scratch import materialize, scratch_path
from jobsieve.sources.store import JobStore, read_jobs
from jobsieve.sources.store_status import check_stores
from jobsieve.sources.tables import TableReader
from jobsieve.sql import named_store
from jobsieve.sql.coverage import store_coverage
from jobsieve.sql.functions import register_functions

COMPACTED_AT = datetime(2019, 4, 1, tzinfo=UTC)


def create_jobs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the jobs, rerun creation as on every startup, and return the store's contents."""
    location = scratch_path(spark, "store")
    JobStore.create(spark, location).append(TableReader(spark, data_dir).read("jobs"))
    return JobStore.create(spark, location).read()


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the main and peer stores are missing, unreadable, empty or populated."""
    tables = TableReader(spark, data_dir)
    return check_stores(
        spark, {name: tables.path(name) for name in ("jobs", "peer_jobs")}
    )


def clear_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reopen the store, then return its job count (zero) and last assigned ID."""
    store = create_scratch_store(TableReader(spark, data_dir))
    store.clear()
    reopened_store = JobStore.open(spark, store.location)
    return views.count_jobs(reopened_store.read()).withColumn(
        "last_id", lit(reopened_store.last_id).cast("long")
    )


def clear_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the store and reload it from the submissions. Old hashes are accepted again, but IDs are not reused."""
    tables = TableReader(spark, data_dir)
    cleared_store = create_scratch_store(tables)
    cleared_store.detach()
    cleared_store.clear()
    store = JobStore.open(spark, cleared_store.location)
    ingest.insert_jobs(store, tables.spread("job_submissions"))
    return store.read()


def merge_job_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a peer installation's store into the main store."""
    tables = TableReader(spark, data_dir)
    return maintenance.merge_stores(
        create_scratch_store(tables), read_jobs(spark, tables.path("peer_jobs"))
    )


def refresh_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the last-seen timestamp and link of stored jobs that were recrawled."""
    tables = TableReader(spark, data_dir)
    refreshed_df = maintenance.refresh_last_seen(
        create_scratch_store(tables), tables.spread("job_cards"), tables.read("boards")
    )
    return refreshed_df.select("id", "link", "created_at", "updated_at", "n_sightings")


def refilter_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive stored jobs that match none of their source's current keywords."""
    tables = TableReader(spark, data_dir)
    archive = JobStore.create(spark, scratch_path(spark, "archive"))
    return maintenance.refilter_store(
        create_scratch_store(tables), archive, tables.read("crawl_runs")
    )


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the stored jobs and return one row per job and failed check."""
    tables = TableReader(spark, data_dir)
    return maintenance.audit_store(
        read_jobs(spark, tables.path("jobs")), tables.read("boards")
    )


def enforce_store_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the jobs and then the submissions into a copy of the peer store, and report the rejected rows."""
    tables = TableReader(spark, data_dir)
    store = JobStore.create(
        spark, scratch_path(spark, "store"), copy_of=tables.path("peer_jobs")
    )
    submissions_df = ingest.with_insert_timestamps(
        tables.spread("job_submissions"), "submitted_at"
    ).withColumns(
        {"id": col("submission_id"), "job_hash": job_hash("source", "title", "company")}
    )
    rejected_jobs_df, rejected_submissions_df = (
        store.append(batch_df).select(lit(batch_number).alias("batch"), "*")
        for batch_number, batch_df in enumerate(
            [tables.read("jobs"), submissions_df], start=1
        )
    )
    return rejected_jobs_df.union(rejected_submissions_df)


def compact_store(
    spark: SparkSession,
    data_dir: str,
    compacted_at: datetime = COMPACTED_AT,
    n_appends: int = 3,
) -> DataFrame:
    """Append the submissions made before `compacted_at` in batches, compact the store, then insert all submissions.

    Returns the job count, ID range and number of jobs added after compaction per `source` and UTC `month`.
    """
    tables = TableReader(spark, data_dir)
    store = create_scratch_store(tables)
    submissions_df = tables.spread("job_submissions")
    id_col = col("submission_id")
    pre_compaction_df = submissions_df.where(
        col("submitted_at") < instant(compacted_at)
    )
    boundaries = pre_compaction_df.agg(
        percentile_approx(id_col, [i / n_appends for i in range(1, n_appends + 1)])
    ).first()[0]
    for lower, upper in pairwise([None, *(boundaries or [])[:-1], None]):
        in_batch = coalesce(id_col > lit(lower), lit(True)) & coalesce(
            id_col <= lit(upper), lit(True)
        )
        ingest.prepare_submissions(store, pre_compaction_df.where(in_batch)).commit()
    store.reorganize()
    ingest.prepare_submissions(
        JobStore.open(spark, store.location), submissions_df
    ).commit()
    return (
        read_jobs(spark, store.location)
        .groupBy("source", exports.month_folder().alias("month"))
        .agg(
            count("*").alias("n_jobs"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            count_if(col("id") > store.last_id).alias("n_added"),
        )
    )


def sql_store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the store as a view once, and query its coverage of the captured pages after load, insert and clear."""
    tables = TableReader(spark, data_dir)
    view_name = f"jobs_{uuid.uuid4().hex}"
    store = named_store.create_jobs_table(
        spark, view_name, create_scratch_store(tables).location, temporary=True
    )
    register_functions(spark)
    stage_actions = {
        "loaded": lambda: None,
        "inserted": lambda: ingest.insert_jobs(store, tables.spread("job_submissions")),
        "cleared": store.clear,
    }
    pages_df = tables.spread("listing_pages")
    runs_df = tables.read("crawl_runs")
    results = []
    try:
        for stage, action in stage_actions.items():
            action()
            results.append(
                materialize(store_coverage(view_name, pages_df, runs_df)).select(
                    lit(stage).alias("stage"), "*"
                )
            )
    finally:
        spark.catalog.dropTempView(view_name)
    return reduce(DataFrame.union, results)
