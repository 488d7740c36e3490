"""Streaming ingestion into the job store.

Jobs are deduplicated against the store rather than streaming state, so hashes never expire
and reprocessing a micro-batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from jobsieve.functions.markup import CardLayout
from jobsieve.operators.extraction import JOB_CARD_LAYOUT
from jobsieve.operators.ingest import (
    is_valid_submission,
    prepare_submissions,
    save_pages,
)
from jobsieve.operators.views import count_by
from jobsieve.sources.scratch import materialize, temporary_scratch
from jobsieve.sources.store import JobStore, read_jobs
from jobsieve.sources.tables import TableReader
from jobsieve.sources.upkeep import run_maintenance
from jobsieve.streaming.batch_log import BatchLog, AggregateSpec
from jobsieve.streaming.runner import checkpointed_writer

COMPACT_EVERY = 64

_INSERT_COUNTERS_SPEC = AggregateSpec(
    "source string, saved long, duplicates long, errors long",
    {"saved": F.sum, "duplicates": F.sum, "errors": F.sum},
)


def ingest_arriving_pages(
    pages: DataFrame,
    tables: TableReader,
    store_location: str,
    location: str,
    layout: CardLayout = JOB_CARD_LAYOUT,
) -> DataStreamWriter:
    """Insert each micro-batch's new jobs, keeping the first occurrence by batch and then by crawl order.

    Runs and boards are reloaded from `tables` for each batch. Pages that arrive before their run are buffered
    under `location`. They are retried with every later batch, and whenever this function is called again.
    """
    spark = pages.sparkSession
    pending_log = BatchLog(spark, location, pages.schema.toDDL())

    def save_ready_pages(
        store: JobStore, candidate_pages: DataFrame
    ) -> DataFrame | None:
        """Save the pages whose run is known. Return the rest unparsed, or None if there are none."""
        runs = tables.read("crawl_runs")
        unknown_run_ids = materialize(
            candidate_pages.select("run_id").join(runs, "run_id", "left_anti"), spark
        ).distinct()
        has_unknown_runs = not unknown_run_ids.isEmpty()
        ready_pages = (
            candidate_pages.join(unknown_run_ids, "run_id", "left_anti")
            if has_unknown_runs
            else candidate_pages
        )
        save_pages(store, ready_pages, runs, tables.read("boards"), layout)
        return (
            candidate_pages.join(unknown_run_ids, "run_id", "left_semi")
            if has_unknown_runs
            else None
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            buffered_pages = pending_log.read(
                [
                    logged_id
                    for logged_id in pending_log.batch_ids()
                    if logged_id < batch_id
                ][-1:]
            )
            pending_pages = save_ready_pages(
                _open_store_for_batch(batch_id, spark, store_location),
                batch_df.unionByName(buffered_pages),
            )
            if pending_pages or not buffered_pages.isEmpty():
                pending_log.write(pending_pages or buffered_pages.limit(0), batch_id)

    if latest_batch_ids := pending_log.batch_ids()[-1:]:
        with temporary_scratch(spark):
            save_ready_pages(
                JobStore.create(spark, store_location),
                pending_log.read(latest_batch_ids),
            )
    return checkpointed_writer(pages, location).foreachBatch(process_batch)


def insert_arriving_jobs(
    submissions: DataFrame, store_location: str, location: str
) -> DataStreamWriter:
    """Process each submission exactly once, however late a duplicate arrives. See `read_insert_counters`."""
    spark = submissions.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            store = _open_store_for_batch(batch_id, spark, store_location)
            batch_submissions = materialize(batch_df, spark)
            # A previous attempt at this batch may have stopped after committing its jobs but before counting them.
            idempotency_key = location, batch_id
            previously_saved = store.added_with(idempotency_key).select("source")
            newly_saved = (
                prepare_submissions(store, batch_submissions)
                .commit(idempotency_key)
                .select("source")
            )
            _INSERT_COUNTERS_SPEC.add(
                _count_outcomes(batch_submissions, newly_saved.union(previously_saved)),
                batch_id,
                location,
            )

    return checkpointed_writer(
        submissions.dropDuplicates(["submission_id"]), location
    ).foreachBatch(process_batch)


def read_insert_counters(
    spark: SparkSession, store_location: str, location: str
) -> DataFrame:
    """Return cumulative submission counts by outcome and the stored job count per submitted source (null as '')."""
    totals = count_by(read_jobs(spark, store_location), "source").withColumnRenamed(
        "n_jobs", "total"
    )
    return (
        _INSERT_COUNTERS_SPEC.current(spark, location)
        .join(totals, "source", "left")
        .fillna(0, "total")
    )


def _open_store_for_batch(
    batch_id: int, spark: SparkSession, location: str
) -> JobStore:
    """Open the current store, periodically compacting or reorganizing it because it grows with every batch."""
    store = JobStore.create(spark, location)
    if batch_id and batch_id % COMPACT_EVERY == 0:
        run_maintenance(store)
    return store


def _count_outcomes(submissions: DataFrame, new_jobs: DataFrame) -> DataFrame:
    validity_flags = submissions.select(
        coalesce("source", lit("")).alias("source"),
        is_valid_submission().alias("is_valid"),
    )
    outcome_flags = validity_flags.unionByName(
        new_jobs.select("source", lit(True).alias("is_saved")), allowMissingColumns=True
    )
    return outcome_flags.groupBy("source").agg(
        count_if("is_saved").alias("saved"),
        (count_if("is_valid") - count_if("is_saved")).alias("duplicates"),
        count_if(~col("is_valid")).alias("errors"),
    )
