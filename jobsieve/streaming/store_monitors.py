"""Streaming monitors for jobs added to the store.

Each `watch_` function defines a streaming job, and the function after it reads its current result from
the same location. The input can be a store's `stream_added_jobs` or any other stream of jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from jobsieve.functions.times import HOUR_SECONDS, period_start
from jobsieve.operators.saved_searches import match_saved_searches
from jobsieve.operators.views import rank_summary_lines
from jobsieve.sources.schemas import JOBS_SCHEMA
from jobsieve.sources.scratch import materialize, temporary_scratch
from jobsieve.streaming.batch_log import BatchLog, AggregateSpec
from jobsieve.streaming.runner import checkpointed_writer

_SUMMARY_SCHEMA = "section string, place int, label string, n_jobs bigint"
# Each batch emits the running count of the hours it updated. Counts never decrease, so the max is the latest.
_HOURLY_COUNTS_SPEC = AggregateSpec(
    "source string, hour_end timestamp, n_jobs bigint", {"n_jobs": F.max}
)
_ALERTS_SCHEMA = (
    "search_id bigint, job_id bigint, source string, title string, company string"
)


def watch_summary(jobs: DataFrame, location: str) -> DataStreamWriter:
    """Publish the total job count, the count per source and the top ten companies after each micro-batch.

    Counts never decrease, so the new top ten come from the previous top ten and the companies updated
    by the batch. The cost of publishing therefore scales with the batch size, not the number of companies.
    """
    spark = jobs.sparkSession
    summary_log = BatchLog(spark, location, _SUMMARY_SCHEMA)

    def publish_summary(updated_counts: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark):
            combined_counts = materialize(updated_counts, spark).unionByName(
                summary_log.read(summary_log.batch_ids()[-1:]).drop("place")
            )
            latest_counts = combined_counts.groupBy("section", "label").agg(
                F.max("n_jobs").alias("n_jobs")
            )
            summary_log.write(rank_summary_lines(latest_counts), batch_id)

    counts = (
        jobs.withColumn("total", lit(None).cast("string"))
        .unpivot([], ["total", "source", "company"], "section", "label")
        .groupBy("section", "label")
        .agg(count("*").alias("n_jobs"))
    )
    return (
        checkpointed_writer(counts, location)
        .outputMode("update")
        .foreachBatch(publish_summary)
    )


def read_latest_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest published summary, or a total of 0 if no jobs have arrived yet."""
    summary_log = BatchLog(spark, location, _SUMMARY_SCHEMA)
    latest_batch_ids = summary_log.batch_ids()[-1:]
    return (
        summary_log.read(latest_batch_ids)
        if latest_batch_ids
        else spark.createDataFrame([("total", 1, None, 0)], _SUMMARY_SCHEMA)
    )


def watch_last_24h(jobs: DataFrame, location: str) -> DataStreamWriter:
    """Count jobs per source and hour, rounding `created_at` up to a whole hour."""
    shifted_created_at = timestamp_micros(
        unix_micros("created_at") + (HOUR_SECONDS * 1_000_000 - 1)
    )
    hour_end = period_start(shifted_created_at, HOUR_SECONDS)
    timestamped_jobs = jobs.where(col("created_at").isNotNull())
    hourly_counts = timestamped_jobs.groupBy("source", hour_end.alias("hour_end")).agg(
        count("*").alias("n_jobs")
    )
    return _HOURLY_COUNTS_SPEC.follow(hourly_counts, location).outputMode("update")


def last_24h(spark: SparkSession, location: str) -> DataFrame:
    """Return the trailing 24-hour job count per source and whole UTC hour `as_of`, omitting empty windows.

    The sliding window is computed from hourly counts to avoid replicating each job row 24 times.
    """
    hourly_counts = _HOURLY_COUNTS_SPEC.current(spark, location)
    hour_end_seconds = unix_seconds("hour_end")
    exploded = hourly_counts.withColumn(
        "as_of",
        explode(
            sequence(
                hour_end_seconds,
                hour_end_seconds + 23 * HOUR_SECONDS,
                lit(HOUR_SECONDS),
            )
        ),
    )
    return exploded.groupBy("source", timestamp_seconds("as_of").alias("as_of")).agg(
        F.sum("n_jobs").alias("n_jobs")
    )


def watch_saved_searches(
    jobs: DataFrame, saved_searches: DataFrame, location: str
) -> DataStreamWriter:
    """Append one alert to the outbox for each match between an incoming job and a saved search."""
    spark = jobs.sparkSession

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        new_jobs = batch_df.select(
            col("id").alias("job_id"), "source", "title", "company"
        )
        BatchLog(spark, location, _ALERTS_SCHEMA).write(
            match_saved_searches(new_jobs, saved_searches), batch_id
        )

    return checkpointed_writer(jobs, location).foreachBatch(write_alerts)


def alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return all alerts in the outbox."""
    outbox = BatchLog(spark, location, _ALERTS_SCHEMA)
    return outbox.read(outbox.batch_ids())


def watch_new_jobs(jobs: DataFrame, location: str) -> DataStreamWriter:
    """Append each incoming job exactly once to an outbox for downstream consumers."""
    return checkpointed_writer(jobs, location).foreachBatch(
        BatchLog(jobs.sparkSession, location, JOBS_SCHEMA.toDDL()).write
    )


def read_outbox_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Return all jobs in the outbox."""
    outbox = BatchLog(spark, location, JOBS_SCHEMA.toDDL())
    return outbox.read(outbox.batch_ids())
