"""Approximate queries backed by sketches, with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from jobsieve.operators import sketches
from jobsieve.operators.cards import filter_complete_cards
from jobsieve.sources.scratch import scratch_path
from jobsieve.sources.tables import TableReader


def approx_distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct jobs and companies per board, weekly and across all weeks, from persisted sketches."""
    sketch_dir = scratch_path(spark, "weekly-sketches")
    sketches.write_weekly_sketches(
        TableReader(spark, data_dir).spread("job_cards"), sketch_dir
    )
    return sketches.estimate_distinct_counts(spark, sketch_dir)


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent companies (heavy hitters) on each board's result pages."""
    return sketches.estimate_frequent_companies(
        TableReader(spark, data_dir).spread("job_cards")
    )


def approx_listing_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of listing duration per board."""
    return sketches.estimate_listing_durations(
        TableReader(spark, data_dir).spread("job_cards")
    )


def approx_stored_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Bloom filter to check whether each crawled job might already be in the store."""
    tables = TableReader(spark, data_dir)
    bloom_filter_dir = scratch_path(spark, "stored-filter")
    sketches.write_bloom_filter(tables.read("jobs"), bloom_filter_dir)
    card_hashes = (
        filter_complete_cards(tables.spread("job_cards"))
        .select("job_hash", "seq")
        .distinct()
    )
    return sketches.probe_bloom_filter(
        card_hashes.groupBy("job_hash").agg(count("*").alias("n_cards")),
        bloom_filter_dir,
    )
