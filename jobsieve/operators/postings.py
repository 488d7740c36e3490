"""Posting lifecycle analysis: how long postings stay listed, and how they are edited and cross-posted.

The store keeps only the first observation of each job, so everything here is derived from the cards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    md5,
    min_by,
    octet_length,
    sequence,
    struct,
    unhex,
    when,
)

from jobsieve.functions.links import strip_query_string
from jobsieve.functions.times import local_date, local_week_start
from jobsieve.operators.cards import filter_complete_cards
from jobsieve.operators.components import group_by_shared_keys
from jobsieve.operators.joins import lookup_join, with_size_stats
from jobsieve.operators.ordering import aggregate_consecutive_runs
from jobsieve.sources.scratch import materialize


def listing_periods(cards: DataFrame) -> DataFrame:
    """Return the `first_seen` and `last_seen` timestamps per `source` and `job_hash`."""
    jobs = filter_complete_cards(cards).groupBy("source", "job_hash")
    return jobs.agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )


def weekly_changes(cards: DataFrame) -> DataFrame:
    """Count the new, retained, relisted and delisted jobs per board and UTC week."""
    jobs = (
        filter_complete_cards(cards)
        .groupBy("source", "job_hash")
        .agg(collect_set(local_week_start("fetched_at")).alias("weeks"))
    )
    previous_week = date_sub("week_start", 7)
    counts = (
        jobs.select("source", "weeks", explode("weeks").alias("week_start"))
        .groupBy("source", "week_start")
        .agg(
            count("*").alias("n_listed"),
            count_if(col("week_start") == array_min("weeks")).alias("n_new"),
            count_if(array_contains("weeks", previous_week)).alias("n_stayed"),
        )
    )
    board_window = Window.partitionBy("source").orderBy("week_start")
    n_previous = when(
        lag("week_start").over(board_window) == previous_week,
        lag("n_listed").over(board_window),
    ).otherwise(0)
    return counts.select(
        "*",
        (col("n_listed") - col("n_new") - col("n_stayed")).alias("n_returned"),
        (n_previous - col("n_stayed")).alias("n_gone"),
    )


def open_jobs_daily(cards: DataFrame) -> DataFrame:
    """Return the number of open jobs and their mean age per board and UTC day.

    A job is open from its first observation to its last. Jobs with the same first and last day are
    pre-aggregated before the date range is exploded.
    """
    date_ranges = (
        listing_periods(cards)
        .groupBy(
            "source",
            local_date("first_seen").alias("first_day"),
            local_date("last_seen").alias("last_day"),
        )
        .agg(count("*").alias("n_jobs"))
    )
    n_jobs, day = col("n_jobs"), col("day")
    return (
        date_ranges.withColumn("day", explode(sequence("first_day", "last_day")))
        .groupBy("source", "day")
        .agg(
            F.sum(n_jobs).alias("n_open"),
            F.sum(when(day == col("first_day"), n_jobs).otherwise(0)).alias("n_opened"),
            F.sum(when(day == col("last_day"), n_jobs).otherwise(0)).alias(
                "n_last_seen"
            ),
            (F.sum(n_jobs * datediff(day, "first_day")) / F.sum(n_jobs)).alias(
                "mean_age_days"
            ),
        )
    )


def find_reposted_jobs(cards: DataFrame) -> DataFrame:
    """Return the jobs seen under more than one URL path, with the earliest and latest path to appear."""
    paths = (
        _cards_with_path(cards)
        .groupBy("job_hash", "path")
        .agg(F.min("fetched_at").alias("seen"))
    )
    sort_key = struct("seen", "path")
    jobs = paths.groupBy("job_hash").agg(
        count("*").alias("n_paths"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("newest"),
    )
    return jobs.where(col("n_paths") > 1).select(
        "job_hash",
        "n_paths",
        col("first.path").alias("first_path"),
        col("newest.path").alias("newest_path"),
        col("first.seen").alias("first_seen"),
        col("newest.seen").alias("reposted_at"),
    )


def link_history(cards: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each posting URL, with one row per version of title and company."""
    observations = _cards_with_path(cards).select(
        "source", "path", "fetched_at", "seq", "job_hash", "title", "company"
    )
    first_values = min_by(
        struct("title", "company"), struct("fetched_at", "seq")
    ).alias("shown")
    return aggregate_consecutive_runs(
        observations, ["source", "path"], "fetched_at", "seq", "job_hash", first_values
    ).select(
        "source",
        "path",
        col("stretch_no").cast("int").alias("version_no"),
        "shown.*",
        col("started_at").alias("valid_from"),
        col("followed_at").alias("valid_to"),
        col("n_rows").alias("n_cards"),
    )


def group_posting_families(cards: DataFrame) -> DataFrame:
    """Group the job hashes of the same opening into a family, identified by its smallest hash.

    Edits are linked by board and path, and cross-posts on other boards by title and company.
    """
    path = strip_query_string("href")
    match_keys = array(
        when(path.isNotNull(), _hash_text_pair(lit("path"), col("source"), path)),
        when(
            col("company_folded") != "",
            _hash_text_pair(lit("text"), col("title_folded"), col("company_folded")),
        ),
    )
    memberships = materialize(
        filter_complete_cards(cards)
        .select(col("job_hash").alias("node"), explode(match_keys).alias("key"))
        .distinct()
    )
    components = group_by_shared_keys(memberships.where(col("key").isNotNull()))
    families = components.groupBy("group").agg(
        F.min("node").alias("family"), count("*").alias("family_size")
    )
    members = lookup_join(components, with_size_stats(families), ["group"])
    return (
        memberships.select("node")
        .distinct()
        .join(members, "node", "left")
        .select(
            col("node").alias("job_hash"),
            coalesce("family", "node").alias("family"),
            coalesce("family_size", lit(1)).alias("family_size"),
        )
    )


def _cards_with_path(cards: DataFrame) -> DataFrame:
    return (
        filter_complete_cards(cards)
        .withColumn("path", strip_query_string("href"))
        .where(col("path").isNotNull())
    )


def _hash_text_pair(key_type: Column, first: Column, second: Column) -> Column:
    """Hash two strings into a 16-byte key. The length prefix keeps the boundary between them unambiguous."""
    return unhex(md5(concat_ws(":", key_type, octet_length(first), first, second)))
