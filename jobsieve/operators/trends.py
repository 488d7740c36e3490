"""Job market trends over time and across boards, computed from the store."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    unix_micros,
    when,
)

from jobsieve.functions.text import folded, trim_whitespace
from jobsieve.functions.times import LOCAL_ZONE, local_date, local_month_start
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ordering import top_per_group
from jobsieve.sources.scratch import materialize


def count_jobs_per_day(
    jobs: DataFrame, timezone: str = LOCAL_ZONE, until: date | None = None
) -> DataFrame:
    """Count jobs per `source` and local `day`, filling gaps with 0. Jobs with a null `created_at` are excluded.

    The date range runs from each source's first day to its last, or to `until` if that is later.
    """
    day_before_next = date_sub(
        lead("day").over(Window.partitionBy("source").orderBy("day")), 1
    )
    return (
        jobs.where(col("created_at").isNotNull())
        .groupBy("source", local_date("created_at", timezone).alias("day"))
        .count()
        .withColumn("last_day", coalesce(day_before_next, greatest("day", lit(until))))
        .select(
            "source",
            "count",
            posexplode(sequence("day", "last_day")).alias("days_later", "day"),
        )
        .select(
            "source",
            "day",
            when(col("days_later") == 0, col("count")).otherwise(0).alias("n_jobs"),
        )
    )


def daily_new_jobs(jobs: DataFrame, timezone: str = LOCAL_ZONE) -> DataFrame:
    """Return `count_jobs_per_day` with rolling 7-day and cumulative totals."""
    daily_window = Window.partitionBy("source").orderBy("day")
    return count_jobs_per_day(jobs, timezone).select(
        "*",
        F.sum("n_jobs").over(daily_window.rowsBetween(-6, 0)).alias("n_last_7_days"),
        F.sum("n_jobs")
        .over(daily_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("n_so_far"),
    )


def top_companies_monthly(
    jobs: DataFrame, limit: int = 10, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the top companies by job count per source and local month, with their previous month's rank.

    The previous rank may be far outside the top `limit`. It is computed by counting the companies ranked
    higher, which avoids sorting all of a month's companies in a single task.
    """
    month_keys = ["source", "month_start"]
    counts = materialize(
        jobs.where(col("created_at").isNotNull())
        .groupBy(
            "source",
            local_month_start("created_at", timezone).alias("month_start"),
            "company",
        )
        .agg(count("*").alias("n_jobs"))
    )
    previous_counts = counts.select(
        "source",
        add_months("month_start", 1).alias("month_start"),
        "company",
        col("n_jobs").alias("n_before"),
    )
    totals = counts.groupBy(*month_keys).agg(F.sum("n_jobs").alias("n_month"))
    top_companies = materialize(
        top_per_group(counts, month_keys, [desc("n_jobs"), "company"], limit)
        .join(totals, month_keys)
        .join(previous_counts, [*month_keys, "company"], "left")
    )
    competitors = previous_counts.select(
        *month_keys, col("company").alias("rival"), col("n_before").alias("n_rival")
    )
    ranks_at_or_above = (col("n_rival") > col("n_before")) | (
        (col("n_rival") == col("n_before")) & (col("rival") <= col("company"))
    )
    previous_ranks = (
        lookup_join(
            competitors,
            top_companies.select(*month_keys, "company", "n_before"),
            month_keys,
        )
        .where(ranks_at_or_above)
        .groupBy(*month_keys, "company")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return top_companies.join(previous_ranks, [*month_keys, "company"], "left").select(
        *month_keys,
        "place",
        "company",
        "n_jobs",
        (col("n_jobs") / col("n_month")).alias("share"),
        "previous_place",
    )


def board_overlap(jobs: DataFrame) -> DataFrame:
    """Return per source pair the shared openings, how many each listed first, and the mean lag of b behind a.

    An opening is a folded title at a non-blank company. Openings are first deduplicated per source, so
    each yields one row per source pair regardless of how often it is stored.
    """
    openings = (
        jobs.where(trim_whitespace("company") != "")
        .groupBy(
            folded("title").alias("title"), folded("company").alias("company"), "source"
        )
        .agg(unix_micros(F.min("created_at")).alias("micros"))
        .groupBy("title", "company")
        .agg(collect_list(struct("source", "micros")).alias("boards"))
        .where(size("boards") > 1)
    )
    lag_micros = col("b.micros") - col("a.micros")
    return (
        openings.withColumn("a", explode("boards"))
        .withColumn("b", explode("boards"))
        .where(col("a.source") < col("b.source"))
        .groupBy(col("a.source").alias("source_a"), col("b.source").alias("source_b"))
        .agg(
            count("*").alias("n_shared"),
            count_if(lag_micros > 0).alias("n_a_first"),
            count_if(lag_micros < 0).alias("n_b_first"),
            avg(lag_micros / 1_000_000).alias("mean_lag_seconds"),
        )
    )
