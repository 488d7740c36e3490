"""Greedy set cover: order each board's keywords so that they cover all of its jobs fastest.

Selecting keywords sequentially would take one Spark job per selection. Marginal gains never increase, so the
greedy algorithm is equivalent to lowering a threshold and selecting a keyword once the threshold reaches its
number of uncovered jobs. That point depends on the gains of its competitors, the keywords that share a job with it.

Each iteration recomputes all gains in parallel from those of the previous one. Overestimates produce
underestimates and vice versa, so the iterations converge on the true gains from both sides. Every two
iterations finalize at least the next selection, and usually many more. At the fixed point, all gains are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    lead,
    row_number,
    struct,
    when,
    zeroifnull,
)

from jobsieve.operators.cards import filter_complete_cards
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.vocabulary import distinct_keyword_sets
from jobsieve.sources.scratch import materialize

_SEARCH_KEY = ["source", "keyword"]


def select_covering_keywords(cards: DataFrame) -> DataFrame:
    """Rank each board's keywords by marginal gain in jobs covered, omitting those with zero gain."""
    keyword_jobs = materialize(_distinct_keyword_job_pairs(cards))
    gains = materialize(
        keyword_jobs.groupBy(_SEARCH_KEY).agg(F.sum("n_jobs").alias("n_gained"))
    )
    while True:
        gains = materialize(
            _update_marginal_gains(keyword_jobs, gains.select(*_SEARCH_KEY, "n_gained"))
        )
        if gains.where("has_moved").isEmpty():
            break
    # Gains never increase and ties go to the smallest keyword, so this sort reproduces the greedy selection order.
    board_window = Window.partitionBy("source")
    selection_window = board_window.orderBy(desc("n_gained"), "keyword")
    return gains.where(col("n_gained") > 0).select(
        "source",
        row_number().over(selection_window).alias("pick_no"),
        "keyword",
        "n_gained",
        (
            F.sum("n_gained").over(selection_window)
            / F.sum("n_gained").over(board_window)
        ).alias("covered_share"),
    )


def _distinct_keyword_job_pairs(cards: DataFrame) -> DataFrame:
    """Return one row per keyword and matching job. Each job represents all `n_jobs` with the same keyword set."""
    keyword_jobs = distinct_keyword_sets(
        filter_complete_cards(cards), "job_hash", by=["source"]
    )
    return keyword_jobs.select(*_SEARCH_KEY, "job_hash", col("n_items").alias("n_jobs"))


def _update_marginal_gains(keyword_jobs: DataFrame, gains: DataFrame) -> DataFrame:
    """Recompute each keyword's gain with the other keywords' gains held fixed. `has_moved` flags changes."""
    keyword_gain = struct("n_gained", "keyword")
    competitor = col("rival")
    job_window = Window.partitionBy("source", "job_hash").orderBy(
        desc("n_gained"), "keyword"
    )
    is_best = row_number().over(job_window) == 1
    best_competitor = when(is_best, lead(keyword_gain).over(job_window)).otherwise(
        first(keyword_gain).over(job_window)
    )
    # The minimum gain the keyword needs to be selected before every other keyword that matches the job.
    threshold = zeroifnull(
        competitor["n_gained"] + (competitor["keyword"] < col("keyword")).cast("int")
    )
    return (
        lookup_join(keyword_jobs, gains, _SEARCH_KEY)
        .withColumn("rival", best_competitor)
        .groupBy(
            *_SEARCH_KEY, col("n_gained").alias("before"), threshold.alias("price")
        )
        .agg(F.sum("n_jobs").alias("n_jobs"))
        .withColumn(
            "n_left",
            F.sum("n_jobs").over(Window.partitionBy(_SEARCH_KEY).orderBy("price")),
        )
        .groupBy(*_SEARCH_KEY, "before")
        .agg(
            F.max(
                when(col("n_left") >= col("price"), col("n_left")).otherwise(0)
            ).alias("n_gained")
        )
        .select(
            *_SEARCH_KEY,
            "n_gained",
            (col("n_gained") != col("before")).alias("has_moved")
        )
    )
