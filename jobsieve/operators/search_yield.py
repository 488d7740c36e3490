"""Yield metrics for crawl searches, used to tune keywords and page limits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from jobsieve.functions.keywords import matches_any
from jobsieve.functions.text import words
from jobsieve.operators.cards import (
    filter_complete_cards,
    classify_cards,
    has_screen_status,
    with_run_keywords,
)
from jobsieve.operators.joins import lookup_join, with_size_stats
from jobsieve.operators.ordering import top_per_group
from jobsieve.operators.vocabulary import count_keyword_pairs
from jobsieve.sources.lookups import filter_new_jobs
from jobsieve.sources.scratch import materialize


def keyword_yield(
    cards: DataFrame, runs: DataFrame, stored_jobs: DataFrame
) -> DataFrame:
    """Count each search keyword's cards by outcome, and the new jobs that no other keyword found."""
    classified = materialize(
        classify_cards(cards, runs, "seq", "keyword", "job_hash").distinct()
    )
    jobs = (
        classified.where(has_screen_status("candidate"))
        .groupBy("job_hash")
        .agg(
            min_by("keyword", "seq").alias("keyword"),
            (F.min("keyword") == F.max("keyword")).alias("only_here"),
        )
    )
    saved_jobs = filter_new_jobs(jobs, stored_jobs).select(
        "keyword", lit("saved").alias("screen"), "only_here"
    )
    n_saved = count_if(has_screen_status("saved"))
    return (
        classified.select("keyword", "screen")
        .unionByName(saved_jobs, allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            count_if(~has_screen_status("saved")).alias("n_cards"),
            n_saved.alias("saved"),
            (count_if(has_screen_status("candidate")) - n_saved).alias("duplicates"),
            count_if(has_screen_status("filtered")).alias("filtered"),
            count_if(has_screen_status("skipped")).alias("skipped"),
            count_if(has_screen_status("error")).alias("errors"),
            count_if("only_here").alias("n_only_here"),
        )
        .withColumn("save_rate", col("saved") / col("n_cards"))
    )


def page_depth_yield(
    cards: DataFrame, runs: DataFrame, stored_jobs: DataFrame
) -> DataFrame:
    """Count new jobs per board by the lowest page number they appear on, with the cumulative share."""
    candidates = classify_cards(cards, runs, "source", "job_hash", "page").where(
        has_screen_status("candidate")
    )
    job_depths = filter_new_jobs(
        candidates.groupBy("source", "job_hash").agg(F.min("page").alias("page")),
        stored_jobs,
    )
    new_job_counts = job_depths.groupBy("source", "page").agg(
        count("*").alias("n_new_jobs")
    )
    card_counts = cards.groupBy("source", "page").agg(
        count_distinct("seq").alias("n_cards")
    )
    board_window = Window.partitionBy("source")
    cumulative_share = try_divide(
        F.sum("n_new_jobs").over(board_window.orderBy("page")),
        F.sum("n_new_jobs").over(board_window),
    )
    return (
        card_counts.join(new_job_counts, ["source", "page"], "left")
        .fillna(0, "n_new_jobs")
        .withColumn("reached_share", cumulative_share)
    )


def result_overlap(cards: DataFrame) -> DataFrame:
    """Return the pairs of search keywords with jobs in common, and the Jaccard index of their results."""
    pairs = count_keyword_pairs(
        filter_complete_cards(cards), "job_hash"
    ).withColumnRenamed("n_both", "n_shared")
    return pairs.withColumn(
        "jaccard", col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    )


def find_sponsored_jobs(
    cards: DataFrame, min_share: float = 0.2, min_searches: int = 3
) -> DataFrame:
    """Find the jobs that a board lists regardless of the keyword, which are ads rather than organic results.

    A search is one keyword of one run. `n_unrelated` counts the searches that listed the job even though
    its title does not contain the keyword, and `share` divides that by the board's total searches.
    """
    n_searches = count_distinct("run_id", "keyword")
    unrelated_cards = filter_complete_cards(cards).where(
        ~col("title_folded").contains(col("keyword"))
    )
    jobs = unrelated_cards.groupBy("source", "job_hash").agg(
        F.min("seq").alias("first_seq"), n_searches.alias("n_unrelated")
    )
    board_totals = with_size_stats(
        cards.groupBy("source").agg(n_searches.alias("n_searches"))
    )
    return (
        lookup_join(
            jobs.where(col("n_unrelated") >= min_searches),
            board_totals,
            ["source"],
            count_on=cards,
        )
        .select(*jobs.columns, (col("n_unrelated") / col("n_searches")).alias("share"))
        .where(col("share") >= min_share)
    )


def filtered_title_words(
    cards: DataFrame, runs: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the most common title words among the filtered-out jobs, per search keyword."""
    rejected_cards = classify_cards(
        cards, runs, "keyword", "job_hash", "title_folded"
    ).where(has_screen_status("filtered"))
    # A hash maps to multiple folded titles only when a colon makes the title/company boundary ambiguous.
    jobs = rejected_cards.groupBy("keyword", "job_hash").agg(
        array_join(collect_set("title_folded"), " ").alias("text")
    )
    word_counts = (
        jobs.select("keyword", explode(array_distinct(words("text"))).alias("word"))
        .groupBy("keyword", "word")
        .agg(count("*").alias("n_jobs"))
    )
    ranked = top_per_group(word_counts, ["keyword"], [desc("n_jobs"), "word"], limit)
    return ranked.select("keyword", "place", "word", "n_jobs")


def short_rule_effects(
    cards: DataFrame, runs: DataFrame, stored_jobs: DataFrame
) -> DataFrame:
    """Return the unstored jobs that would be 'gained' or 'lost' if the short-keyword rule were disabled.

    Each job includes its first card that matches under the setting that accepts it.
    """
    card_columns = ["seq", "source", "title", "company"]
    joined = with_run_keywords(
        filter_complete_cards(cards).select(
            "run_id", "job_hash", "title_folded", *card_columns
        ),
        runs,
    )
    title = col("title_folded")
    keywords = col("keywords")
    flagged_cards = joined.withColumns(
        {
            "with_rule": matches_any(title, keywords),
            "without_rule": matches_any(title, keywords, short_rule=False),
        }
    )
    jobs = flagged_cards.groupBy("job_hash").agg(
        bool_or("with_rule").alias("with_rule"),
        bool_or("without_rule").alias("without_rule"),
        min_by(
            struct(*card_columns),
            when(col("with_rule") | col("without_rule"), col("seq")),
        ).alias("card"),
    )
    affected_jobs = filter_new_jobs(
        jobs.where(col("with_rule") != col("without_rule")), stored_jobs
    )
    effect = when(col("without_rule"), "gained").otherwise("lost")
    return affected_jobs.select("job_hash", effect.alias("effect"), "card.*")
