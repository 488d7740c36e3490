"""Find each job's nearest neighbor by the Jaccard index of their title word sets.

Titles use a small vocabulary, so similar titles form large clusters and enumerating all pairs would not
scale. The search is still exact. A title's *core* is the set of its words that also occur in another title.
Jobs with the same core and size are interchangeable, so they are deduplicated before the search, and
`overlaps` finds the match candidates for each core.

A numeric `tag` determines which jobs may match. Keeping only the jobs with the lowest and the highest tag
in each group is enough to find a match with a lower tag, or with a different tag, for any job.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode_outer,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from jobsieve.functions.text import folded, title_word_set
from jobsieve.operators.joins import lookup_join, with_size_stats
from jobsieve.operators.overlaps import (
    CORE_KEY,
    MAX_SUBSETS,
    OWNER_COLUMNS,
    best_owner_aggregates,
    find_overlap_candidates,
    reaches,
)
from jobsieve.sources.scratch import materialize

NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)
RECOMMENDATION_THRESHOLD = Fraction(7, 10)


def find_near_duplicates(
    jobs: DataFrame,
    threshold: Fraction = NEAR_DUPLICATE_THRESHOLD,
    max_subsets: int = MAX_SUBSETS,
) -> DataFrame:
    """Return each job's most similar `earlier_id` within its source and company, breaking ties by lowest id."""
    blocking_key = xxhash64("source", folded("company"))
    titles = jobs.select(
        "id", col("id").alias("tag"), blocking_key.alias("block"), "title"
    )
    earlier_id = when(col("low_tag") < col("tag"), col("low_id"))
    return _find_best_matches(
        titles, earlier_id, threshold, max_subsets
    ).withColumnRenamed("partner", "earlier_id")


def find_similar_jobs(
    jobs: DataFrame,
    threshold: Fraction = RECOMMENDATION_THRESHOLD,
    max_subsets: int = MAX_SUBSETS,
) -> DataFrame:
    """Return for each job the `similar_id` of a best match at another company, across all sources."""
    titles = jobs.select(
        "id", xxhash64(folded("company")).alias("tag"), lit(0).alias("block"), "title"
    )
    tag = col("tag")
    similar_id = when(col("low_tag") != tag, col("low_id")).when(
        col("high_tag") != tag, col("high_id")
    )
    return _find_best_matches(
        titles, similar_id, threshold, max_subsets
    ).withColumnRenamed("partner", "similar_id")


def _find_best_matches(
    titles: DataFrame, partner_id: Column, threshold: Fraction, max_subsets: int
) -> DataFrame:
    """Return `id`, `partner` and `similarity` for each job that has a match in its `block`.

    `partner_id` selects an id from `OWNER_COLUMNS` based on the job's `tag`, or is null if none is eligible.
    """
    if not 0 < threshold < 1:
        raise ValueError("the similarity threshold must lie between 0 and 1")
    jobs = materialize(_with_core_words(titles, threshold))
    jobs_with_owners = jobs.withColumns(
        dict(zip(OWNER_COLUMNS, map(col, ["tag", "id", "tag", "id"])))
    )
    cores = materialize(
        jobs_with_owners.groupBy(*CORE_KEY, "size", "core").agg(
            *best_owner_aggregates()
        )
    )
    candidates = materialize(find_overlap_candidates(cores, threshold, max_subsets))
    similarity = col("shared") / (col("size") + col("partner_size") - col("shared"))
    sort_key = struct(-col("similarity"), "partner")
    return (
        lookup_join(jobs.select("id", "tag", "size", *CORE_KEY), candidates, CORE_KEY)
        .select("id", partner_id.alias("partner"), similarity.alias("similarity"))
        .where(col("partner").isNotNull())
        .groupBy("id")
        .agg(
            min_by("partner", sort_key).alias("partner"),
            F.max("similarity").alias("similarity"),
        )
    )


def _with_core_words(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each job's `core`, rarest word first, and drop jobs whose core is too small to meet the threshold.

    Words are hashed together with the blocking key, so jobs in different blocks have no words in common.
    """
    # With a plain explode, Spark would tokenize each title a second time to check that the array is non-empty.
    words = materialize(
        titles.withColumn("words", title_word_set("title"))
        .select(
            "id",
            "tag",
            "block",
            size("words").alias("size"),
            explode_outer("words").alias("word"),
        )
        .select("id", "tag", "size", xxhash64("block", "word").alias("word"))
    ).where(col("size") > 0)
    shared_words = with_size_stats(
        words.groupBy("word").count().where(col("count") > 1)
    )
    return (
        lookup_join(words, shared_words, ["word"])
        .groupBy("id", "tag", "size")
        .agg(sort_array(collect_list(struct("count", "word")))["word"].alias("core"))
        .where(reaches(size("core"), col("size"), threshold))
        .withColumns(
            {
                key_column: xxhash64(lit(key_column), "size", "core")
                for key_column in CORE_KEY
            }
        )
    )
