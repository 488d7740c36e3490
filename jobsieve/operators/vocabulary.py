"""Match job titles against a keyword vocabulary and compute skill statistics from the matches.

To avoid a cross join, each keyword is indexed by one of its tokens. A matching title must contain
that whole token, so an equi-join on tokens yields a small set of candidates to check.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from jobsieve.functions.keywords import matches, usable_keywords
from jobsieve.functions.text import WORD_CHAR, folded
from jobsieve.functions.times import LOCAL_ZONE, local_week_start
from jobsieve.operators.joins import (
    lookup_join,
    with_size_stats,
    repartition_for_fanout,
)
from jobsieve.sources.scratch import materialize

# A token is a word or a single symbol, so keywords with no word characters, such as '++', can be indexed.
_TOKEN_PATTERN = f"{WORD_CHAR}+|[^ ]"
_KEYWORDS_PER_CHUNK = 16


def build_vocabulary(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct usable keywords across all runs, optionally grouped by the `by` columns."""
    return with_size_stats(
        runs.select(
            *by, explode(usable_keywords("keywords")).alias("keyword")
        ).distinct()
    )


def match_vocabulary(
    titles: DataFrame, keywords: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each row once per `keyword` that matches its `title_folded`, using `by` as extra join keys."""
    keyword_index = keywords.withColumn(
        "_token", regexp_extract("keyword", _TOKEN_PATTERN, 0)
    )
    tokens = array_distinct(regexp_extract_all("title_folded", lit(_TOKEN_PATTERN), 0))
    candidates = lookup_join(
        titles.withColumn("_token", explode(tokens)), keyword_index, [*by, "_token"]
    )
    return candidates.where(matches(col("title_folded"), col("keyword"))).drop("_token")


def distinct_keyword_sets(
    item_keywords: DataFrame, item_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate items by keyword set within each `by` group, keeping one item's (item, `keyword`) rows per set.

    That item represents the `n_items` items that share the same `n_keywords` keywords. Sets are compared by
    128-bit digest, so no set has to fit in a single row.
    """
    deduplicated = materialize(
        item_keywords.select(*by, item_column, "keyword").distinct()
    )
    digest = struct(
        *(
            bit_xor(xxhash64(lit(salt), "keyword")).alias(salt)
            for salt in ("high", "low")
        )
    )
    representatives = (
        deduplicated.groupBy(*by, item_column)
        .agg(count("*").alias("n_keywords"), digest.alias("digest"))
        .groupBy(*by, "n_keywords", "digest")
        .agg(F.min(item_column).alias(item_column), count("*").alias("n_items"))
    )
    return deduplicated.join(representatives.drop("digest"), [*by, item_column])


def count_keyword_pairs(item_keywords: DataFrame, item_column: str) -> DataFrame:
    """Count co-occurrences for each pair of keywords that share an item, given (item, `keyword`) rows.

    `n_a` and `n_b` count the items with each keyword, and `n_both` the items with both. Items with identical
    keywords are pre-aggregated, so pairs are generated only once per distinct keyword set.
    """
    pairs = _explode_keyword_pairs(
        distinct_keyword_sets(item_keywords, item_column), item_column
    )
    # Self-pairs give the item count of each individual keyword.
    pair_counts = materialize(
        pairs.groupBy("keyword_a", "keyword_b").agg(F.sum("n_items").alias("n_both"))
    )
    is_distinct_pair = col("keyword_a") != col("keyword_b")
    keyword_counts = pair_counts.where(~is_distinct_pair)
    return (
        pair_counts.where(is_distinct_pair)
        .join(
            keyword_counts.select("keyword_a", col("n_both").alias("n_a")), "keyword_a"
        )
        .join(
            keyword_counts.select("keyword_b", col("n_both").alias("n_b")), "keyword_b"
        )
        .select("keyword_a", "keyword_b", "n_a", "n_b", "n_both")
    )


def weekly_keyword_demand(
    jobs: DataFrame, runs: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count matching new jobs and distinct companies per keyword and week, with the share of that week's new jobs."""
    dated_jobs = jobs.where(col("created_at").isNotNull()).withColumn(
        "week_start", local_week_start("created_at", zone)
    )
    titles = dated_jobs.select(
        "week_start", "company", folded("title").alias("title_folded")
    )
    demand = (
        match_vocabulary(titles, build_vocabulary(runs))
        .groupBy("keyword", "week_start")
        .agg(
            count("*").alias("n_jobs"),
            count_distinct(folded("company")).alias("n_companies"),
        )
    )
    weekly_totals = dated_jobs.groupBy("week_start").agg(count("*").alias("n_week"))
    return demand.join(weekly_totals, "week_start").select(
        "keyword",
        "week_start",
        "n_jobs",
        "n_companies",
        (col("n_jobs") / col("n_week")).alias("share"),
    )


def cooccurrence(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return keyword pairs that co-occur in titles. A `lift` above 1 means more often than expected by chance."""
    titles = jobs.select("id", folded("title").alias("title_folded"))
    pairs = count_keyword_pairs(match_vocabulary(titles, build_vocabulary(runs)), "id")
    n_jobs = jobs.agg(count("*")).scalar()
    marginal_product = col("n_a").cast("double") * col("n_b")
    return pairs.withColumn(
        "lift", col("n_both").cast("double") * n_jobs / marginal_product
    )


def precision(labelled_jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each keyword's matching jobs by `label`, both overall and for jobs that match no other keyword."""
    keywords = build_vocabulary(runs)
    titles = labelled_jobs.select("id", "label", folded("title").alias("title_folded"))
    keyword_matches = match_vocabulary(titles, keywords).select(
        "keyword",
        "id",
        "label",
        (count("*").over(Window.partitionBy("id")) == 1).alias("is_sole"),
    )
    label = col("label")
    is_sole_match = col("is_sole")
    return (
        keyword_matches.unionByName(keywords, allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            count("id").alias("n_jobs"),
            count_if(label).alias("n_relevant"),
            count_if(~label).alias("n_irrelevant"),
            try_divide(count_if(label), count(label)).alias("relevant_share"),
            count_if(label & is_sole_match).alias("n_sole_relevant"),
            count_if(~label & is_sole_match).alias("n_sole_irrelevant"),
        )
    )


def _explode_keyword_pairs(keyword_sets: DataFrame, item_column: str) -> DataFrame:
    """Explode each keyword set into one row per pair `keyword_a` <= `keyword_b`, with the set's `n_items`.

    A posting listed by every search has every keyword. To avoid skew, each set is split into small chunks,
    and each pair of chunks gets its own join key.
    """
    n_chunks = ceil(col("n_keywords") / _KEYWORDS_PER_CHUNK)
    chunk_id = pmod(xxhash64("keyword"), n_chunks)
    chunks = materialize(
        keyword_sets.groupBy(
            item_column, "n_items", n_chunks.alias("n_parts"), chunk_id.alias("part")
        ).agg(collect_list("keyword").alias("keywords"))
    )
    low_chunk_ids = sequence(lit(0), "part")
    high_chunk_ids = sequence("part", col("n_parts") - 1)
    join_keys = [item_column, "low", "high"]
    left_chunks = chunks.select(
        item_column, "part", explode(high_chunk_ids), "keywords", "n_items"
    ).toDF(*join_keys, "firsts", "n_items")
    right_chunks = chunks.select(
        item_column, explode(low_chunk_ids), "part", "keywords"
    ).toDF(*join_keys, "seconds")
    first, second = col("first"), col("second")
    return (
        repartition_for_fanout(left_chunks, *join_keys)
        .join(right_chunks.hint("merge"), join_keys)
        .withColumn("first", explode("firsts"))
        .withColumn("second", explode("seconds"))
        .where((col("low") < col("high")) | (first <= second))
        .select(
            least(first, second).alias("keyword_a"),
            greatest(first, second).alias("keyword_b"),
            "n_items",
        )
    )
