"""Evaluate many saved searches in a single pass over the jobs."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    length,
    like,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import ArrayType

from jobsieve.functions.search import ascii_lower, build_like_pattern
from jobsieve.functions.text import trim_whitespace
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ordering import top_per_group
from jobsieve.operators.views import newest_first
from jobsieve.sources.scratch import materialize

# Up to this many searches are inlined into the scan. Above that, they are joined to the jobs through an n-gram index.
MAX_INLINED_SEARCHES = 256

_NGRAM_LENGTH = 3


def match_saved_searches(
    jobs: DataFrame, saved_searches: DataFrame, max_inlined: int = MAX_INLINED_SEARCHES
) -> DataFrame:
    """Return one row per job and matching search, with its `search_id`."""
    searches = _prepare_searches(saved_searches)
    normalized_jobs = jobs.withColumns(
        {"_title": ascii_lower("title"), "_company": ascii_lower("company")}
    )
    collected_searches = [
        row.search.asDict() for row in searches.limit(max_inlined + 1).collect()
    ]
    if len(collected_searches) <= max_inlined:
        matches = _match_inlined(
            normalized_jobs,
            from_json(
                lit(json.dumps(collected_searches)),
                ArrayType(searches.schema["search"].dataType),
            ),
        )
    else:
        matches = _match_by_ngram_index(normalized_jobs, searches)
    return matches.select("search.search_id", *jobs.columns)


def digest(jobs: DataFrame, saved_searches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the match count and the latest matching job ids, newest first, for each search with a keyword."""
    matches = materialize(
        match_saved_searches(jobs, saved_searches).select(
            "search_id", "id", "created_at"
        )
    )
    counts = matches.groupBy("search_id").agg(count("*").alias("n_jobs"))
    latest_matches = top_per_group(
        matches, ["search_id"], newest_first(), limit
    ).select("search_id", struct("place", "id").alias("hit"))
    combined = (
        _prepare_searches(saved_searches)
        .select("search.search_id", lit(0).alias("n_jobs"))
        .unionByName(counts)
        .unionByName(latest_matches, allowMissingColumns=True)
    )
    return combined.groupBy("search_id").agg(
        F.sum("n_jobs").alias("n_jobs"),
        sort_array(collect_list("hit"))["id"].alias("newest_ids"),
    )


def _prepare_searches(saved_searches: DataFrame) -> DataFrame:
    """Build a `search` struct with the fields needed for matching, for each search that has a keyword.

    The struct holds the id, the LIKE pattern, its longest literal substring and the source ('' for all sources).
    """
    pattern = build_like_pattern(trim_whitespace("keyword"))
    literals_with_length = transform(
        split(pattern, r"[%_\\]"), lambda part: struct(length(part), part.alias("part"))
    )
    search = struct(
        "search_id",
        pattern.alias("pattern"),
        array_max(literals_with_length)["part"].alias("literal"),
        coalesce(trim_whitespace("source"), lit("")).alias("source"),
    )
    return saved_searches.where(trim_whitespace("keyword") != "").select(
        search.alias("search")
    )


def _matches_search(search: Column) -> Column:
    """Check whether a job matches the search.

    The substring prefilter avoids evaluating LIKE for most rows, and for all rows if the keyword has no wildcard.
    """
    is_literal = octet_length(search["pattern"]) == octet_length(search["literal"]) + 2
    in_title, in_company = (
        col(column).contains(search["literal"])
        & (is_literal | like(column, search["pattern"]))
        for column in ("_title", "_company")
    )
    return ((search["source"] == "") | (search["source"] == col("source"))) & (
        in_title | in_company
    )


def _match_inlined(jobs: DataFrame, searches: Column) -> DataFrame:
    return jobs.withColumn("search", explode(F.filter(searches, _matches_search)))


def _match_by_ngram_index(jobs: DataFrame, searches: DataFrame) -> DataFrame:
    """Join jobs to searches on the leading n-gram of each search's literal, which any match must contain."""
    index = searches.withColumn("_gram", substring("search.literal", 1, _NGRAM_LENGTH))
    searchable_text = concat_ws("\n", "_title", "_company")
    ngrams = [
        regexp_extract_all(searchable_text, lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in range(1, _NGRAM_LENGTH + 1)
    ]
    probes = jobs.withColumn(
        "_gram", explode(array_distinct(concat(array(lit("")), *ngrams)))
    )
    return lookup_join(probes, index, ["_gram"]).where(_matches_search(col("search")))
