"""Entity resolution for company names: group the stored spellings that refer to the same employer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    left,
    length,
    lit,
    min_by,
    nullif,
    sequence,
    struct,
    substr,
)

from jobsieve.functions.text import folded, normalize_company
from jobsieve.operators.components import group_by_shared_keys
from jobsieve.operators.joins import (
    lookup_join,
    with_size_stats,
    repartition_for_fanout,
)
from jobsieve.operators.views import count_by
from jobsieve.sources.scratch import materialize

# Shorter names that differ by one character are too often different companies.
MIN_TYPO_LENGTH = 8


def company_spellings(jobs: DataFrame) -> DataFrame:
    """Build a company directory, merging spellings that differ only in case and whitespace."""
    per_source = (
        jobs.groupBy("company", "source")
        .agg(
            count("*").alias("n_jobs"),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
        .withColumn("n_spelled", F.sum("n_jobs").over(Window.partitionBy("company")))
    )
    return per_source.groupBy(folded("company").alias("company_folded")).agg(
        _most_common_company("n_spelled").alias("display_name"),
        count_distinct("company").alias("n_spellings"),
        F.sum("n_jobs").alias("n_jobs"),
        count_distinct("source").alias("n_sources"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def group_company_aliases(
    jobs: DataFrame, min_typo_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return each stored company with the canonical name and job count of its alias group.

    Names are aliases if their normalized forms are equal or at edit distance 1. Matching is transitive.
    """
    companies = materialize(
        count_by(jobs, "company").withColumn("node", normalize_company("company"))
    )
    names = repartition_for_fanout(
        companies.select("node").where(length("node") >= min_typo_length), "node"
    ).distinct()
    components = group_by_shared_keys(_generate_typo_keys(names))
    # A name that normalizes to an empty string gets its own group. The '=' avoids collisions with normalized names.
    group_key = coalesce("group", nullif("node", lit("")), concat(lit("="), "company"))
    joined = lookup_join(companies, components, ["node"], "left")
    members = materialize(joined.select("company", "n_jobs", group_key.alias("group")))
    groups = members.groupBy("group").agg(
        _most_common_company("n_jobs").alias("group_name"),
        F.sum("n_jobs").alias("group_jobs"),
    )
    return lookup_join(members, with_size_stats(groups), ["group"]).select(
        "company", "n_jobs", "group_name", "group_jobs"
    )


def _generate_typo_keys(names: DataFrame) -> DataFrame:
    """Generate a blocking `key` for every way to substitute or insert one '?' wildcard in each name.

    Two names share a key exactly when they differ by one substitution, insertion or deletion, so
    typos are found by grouping, without pairwise comparisons.
    """
    name = col("node")
    prefix_length = col("cut")
    n_dropped = col("dropped")
    pattern = concat_ws(
        "?", left(name, prefix_length), substr(name, prefix_length + n_dropped + 1)
    )
    return (
        names.withColumn("dropped", explode(lit([0, 1])))
        .withColumn("cut", explode(sequence(lit(0), length(name) - n_dropped)))
        .select("node", pattern.alias("key"))
    )


def _most_common_company(count_column: str) -> Column:
    return min_by("company", struct(-col(count_column), "company"))
