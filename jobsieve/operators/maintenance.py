"""Store maintenance: merge, refresh, prune and audit.

Each change is atomic and idempotent: it publishes one new version, so a failure leaves either the old
store or the new one. On a write conflict, the change is retried against the latest version.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    lower,
    max_by,
    struct,
    when,
)

from jobsieve.functions.text import (
    normalize_whitespace,
    folded,
    job_hash_from_normalized,
)
from jobsieve.functions.times import truncate_to_seconds
from jobsieve.operators.cards import filter_complete_cards, with_links
from jobsieve.operators.joins import lookup_join, with_size_stats
from jobsieve.operators.vocabulary import match_vocabulary, build_vocabulary
from jobsieve.sources.lookups import filter_new_jobs
from jobsieve.sources.schemas import JOB_COLUMNS, validate_jobs_schema
from jobsieve.sources.scratch import materialize
from jobsieve.sources.store import JobStore, StoreError


def _with_retries(change: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    @wraps(change)
    def wrapper(store: JobStore, *args, **kwargs) -> DataFrame:
        return store.retrying(lambda: change(store, *args, **kwargs))

    return wrapper


@_with_retries
def merge_stores(store: JobStore, peer: DataFrame) -> DataFrame:
    """Upsert another installation's jobs into the store, keeping the earliest record of each job.

    Returns the merged store with each job's `action`: 'added' with a new id, 'replaced' by the
    peer's earlier record with its existing id, or 'kept'. Null timestamps sort last.
    """
    validate_jobs_schema(peer.schema)
    # Advance to the latest version: a merge based on a stale one would fail to commit and have to be recomputed.
    store.move_on()
    existing_jobs = store.read().select(
        "job_hash", "id", col("created_at").alias("own_time")
    )
    is_new = col("id").isNull()
    is_earlier = coalesce(
        col("created_at") < col("own_time"), col("created_at").isNotNull()
    )
    changes = materialize(
        peer.withColumnRenamed("id", "peer_id")
        .join(existing_jobs, "job_hash", "left")
        .where(is_new | is_earlier)
    )
    pending_insert = store.prepare_insert(
        changes.where(is_new).drop("id", "own_time"), ["peer_id"], count_on=changes
    )
    replacements = changes.where(~is_new).select(JOB_COLUMNS)
    stale_ids = with_size_stats(replacements.select("id"))
    store.rewrite(
        stale_ids,
        lambda jobs: jobs.join(stale_ids, "id", "left_anti").unionByName(replacements),
        pending_insert,
    )
    actions = changes.select(
        "job_hash", when(is_new, "added").otherwise("replaced").alias("action")
    )
    return (
        store.read()
        .join(actions, "job_hash", "left")
        .fillna("kept", "action")
        .select(*JOB_COLUMNS, "action")
    )


@_with_retries
def refresh_last_seen(
    store: JobStore, cards: DataFrame, boards: DataFrame
) -> DataFrame:
    """Advance each stored job's `updated_at` to when it was last seen, and set `link` to its latest non-null link.

    Returns the updated store with each job's `n_sightings`.
    """
    sightings = (
        filter_complete_cards(cards)
        .select("seq", "job_hash", "source", "href", "fetched_at")
        .distinct()
    )
    recency_key = when(col("link").isNotNull(), struct("fetched_at", "seq"))
    sighting_stats = materialize(
        with_links(sightings, boards)
        .groupBy("job_hash")
        .agg(
            count("*").alias("n_sightings"),
            truncate_to_seconds(F.max("fetched_at")).alias("last_seen"),
            max_by("link", recency_key).alias("last_link"),
        )
    )
    updates = {
        "link": coalesce("last_link", "link"),
        "updated_at": greatest("updated_at", "last_seen"),
    }
    is_current = struct(*updates) == struct(
        *(value.alias(name) for name, value in updates.items())
    )
    stale_ids = (
        store.read().join(sighting_stats, "job_hash").where(~is_current).select("id")
    )
    store.rewrite(
        stale_ids,
        lambda jobs: jobs.join(sighting_stats, "job_hash", "left").withColumns(updates),
    )
    jobs_with_counts = (
        store.read().join(sighting_stats, "job_hash", "left").fillna(0, "n_sightings")
    )
    return jobs_with_counts.select(*JOB_COLUMNS, "n_sightings")


@_with_retries
def refilter_store(store: JobStore, archive: JobStore, runs: DataFrame) -> DataFrame:
    """Move the jobs that match none of their source's current keywords to the archive.

    Jobs from a source without keywords are kept. Returns each job's `id`, `source`, `n_keywords` and
    `action` ('archived' or 'kept'). The archive is written first, so a failure cannot lose a job. It is
    also deduplicated: a job that is crawled and archived again keeps its original archived record.
    """
    jobs = store.read()
    keywords = build_vocabulary(runs, by=["source"])
    titles = jobs.select("id", "source", folded("title").alias("title_folded"))
    match_counts = (
        match_vocabulary(titles, keywords, ["source"])
        .groupBy("id")
        .agg(count("*").alias("n_matched"))
    )
    searched_sources = keywords.select(
        "source", lit(True).alias("is_searched")
    ).distinct()
    is_obsolete = col("is_searched").isNotNull() & col("n_matched").isNull()
    actions = materialize(
        lookup_join(jobs.select("id", "source"), searched_sources, ["source"], "left")
        .join(match_counts, "id", "left")
        .select(
            "id",
            "source",
            coalesce("n_matched", lit(0)).cast("int").alias("n_keywords"),
            when(is_obsolete, "archived").otherwise("kept").alias("action"),
        )
    )
    obsolete_ids = actions.where(col("action") == "archived").select("id")
    if not obsolete_ids.isEmpty():
        rejected_df = archive.append(jobs.join(obsolete_ids, "id", "left_semi")).where(
            col("outcome") != "stored"
        )
        if not filter_new_jobs(
            jobs.join(rejected_df, "id", "left_semi"), archive.read()
        ).isEmpty():
            raise StoreError(
                f"{archive.location} holds other jobs under these ids; is it another store's archive?"
            )
        store.rewrite(obsolete_ids, lambda df: df.join(obsolete_ids, "id", "left_anti"))
    return actions


def audit_store(jobs: DataFrame, boards: DataFrame) -> DataFrame:
    """Run data quality checks on stored jobs, returning one row per job `id` and violated rule (`problem`)."""
    validate_jobs_schema(jobs.schema)
    known_sources = boards.select("source", lit(True).alias("is_known"))
    clean_title = col("title_cleaned")
    clean_company = col("company_cleaned")
    has_link = coalesce(col("link") != "", lit(False))
    rules = {
        "stale_hash": col("job_hash") != col("true_hash"),
        "unclean_text": (col("title") != clean_title)
        | (col("company") != clean_company),
        "blank_text": (clean_title == "") | (clean_company == ""),
        "unknown_source": col("is_known").isNull(),
        "missing_link": ~has_link,
        "missing_time": col("created_at").isNull() | col("updated_at").isNull(),
        "changed_time": col("created_at") != col("updated_at"),
    }
    checked_df = materialize(
        lookup_join(jobs, known_sources, ["source"], "left")
        .withColumns(
            {
                "title_cleaned": normalize_whitespace("title"),
                "company_cleaned": normalize_whitespace("company"),
            }
        )
        .withColumn(
            "true_hash",
            job_hash_from_normalized(
                "source", lower(clean_title), lower(clean_company)
            ),
        )
        .select(
            "id", "true_hash", "link", _true_condition_names(rules).alias("problems")
        )
    )
    return (
        checked_df.select("id", explode("problems").alias("problem"))
        .unionByName(_find_duplicates(checked_df, "true_hash", "repeated_job"))
        .unionByName(
            _find_duplicates(checked_df.where(has_link), "link", "repeated_link")
        )
    )


def _true_condition_names(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _find_duplicates(jobs: DataFrame, column: str, problem: str) -> DataFrame:
    """Flag jobs that share a `column` value with a job of lower id. Joins on id because `column` may be skewed."""
    min_ids = jobs.groupBy(column).agg(F.min("id").alias("id"))
    return (
        jobs.select("id")
        .join(min_ids.select("id"), "id", "left_anti")
        .withColumn("problem", lit(problem))
    )
