"""Transform raw cards into jobs: cleaning, keyword filtering and deduplication against the store.

A raw card has `source`, `title_raw`, `company_raw` and `error`. The input may contain duplicate
deliveries. Functions that add columns preserve those duplicates. Only functions that count or list
cards deduplicate, and they do so after narrowing the rows to what they need.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    lit,
    lower,
    min_by,
    size,
    unhex,
    when,
)

from jobsieve.functions.keywords import matches_any, matching_keywords, usable_keywords
from jobsieve.functions.links import absolute_link
from jobsieve.functions.text import (
    WHITE_SPACE_CLASS,
    normalize_whitespace,
    job_hash_from_normalized,
    hash_to_binary,
)
from jobsieve.operators.joins import can_broadcast, lookup_join
from jobsieve.operators.ordering import first_per_group, top_rows
from jobsieve.sources.lookups import is_bulk_load, filter_new_jobs, lookup_by_hashes
from jobsieve.sources.scratch import materialize

# Placeholders for a missing title and a missing company. A card with either value is incomplete.
MISSING_TITLE = "Não encontrado"
MISSING_COMPANY = "Não informado"


class HashedCards(NamedTuple):
    """The `seq` and `job_hash` of complete cards, with their row count."""

    rows: DataFrame
    count: int


def is_complete() -> Column:
    """Check that a raw card has no error and has a title and a company. Empty strings count as present."""
    has_fields = _is_present("title_raw", MISSING_TITLE) & _is_present(
        "company_raw", MISSING_COMPANY
    )
    return col("error").isNull() & has_fields


def with_job_identity(cards: DataFrame) -> DataFrame:
    """Add the cleaned `title` and `company`, their lowercase `_folded` forms, and the `job_hash`."""
    return (
        cards.withColumns(
            {
                "title": normalize_whitespace(
                    coalesce("title_raw", lit(MISSING_TITLE))
                ),
                "company": normalize_whitespace(
                    coalesce("company_raw", lit(MISSING_COMPANY))
                ),
            }
        )
        .withColumns(
            {"title_folded": lower("title"), "company_folded": lower("company")}
        )
        .withColumn(
            "job_hash",
            job_hash_from_normalized("source", "title_folded", "company_folded"),
        )
    )


def filter_complete_cards(cards: DataFrame) -> DataFrame:
    """Return the complete cards, with the columns added by `with_job_identity`."""
    return with_job_identity(cards.where(is_complete()))


def with_links(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Replace `href` with `link`, the posting's absolute URL. It is null for an unknown source."""
    joined = lookup_join(cards, boards.select("source", "base_url"), ["source"], "left")
    return joined.withColumn("link", absolute_link(col("base_url"), col("href"))).drop(
        "base_url", "href"
    )


def with_run_keywords(
    cards: DataFrame, runs: DataFrame, count_on: DataFrame | None = None
) -> DataFrame:
    """Add `keywords`, the distinct usable keywords of each card's run. Null for an unknown run."""
    run_keywords = runs.select(
        "run_id", array_distinct(usable_keywords("keywords")).alias("keywords")
    )
    return lookup_join(cards, run_keywords, ["run_id"], "left", count_on)


def classify_cards(
    cards: DataFrame, runs: DataFrame, *columns: str, count_on: DataFrame | None = None
) -> DataFrame:
    """Return the given columns (raw or from `with_job_identity`) and each card's `screen` status.

    The status is the first that applies of 'error', 'skipped' (incomplete) and 'filtered' (the title
    matches no keyword of its run). Otherwise it is 'candidate': a job to insert unless already stored.
    """
    invalid_status = when(col("error").isNotNull(), "error").when(
        ~is_complete(), "skipped"
    )
    required_columns = dict.fromkeys([*columns, "run_id", "title_folded"])
    joined = with_run_keywords(
        with_job_identity(cards).select(
            *required_columns, invalid_status.alias("screen")
        ),
        runs,
        count_on,
    )
    keyword_status = when(
        matches_any(col("title_folded"), col("keywords")), "candidate"
    ).otherwise("filtered")
    return joined.select(*columns, coalesce("screen", keyword_status).alias("screen"))


def has_screen_status(status: str) -> Column:
    return col("screen") == status


def clean_cards(cards: DataFrame, boards: DataFrame) -> DataFrame:
    """Return each card with cleaned text or placeholders, its link, and its hash if it is complete."""
    cleaned = with_job_identity(cards).select(
        "seq",
        "source",
        "title",
        "company",
        "href",
        is_complete().alias("is_complete"),
        when(is_complete(), col("job_hash")).alias("job_hash"),
    )
    cards_with_links = with_links(cleaned, boards)
    return cards_with_links.select(
        "seq", "title", "company", "link", "is_complete", "job_hash"
    ).distinct()


def filter_keywords(cards: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the complete cards whose title matches a keyword of their run, with the matched keywords."""
    joined = with_run_keywords(
        filter_complete_cards(cards).select("seq", "run_id", "title", "title_folded"),
        runs,
    )
    matches = matching_keywords(col("title_folded"), col("keywords"))
    # Wrap, filter and explode the array to drop non-matching cards without evaluating the match twice.
    non_empty_matches = explode(
        F.filter(array(matches), lambda keywords: size(keywords) > 0)
    )
    return joined.select(
        "seq", "run_id", "title", non_empty_matches.alias("matched")
    ).distinct()


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Return each job's first complete card, keeping that card's spelling and href, and the job's card count."""
    distinct_cards = (
        filter_complete_cards(cards)
        .select("job_hash", "seq", "source", "title", "company", "href")
        .distinct()
    )
    first_cards = first_per_group(
        distinct_cards, "job_hash", ["seq"], F.count("*").alias("n_cards")
    )
    return first_cards.select(*distinct_cards.columns, "n_cards")


def hash_cards(cards: DataFrame) -> HashedCards:
    """Clean, hash and count raw cards once, for reuse in lookups against several stores or versions."""
    observation = Observation()
    rows = materialize(
        _select_job_hashes(cards).observe(observation, F.count("*").alias("n_cards"))
    )
    return HashedCards(rows, observation.get["n_cards"])


def find_in_store(cards: DataFrame | HashedCards, stored_jobs: DataFrame) -> DataFrame:
    """For each complete card, return whether its job is already stored and, if so, the job id."""
    card_hashes, count_on = (
        cards if isinstance(cards, HashedCards) else (_select_job_hashes(cards), cards)
    )
    job_ids = stored_jobs.select("job_hash", col("id").alias("job_id"))
    if not can_broadcast(job_ids) and not is_bulk_load(count_on, job_ids):
        # Look up each distinct hash once, so a job that appears on many cards does not skew its bucket.
        card_hashes = materialize(card_hashes)
        job_ids = materialize(
            lookup_by_hashes(
                job_ids, materialize(card_hashes.select("job_hash").distinct())
            )
        )
    binary_hashes = card_hashes.withColumn("job_hash", unhex("job_hash"))
    joined = lookup_join(
        binary_hashes,
        job_ids.withColumn("job_hash", hash_to_binary("job_hash")),
        ["job_hash"],
        "left",
        distinct=True,
    )
    hex_hash = lower(F.hex("job_hash")).alias("job_hash")
    return joined.select(
        "seq", hex_hash, col("job_id").isNotNull().alias("is_stored"), "job_id"
    )


def card_outcomes(
    cards: DataFrame, runs: DataFrame, stored_jobs: DataFrame
) -> DataFrame:
    """Return each card's dry-run ingest outcome: 'error', 'skipped', 'filtered', 'duplicate' or 'saved'."""
    classified = materialize(
        classify_cards(cards, runs, "seq", "run_id", "job_hash")
        .withColumn("job_hash", when(has_screen_status("candidate"), col("job_hash")))
        .distinct()
    )
    first_cards = (
        classified.where(has_screen_status("candidate"))
        .groupBy("job_hash")
        .agg(F.min("seq").alias("seq"))
    )
    # Join back on `seq` rather than `job_hash` to avoid skew, since one job may appear on many cards.
    saved = filter_new_jobs(first_cards, stored_jobs).select(
        "seq", lit("saved").alias("saved")
    )
    outcome = coalesce(
        "saved", when(has_screen_status("candidate"), "duplicate"), "screen"
    )
    return classified.join(saved, "seq", "left").select(
        "seq", "run_id", outcome.alias("outcome"), "job_hash"
    )


def top_hiring_companies(
    cards: DataFrame, runs: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the companies with the most distinct jobs that pass the filter, as spelled on each job's first card."""
    candidates = classify_cards(cards, runs, "job_hash", "seq", "company").where(
        has_screen_status("candidate")
    )
    jobs = candidates.groupBy("job_hash").agg(min_by("company", "seq").alias("company"))
    job_counts = jobs.groupBy("company").agg(F.count("*").alias("n_jobs"))
    return top_rows(job_counts, [desc("n_jobs"), "company"], limit)


def _select_job_hashes(cards: DataFrame) -> DataFrame:
    return filter_complete_cards(cards).select("seq", "job_hash")


def _is_present(column: str, placeholder: str) -> Column:
    """Check that a raw text column is not null and, after whitespace normalization, is not the placeholder."""
    words = placeholder.split()
    whitespace = WHITE_SPACE_CLASS
    placeholder_pattern = (
        rf"\A{whitespace}*" + f"{whitespace}+".join(words) + rf"{whitespace}*\z"
    )
    return col(column).isNotNull() & ~(
        col(column).contains(words[-1]) & col(column).rlike(placeholder_pattern)
    )
