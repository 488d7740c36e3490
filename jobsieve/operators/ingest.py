"""Ingest jobs into the store from result pages, raw cards or direct submissions.

Ingestion is idempotent: the stored job hashes are the only deduplication state, so rerunning after a
failure or on the same input never inserts a job twice. Concurrent writers are supported: if two find
the same job, one saves it and the other counts it as a duplicate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, when

from jobsieve.functions.keywords import usable_keywords
from jobsieve.functions.markup import CardLayout
from jobsieve.functions.text import job_hash
from jobsieve.functions.times import truncate_to_seconds
from jobsieve.operators.cards import classify_cards, has_screen_status, with_links
from jobsieve.operators.extraction import (
    JOB_CARD_LAYOUT,
    explode_page_cards,
    materialize_parsed,
)
from jobsieve.operators.ordering import with_running_total
from jobsieve.sources.inserts import PendingInsert
from jobsieve.sources.store import JobStore

# Key columns of a card. They also define the crawl order, which decides which occurrence of a job is stored.
CARD_ORDER = ["seq"]
PAGE_CARD_ORDER = ["run_id", "page_id", "card_no"]

_JOB_COLUMNS = ["title", "company", "href", "job_hash", "fetched_at"]
_CARD_COLUMNS = ["source", *_JOB_COLUMNS]


@dataclass(frozen=True)
class IngestResult:
    """The classified cards and saved jobs of a committed ingest, used to build its reports."""

    stored_before: DataFrame
    screened: DataFrame
    saved: DataFrame
    card_key: Sequence[str]

    def counters(self, group_column: str) -> DataFrame:
        """Return the `saved`, `duplicates`, `errors` and `filtered` card counts by 'run_id' or 'source'."""
        cards = self.screened.select(
            *dict.fromkeys([*self.card_key, group_column]), "screen"
        ).distinct()
        statuses = cards.select(group_column, "screen").unionByName(
            self.saved.select(group_column, lit("saved").alias("screen"))
        )
        n_saved = count_if(has_screen_status("saved"))
        return statuses.groupBy(group_column).agg(
            n_saved.alias("saved"),
            (count_if(has_screen_status("candidate")) - n_saved).alias("duplicates"),
            count_if(has_screen_status("error")).alias("errors"),
            count_if(has_screen_status("filtered")).alias("filtered"),
        )

    def run_report(self, runs: DataFrame) -> DataFrame:
        """Return each run's `counters` and `total`, its source's cumulative job count in `run_id` order.

        A failed page counts as one error. A run without keywords searches nothing, so all five metrics are zero.
        """
        report = self._run_totals(runs).join(self.counters("run_id"), "run_id", "left")
        return report.select(
            "run_id",
            *(
                coalesce(when(col("has_keywords"), col(name)), lit(0)).alias(name)
                for name in ("saved", "duplicates", "errors", "filtered", "total")
            ),
        )

    def _run_totals(self, runs: DataFrame) -> DataFrame:
        """Compute the running total of jobs in each run's source, as of that run.

        A job counts toward its card's source, which may differ from its run's, so job counts and runs are unioned
        into one sequence per source. Nulls sort first, putting existing jobs before all runs and new jobs just before their run.
        """
        existing_counts = self.stored_before.groupBy("source").agg(
            count("*").alias("growth")
        )
        added_counts = self.saved.groupBy("source", "run_id").agg(
            count("*").alias("growth")
        )
        has_keywords = size(usable_keywords("keywords")) > 0
        run_markers = runs.select(
            "source",
            "run_id",
            has_keywords.alias("has_keywords"),
            lit(0).alias("growth"),
        )
        events = run_markers.unionByName(
            added_counts, allowMissingColumns=True
        ).unionByName(existing_counts, allowMissingColumns=True)
        totals = with_running_total(
            events, ["source"], ["run_id", "has_keywords"], "growth", "total"
        )
        return totals.where(col("has_keywords").isNotNull()).select(
            "run_id", "has_keywords", "total"
        )


@dataclass(frozen=True)
class PendingIngest:
    """An uncommitted ingest whose cards have been classified and whose new jobs have been identified."""

    screened: DataFrame
    insert: PendingInsert
    card_key: Sequence[str]

    def commit(self) -> IngestResult:
        """Insert the jobs that are still new. Only those count as saved, even with concurrent writers."""
        saved_jobs = self.insert.commit()
        return IngestResult(
            self.insert.stored_before, self.screened, saved_jobs, self.card_key
        )


def save_cards(
    store: JobStore, cards: DataFrame, runs: DataFrame, boards: DataFrame
) -> DataFrame:
    """Insert and return the new jobs from the cards that pass their run's keyword filter."""
    return _prepare_candidates(
        store, _classify_raw_cards(cards, runs), boards, CARD_ORDER
    ).commit()


def prepare_card_ingest(
    store: JobStore, cards: DataFrame, runs: DataFrame, boards: DataFrame
) -> PendingIngest:
    """Run every step of `ingest_cards` except the commit, leaving the store unchanged."""
    return _prepare_ingest(store, _classify_raw_cards(cards, runs), boards, CARD_ORDER)


def ingest_cards(
    store: JobStore, cards: DataFrame, runs: DataFrame, boards: DataFrame
) -> IngestResult:
    """Insert new jobs like `save_cards`, at the extra cost of materializing each card's status for reporting."""
    return prepare_card_ingest(store, cards, runs, boards).commit()


def save_pages(
    store: JobStore,
    pages: DataFrame,
    runs: DataFrame,
    boards: DataFrame,
    layout: CardLayout = JOB_CARD_LAYOUT,
) -> DataFrame:
    """Parse captured result pages and save their cards like `save_cards`."""
    candidates = _classify_page_cards(pages, runs, layout).where(
        has_screen_status("candidate")
    )
    return _prepare_candidates(
        store, materialize_parsed(candidates, store.spark), boards, PAGE_CARD_ORDER
    ).commit()


def ingest_pages(
    store: JobStore,
    pages: DataFrame,
    runs: DataFrame,
    boards: DataFrame,
    layout: CardLayout = JOB_CARD_LAYOUT,
) -> IngestResult:
    """Parse each captured result page once and ingest its cards like `ingest_cards`."""
    return _prepare_ingest(
        store, _classify_page_cards(pages, runs, layout), boards, PAGE_CARD_ORDER
    ).commit()


def insert_jobs(
    store: JobStore,
    submissions: DataFrame,
    key: str = "submission_id",
    time: str = "submitted_at",
) -> DataFrame:
    """Insert submitted jobs as is, without cleaning or keyword filtering.

    Returns each request's key, `source`, `outcome`, `job_hash` and, if it was saved, `id`. The
    outcome is 'error' for a null source, title or company, otherwise 'duplicate' or 'saved'.
    """
    saved_ids = (
        prepare_submissions(store, submissions, key, time).commit().select(key, "id")
    )
    valid_hash = when(is_valid_submission(), job_hash("source", "title", "company"))
    requests = submissions.select(
        key, "source", valid_hash.alias("job_hash")
    ).distinct()
    outcome = (
        when(col("job_hash").isNull(), "error")
        .when(col("id").isNull(), "duplicate")
        .otherwise("saved")
    )
    return requests.join(saved_ids, key, "left").select(
        key, "source", outcome.alias("outcome"), "job_hash", "id"
    )


def is_valid_submission() -> Column:
    """Return whether the three fields that identify a job are non-null. Empty strings are valid."""
    return (
        col("source").isNotNull()
        & col("title").isNotNull()
        & col("company").isNotNull()
    )


def prepare_submissions(
    store: JobStore,
    submissions: DataFrame,
    key: str = "submission_id",
    time: str = "submitted_at",
) -> PendingInsert:
    """Prepare an insert of the new jobs among valid submissions, with ids in `key` order and timestamps from `time`."""
    candidates = submissions.where(is_valid_submission()).select(
        key,
        "source",
        "title",
        "company",
        "link",
        time,
        job_hash("source", "title", "company").alias("job_hash"),
    )
    return store.prepare_insert(
        with_insert_timestamps(candidates, time), [key], count_on=submissions
    )


def with_insert_timestamps(jobs: DataFrame, time: Column | str) -> DataFrame:
    """Add `created_at` and `updated_at`, both set to `time` truncated to whole seconds."""
    return jobs.withColumns(
        dict.fromkeys(["created_at", "updated_at"], truncate_to_seconds(time))
    )


def _classify_raw_cards(cards: DataFrame, runs: DataFrame) -> DataFrame:
    return classify_cards(cards, runs, *CARD_ORDER, "run_id", *_CARD_COLUMNS)


def _classify_page_cards(
    pages: DataFrame, runs: DataFrame, layout: CardLayout
) -> DataFrame:
    return classify_cards(
        explode_page_cards(pages, layout),
        runs,
        *PAGE_CARD_ORDER,
        *_CARD_COLUMNS,
        count_on=pages,
    )


def _prepare_ingest(
    store: JobStore, classified_df: DataFrame, boards: DataFrame, key: Sequence[str]
) -> PendingIngest:
    """Materialize the cards and prepare the insert. Non-candidates are only counted, so their job columns are nulled."""
    masked_df = classified_df.withColumns(
        {name: when(has_screen_status("candidate"), col(name)) for name in _JOB_COLUMNS}
    )
    observation = Observation()
    observed_df = masked_df.observe(
        observation, count_if(has_screen_status("candidate")).alias("n_candidates")
    )
    classified_df = materialize_parsed(observed_df, store.spark)
    return PendingIngest(
        classified_df,
        _prepare_candidates(
            store, classified_df, boards, key, observation.get["n_candidates"]
        ),
        key,
    )


def _prepare_candidates(
    store: JobStore,
    classified_df: DataFrame,
    boards: DataFrame,
    order_by: Sequence[str],
    n_candidates: int | None = None,
) -> PendingInsert:
    candidates = with_links(classified_df.where(has_screen_status("candidate")), boards)
    candidate_jobs = with_insert_timestamps(candidates, "fetched_at").drop(
        "screen", "fetched_at"
    )
    return store.prepare_insert(candidate_jobs, order_by, n_candidates)
