"""Streaming monitors for a running crawl.

Each `watch_` function defines a streaming job, and the function after it reads the job's current result
from the same location. Streaming state is used for deduplication; the aggregates are stored in a table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, size, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from jobsieve.functions.keywords import usable_keywords
from jobsieve.functions.times import HOUR_SECONDS, period_start
from jobsieve.operators.cards import filter_complete_cards
from jobsieve.operators.extraction import has_http_error, page_failed
from jobsieve.operators.requests import pages_per_keyword
from jobsieve.streaming.batch_log import AggregateSpec

# Session gap: a job not seen for this long is considered delisted, and its next sighting starts a new spell.
SPELL_GAP_SECONDS = 168 * HOUR_SECONDS

_HOURLY_ERRORS_SPEC = AggregateSpec(
    "source string, hour_start timestamp, n_pages long, n_transport_errors long, n_http_errors long",
    {"n_pages": F.sum, "n_transport_errors": F.sum, "n_http_errors": F.sum},
)
_RUN_PROGRESS_SPEC = AggregateSpec(
    "run_id long, n_planned long, n_fetched long, n_failed long, last_fetched_at timestamp",
    {
        "n_planned": F.max,
        "n_fetched": F.sum,
        "n_failed": F.sum,
        "last_fetched_at": F.max,
    },
)
_SIGHTING_SLOTS_SPEC = AggregateSpec(
    "job_hash string, slot timestamp, first_seen timestamp, last_seen timestamp, n_cards long",
    {"first_seen": F.min, "last_seen": F.max, "n_cards": F.sum},
)


def watch_fetch_errors(pages: DataFrame, location: str) -> DataStreamWriter:
    """Count pages and fetch errors per board and fetch hour."""
    is_transport_error = col("error").isNotNull()
    page_metrics = pages.select(
        "page_id",
        "source",
        period_start("fetched_at", HOUR_SECONDS).alias("hour_start"),
        _indicator(lit(True)).alias("n_pages"),
        _indicator(is_transport_error).alias("n_transport_errors"),
        _indicator(~is_transport_error & has_http_error()).alias("n_http_errors"),
    )
    return _HOURLY_ERRORS_SPEC.follow(
        page_metrics.dropDuplicates(["page_id"]).drop("page_id"), location
    )


def fetch_errors(spark: SparkSession, location: str) -> DataFrame:
    """Return the page count, transport and HTTP error counts, and error rate per board and UTC hour."""
    error_rate = (col("n_transport_errors") + col("n_http_errors")) / col("n_pages")
    return _HOURLY_ERRORS_SPEC.current(spark, location).withColumn(
        "error_rate", error_rate
    )


def watch_run_progress(
    runs: DataFrame, pages: DataFrame, location: str
) -> DataStreamWriter:
    """Track the progress of each run from the run and page streams, regardless of arrival order.

    A stream-stream join would keep every page in state indefinitely and skew a large run into one task.
    Instead, both streams are unioned into per-run events, which are deduplicated and aggregated.
    """
    n_planned = size(usable_keywords("keywords")).cast("long") * pages_per_keyword()
    run_events = runs.select("run_id", n_planned.alias("n_planned"))
    request_events = pages.select("run_id", "keyword_index", "page")
    fetch_events = pages.select(
        "run_id", "page_id", page_failed().alias("failed"), "fetched_at"
    )
    events = (
        run_events.unionByName(request_events, allowMissingColumns=True)
        .unionByName(fetch_events, allowMissingColumns=True)
        .dropDuplicates(["run_id", "keyword_index", "page", "page_id"])
        .select(
            "run_id",
            "n_planned",
            _indicator(col("keyword_index").isNotNull()).alias("n_fetched"),
            _indicator(col("failed")).alias("n_failed"),
            col("fetched_at").alias("last_fetched_at"),
        )
    )
    return _RUN_PROGRESS_SPEC.follow(events, location)


def run_progress(spark: SparkSession, location: str) -> DataFrame:
    """Return planned and fetched request counts and a `finished` flag for each known run that has pages."""
    started_runs = _RUN_PROGRESS_SPEC.current(spark, location).where(
        col("n_planned").isNotNull() & (col("n_fetched") > 0)
    )
    return started_runs.withColumn("finished", col("n_fetched") >= col("n_planned"))


def watch_listing_spells(cards: DataFrame, location: str) -> DataStreamWriter:
    """Aggregate each job's sightings into tumbling windows (slots) as long as the spell gap.

    Two sightings in one slot always belong to the same spell, so no information is lost. Unlike session
    windows, slots allow partial aggregation before the shuffle, and a late card updates only its own slot.
    """
    sightings = (
        filter_complete_cards(cards)
        .select("seq", "job_hash", "fetched_at")
        .dropDuplicates(["seq"])
        .select(
            "job_hash",
            period_start("fetched_at", SPELL_GAP_SECONDS).alias("slot"),
            col("fetched_at").alias("first_seen"),
            col("fetched_at").alias("last_seen"),
            _indicator(lit(True)).alias("n_cards"),
        )
    )
    return _SIGHTING_SLOTS_SPEC.follow(sightings, location)


def listing_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return the periods during which each job was continuously listed, including ongoing ones."""
    job_window = Window.partitionBy("job_hash").orderBy("slot")
    gap_micros = unix_micros("first_seen") - unix_micros(
        lag("last_seen").over(job_window)
    )
    return (
        _SIGHTING_SLOTS_SPEC.current(spark, location)
        .withColumn("starts_spell", gap_micros >= SPELL_GAP_SECONDS * 1_000_000)
        .withColumn("spell", count_if("starts_spell").over(job_window))
        .groupBy("job_hash", "spell")
        .agg(
            *(
                agg_func(column).alias(column)
                for column, agg_func in _SIGHTING_SLOTS_SPEC.merges.items()
            )
        )
        .drop("spell")
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0).cast("long")
