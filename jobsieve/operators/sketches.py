"""Approximate analytics using probabilistic sketches that stay compact as the crawl grows."""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    shiftright,
    xxhash64,
)

from jobsieve.functions.bits import bit_mask
from jobsieve.functions.times import local_week_start
from jobsieve.operators.cards import filter_complete_cards
from jobsieve.operators.postings import listing_periods
from jobsieve.sources.files import Location

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A split-block Bloom filter (Putze, Sanders and Singler, 2007): a job sets one bit in each word of
# one block. At 12 bits per job, the false positive rate is 0.4% and each job takes 1.7 bytes on disk.
FILTER_BITS_PER_JOB = 12
_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_BLOOM_WORD_COLUMNS)
_SPARE_BLOCKS = 512
_BLOCKS_PER_FILE = 2_000_000


def write_weekly_sketches(cards: DataFrame, path: str) -> None:
    """Write the card count and HyperLogLog sketches of jobs and companies per board and UTC week."""
    observations = filter_complete_cards(cards).select(
        "seq",
        "source",
        local_week_start("fetched_at").alias("week_start"),
        # Hashes are cheaper to shuffle, and ensure an empty company is counted (the sketch skips empty strings).
        xxhash64("job_hash").alias("job"),
        xxhash64("company_folded").alias("company"),
    )
    weekly_groups = observations.distinct().groupBy("source", "week_start")
    weekly_groups.agg(
        count("*").alias("n_cards"),
        hll_sketch_agg("job", DISTINCT_SKETCH_BITS).alias("jobs"),
        hll_sketch_agg("company", DISTINCT_SKETCH_BITS).alias("companies"),
    ).write.parquet(path)


def estimate_distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct jobs and companies per week and over 'all' weeks, using only the saved weekly sketches."""
    schema = (
        "source string, week_start date, n_cards bigint, jobs binary, companies binary"
    )
    period = explode(array(col("week_start").cast("string"), lit("all")))
    period_groups = (
        spark.read.schema(schema)
        .parquet(path)
        .withColumn("period", period)
        .groupBy("source", "period")
    )
    return period_groups.agg(
        F.sum("n_cards").alias("n_cards"),
        hll_sketch_estimate(hll_union_agg("jobs")).alias("approx_jobs"),
        hll_sketch_estimate(hll_union_agg("companies")).alias("approx_companies"),
    )


def estimate_frequent_companies(
    cards: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the companies on at least `min_share` of a board's cards, using a frequent-items sketch.

    The count error is less than half of `tolerance` times the board's card count, so no company at
    `min_share` is missed, and none more than `tolerance` below it is reported.
    """
    top_k = math.ceil(1 / (min_share - tolerance))
    # The sketch's error is at most 3.5 / n_tracked of all cards.
    n_tracked = math.ceil(8 / tolerance)
    observations = (
        filter_complete_cards(cards)
        .select("seq", "source", "company_folded")
        .distinct()
    )
    top_companies = call_function(
        "approx_top_k", col("company_folded"), lit(top_k), lit(n_tracked)
    )
    board_stats = observations.groupBy("source").agg(
        top_companies.alias("leaders"), count("*").alias("source_cards")
    )
    companies = board_stats.select(
        "source",
        inline("leaders").alias("company_folded", "approx_cards"),
        "source_cards",
    )
    return companies.where(
        col("approx_cards") >= (min_share - tolerance / 2) * col("source_cards")
    )


def estimate_listing_durations(
    cards: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the seconds between a job's first and last observation, per board."""
    seconds = expr("(unix_micros(last_seen) - unix_micros(first_seen)) div 1000000")
    durations = percentile_approx(
        seconds, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    board_stats = (
        listing_periods(cards)
        .groupBy("source")
        .agg(count("*").alias("n_jobs"), durations.alias("durations"))
    )
    exploded_percentiles = explode(
        map_from_arrays(lit(list(percentiles)), "durations")
    ).alias("percentile", "duration_seconds")
    return board_stats.select("source", "n_jobs", exploded_percentiles).select(
        "source", "percentile", "n_jobs", "duration_seconds"
    )


def write_bloom_filter(jobs: DataFrame, path: str) -> None:
    """Write a Bloom filter of the stored hashes, for crawlers that have no access to the store.

    The filter is a table of blocks, built by aggregation and probed by a join, so it does not need
    to fit in memory on a single machine.
    """
    root = Location(jobs.sparkSession, path)
    n_blocks = jobs.count() * FILTER_BITS_PER_JOB // _BLOCK_BITS + _SPARE_BLOCKS
    word_aggregates = [
        bit_or(mask).alias(word)
        for word, mask in zip(_BLOOM_WORD_COLUMNS, _bloom_bit_masks())
    ]
    blocks = jobs.groupBy(_bloom_block_index(n_blocks)).agg(*word_aggregates)
    blocks.repartition(math.ceil(n_blocks / _BLOCKS_PER_FILE), "block").write.parquet(
        (root / "blocks").path
    )
    (root / "filter.json").write_text(json.dumps({"n_blocks": n_blocks}))


def probe_bloom_filter(jobs: DataFrame, path: str) -> DataFrame:
    """Add a `maybe_stored` flag to rows that are unique by `job_hash`. False means the job is definitely new."""
    root = Location(jobs.sparkSession, path)
    n_blocks = json.loads((root / "filter.json").read_text())["n_blocks"]
    schema = ", ".join(f"{name} bigint" for name in ["block", *_BLOOM_WORD_COLUMNS])
    blocks = jobs.sparkSession.read.schema(schema).parquet((root / "blocks").path)
    all_bits_set = least(
        *(
            col(word).bitwiseAND(mask) != 0
            for word, mask in zip(_BLOOM_WORD_COLUMNS, _bloom_bit_masks())
        )
    )
    joined = jobs.select("*", _bloom_block_index(n_blocks)).join(
        blocks, "block", "left"
    )
    return joined.select(
        *jobs.columns, coalesce(all_bits_set, lit(False)).alias("maybe_stored")
    )


def _bloom_block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("job_hash"), lit(n_blocks)).alias("block")


def _bloom_bit_masks() -> list[Column]:
    """Return a single-bit mask for each word of a block, each selected by six bits of a second hash."""
    secondary_hash = xxhash64("job_hash", lit("bits"))
    return [
        bit_mask(shiftright(secondary_hash, 6 * index))
        for index in range(len(_BLOOM_WORD_COLUMNS))
    ]
