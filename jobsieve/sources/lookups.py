"""Look up job hashes and ids in the store, without shuffling the store for a small batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobsieve.operators.joins import (
    estimate_size_bytes,
    can_broadcast,
    repartition_for_fanout,
)
from jobsieve.sources.scratch import materialize

MAX_IN_FILTER_HASHES = 1000
# At or above this fraction of the store, materializing a batch for lookup moves more data than the stored hashes.
BULK_LOAD_RATIO = 1 / 16

# A batch with up to this many bytes of hashes does not overload the tasks, even at the minimum bucket count.
_LIGHT_BATCH_BYTES = 256 << 20
_BYTES_PER_HASH = 32


def is_bulk_load(batch: DataFrame | int, stored_df: DataFrame) -> bool:
    """Return whether a batch (a DataFrame or a row count) is large enough to join directly with the stored hashes.

    Hashes barely compress, so counting the store is skipped if the batch's hashes reach its estimated size.
    """
    n_rows = batch if isinstance(batch, int) else batch.count()
    return (
        n_rows * _BYTES_PER_HASH >= estimate_size_bytes(stored_df)
        or n_rows >= BULK_LOAD_RATIO * stored_df.count()
    )


def filter_new_jobs(
    jobs: DataFrame, stored_df: DataFrame, count_on: DataFrame | int | None = None
) -> DataFrame:
    """Return the jobs whose `job_hash` is not in the store. `jobs` must already be deduplicated by `job_hash`.

    `count_on` is used to detect a bulk load. Pass a row count, or a DataFrame of similar size that is cheap to count.
    """
    stored_hashes = stored_df.select("job_hash")
    if not can_broadcast(stored_hashes) and (
        count_on is None or not is_bulk_load(count_on, stored_hashes)
    ):
        jobs = materialize(jobs)
        stored_hashes = lookup_by_hashes(stored_hashes, jobs)
    # An anti join would be pushed down below the hash computation, which would then run twice.
    flagged = jobs.join(
        stored_hashes.withColumn("_stored", lit(True)), "job_hash", "left"
    )
    return flagged.where(col("_stored").isNull()).drop("_stored")


def lookup_by_hashes(stored_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the stored rows matching `lookup_df`, a materialized table of known size with distinct hashes.

    A few hashes become an IN filter, which enables bucket pruning in a bucketed store. Larger sets are broadcast,
    and those too large to broadcast are shuffled to match the store's buckets. The store itself is shuffled only
    when the batch is larger than it, because one task per bucket would give too little parallelism.
    """
    lookup_df = lookup_df.select("job_hash")
    if can_broadcast(lookup_df):
        hash_values = [row.job_hash for row in lookup_df.take(MAX_IN_FILTER_HASHES + 1)]
        if len(hash_values) <= MAX_IN_FILTER_HASHES:
            stored_df = stored_df.where(col("job_hash").isin(hash_values))
    elif estimate_size_bytes(lookup_df) > max(
        estimate_size_bytes(stored_df.select("job_hash")), _LIGHT_BATCH_BYTES
    ):
        # Unlike a semi join, an inner join is not pushed down below the shuffle.
        return (
            repartition_for_fanout(stored_df, "job_hash")
            .join(lookup_df, "job_hash")
            .select(stored_df.columns)
        )
    return stored_df.join(lookup_df, "job_hash", "left_semi")


def flag_id_conflicts(jobs: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add `is_taken`, which is true if the job's `id` already exists in the store and null otherwise.

    For a large store, only ids within the incoming id range are scanned. A load whose ids follow the stored ones
    is therefore resolved from Parquet statistics, and a small load is broadcast.
    """
    stored_ids = stored_df.select("id")
    if not can_broadcast(stored_ids):
        jobs = materialize(jobs)
        bounds = map(lit, jobs.agg(F.min("id"), F.max("id")).first())
        stored_ids = stored_ids.where(col("id").between(*bounds)).join(
            jobs.select("id"), "id", "left_semi"
        )
    return jobs.join(stored_ids.withColumn("is_taken", lit(True)), "id", "left")
