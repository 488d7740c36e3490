"""Constraints on the jobs table: required columns are not null, and `id` and `job_hash` are unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from jobsieve.sources.lookups import filter_new_jobs, flag_id_conflicts
from jobsieve.sources.schemas import JOB_COLUMNS
from jobsieve.sources.scratch import materialize

REQUIRED_TEXT_COLUMNS = ["source", "title", "company", "job_hash"]


def has_required_fields() -> Column:
    """Return whether source, title, company and hash are all non-null. Empty strings are allowed."""
    return size(array_compact(array(*REQUIRED_TEXT_COLUMNS))) == len(
        REQUIRED_TEXT_COLUMNS
    )


def preserves_key_constraints(updated_df: DataFrame, original_df: DataFrame) -> bool:
    """Check that each updated row matches a distinct original row on id, hash and required-field completeness."""
    updated_keys, original_keys = (
        df.select("id", xxhash64("job_hash"), has_required_fields())
        for df in (updated_df, original_df)
    )
    return updated_keys.exceptAll(original_keys).isEmpty()


def apply_insert_constraints(
    incoming_df: DataFrame, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming rows that can be inserted, and the incoming row count (`n_rows`) per `id` and `outcome`.

    Rows are evaluated in ascending id order. The outcome is the first of 'null_field', 'id_taken' and 'hash_taken'
    that applies, otherwise 'stored'. A rejected row never blocks a later one. If different rows share an id, only
    the smallest is considered for insertion.
    """
    grouped_by_id = incoming_df.groupBy(
        "id", (col("id").isNotNull() & has_required_fields()).alias("is_whole")
    )
    deduped_by_id = grouped_by_id.agg(
        F.min(struct(*JOB_COLUMNS)).alias("job"), count("*").alias("n_rows")
    )
    flagged = materialize(flag_id_conflicts(deduped_by_id, stored_df))
    candidates = flagged.where(col("is_whole") & col("is_taken").isNull())
    deduped_by_hash = candidates.groupBy("job.job_hash").agg(F.min("job").alias("job"))
    accepted = materialize(filter_new_jobs(deduped_by_hash, stored_df).select("job.*"))
    accepted_counts = accepted.select(
        "id", lit(True).alias("is_whole"), lit(1).cast("long").alias("n_stored")
    )
    has_id_conflict = col("is_taken") | col("n_stored").isNotNull()
    reason = (
        when(~col("is_whole"), "null_field")
        .when(has_id_conflict, "id_taken")
        .otherwise("hash_taken")
    )
    rejected_counts = flagged.join(accepted_counts, ["id", "is_whole"], "left").select(
        "id",
        reason.alias("outcome"),
        (col("n_rows") - zeroifnull("n_stored")).alias("n_rows"),
    )
    return accepted, rejected_counts.where(col("n_rows") > 0).union(
        accepted_counts.select("id", lit("stored"), "n_stored")
    )
