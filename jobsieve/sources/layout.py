"""On-disk layout of a batch of stored jobs, designed for Spark's native partitioning and bucketing.

    <batch>/source_group=<g>/month=<yyyymm>/*.parquet

In a bucketed store, each partition has one sorted file per `job_hash` bucket. Queries on a source or time range
benefit from partition pruning, a single-hash lookup reads only its bucket, and a join on the hash does not
shuffle the store. Sources are hashed into a fixed number of groups because they can be arbitrary strings.
An unbucketed store writes each batch to a single partition for mixed sources and months. In both layouts,
Parquet Bloom filters on `job_hash` let a lookup of a few hashes skip the row groups that do not contain them.
"""

import uuid
from collections.abc import Sequence
from datetime import datetime
from hashlib import md5
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)

from jobsieve.functions.sql_text import string_literal
from jobsieve.functions.times import local_date, instant
from jobsieve.sources.files import Location
from jobsieve.sources.schemas import (
    JOB_COLUMNS,
    JOBS_SCHEMA,
    create_empty_df,
    validate_jobs_schema,
)

JOBS_PER_BUCKET = 1 << 22
MIN_BUCKETS = 4
MAX_BUCKETS = 1 << 16

MIXED_PARTITION_VALUE = -1
UNDATED_MONTH = 0
MIXED_PARTITION_PATH = (
    f"source_group={MIXED_PARTITION_VALUE}/month={MIXED_PARTITION_VALUE}"
)
SOURCE_GROUP_EXPR = "CAST(crc32({}) % 256 AS INT)"
# Identifies the file a row was read from, independent of the store's location. The key starts with the batch name.
FILE_KEY_EXPR = """CASE
    WHEN contains(_metadata.file_path, '/source_group=') THEN substring_index(_metadata.file_path, '/', -4)
    WHEN contains(_metadata.file_name, '%') THEN url_decode(replace(_metadata.file_name, '+', '%2B'))
    ELSE _metadata.file_name END"""

# Each candidate Bloom filter is half the size of the previous one. Parquet keeps the smallest that fits a row group.
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#job_hash": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2 << 20,
    "parquet.bloom.filter.candidates.number#job_hash": 12,
}
# Unlike Spark's default codec, Zstandard compresses the hexadecimal hashes to half their size.
_FILE_OPTIONS = {"compression": "zstd", **_BLOOM_FILTER_OPTIONS}


class JobFilter(NamedTuple):
    """A filter on exact `source` and on `since <= created_at < before`. Fields set to None are not filtered on."""

    source: str | None = None
    since: datetime | None = None
    before: datetime | None = None

    def rows(self) -> Column:
        """Return the row-level predicate."""
        predicate = lit(True) if self.source is None else col("source") == self.source
        if self.since:
            predicate &= col("created_at") >= instant(self.since)
        if self.before:
            predicate &= col("created_at") < instant(self.before)
        return predicate

    def folders(self) -> Column:
        """Return the partition-pruning predicate for a bucketed store."""
        predicate = lit(True)
        if self.source is not None:
            predicate &= col("source_group") == expr(
                SOURCE_GROUP_EXPR.format(string_literal(self.source))
            )
        if self.since:
            predicate &= col("month") >= _month_partition(instant(self.since))
        if self.before:
            inclusive_end = timestamp_micros(unix_micros(instant(self.before)) - 1)
            predicate &= (col("month") <= _month_partition(inclusive_end)) & (
                col("month") != UNDATED_MONTH
            )
        return predicate


def compute_bucket_count(n_jobs: int) -> int:
    """Return a power of two giving at most `JOBS_PER_BUCKET` jobs per bucket, clamped to the bucket count limits."""
    return min(
        max(1 << (n_jobs // JOBS_PER_BUCKET).bit_length(), MIN_BUCKETS), MAX_BUCKETS
    )


def write_batch(jobs: DataFrame, batch_dir: Location, n_buckets: int | None) -> None:
    """Write jobs to a new batch directory, partitioned and bucketed if `n_buckets` is set, otherwise as is."""
    jobs = jobs.select(JOB_COLUMNS)
    validate_jobs_schema(jobs.schema)
    if n_buckets is None:
        jobs.write.options(**_FILE_OPTIONS).parquet(
            (batch_dir / MIXED_PARTITION_PATH).path
        )
        return
    partition_cols = {
        "source_group": expr(SOURCE_GROUP_EXPR.format("source")),
        "month": _month_partition(col("created_at")),
    }
    # One task per bucket produces one file per bucket in each partition directory.
    repartitioned = jobs.repartitionById(n_buckets, pmod(F.hash("job_hash"), n_buckets))
    writer = (
        repartitioned.withColumns(partition_cols)
        .write.options(**_FILE_OPTIONS)
        .partitionBy(*partition_cols)
    )
    # Spark only supports bucketed writes to tables. This table is external, so dropping it keeps the files.
    table = f"jobsieve_batch_{uuid.uuid4().hex}"
    try:
        writer.bucketBy(n_buckets, "job_hash").sortBy("job_hash").saveAsTable(
            table, "parquet", path=batch_dir.absolute()
        )
    finally:
        jobs.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")


def scan_batches(
    store: Location,
    batches: Sequence[str],
    n_buckets: int | None,
    job_filter: JobFilter = JobFilter(),
) -> DataFrame:
    """Read the jobs matching `job_filter` from the given batch paths, adding each row's file key as `file`."""
    if not batches:
        return create_empty_df(store.spark, JOBS_SCHEMA).withColumn("file", lit(""))
    if n_buckets is None:
        df = store.spark.read.schema(JOBS_SCHEMA).parquet(
            *batches, recursiveFileLookup=True
        )
    else:
        df = _read_bucketed_table(store, batches, n_buckets).where(job_filter.folders())
    return df.where(job_filter.rows()).selectExpr(
        *JOB_COLUMNS, f"{FILE_KEY_EXPR} AS file"
    )


def _read_bucketed_table(
    store: Location, batches: Sequence[str], n_buckets: int
) -> DataFrame:
    """Register the batches as partitions of an external table and read it, as Spark only uses bucketing for tables.

    The table only mirrors what is on disk, and can be dropped whenever no Spark job is reading it. Partitions are
    never removed from it, so the returned DataFrame keeps its rows after later commits to the store.
    """
    spark = store.spark
    table = f"jobsieve_files_{_hash_path(store.absolute())}_{n_buckets}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({JOBS_SCHEMA.toDDL()}, batch string, source_group int, month int) USING parquet"
        f" PARTITIONED BY (batch, source_group, month) CLUSTERED BY (job_hash) SORTED BY (job_hash)"
        f" INTO {n_buckets} BUCKETS LOCATION {string_literal(store.absolute())}"
    )
    paths = (Location(spark, batch).absolute() for batch in batches)
    paths_by_key = {f"batch_{_hash_path(path)}": path for path in paths}
    registered_keys = {
        row.key for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    }
    for key in paths_by_key.keys() - registered_keys:
        partition_dirs = Location(spark, paths_by_key[key]).matches(
            "source_group=*/month=*"
        )
        if not partition_dirs and not Location(spark, paths_by_key[key]).exists():
            raise FileNotFoundError(paths_by_key[key])
        partition_specs = " ".join(
            f"PARTITION (batch='{key}', {', '.join(partition_dir.split('/')[-2:])}) LOCATION {string_literal(partition_dir)}"
            for partition_dir in partition_dirs
        )
        if partition_specs:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({key} = 'complete')")
    return spark.table(table).where(col("batch").isin(*paths_by_key))


def _month_partition(time: Column) -> Column:
    day = local_date(time)
    return coalesce(100 * year(day) + month(day), lit(UNDATED_MONTH))


def _hash_path(path: str) -> str:
    return md5(path.encode()).hexdigest()
