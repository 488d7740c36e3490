"""Read input tables, each stored as a `<name>.parquet` file or directory under a common base directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from jobsieve.sources.files import Location
from jobsieve.sources.layout import JobFilter
from jobsieve.sources.schemas import INPUT_SCHEMAS, JOBS_SCHEMA
from jobsieve.sources.store import read_jobs
from jobsieve.sources.versions import has_history

# Spark's default lower and upper bounds on the file split size per scan task.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20
# Processing this much compressed text on one core already takes longer than a shuffle.
_MIN_BYTES_PER_TASK = 256 << 10

_store: ContextVar[str | None] = ContextVar("jobs_store", default=None)


class TableReader:
    """Reads input tables with their declared schemas. A jobs table may be backed by a store."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._store = _store.get()

    def path(self, name: str) -> str:
        return (
            str(self._store)
            if name == "jobs" and self._store
            else f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str, job_filter: JobFilter = JobFilter()) -> DataFrame:
        """Read a table. For a jobs table, `job_filter` optionally restricts the rows."""
        if INPUT_SCHEMAS[name] is JOBS_SCHEMA and has_history(
            Location(self.spark, self.path(name))
        ):
            return read_jobs(self.spark, self.path(name), job_filter)
        df = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))
        return df if job_filter == JobFilter() else df.where(job_filter.rows())

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough parallelism for CPU-intensive text processing.

        A small table whose scan would leave most cores idle is repartitioned by its key. Other tables
        keep their scan partitioning, so large inputs never incur an extra shuffle.
        """
        df = self.read(name)
        n_cores = self.spark.sparkContext.defaultParallelism
        n_bytes = Location(self.spark, self.path(name)).size()
        n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
        if n_tasks <= 2 or n_bytes > _MAX_SPLIT_BYTES:
            return df
        has_few_splits = 2 * (n_bytes // _MIN_SPLIT_BYTES + 1) < n_tasks
        if has_few_splits or _largest_split_fraction(df) * n_tasks > 3:
            return df.repartition(n_tasks, df.columns[0])
        return df


@contextmanager
def using_store(location: str | None) -> Iterator[None]:
    """Use the store at `location` as the `jobs` table for every reader created in this context."""
    token = _store.set(location)
    try:
        yield
    finally:
        _store.reset(token)


def _largest_split_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition.

    Splits contain whole row groups, so they can be heavily skewed. Counting the rows reads no column data.
    """
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts) if row_counts else 0.0
