"""Read a job store as a streaming source."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jobsieve.sources import versions
from jobsieve.sources.files import Location, escaped, stream_reader
from jobsieve.sources.layout import FILE_KEY_EXPR
from jobsieve.sources.schemas import JOBS_SCHEMA
from jobsieve.sources.store import JobStore


def stream_added_jobs(spark: SparkSession, location: str) -> DataFrame:
    """Stream every past and future job in a store exactly once, with its values at insert time.

    A batch becomes visible only when its version commits, so rows from incomplete or rejected writes are never read.
    """
    root = Location(spark, JobStore.open(spark, location).location)
    initial_version = versions.read_version(root, newest=False)
    patterns = [
        f"{escaped(root.path)}/{versions.ADDED_BATCHES_GLOB}",
        *versions.get_inherited_file_globs(root, initial_version),
    ]
    streams = [
        stream_reader(spark, JOBS_SCHEMA).parquet(pattern, recursiveFileLookup=True)
        for pattern in patterns
    ]
    if initial_version.replaced_files:
        streams = [
            stream.where(~expr(FILE_KEY_EXPR).isin(*initial_version.replaced_files))
            for stream in streams
        ]
    return reduce(DataFrame.union, streams)
