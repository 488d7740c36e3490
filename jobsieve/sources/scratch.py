"""Scratch space in the folder that all machines share, named by `spark.checkpoint.dir`.

Intermediate results go there as Parquet rather than into executor memory. They then outlive any
executor, later steps read only the columns they need, and Spark knows their true size.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from jobsieve.session import changed_setting
from jobsieve.sources.files import Location, OwnedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_temporary_scratch_dir: ContextVar[OwnedDirectory | None] = ContextVar(
    "temporary_scratch", default=None
)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in scratch space."""
    temp_dir = _temporary_scratch_dir.get()
    root = (
        temp_dir.path
        if temp_dir
        else f"{_get_shared_dir(spark)}/jobsieve-{spark.sparkContext.applicationId}"
    )
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, computing it once and truncating its lineage.

    If `spark` is given, the result is bound to that session. This is how a micro-batch is passed to the
    session that started the stream, because the stream's own session has adaptive query execution disabled.
    """
    spark = spark or frame.sparkSession
    return _written(frame, scratch_path(spark, "table"), spark)


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result in scratch space and clean up its intermediate data.

    One of the job's arguments must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        session_or_df = next(
            value
            for value in (*args, *kwargs.values())
            if isinstance(value, SparkSession | DataFrame)
        )
        spark = (
            session_or_df.sparkSession
            if isinstance(session_or_df, DataFrame)
            else session_or_df
        )
        path = scratch_path(spark, "result")
        with temporary_scratch(spark):
            return _written(job(*args, **kwargs), path, spark)

    return wrapper


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and delete it on exit. Consume all results inside the block."""
    temp_dir = OwnedDirectory(Location(spark, _get_shared_dir(spark)), "jobsieve")
    token = _temporary_scratch_dir.set(temp_dir)
    try:
        yield
    finally:
        _temporary_scratch_dir.reset(token)
        temp_dir.remove()


def _written(frame: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write to Parquet and read it back. Upstream shuffle files are never reused, so they are cleaned up eagerly."""
    with changed_setting(frame.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _get_shared_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    """Return the local-mode fallback for the shared directory. It is deleted when the process exits."""
    return TemporaryDirectory(prefix="jobsieve-", ignore_cleanup_errors=True)
