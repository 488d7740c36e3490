"""Size limits for the Arrow batches that Spark sends to Python workers.

Joins already fill the executor heap, and Spark's default batch size adds several times 64 MB per task on top.
"""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from jobsieve.session import changed_setting

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = "4m"


def get_arrow_batch_bytes(spark: SparkSession) -> str:
    """Return the session's configured Arrow batch size, or `DEFAULT_ARROW_BATCH_BYTES` if it is unset."""
    return spark.conf.get(ARROW_BATCH_BYTES_KEY, None) or DEFAULT_ARROW_BATCH_BYTES


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the batch size from `get_arrow_batch_bytes` for jobs that run inside the `with` block."""
    return changed_setting(spark, ARROW_BATCH_BYTES_KEY, get_arrow_batch_bytes(spark))
