"""Helpers for reading file streams and running streaming jobs.

A streaming job in this package is a function that takes streams and a location and returns a `DataStreamWriter`
that checkpoints under that location. No job uses a watermark, so late data is never dropped.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobsieve.sources.files import stream_reader
from jobsieve.sources.schemas import INPUT_SCHEMAS

# State never expires, so it must be stored on disk rather than on the heap. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


def read_input_stream(
    spark: SparkSession, table_name: str, input_dir: str
) -> DataFrame:
    """Stream an input table from the Parquet files under `input_dir`, recursively and regardless of file age."""
    return stream_reader(spark, INPUT_SCHEMAS[table_name]).parquet(
        input_dir, recursiveFileLookup=True
    )


def checkpointed_writer(stream_df: DataFrame, location: str) -> DataStreamWriter:
    """Return a writer that checkpoints its offsets and state under `location` and resumes from there."""
    return stream_df.writeStream.option("checkpointLocation", f"{location}/progress")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query. `settings` apply to this query only."""
    with _query_start_lock:
        defaults = {
            key: value
            for key, value in STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        with _override_settings(spark, {**defaults, **(settings or {})}):
            return writer.start()


def catch_up(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Process all data that has arrived since the query last ran, then stop."""
    start(spark, writer.trigger(availableNow=True), settings).awaitTermination()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
