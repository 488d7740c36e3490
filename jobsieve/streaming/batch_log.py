"""Idempotent streaming sinks that stay correct when a micro-batch is replayed after a restart."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from jobsieve.sources.files import Location
from jobsieve.sources.schemas import create_empty_df
from jobsieve.streaming.runner import checkpointed_writer


class BatchLog:
    """A Parquet table with one immutable, atomically committed directory per micro-batch."""

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self._spark = spark
        self._root = Location(spark, location) / "results"
        self._schema = schema

    def batch_ids(self) -> list[int]:
        return sorted(int(name.removeprefix("batch-")) for name in self._root.names())

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch unless a previous attempt already committed it."""
        target_dir = self._folder(batch_id)
        # A replayed batch must still be fully evaluated, because that commits the stream's state.
        with self._root.staging() as staging_dir:
            batch_df.write.parquet((staging_dir / "rows").path)
            if not target_dir.exists():
                (staging_dir / "rows").move_to(target_dir)

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_empty_df(self._spark, StructType.fromDDL(self._schema))
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder(batch_id).path for batch_id in batch_ids)
        )

    def _folder(self, batch_id: int) -> Location:
        return self._root / f"batch-{batch_id}"


class AggregateSpec(NamedTuple):
    """Defines a running aggregate stored in a `BatchLog` as one partial aggregate per micro-batch.

    `merges` maps each value column to its aggregate function; the other columns form the grouping key. A
    batch whose id is a multiple of `fold_every` compacts all earlier batches, so readers start from there.
    `fold_every` must therefore never change for an existing location.
    """

    schema: str
    merges: Mapping[str, Callable[[str], Column]]
    fold_every: int = 64

    def follow(self, stream_df: DataFrame, location: str) -> DataStreamWriter:
        """Return a stream writer that merges each micro-batch into the aggregates at `location`."""
        return checkpointed_writer(stream_df, location).foreachBatch(
            lambda batch_df, batch_id: self.add(batch_df, batch_id, location)
        )

    def add(self, batch_df: DataFrame, batch_id: int, location: str) -> None:
        batch_log = BatchLog(batch_df.sparkSession, location, self.schema)
        if batch_id and batch_id % self.fold_every == 0:
            batch_df = batch_df.unionByName(self._since_last_fold(batch_log))
        batch_log.write(self._merged(batch_df), batch_id)

    def current(self, spark: SparkSession, location: str) -> DataFrame:
        return self._merged(
            self._since_last_fold(BatchLog(spark, location, self.schema))
        )

    def _since_last_fold(self, batch_log: BatchLog) -> DataFrame:
        batch_ids = batch_log.batch_ids()
        return batch_log.read(
            [
                batch_id
                for batch_id in batch_ids
                if batch_id // self.fold_every == batch_ids[-1] // self.fold_every
            ]
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        key_columns = [column for column in df.columns if column not in self.merges]
        return df.groupBy(*key_columns).agg(
            *(
                agg_func(column).alias(column)
                for column, agg_func in self.merges.items()
            )
        )
