"""Backfill a streaming job from existing tables."""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter

from jobsieve.sources.files import Location, stream_reader
from jobsieve.sources.schemas import INPUT_SCHEMAS
from jobsieve.sources.scratch import scratch_path
from jobsieve.sources.tables import TableReader
from jobsieve.sources.versions import has_history
from jobsieve.streaming.runner import catch_up, read_input_stream, start

NUM_DELIVERIES = 3

_MIN_STATE_PARTITION_BYTES = 2 << 20
_MAX_STATE_PARTITION_BYTES = 1 << 30


def replay(
    tables: TableReader,
    table_names: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    unused: Sequence[str] = (),
) -> None:
    """Replay full input tables through a streaming job in several micro-batches, restarting it partway through.

    `build_writer` receives one stream per table. If every table is an unversioned directory of multiple Parquet
    files, they are streamed in place. Otherwise all are first split into deliveries, dropping the `unused` columns.
    """
    table_dirs = {
        name: Location(tables.spark, tables.path(name)) for name in table_names
    }
    file_listings = [
        [] if has_history(table_dir) else table_dir.names()
        for table_dir in table_dirs.values()
    ]
    if all(
        len(files) > 1 and all(file.endswith(".parquet") for file in files)
        for files in file_listings
    ):
        _replay_in_place(table_dirs, build_writer)
    else:
        read_table = tables.read if unused else tables.spread
        _replay_deliveries(
            {name: read_table(name).drop(*unused) for name in table_names}, build_writer
        )


def _replay_in_place(
    table_dirs: Mapping[str, Location], build_writer: Callable[..., DataStreamWriter]
) -> None:
    """Process one file of each table, then resume from the checkpoint and process the remaining files."""
    spark = next(iter(table_dirs.values())).spark
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(map(_compute_state_partitions, table_dirs.values()))
        )
    }

    def read_stream(name: str, has_resumed: bool) -> DataFrame:
        files = table_dirs[name].names()
        reader = stream_reader(spark, INPUT_SCHEMAS[name]).option(
            "maxFilesPerTrigger", ceil(len(files) / NUM_DELIVERIES)
        )
        return reader.parquet(
            table_dirs[name].path, pathGlobFilter="*" if has_resumed else files[0]
        )

    for has_resumed in (False, True):
        catch_up(
            spark,
            build_writer(*(read_stream(name, has_resumed) for name in table_dirs)),
            settings,
        )


def _replay_deliveries(
    tables: Mapping[str, DataFrame],
    build_writer: Callable[..., DataStreamWriter],
    n_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Randomly split unmodified rows into deliveries and stream them. The last arrives while the query is stopped."""
    spark = next(iter(tables.values())).sparkSession
    root = Location(spark, scratch_path(spark, "replay"))
    staging_dir = root / "waiting"
    input_dir = root / "inbox"
    for seed, (name, df) in enumerate(tables.items()):
        with_delivery = df.withColumn("delivery", floor(rand(seed) * n_deliveries))
        with_delivery.write.partitionBy("delivery").parquet((staging_dir / name).path)
        (input_dir / name).make_folder()
    settings = {
        "spark.sql.shuffle.partitions": str(_compute_state_partitions(staging_dir))
    }

    def move_to_input_dir(delivery: int) -> None:
        for name in tables:
            if (partition_dir := staging_dir / f"{name}/delivery={delivery}").exists():
                partition_dir.move_to(input_dir / f"{name}/{delivery}")

    def build_replay_writer() -> DataStreamWriter:
        return build_writer(
            *(
                read_input_stream(spark, name, (input_dir / name).path)
                for name in tables
            )
        )

    query = start(spark, build_replay_writer(), settings)
    try:
        for delivery in range(n_deliveries - 1):
            move_to_input_dir(delivery)
            query.processAllAvailable()
    finally:
        query.stop()
    move_to_input_dir(n_deliveries - 1)
    catch_up(spark, build_replay_writer(), settings)


def _compute_state_partitions(inputs: Location) -> int:
    """Derive the state partition count from the input size, since it cannot change after a query first starts."""
    size_bytes = inputs.size()
    n_cores = inputs.spark.sparkContext.defaultParallelism
    return max(
        min(n_cores, size_bytes // _MIN_STATE_PARTITION_BYTES + 1),
        size_bytes // _MAX_STATE_PARTITION_BYTES,
    )
