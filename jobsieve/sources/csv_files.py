"""Read CSV lines in parallel, and write sorted CSV exports that overwrite earlier ones.

Part files are named `part-000000.csv` and so on. A new export overwrites only those names and deletes
nothing, so writing to the wrong directory leaves its other files intact. The `_export.json` manifest is
empty while part files are being replaced, so readers can detect a partially written export.
"""

import json
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)

from jobsieve.functions.bits import MAX_ROWS_PER_PARTITION, row_index_in_partition
from jobsieve.sources.files import Location, escaped
from jobsieve.sources.scratch import materialize

LINE_ENDING = "\r\n"

_PART_NAME = "part-{:06d}.csv"
_PART_PATTERN = re.compile(r"part-\d{6}\.csv")
_TASK_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.txt")
_PARALLEL_RENAMES = 32
_EXPORT_MANIFEST = "_export.json"


class ExportError(RuntimeError):
    """Raised when an export is missing or incomplete."""


def list_input_files(path: Location, only_exported: bool = False) -> list[str]:
    """List the files at `path` recursively, with any extension. Raise `ExportError` for a missing or partial export.

    With `only_exported`, a directory that has an export manifest contributes only the files listed in it.
    """
    if not path.exists():
        raise ExportError(f"no export at {path.path}")
    if path.is_file():
        return [path.path]
    if (path / _EXPORT_MANIFEST).exists():
        exported = json.loads((path / _EXPORT_MANIFEST).read_text())
        if not exported or not set(exported) <= set(path.names()):
            raise ExportError(
                f"the export at {path.path} is incomplete; write it again"
            )
        if only_exported:
            return [(path / name).path for name in exported]
    return [
        file
        for name in path.names()
        for file in list_input_files(path / name, only_exported)
    ]


def read_lines(path: Location) -> DataFrame:
    """Read the files at or under `path` as `file_name`, 1-based `line_no` and `line`, splitting on line feeds.

    Each split of a large file is read by a separate task. Its line numbers are then offset by the line counts of
    the preceding splits.
    """
    lines = path.spark.read.text(
        [*map(escaped, list_input_files(path))], lineSep="\n"
    ).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    lines = materialize(lines)
    split_keys = ["file_name", "split"]
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = materialize(
        lines.groupBy(split_keys).agg((running_count - F.max("row")).alias("shift"))
    )
    return lines.join(offsets, split_keys).select(
        "file_name", (col("row") + col("shift")).alias("line_no"), "line"
    )


def write_csv(
    df: DataFrame,
    record: Column,
    sort_cols: Sequence[Column],
    header: str,
    output_dir: str,
    max_records: int | None = None,
) -> int:
    """Write each row's `record` to part files that each start with the header and are globally sorted by file name.

    Returns the number of records, as counted by the write tasks.
    """
    target = Location(df.sparkSession, output_dir)
    observation = Observation()
    # Observe after the shuffle, because range partitioning also reads its input to sample the boundaries.
    observed_df = _sort_with_row_index(df, sort_cols).observe(
        observation, count("*").alias("n_records")
    )
    lines = observed_df.select(
        _format_line(record, header, max_records or MAX_ROWS_PER_PARTITION).alias(
            "line"
        )
    )
    with target.staging() as staging:
        _build_text_writer(lines, max_records or 0).text((staging / "files").path)
        _commit_part_files(staging / "files", target, header)
    return observation.get["n_records"]


def write_csv_folders(
    df: DataFrame,
    record: Column,
    sort_cols: Sequence[Column],
    header: str,
    parent_dir: str,
    folders: Sequence[str],
) -> None:
    """Like `write_csv`, but write several folders in one pass, partitioned by the `folder` column."""
    target = Location(df.sparkSession, parent_dir)
    # A task may span folder boundaries. These rows provide the header of the file it starts in the next folder.
    header_rows = df.sparkSession.range(1).select(
        explode(lit(list(folders))).alias("folder")
    )
    all_sort_cols = [asc("folder"), asc_nulls_first("_is_record"), *sort_cols]
    records = df.where(col("folder").isin(*folders)).withColumn("_is_record", lit(True))
    line = (
        when(col("_is_record"), _format_line(record, header))
        .otherwise(header)
        .alias("line")
    )
    lines = _sort_with_row_index(
        records.unionByName(header_rows, allowMissingColumns=True), all_sort_cols
    ).select("folder", line)
    with target.staging() as staging:
        _build_text_writer(lines, 0).partitionBy("folder").text(
            (staging / "files").path
        )
        for folder in folders:
            _commit_part_files(
                staging / f"files/folder={folder}", target / folder, header
            )


def _sort_with_row_index(df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Sort globally and add `_row`, the 0-based row index within each partition."""
    return (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_row", row_index_in_partition())
    )


def _format_line(
    record: Column, header: str, records_per_file: int = MAX_ROWS_PER_PARTITION
) -> Column:
    """Return the record, prefixed with the header if it is the first in its file."""
    return concat(
        when(col("_row") % records_per_file == 0, header + LINE_ENDING).otherwise(""),
        record,
    )


def _build_text_writer(lines: DataFrame, max_records: int):
    return lines.write.options(
        lineSep=LINE_ENDING, maxRecordsPerFile=max_records, compression="none"
    )


def _commit_part_files(staging_dir: Location, target: Location, header: str) -> None:
    """Move staged files to their final names, and overwrite stale part files with just the header."""
    matches = [
        match
        for match in map(_TASK_FILE_PATTERN.fullmatch, staging_dir.names())
        if match
    ]
    matches.sort(key=lambda match: (int(match[1]), int(match[2])))
    files = [staging_dir / match[0] for match in matches]
    # The first task writes a file even when its partition is empty.
    if files and not files[0].size():
        del files[0]
    names = [_PART_NAME.format(index) for index in range(len(files))]
    header_only_names = {
        _PART_NAME.format(0),
        *filter(_PART_PATTERN.fullmatch, target.names()),
    }.difference(names)
    (target / _EXPORT_MANIFEST).write_text("[]", replace=True)
    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                lambda file, name: file.move_to(target / name, replace=True),
                files,
                names,
            )
        )
        list(
            pool.map(
                lambda name: (target / name).write_text(
                    header + LINE_ENDING, replace=True
                ),
                header_only_names,
            )
        )
    (target / _EXPORT_MANIFEST).write_text(
        json.dumps(names or [_PART_NAME.format(0)]), replace=True
    )
