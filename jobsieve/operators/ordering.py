"""Order-dependent operations that avoid sending a whole table or a hot key through one task.

A plain window sorts each group in a single task. Here rows are range-partitioned on the full sort
key, so a large group spans many partitions (identified by `_slice`). Each partition is processed
independently, then adjusted using a summary whose size depends on the partition count, not the row count.

Every `order_by` must define a total order: no two rows in a group may tie.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    min_by,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from jobsieve.functions.bits import row_index_in_partition
from jobsieve.operators.joins import get_parallelism
from jobsieve.sources.scratch import materialize

# Largest top-N computed in a single task. Above this, all rows are numbered across range partitions.
MAX_COLLECTED_ROWS = 100_000
# Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to sort repetitive rows.
ROWS_PER_TASK = 200_000


class NumberedRows(NamedTuple):
    """A numbered DataFrame and its row count."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, start: int = 1
) -> NumberedRows:
    """Prepend `output_column` with consecutive row numbers in the given order, beginning at `start`."""
    partitioned_df = materialize(
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row", row_index_in_partition())
    )
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_slice")
    ]
    return NumberedRows(
        partitioned_df.select(
            (partition_offset + col("_row")).alias(output_column), *df.columns
        ),
        sum(partition_sizes.values()),
    )


def number_rows_lazily(
    df: DataFrame, descending: Mapping[str, bool], output_column: str
) -> DataFrame:
    """Number rows from 1 like `number_rows`, but without materializing, so each consumer sorts only the columns it uses.

    `df` must return the same rows on every evaluation. `descending` maps each sort column, which must be
    a string or integer column, to whether it sorts in descending order. Null is the smallest value.
    """
    order_by = [
        desc(key) if is_descending else asc(key)
        for key, is_descending in descending.items()
    ]
    keys_df = df.select(*descending)
    first_key = F.max(when(col("_row") == 0, to_json(struct(*descending)))).alias(
        "first"
    )
    partitioned_df = _range_partition(
        keys_df, order_by, _get_partition_count(df, df.count())
    ).sortWithinPartitions(*order_by)
    stats_df = (
        partitioned_df.withColumn("_row", row_index_in_partition())
        .groupBy("_slice")
        .agg(first_key, F.count("*").alias("size"))
    )
    partition_stats = sorted(stats_df.collect())
    bounds = from_json(
        lit(f"[{','.join(row.first for row in partition_stats)}]"),
        ArrayType(keys_df.schema),
    )
    offsets = expr(
        f"array({', '.join(f'{n}L' for n in accumulate((row.size for row in partition_stats), initial=0))})"
    )
    # Binary search for the last partition whose first key does not sort after the row.
    assigned_df = df.withColumn("_slice", lit(0))
    partition_id = col("_slice")
    for bit in reversed(range(len(partition_stats[1:]).bit_length())):
        candidate_id = partition_id + (1 << bit)
        bound = get(bounds, candidate_id)
        operand_pairs = [
            (col(key), bound[key]) if descending[key] else (bound[key], col(key))
            for key in descending
        ]
        left, right = (
            struct(*(value.alias(key) for value, key in zip(operands, descending)))
            for operands in zip(*operand_pairs)
        )
        assigned_df = assigned_df.withColumn(
            "_slice",
            when(
                (candidate_id < len(partition_stats)) & (left <= right), candidate_id
            ).otherwise(partition_id),
        )
    row_number = offsets[partition_id] + F.row_number().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    return assigned_df.repartitionById(max(len(partition_stats), 1), "_slice").select(
        row_number.alias(output_column), *df.columns
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows, with their 1-based rank in `place`."""
    if limit > MAX_COLLECTED_ROWS:
        return number_rows(df, order_by, "place").rows.where(col("place") <= limit)
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in `place`.

    For limits of up to 1000, Spark applies the per-group limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= limit)


def first_per_group(
    df: DataFrame, by: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row of each group and any aggregates, using partial aggregation before the shuffle."""
    value_columns = [column for column in df.columns if column != by]
    first_row = min_by(struct(*value_columns), struct(*order_by)).alias("_first")
    return (
        df.groupBy(by)
        .agg(first_row, *aggregates)
        .select("*", "_first.*")
        .drop("_first")
    )


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, the cumulative sum of `value` within each group, including the current row."""
    partitioned_df = materialize(_range_partition(df, [*by, *order_by]))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(F.sum(value).alias("_sum"))
        .select(*by, "_slice", F.sum("_sum").over(preceding_window).alias("_carried"))
        .where(col("_carried").isNotNull())
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Only a partition's first group can start in an earlier one, so `offsets_df` has at most one row per partition.
    return partitioned_df.join(broadcast(offsets_df), [*by, "_slice"], "left").select(
        *df.columns,
        (F.sum(value).over(running_window) + coalesce("_carried", lit(0))).alias(
            output_column
        ),
    )


def aggregate_consecutive_runs(
    df: DataFrame,
    by: Sequence[str],
    time: str,
    tie_breaker: str,
    value: str,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate each run of consecutive rows with the same `value` within a group (gaps and islands).

    Rows are ordered by `time`, then `tie_breaker`; none of these columns may be null, and exact duplicates
    count once. The result has `by`, `stretch_no` (the 1-based run number within the group), `value`, `n_rows`,
    `started_at`, `ended_at`, `followed_at` (the next run's start, if any) and the aggregates.
    Groups that fit in a task need one shuffle; only hot groups are range-partitioned. Task count, not size, grows with the input.
    """

    def number_runs(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(time, tie_breaker)
        lag_lead_columns = {
            "_previous": lag(value).over(window),
            "_next_time": lead(time).over(window),
        }
        n_run_starts = count_if(~col(value).eqNullSafe(col("_previous")))
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumns(lag_lead_columns).withColumn(
            "stretch_no", n_run_starts.over(running_window)
        )

    def aggregate_runs(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*by, "stretch_no", value).agg(
            F.count("*").alias("n_rows"),
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            when(F.count("_next_time") == F.count("*"), F.max("_next_time")).alias(
                "followed_at"
            ),
            *aggregates,
        )

    group_sizes = materialize(df.groupBy(xxhash64(*by).alias("key")).count())
    n_rows = group_sizes.agg(F.sum("count")).first()[0] or 0
    n_tasks = _get_partition_count(df, n_rows)
    # Safe to collect: there are fewer hot keys than tasks.
    hot_key_counts = dict(group_sizes.where(col("count") > n_rows / n_tasks).collect())
    is_hot = xxhash64(*by).isin(list(hot_key_counts))
    small_group_runs = aggregate_runs(
        number_runs(df.where(~is_hot).repartition(n_tasks, *by).distinct(), by)
    )
    if not hot_key_counts:
        return small_group_runs
    partition_by = [*by, "_slice"]
    order_by = [*by, time, tie_breaker]
    n_partitions = _get_partition_count(df, sum(hot_key_counts.values()))
    partitioned_df = _range_partition(
        df.where(is_hot).repartition(n_partitions, *order_by).distinct(),
        order_by,
        n_partitions,
    )
    numbered_df = materialize(
        number_runs(
            partitioned_df.repartitionById(n_partitions, "_slice"), partition_by
        )
    )
    # Only a partition's first and last groups can cross its boundaries, so there are at most two offset rows per partition.
    adjusted_df = numbered_df.join(
        broadcast(_compute_boundary_offsets(numbered_df, by, time, value)),
        partition_by,
        "left",
    ).withColumns(
        {
            "stretch_no": col("stretch_no") + coalesce("_shift", lit(0)),
            "_next_time": coalesce("_next_time", "_next_slice_time"),
        }
    )
    return small_group_runs.unionByName(aggregate_runs(adjusted_df))


def _compute_boundary_offsets(
    rows: DataFrame, by: Sequence[str], time: str, value: str
) -> DataFrame:
    """For groups that span partitions, return each partition's run number offset and the next partition's start time."""
    is_first = col("_previous").isNull()
    is_last = col("_next_time").isNull()
    boundaries_df = (
        rows.where(is_first | is_last)
        .groupBy(*by, "_slice")
        .agg(
            F.max(when(is_first, col(value))).alias("_first"),
            F.max(when(is_last, col(value))).alias("_last"),
            F.min(time).alias("_start"),
            F.max("stretch_no").alias("_n_stretches"),
        )
    )
    group_window = Window.partitionBy(*by).orderBy("_slice")
    n_preceding_runs = F.sum("_n_stretches").over(group_window) - col("_n_stretches")
    offset = n_preceding_runs - count_if("_continues").over(group_window)
    return (
        boundaries_df.withColumn(
            "_continues", col("_first") == lag("_last").over(group_window)
        )
        .withColumn("_next_slice_time", lead("_start").over(group_window))
        .where(col("_continues").isNotNull() | col("_next_slice_time").isNotNull())
        .select(*by, "_slice", "_next_slice_time", offset.alias("_shift"))
    )


def _get_partition_count(df: DataFrame, n_rows: int) -> int:
    return max(get_parallelism(df), ceil(n_rows / ROWS_PER_TASK))


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition and add the partition id as `_slice`. Bounds are resampled on each execution, so callers materialize the result."""
    partitioned_df = (
        df.repartitionByRange(n_partitions, *order_by)
        if n_partitions
        else df.repartitionByRange(*order_by)
    )
    return partitioned_df.withColumn("_slice", spark_partition_id())
