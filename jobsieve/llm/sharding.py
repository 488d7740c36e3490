"""Sharding on a consistent-hash ring with virtual nodes and bounded loads, using only DataFrame functions.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads", 2018. Each row is assigned
to the first virtual node clockwise from its key whose shard has spare capacity. Rows are processed in ring order,
so the assignment depends only on the row count of each arc: Spark counts the rows per arc and numbers them, and
each row looks up the range containing its row number. The number of counts and ranges scales with the number of
virtual nodes, not with the number of rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ordering import number_rows
from jobsieve.sources.scratch import leaves_only_result, materialize

VIRTUAL_NODES = 128


class ShardRange(NamedTuple):
    """Maps row numbers from `first_place` up to the next range to consecutive slots of `shard`, from `first_slot`."""

    first_place: int
    shard: int
    first_slot: int


@leaves_only_result
def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    order: Sequence[str] = ("doc_id",),
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a contiguous zero-based index within the shard.

    A shard holds at most (1 + `slack`) times the average load, rounded up. Without slack, row counts differ by
    at most one; with slack, fewer rows move when shards or rows are added. Rows that share a `key`, including
    null, are assigned first, so they are co-located unless they overflow their shard.

    `order` breaks ties between equal keys; any remaining ties are resolved arbitrarily. Every row gets a slot,
    including duplicates and rows with nulls. Other columns pass through, except that existing `shard` and `slot`
    columns are replaced. Empty input produces empty output.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring_points, node_shards = zip(*build_hash_ring(n_shards, virtual_nodes))
    keyed = materialize(
        rows.select(struct("*").alias("row"), xxhash64(key).alias("point"))
    )
    duplicate_keys = (
        keyed.groupBy("point")
        .agg((F.count("*") == 1).alias("is_alone"))
        .where(~col("is_alone"))
    )
    numbered, n_rows = number_rows(
        lookup_join(keyed, materialize(duplicate_keys), ["point"], "left").fillna(
            True, "is_alone"
        ),
        ["is_alone", "point", *(col("row")[name] for name in order)],
        "place",
        start=0,
    )
    arcs = numbered.groupBy(
        "is_alone", _bisect_right(ring_points, col("point")).alias("arc")
    ).count()
    arc_counts = {
        (is_unique_key, arc): count for is_unique_key, arc, count in arcs.collect()
    }
    shard_ranges = list(
        _allocate_shard_ranges(
            arc_counts, node_shards, _shard_capacities(n_rows, n_shards, slack)
        )
    ) or [ShardRange(0, 0, 0)]
    range_starts, shards, first_slots = zip(*shard_ranges)
    range_index = col("stretch")
    with_range = numbered.withColumn(
        "stretch", _bisect_right(range_starts, col("place")) - 1
    )
    slot = (
        col("place")
        - _numbers(range_starts)[range_index]
        + _numbers(first_slots)[range_index]
    )
    row = (
        col("row")
        .withField("shard", _numbers(shards)[range_index].cast("int"))
        .withField("slot", slot)
    )
    return with_range.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by `shard` and sorted by `slot`.

    All other columns are written unchanged, including nulls. Empty shards get no `shard=<n>` directory, so empty
    input produces an output directory with no partitions.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each virtual node's (point, shard) in ring order. A shard's points are independent of other shards."""
    return sorted(
        (
            int.from_bytes(
                blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
            ),
            shard,
        )
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _allocate_shard_ranges(
    arc_counts: Mapping[tuple[bool, int], int],
    node_shards: Sequence[int],
    capacities: list[int],
) -> Iterator[ShardRange]:
    """Traverse the ring, queueing the rows of arc `i` and assigning as many as fit to the shard of node `i`.

    A second pass handles wraparound: rows past the last node, and rows for which every later shard was full.
    """
    loads = [0] * len(capacities)
    n_assigned = 0
    n_pending = 0
    for is_unique_key in (False, True):
        for arc, shard in enumerate([*node_shards, *node_shards]):
            n_pending += arc_counts.get((is_unique_key, arc), 0)
            if range_size := min(n_pending, capacities[shard] - loads[shard]):
                yield ShardRange(n_assigned, shard, loads[shard])
                loads[shard] += range_size
                n_assigned = n_assigned + range_size
                n_pending = n_pending - range_size


def _numbers(values: Sequence[int]) -> Column:
    """Build a constant bigint array from one string literal, so it stays a single plan node regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _bisect_right(sorted_values: Sequence[int], target: Column) -> Column:
    """Count the values less than or equal to `target` using binary search."""
    values = _numbers(sorted_values)
    steps = lit(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(values, acc + step - 1) <= target, acc + step
        ).otherwise(acc),
    )
