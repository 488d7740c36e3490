"""Skew-resistant joins that use salting to spread hot keys across tasks."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from jobsieve.sources.scratch import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, as used in join planning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether Spark puts the frame's size under `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a likely small result of a large input to get accurate size statistics, unless already broadcastable."""
    return df if can_broadcast(df) else materialize(df)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before a fan-out. Spark would otherwise size partitions by the current data volume."""
    return df.repartition(get_parallelism(df), *keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count_on: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Inner or left join `df`, which may be skewed, to a lookup table with few rows per key.

    Spark broadcasts a small lookup table. Otherwise the join keys are counted first. Any key with
    more rows than an average task is salted across as many tasks as needed, and only its lookup rows
    are replicated. If `df` is expensive to compute, pass a cheap DataFrame with the same keys as `count_on`.
    With `distinct`, `df` is deduplicated within the join's own shuffle.
    """
    keys = list(keys)
    skew_factors = (
        {}
        if can_broadcast(lookup_df)
        else find_hot_keys(df if count_on is None else count_on, keys)
    )
    if not skew_factors:
        return (_repartition_and_deduplicate(df, keys) if distinct else df).join(
            lookup_df, keys, how
        )
    salt_table = broadcast(_build_salt_table(df.sparkSession, skew_factors))
    is_hot = xxhash64(*keys) == col("_hot_key")
    n_salts = coalesce("_n_salts", lit(1))
    # Use a deterministic salt rather than a random one, so that task retries produce the same values.
    salt = pmod(
        F.hash(lit(0) if distinct else spark_partition_id(), *df.columns), n_salts
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_df = df.join(salt_table, is_hot, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_df = lookup_df.join(salt_table, is_hot, "left").select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    keys.append("_salt")
    return (
        (_repartition_and_deduplicate(salted_df, keys) if distinct else salted_df)
        .join(replicated_df, keys, how)
        .drop("_salt")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's `xxhash64` to its skew factor: its row count divided by the average rows per task.

    A key is hot if its factor exceeds 1, so there are always fewer hot keys than tasks. The largest come first.
    """
    n_tasks = get_parallelism(df)
    key_counts = df.select(xxhash64(*keys).alias("key")).rollup("key").count()
    top_counts = dict(key_counts.orderBy(desc("count")).limit(n_tasks + 1).collect())
    avg_rows_per_task = top_counts.pop(None, 0) / n_tasks
    return {
        key: count / avg_rows_per_task
        for key, count in top_counts.items()
        if count > avg_rows_per_task
    }


def get_parallelism(df: DataFrame) -> int:
    """Return the number of shuffle partitions if explicitly set, otherwise the default parallelism."""
    spark = df.sparkSession
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def _repartition_and_deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.repartition(*keys).distinct()


def _build_salt_table(spark: SparkSession, skew_factors: dict[int, float]) -> DataFrame:
    """Build the salt count per hot key. Each bucket is about a quarter of a task, since several may hash to one partition."""
    entries_json = json.dumps(
        [
            {"_hot_key": key, "_n_salts": int(4 * factor)}
            for key, factor in skew_factors.items()
        ]
    )
    return spark.range(0, 1, 1, 1).select(
        inline(
            from_json(
                lit(entries_json), "array<struct<_hot_key: bigint, _n_salts: int>>"
            )
        )
    )
