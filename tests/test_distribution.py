"""Tests for the distributed operators: results are correct and hot keys do not cause partition skew."""

import re
from itertools import groupby
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    floor,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from jobsieve.operators import components, joins, ordering
from jobsieve.plans import crawl, views
from jobsieve.sources import scratch
from jobsieve.sources.files import Location
from jobsieve.sources.lookups import filter_new_jobs
from jobsieve.sources.tables import TableReader
from tests.support import arrow_table, assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and many rows share each time value."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 101)
    value = (F.hash(floor(col("id") / 700)) % 2 == 0) | (col("id") > 6000)
    return spark.range(20_000).withColumns(
        {"key": key, "time": floor(col("id") / 50), "value": value}
    )


def largest_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_match_global_window(skewed, as_if_large):
    order = [desc("key"), asc("id")]
    numbered = ordering.number_rows(skewed, order, "n", start=10**12)
    row_number = F.row_number().over(Window.orderBy(*order)) + (10**12 - 1)
    assert numbered.count == 20_000
    assert_same_rows(
        collect_rows(numbered.rows),
        collect_rows(skewed.select(row_number.alias("n"), "*")),
    )


@pytest.mark.parametrize("is_descending", [True, False])
def test_lazy_row_numbers_match_global_window(
    skewed, as_if_large, monkeypatch, is_descending
):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1500)
    df = skewed.withColumn("key", nullif("key", lit(0)).cast("string"))
    numbered_df = ordering.number_rows_lazily(
        df, {"key": is_descending, "id": False}, "n"
    )
    row_number = F.row_number().over(
        Window.orderBy(desc("key") if is_descending else "key", "id")
    )
    assert_same_rows(
        collect_rows(numbered_df), collect_rows(df.select(row_number.alias("n"), "*"))
    )
    assert largest_partition_fraction(numbered_df) < 0.15


def test_running_totals_match_window_partitioned_by_key(skewed, as_if_large):
    expected = skewed.withColumn(
        "total", F.sum("time").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        collect_rows(
            ordering.with_running_total(skewed, ["key"], ["id"], "time", "total")
        ),
        collect_rows(expected),
    )


def test_consecutive_runs_span_slice_boundaries(skewed, as_if_large):
    expected = []
    for key, rows in groupby(
        sorted(skewed.collect(), key=lambda row: (row.key, row.id)), lambda row: row.key
    ):
        runs = [list(run) for _, run in groupby(rows, lambda row: row.value)]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], None]), start=1
        ):
            times = run[0].time, run[-1].time, next_run and next_run[0].time
            expected.append((key, run_number, run[0].value, len(run), *times))
    assert (
        sorted(
            map(
                tuple,
                ordering.aggregate_consecutive_runs(
                    skewed, ["key"], "time", "id", "value"
                ).collect(),
            )
        )
        == expected
    )


def test_consecutive_runs_keep_rows_per_task_bounded(skewed, monkeypatch):
    expected = collect_rows(
        ordering.aggregate_consecutive_runs(skewed, ["key"], "time", "id", "value")
    )
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(scratch.materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 500)
    assert_same_rows(
        collect_rows(
            ordering.aggregate_consecutive_runs(skewed, ["key"], "time", "id", "value")
        ),
        expected,
    )
    assert (
        max(
            size for _, size in materialized_dfs[-1].groupBy("_slice").count().collect()
        )
        < 1000
    )
    small_groups_df = ordering.aggregate_consecutive_runs(
        skewed.withColumn("key", col("id") % 1000), ["key"], "time", "id", "value"
    )
    assert (
        max(
            size
            for _, size in small_groups_df.groupBy(spark_partition_id())
            .sum("n_rows")
            .collect()
        )
        < 1000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_avoids_skew_and_matches_plain_join(
    spark, skewed, as_if_large, how
):
    df = skewed.withColumn("key", nullif("key", lit(1)))
    lookup_df = spark.range(160).select(
        (col("id") % 80).alias("key"), col("id").alias("found")
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    plain_join_df = df.join(lookup_df, "key", how)
    assert_same_rows(collect_rows(joined_df), collect_rows(plain_join_df))
    assert (
        largest_partition_fraction(joined_df)
        < 0.3
        < 0.5
        <= largest_partition_fraction(plain_join_df)
    )


def test_distinct_lookup_join_deduplicates_without_skew(spark, skewed, as_if_large):
    lookup_df = spark.range(80).select(col("id").alias("key"), col("id").alias("found"))
    joined_df = joins.lookup_join(
        skewed.union(skewed), lookup_df, ["key"], "left", distinct=True
    )
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", "left"))
    )
    assert largest_partition_fraction(joined_df) < 0.3


def test_small_batch_does_not_shuffle_large_store(spark, large_sample_dir, set_conf):
    stored_df = TableReader(spark, large_sample_dir).read("jobs")
    batch_df = spark.createDataFrame(
        [(stored_df.first().job_hash,), ("new",)], "job_hash string"
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "20k")
    result_df = filter_new_jobs(batch_df, stored_df)
    assert re.search("BroadcastHashJoin .* LeftSemi", get_executed_plan(result_df))
    assert collect_rows(result_df) == [{"job_hash": "new"}]


@pytest.mark.parametrize("edges_per_chunk", [16, components.EDGES_PER_CHUNK])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, set_conf, edges_per_chunk
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    rng = Random(1)
    edges = [(node, node + 1) for node in range(1500)] + [
        (2000, node) for node in range(2001, 3000)
    ]
    edges += [tuple(rng.sample(range(4000, 5000), 2)) for _ in range(450)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    edges_df = spark.createDataFrame([*edges, (9999, 9999)], "a long, b long")
    result_df = (
        components.connected_components(edges_df, edges_per_chunk)
        .groupBy("group")
        .agg(collect_list("node"))
    )
    expected = set(map(frozenset, component_by_node.values()))
    assert sorted(sorted(row[1]) for row in result_df.collect()) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    ("rows_per_group", "is_dealt_out"), [(20_000, True), (500, False)]
)
def test_table_is_repartitioned_only_if_scan_is_skewed(
    spark, tmp_path, rows_per_group, is_dealt_out
):
    if spark.sparkContext.defaultParallelism not in range(4, 11):
        pytest.skip("the sizes here are chosen for four to ten cores")
    rng = Random(0)
    pages = arrow_table(
        "pages",
        [
            {"page_id": page_id, "html": rng.randbytes(500).hex()}
            for page_id in range(20_000)
        ],
    )
    pq.write_table(pages, tmp_path / "pages.parquet", row_group_size=rows_per_group)
    assert (
        "Exchange" in get_executed_plan(TableReader(spark, tmp_path).spread("pages"))
    ) == is_dealt_out


def test_plans_use_predicate_pushdown_column_pruning_and_top_k(spark, sample_dir):
    assert "EqualTo(source,Mural Anil)" in get_executed_plan(
        views.search_jobs(spark, sample_dir)
    )
    assert "ReadSchema: struct<company:string>" in get_executed_plan(
        views.top_companies(spark, sample_dir)
    )
    assert "html" not in get_executed_plan(crawl.refetch_plan(spark, sample_dir))
    assert "TakeOrderedAndProject" in get_executed_plan(
        views.latest_jobs(spark, sample_dir)
    )


def test_pages_are_parsed_once_and_before_any_shuffle(spark, sample_dir):
    _, upstream_plan = get_executed_plan(crawl.extract_cards(spark, sample_dir)).split(
        "MapInArrow"
    )
    assert "Exchange" not in upstream_plan


def test_temporary_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scratch(spark):
        temp_file = scratch.materialize(spark.range(3)).inputFiles()[0]
        assert checkpoint_dir in temp_file and Location(spark, temp_file).exists()
    assert not Location(spark, temp_file).exists()
    assert checkpoint_dir in retained_df.inputFiles()[0] and retained_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert "jobsieve-app/table-" in scratch.scratch_path(
        make_fake_session("local[2]"), "table"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(make_fake_session("yarn"), "table")
