"""Tests for partitioned, bucketed stores: file pruning and joins on the hash that do not shuffle the store."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, input_file_name, md5

from jobsieve import api
from jobsieve.operators import cards, ingest, maintenance
from jobsieve.plans import views
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources import layout, lookups, scratch
from jobsieve.sources.layout import JobFilter
from jobsieve.sources.store import JobStore, read_jobs
from jobsieve.sources.tables import TableReader, using_store
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    job,
    get_executed_plan,
    collect_rows,
    submit,
    titles_by_id,
)

SOURCES = ["Mural Anil", "mural anil", " Mural Anil ", "", "it's/a=b%20${x}" * 40]
TIMES = [
    None,
    at("2018-12-31 23:59:59"),
    at("2019-01-01 00:00:00"),
    at("2019-02-28 11:00:00"),
]
JOBS = [
    job(key, f"t{key}", source=SOURCES[key % 5], created_at=TIMES[key % 4])
    for key in range(200)
]


@pytest.fixture(scope="module")
def organised(spark, tmp_path_factory):
    """A store reorganized into two buckets, with one more batch appended afterwards."""
    store = JobStore.create(spark, tmp_path_factory.mktemp("organised") / "my store")
    store.append(make_input_df(spark, "jobs", JOBS[:180]))
    store.reorganize(2)
    store.append(make_input_df(spark, "jobs", JOBS[180:]))
    return JobStore.open(spark, store.location)


def iter_plan_paths(plan):
    """Yield the path from the root to each node of a physical plan, as a list of nodes."""
    yield [plan]
    for index in range(plan.children().size()):
        yield from (
            [plan, *path] for path in iter_plan_paths(plan.children().apply(index))
        )


def files_read(result) -> int:
    """Return the number of files assigned to the tasks of the plan's only scan."""
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    return sum(len(task.files()) for task in scan.inputRDD().partitions())


def get_scan_to_join_paths(result) -> list[list[str]]:
    """Return, for each store scan under a join, the node names from the nearest join down to the scan."""
    paths = (
        [node.nodeName() for node in path]
        for path in iter_plan_paths(result._jdf.queryExecution().executedPlan())
    )
    join_paths = (
        path
        for path in paths
        if "jobsieve_files" in path[-1] and any("Join" in name for name in path)
    )
    return [
        path[max(index for index, name in enumerate(path) if "Join" in name) :]
        for path in join_paths
    ]


def test_reorganize_preserves_rows(organised):
    assert_same_rows(collect_rows(organised.read()), JOBS)
    assert organised.last_id == 199


@pytest.mark.parametrize(
    "selection",
    [
        *map(JobFilter, SOURCES),
        JobFilter(since=at("2019-01-01")),
        JobFilter(before=at("2019-01-01")),
        JobFilter("", at("2019-01-01"), at("2019-02-01")),
    ],
    ids=range(8),
)
def test_filter_reads_only_files_with_matching_jobs(organised, set_conf, selection):
    def matches_filter(row: dict) -> bool:
        created_at, (source, since, before) = row["created_at"], selection
        is_in_period = (not since or created_at and created_at >= since) and (
            not before or created_at and created_at < before
        )
        return source in (None, row["source"]) and is_in_period

    set_conf("spark.sql.adaptive.enabled", "false")
    filtered_df = organised.read(selection)
    assert_same_rows(collect_rows(filtered_df), list(filter(matches_filter, JOBS)))
    n_matching_files = filtered_df.select(input_file_name()).distinct().count()
    assert files_read(filtered_df) == n_matching_files < files_read(organised.read())


def test_source_and_last_24h_queries_prune_partitions(spark, organised, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    with using_store(organised.location):
        source_df = views.filter_source(spark, "")
        recent_df = views.count_last_24h(spark, "")
    count_df = api.count_jobs(spark, organised.location, "Mural Anil")
    assert (source_df.count(), count_df.first().n_jobs, recent_df.first().n_jobs) == (
        40,
        40,
        50,
    )
    assert (
        max(map(files_read, (source_df, count_df, recent_df)))
        < files_read(organised.read()) / 3
    )


def test_point_lookup_reads_one_bucket(spark, organised, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    for job_id in (0, 190):
        found_df = api.find_job(
            spark, organised.location, "Mural Anil", f" T{job_id}", "ACME"
        )
        assert collect_rows(found_df) == [JOBS[job_id]]
        assert files_read(found_df) < 0.7 * files_read(organised.read())
    set_conf("spark.sql.autoBroadcastJoinThreshold", "5k")
    new_jobs_df = lookups.filter_new_jobs(
        make_input_df(spark, "jobs", JOBS[:1]).select("job_hash"), organised.read()
    )
    assert (
        "SelectedBucketsCount: 1 out of 2" in get_executed_plan(new_jobs_df)
        and new_jobs_df.isEmpty()
    )


def test_batches_too_large_to_broadcast_do_not_shuffle_the_store(
    spark, organised, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    join_paths, original_write = [], scratch._written

    def spy_write(result, *args):
        join_paths.extend(get_scan_to_join_paths(result))
        return original_write(result, *args)

    monkeypatch.setattr(scratch, "_written", spy_write)
    store = JobStore.create(spark, tmp_path, copy_of=organised.location)
    raw_cards = [
        {
            "seq": seq,
            "source": "Mural Anil",
            "title_raw": f"T{seq}",
            "company_raw": "acme",
        }
        for seq in (1, 5, 190)
    ]
    raw_cards = make_input_df(spark, "job_cards", raw_cards)
    lookup_df = scratch.materialize(cards.find_in_store(raw_cards, store.read()))
    assert {row.seq: row.job_id for row in lookup_df.collect()} == {
        1: None,
        5: 5,
        190: 190,
    }
    new_jobs_df = scratch.materialize(
        lookups.filter_new_jobs(cards.deduplicate_cards(raw_cards), store.read())
    )
    assert [row.seq for row in new_jobs_df.collect()] == [1]
    assert submit(store, "new").first().id == 200
    assert len(join_paths) == 3 and not any(
        "Exchange" in name for path in join_paths for name in path
    )


def test_batch_larger_than_store_is_not_limited_to_bucket_count(
    spark, organised, as_if_large, monkeypatch
):
    monkeypatch.setattr(lookups, "_LIGHT_BATCH_BYTES", 0)
    batch_df = spark.range(20_000).select(
        md5(col("id").cast("string")).alias("job_hash")
    )
    new_jobs_df = lookups.filter_new_jobs(
        batch_df.union(organised.read().select("job_hash")), organised.read()
    )
    assert set(
        re.findall(
            r"hashpartitioning\(job_hash#\d+, (\d+)\)", get_executed_plan(new_jobs_df)
        )
    ) == {"8"}
    assert new_jobs_df.count() == 20_000


def test_file_count_after_reorganize_is_independent_of_append_history(
    spark, organised, tmp_path
):
    bulk_store = JobStore.create(spark, tmp_path / "a")
    incremental_store = JobStore.create(spark, tmp_path / "b", organised.location)
    bulk_store.append(make_input_df(spark, "jobs", JOBS))
    partition_dirs = []
    for store in (bulk_store, incremental_store):
        store.reorganize(2)
        partition_dirs.append(
            sorted(file.split("/")[-3:-1] for file in store.read().inputFiles())
        )
    assert (
        partition_dirs[0] == partition_dirs[1]
        and len(partition_dirs[0]) <= len(SOURCES) * len(TIMES) * 2
    )
    assert [
        Path(urlparse(batch).path).name[:11] for batch in bulk_store.unused_batches()
    ] == ["batch=added"]


def test_failed_reorganize_keeps_old_version_and_clear_keeps_layout_and_id_sequence(
    spark, tmp_path, monkeypatch
):
    store = JobStore.create(spark, tmp_path)
    submit(store, "a", "b")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(store, "_publish", None)
        store.reorganize()
    assert JobStore.open(spark, tmp_path).version.n_buckets is None
    store.reorganize()
    snapshot_df = read_jobs(spark, tmp_path)
    store.clear()
    submit(store := JobStore.open(spark, tmp_path), "a")
    assert (
        store.version.n_buckets,
        titles_by_id(spark, tmp_path),
        snapshot_df.count(),
    ) == (4, {3: "a"}, 2)


def test_maintenance_gives_same_rows_in_bucketed_and_unbucketed_stores(spark, odd_dir):
    tables, results = TableReader(spark, odd_dir), []
    stores = create_scratch_store(tables), create_scratch_store(tables)
    stores[0].reorganize(2)
    for store in stores:
        ingest.insert_jobs(store, tables.read("job_submissions"))
        maintenance.merge_stores(store, tables.read("peer_jobs"))
        maintenance.refresh_last_seen(
            store, tables.read("job_cards"), tables.read("boards")
        )
        results.append(collect_rows(read_jobs(spark, store.location)))
    assert stores[0].version.replaced_files
    stores[0].compact()
    assert not stores[0].version.replaced_files
    for rows in (results[0], collect_rows(stores[0].read())):
        assert_same_rows(rows, results[1])


def test_bucket_count_scales_with_job_count():
    assert [
        layout.compute_bucket_count(n) for n in (0, 10**7, 10**8, 10**10, 10**13)
    ] == [4, 4, 32, 4096, 65_536]
