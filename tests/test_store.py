"""Test the job store's guarantees and the idempotency of its write operations."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, upper

from jobsieve import api
from jobsieve.operators import exports, ingest, maintenance
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.schemas import JOB_COLUMNS, SchemaError
from jobsieve.sources.store import ConcurrentWriteError, JobStore, StoreError, read_jobs
from jobsieve.sources.store_status import check_store
from jobsieve.sources.tables import TableReader
from tests.support import (
    arrow_table,
    assert_same_rows,
    get_file_mtimes,
    make_input_df,
    job,
    collect_rows,
    submit,
    read_table_rows,
    titles_by_id,
)


def test_create_preserves_existing_rows(spark, tmp_path):
    store = JobStore.create(spark, tmp_path)
    assert store.read().columns == JOB_COLUMNS
    submit(store, "a", "A ", "b")
    JobStore.create(spark, tmp_path)
    assert titles_by_id(spark, tmp_path) == {1: "a", 2: "b"}


def test_id_sequence_continues_after_clear_and_reopen(spark, tmp_path):
    store = JobStore.create(spark, tmp_path)
    submit(store, "a", "b", "c")
    store.clear()
    assert check_store(spark, tmp_path) == ("empty", 0)
    submit(JobStore.open(spark, tmp_path), "a")
    assert titles_by_id(spark, tmp_path) == {4: "a"}


def test_last_id_tracks_high_water_mark(spark, tmp_path):
    store = JobStore.create(spark, tmp_path)
    for loaded_id, expected in [(-5, -5), (40, 40), (7, 40)]:
        store.append(make_input_df(spark, "jobs", [job(loaded_id, "a")]))
        store.clear()
        assert JobStore.open(spark, tmp_path).last_id == expected


def test_failed_write_preserves_previous_version(spark, tmp_path):
    store = JobStore.create(spark, tmp_path)
    submit(store, "a")
    failing_df = store.read().withColumn(
        "title", raise_error(lit("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        store.append(failing_df)
    with pytest.raises(Exception, match="lost"):
        store.rewrite(spark.range(1, 2), lambda _: failing_df)
    submit(JobStore.open(spark, tmp_path), "b")
    assert titles_by_id(spark, tmp_path) == {1: "a", 2: "b"}


def test_write_conflict_without_retries_fails_and_leaves_no_orphan_files(
    spark, tmp_path
):
    writer = JobStore.create(spark, tmp_path)
    stale_writer = JobStore.open(spark, tmp_path, max_attempts=1)
    submit(writer, "a")
    files_before = set(get_file_mtimes(tmp_path))
    with pytest.raises(ConcurrentWriteError):
        submit(stale_writer, "a")
    assert titles_by_id(spark, tmp_path) == {1: "a"}
    assert set(get_file_mtimes(tmp_path)) == files_before


@pytest.mark.parametrize(
    "change",
    [
        lambda jobs: jobs.union(jobs),
        lambda jobs: jobs.withColumn("id", lit(2).cast("long")),
        lambda jobs: jobs.withColumn("job_hash", lit("other")),
        lambda jobs: jobs.withColumn("title", lit(None).cast("string")),
    ],
    ids=["repeats", "id", "hash", "null"],
)
def test_rewrite_rejects_constraint_violations(spark, tmp_path, change):
    pq.write_table(arrow_table("jobs", [job(1, "a")]), tmp_path / "part-0.parquet")
    with pytest.raises(StoreError, match="rewrite"):
        JobStore.open(spark, tmp_path).rewrite(spark.range(1, 2), change)
    assert titles_by_id(spark, tmp_path) == {1: "a"}


def test_insert_deduplicates_within_and_across_commits(spark, tmp_path):
    store = JobStore.create(spark, tmp_path)
    candidates = make_input_df(
        spark,
        "jobs",
        [job(1, "a"), job(2, "A"), job(3, "b"), {**job(4, "c"), "company": None}],
    )
    first, second = (
        store.prepare_insert(candidates.withColumnRenamed("id", "turn"), ["turn"])
        for _ in range(2)
    )
    assert [insert.commit().count() for insert in (first, first, second)] == [2, 0, 0]
    assert titles_by_id(spark, tmp_path) == {1: "a", 2: "b"}


def test_legacy_store_is_readable_and_migrated(spark, tmp_path):
    (tmp_path / "data/added-1").mkdir(parents=True)
    (tmp_path / "_versions").mkdir()
    pq.write_table(
        arrow_table("jobs", [job(7, "old")]), tmp_path / "data/added-1/part-0.parquet"
    )
    (tmp_path / "_versions/0000000002.json").write_text(
        '{"number": 2, "batches": ["data/added-1"], "last_id": 9}'
    )
    assert titles_by_id(spark, tmp_path) == {7: "old"}
    submit(JobStore.create(spark, tmp_path), "new")
    assert titles_by_id(spark, tmp_path) == {7: "old", 10: "new"}


def test_schema_mismatch_is_rejected(spark, tmp_path):
    store = JobStore.create(spark, tmp_path)
    jobs = make_input_df(spark, "jobs", [job(1, "a")])
    with pytest.raises(SchemaError, match="id:bigint"):
        store.append(jobs.withColumn("id", col("id").cast("string")))
    with pytest.raises(SchemaError, match="link"):
        maintenance.merge_stores(store, jobs.drop("link"))


def test_plain_parquet_table_is_converted_to_store(spark, tmp_path):
    pq.write_table(arrow_table("jobs", [job(7, "old")]), tmp_path / "part-0.parquet")
    submit(JobStore.create(spark, tmp_path), "new")
    assert titles_by_id(spark, tmp_path) == {7: "old", 8: "new"}


def test_single_file_store_is_read_only(spark, tmp_path):
    pq.write_table(arrow_table("jobs", [job(7, "old")]), tmp_path / "jobs.parquet")
    with pytest.raises(StoreError, match="single file"):
        JobStore.open(spark, tmp_path / "jobs.parquet").clear()
    assert titles_by_id(spark, tmp_path / "jobs.parquet") == {7: "old"}


def test_writes_to_copy_do_not_modify_original(spark, tmp_path):
    original = tmp_path / "original"
    make_input_df(spark, "jobs", [job(7, "old")]).write.parquet(str(original))
    mtimes_before = get_file_mtimes(original)
    copy = JobStore.create(spark, tmp_path / "copy", copy_of=original)
    submit(copy, "new")
    copy.compact()
    assert titles_by_id(spark, copy.location) == {7: "old", 8: "new"}
    copy.clear()
    assert get_file_mtimes(original) == mtimes_before


def test_rewrite_skips_unaffected_batches(spark, tmp_path):
    pq.write_table(arrow_table("jobs", [job(1, "a")]), tmp_path / "part-0.parquet")
    store = JobStore.open(spark, tmp_path)
    for rows in ([job(2, "b"), job(3, "c")], [job(4, "d")]):
        store.append(make_input_df(spark, "jobs", rows))
    for job_id, expected in [(9, "abcd"), (2, "aBCd"), (1, "ABCd")]:
        store.rewrite(
            spark.range(job_id, job_id + 1),
            lambda jobs: jobs.withColumn("title", upper("title")),
        )
        assert titles_by_id(spark, tmp_path) == dict(enumerate(expected, start=1))


def test_maintenance_results_do_not_depend_on_batch_count(spark, odd_dir, tmp_path):
    tables, results = TableReader(spark, odd_dir), []
    multi_batch_store = JobStore.create(spark, tmp_path / "store")
    for rows in (
        read_table_rows(odd_dir, "jobs")[row_slice]
        for row_slice in (slice(2), slice(2, 4), slice(4, None))
    ):
        multi_batch_store.append(make_input_df(spark, "jobs", rows))
    for store in (create_scratch_store(tables), multi_batch_store):
        maintenance.merge_stores(store, tables.read("peer_jobs"))
        maintenance.refilter_store(
            store,
            JobStore.create(spark, tmp_path / "archive"),
            tables.read("crawl_runs"),
        )
        maintenance.refresh_last_seen(
            store, tables.read("job_cards"), tables.read("boards")
        )
        results.append(collect_rows(store.read()))
    assert_same_rows(*results)


def test_compaction_merges_only_small_batches(spark, sample_dir):
    store = create_scratch_store(TableReader(spark, sample_dir))
    for job_id in (-1, -2):
        store.append(make_input_df(spark, "jobs", [job(job_id, str(job_id))]))
    rows_before = collect_rows(store.read())
    store.compact(small_bytes=50_000)
    assert_same_rows(collect_rows(read_jobs(spark, store.location)), rows_before)
    assert len(store.read().inputFiles()) == len(store.unused_batches()) == 2


def test_check_store_reports_problems_without_modifying_files(spark, tmp_path):
    # Synthetic invalid stores: a non-Parquet file, a table with the wrong schema, and a corrupt version file.
    (tmp_path / "junk").write_text("not a table")
    pq.write_table(pa.table({"id": [1]}), tmp_path / "other")
    (tmp_path / "broken/_versions").mkdir(parents=True)
    (tmp_path / "broken/_versions/0000000001.json").write_text("{")
    submit(JobStore.create(spark, tmp_path / "filled"), "a")
    mtimes_before = get_file_mtimes(tmp_path)
    statuses = [
        check_store(spark, tmp_path / name)
        for name in ("absent", "junk", "other", "broken", "filled")
    ]
    assert statuses == [
        ("missing", None),
        *[("unreadable", None)] * 3,
        ("populated", 1),
    ]
    assert [status.ok for status in statuses] == [False] * 4 + [True]
    assert get_file_mtimes(tmp_path) == mtimes_before
    for name in ("absent", "junk"):
        with pytest.raises(StoreError):
            api.summary(spark, tmp_path / name)
    with pytest.raises(StoreError):
        JobStore.create(spark, tmp_path / "junk")


STORE_MUTATIONS = {
    "cards": lambda store, read, _: ingest.save_cards(
        store, *map(read, ("job_cards", "crawl_runs", "boards"))
    ),
    "submissions": lambda store, read, _: ingest.insert_jobs(
        store, read("job_submissions")
    ),
    "exports": lambda store, read, work_dir: exports.import_exports(
        store, read("export_lines"), str(work_dir)
    ),
    "merge": lambda store, read, _: maintenance.merge_stores(store, read("peer_jobs")),
    "refresh": lambda store, read, _: maintenance.refresh_last_seen(
        store, read("job_cards"), read("boards")
    ),
}


@pytest.mark.parametrize("change", STORE_MUTATIONS.values(), ids=STORE_MUTATIONS)
def test_mutation_keeps_keys_unique_and_is_idempotent(spark, odd_dir, tmp_path, change):
    tables = TableReader(spark, odd_dir)
    store = create_scratch_store(tables)
    change(store, tables.read, tmp_path)
    first_run_rows = collect_rows(store.read())
    assert any(
        row not in read_table_rows(odd_dir, "jobs") for row in reversed(first_run_rows)
    )
    assert (
        len(first_run_rows)
        == len({row["id"] for row in first_run_rows})
        == len({row["job_hash"] for row in first_run_rows})
    )
    assert all(
        row[column] is not None
        for row in first_run_rows
        for column in ("source", "title", "company")
    )
    change(JobStore.open(spark, store.location), tables.read, tmp_path)
    assert_same_rows(collect_rows(read_jobs(spark, store.location)), first_run_rows)


def test_refilter_archives_each_job_exactly_once_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = TableReader(spark, odd_dir)
    store = create_scratch_store(tables)
    archive = JobStore.create(spark, tmp_path)
    runs = tables.read("crawl_runs")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "rewrite", raise_interrupted)
        maintenance.refilter_store(store, archive, runs)
    report_rows = maintenance.refilter_store(store, archive, runs).collect()
    archived_ids = {row.id for row in report_rows if row.action == "archived"}
    assert archived_ids and archived_ids == {row.id for row in archive.read().collect()}
    assert (
        maintenance.refilter_store(store, archive, runs)
        .where("action = 'archived'")
        .isEmpty()
    )
    assert_same_rows(
        collect_rows(store.read().union(archive.read())),
        read_table_rows(odd_dir, "jobs"),
    )
    assert store.last_id == max(row["id"] for row in read_table_rows(odd_dir, "jobs"))


def test_archiving_same_job_twice_does_not_create_duplicates(spark, tmp_path):
    store = JobStore.create(spark, tmp_path / "store")
    archive = JobStore.create(spark, tmp_path / "archive")
    runs = make_input_df(
        spark, "crawl_runs", [{"run_id": 1, "source": "s", "keywords": ["java"]}]
    )
    for _ in range(2):
        submit(store, "sales")
        maintenance.refilter_store(store, archive, runs)
    assert (
        titles_by_id(spark, store.location),
        titles_by_id(spark, archive.location),
    ) == ({}, {1: "sales"})
