"""Tests that concurrent writers sharing only a store location all commit with serializable results."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from jobsieve.operators import ingest, maintenance
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.files import Location
from jobsieve.sources.store import ConcurrentWriteError, JobStore
from jobsieve.sources.tables import TableReader
from jobsieve.sources.versions import StagedVersion, Version, new_draft, read_version
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    job,
    collect_rows,
    submissions,
    submit,
    titles_by_id,
)


def open_two_handles(spark, location):
    return JobStore.create(spark, location), JobStore.create(spark, location)


def test_concurrent_inserts_from_same_version_store_each_job_once(spark, tmp_path):
    barrier = Barrier(4, timeout=120)

    def run_writer(writer_id: int) -> list[str]:
        store = JobStore.create(spark, tmp_path / "store")
        insert = ingest.prepare_submissions(
            store,
            submissions(spark, "all", f"pair {writer_id // 2}", f"own {writer_id}"),
        )
        barrier.wait()
        return [row.title for row in insert.commit().collect()]

    with ThreadPoolExecutor(4) as pool:
        inserted = sum(pool.map(run_writer, range(4)), [])
    stored = titles_by_id(spark, tmp_path / "store")
    assert sorted(stored) == [*range(1, 8)]
    assert (
        sorted(inserted)
        == sorted(stored.values())
        == ["all", "own 0", "own 1", "own 2", "own 3", "pair 0", "pair 1"]
    )


def test_only_one_publish_succeeds_when_existence_checks_race(
    spark, tmp_path, monkeypatch
):
    root = Location(spark, tmp_path)
    original_exists = Location.exists
    with new_draft(root) as winner, new_draft(root) as loser:
        winner.publish(Version(last_id=1))
        stale_results = iter([False])
        monkeypatch.setattr(
            Location,
            "exists",
            lambda location: next(stale_results, True) and original_exists(location),
        )
        with pytest.raises(FileExistsError):
            loser.publish(Version(last_id=2))
    assert read_version(root).last_id == 1
    assert not list(tmp_path.rglob("_staging*"))


def test_open_finds_latest_version_for_any_history_length(spark, tmp_path):
    store = JobStore.create(spark, tmp_path)
    for version_number in range(2, 19):
        store.clear()
        assert JobStore.open(spark, tmp_path).version.number == version_number


def test_conflicting_crawl_matches_serial_execution(spark, odd_dir):
    tables, results = TableReader(spark, odd_dir), []
    inputs = [tables.read(name) for name in ("job_cards", "crawl_runs", "boards")]
    pending_crawl = ingest.prepare_card_ingest(create_scratch_store(tables), *inputs)
    n_prepared = pending_crawl.insert.count
    conflicting_df = pending_crawl.insert.rows.where("id % 2 = 0").selectExpr(
        "*", "id AS submission_id", "created_at AS submitted_at"
    )
    for store, crawl in [
        (JobStore.open(spark, pending_crawl.insert.store.location), pending_crawl),
        (create_scratch_store(tables), None),
    ]:
        ingest.insert_jobs(store, conflicting_df)
        outcome = (crawl or ingest.prepare_card_ingest(store, *inputs)).commit()
        results.append(
            collect_rows(outcome.run_report(inputs[1]))
            + collect_rows(JobStore.open(spark, store.location).read())
        )
    assert_same_rows(*results)
    assert (
        0
        < pending_crawl.insert.count
        == n_prepared - conflicting_df.count()
        < n_prepared
    )


def test_insert_stores_former_duplicates_after_concurrent_clear(spark, tmp_path):
    submit(JobStore.create(spark, tmp_path), "a")
    first, second = open_two_handles(spark, tmp_path)
    insert = ingest.prepare_submissions(second, submissions(spark, "A", "b"))
    first.clear()
    insert.commit()
    assert titles_by_id(spark, tmp_path) == {2: "A", 3: "b"}


def test_append_merge_and_clear_retry_on_conflict(spark, tmp_path):
    first, second = open_two_handles(spark, tmp_path)
    first.append(make_input_df(spark, "jobs", [job(1, "a")]))
    report = second.append(
        make_input_df(spark, "jobs", [job(1, "b"), job(2, "a"), job(3, "c")])
    )
    assert {row.id: row.outcome for row in report.collect()} == {
        1: "id_taken",
        2: "hash_taken",
        3: "stored",
    }
    maintenance.merge_stores(
        first,
        make_input_df(
            spark, "jobs", [job(1, "C", created_at=at("2018-01-01")), job(2, "d")]
        ),
    )
    assert titles_by_id(spark, tmp_path) == {1: "a", 3: "C", 4: "d"}
    second.clear()
    submit(first, "e")
    assert titles_by_id(spark, tmp_path) == {5: "e"}


def test_merge_with_stale_handle_writes_once(spark, tmp_path, monkeypatch):
    first, second = open_two_handles(spark, tmp_path)
    first.append(
        make_input_df(spark, "jobs", [job(1, "a"), job(2, "b", created_at=None)])
    )
    original_write = StagedVersion.write
    write_kinds = []
    monkeypatch.setattr(
        StagedVersion,
        "write",
        lambda staged, kind, *args: write_kinds.append(kind)
        or original_write(staged, kind, *args),
    )
    peer_jobs = [
        job(1, "A", created_at=None),
        job(2, "B"),
        job(3, "c"),
        job(3, "c"),
        job(4, "d", job_hash=None),
    ]
    maintenance.merge_stores(second, make_input_df(spark, "jobs", peer_jobs))
    assert titles_by_id(spark, tmp_path) == {1: "a", 2: "B", 3: "c"}
    assert write_kinds == ["rewritten", "added"]


def test_merge_retries_on_conflict_during_write(spark, tmp_path, monkeypatch):
    first, second = open_two_handles(spark, tmp_path)
    original_write = StagedVersion.write

    def write_with_conflict(*args):
        monkeypatch.setattr(StagedVersion, "write", original_write)
        submit(first, "a")
        return original_write(*args)

    monkeypatch.setattr(StagedVersion, "write", write_with_conflict)
    maintenance.merge_stores(second, make_input_df(spark, "jobs", [job(1, "b")]))
    assert titles_by_id(spark, tmp_path) == {1: "a", 2: "b"}


def test_merge_raises_on_conflict_when_retries_are_disabled(spark, tmp_path):
    first = JobStore.create(spark, tmp_path)
    second = JobStore.open(spark, tmp_path, max_attempts=1)
    first.clear()
    with pytest.raises(ConcurrentWriteError):
        maintenance.merge_stores(second, make_input_df(spark, "jobs", [job(1, "a")]))


def test_compaction_reuses_rewritten_files_and_preserves_concurrent_inserts(
    spark, tmp_path, monkeypatch
):
    writer = JobStore.create(spark, tmp_path)
    original_write = StagedVersion.write
    rewrite_counts = []

    def write_spy(staged, kind, jobs, n_buckets):
        rewrite_counts.extend([jobs.count()] if kind == "rewritten" else [])
        original_write(staged, kind, jobs, n_buckets)

    monkeypatch.setattr(StagedVersion, "write", write_spy)
    submit(writer, "a", "b")
    submit(writer, "c")
    for maintenance_op, title in [(JobStore.compact, "d"), (JobStore.reorganize, "e")]:
        stale_store = JobStore.open(spark, tmp_path)
        submit(writer, title)
        maintenance_op(stale_store)
    submit(writer, "e", "f")
    assert rewrite_counts == [3, 4, 1]
    assert (writer.version.n_buckets, titles_by_id(spark, tmp_path)) == (
        4,
        dict(enumerate("abcdef", start=1)),
    )
