"""Tests that maintenance compacts and rebuckets a store as it grows, including during streaming ingestion."""

import pyarrow.parquet as pq
import pytest

from jobsieve import cli
from jobsieve.sources import layout, upkeep
from jobsieve.sources.store import JobStore
from jobsieve.streaming import ingest
from jobsieve.streaming.runner import catch_up, read_input_stream
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    get_file_mtimes,
    make_input_df,
    job,
    collect_rows,
    submit,
    titles_by_id,
)


@pytest.fixture
def tiny_buckets(monkeypatch):
    monkeypatch.setattr(upkeep, "MAX_UNORGANISED_JOBS", 2)
    monkeypatch.setattr(layout, "JOBS_PER_BUCKET", 1)


@pytest.mark.parametrize(
    ("n_jobs", "n_small_batches", "n_buckets", "due"),
    [
        (0, 0, None, "nothing"),
        (4_194_304, 1, None, "nothing"),
        (4_194_304, 2, None, "compact"),
        (4_194_305, 2, None, "reorganize"),
        (33_554_432, 1, 4, "nothing"),
        (33_554_433, 0, 4, "reorganize"),
        (0, 0, 4096, "nothing"),
        (10**13, 2, 65_536, "compact"),
    ],
)
def test_store_stats_determine_maintenance_action(
    n_jobs, n_small_batches, n_buckets, due
):
    assert upkeep.StoreStats(n_jobs, 0, 9, n_small_batches, n_buckets).due == due


def test_reorganize_write_amplification_stays_below_two():
    n_buckets, n_written = None, 0
    for n_jobs in range(10**6, 10**10, 10**6):
        if upkeep.StoreStats(n_jobs, 0, 1, 0, n_buckets).due == "reorganize":
            n_buckets = layout.compute_bucket_count(n_jobs)
            n_written = n_written + n_jobs
        assert n_written < 2 * n_jobs and n_jobs <= 2 * layout.JOBS_PER_BUCKET * (
            n_buckets or 1
        )


def test_maintenance_rebuckets_growing_store_and_preserves_rows(
    spark, tmp_path, tiny_buckets
):
    jobs = [job(job_id, f"t{job_id}") for job_id in range(9)]
    store = JobStore.create(spark, tmp_path)
    bucket_counts = []
    for batch in (jobs[:3], jobs[3:]):
        store.append(make_input_df(spark, "jobs", batch))
        assert upkeep.run_maintenance(store).due == "reorganize"
        bucket_counts.append(JobStore.open(spark, tmp_path).version.n_buckets)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        bucket_counts,
        upkeep.run_maintenance(store).due,
        get_file_mtimes(tmp_path),
    ) == ([4, 16], "nothing", mtimes_before)
    assert_same_rows(collect_rows(store.read()), jobs)


def test_stream_reorganizes_store_and_still_deduplicates(
    spark, tmp_path, tiny_buckets, monkeypatch
):
    monkeypatch.setattr(ingest, "COMPACT_EVERY", 1)
    input_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    progress_path = str(tmp_path / "progress")
    input_dir.mkdir()
    common_fields = {"source": "s", "company": "c", "submitted_at": at("2019-03-01")}
    submissions = [
        {"submission_id": submission_id, "title": title, **common_fields}
        for submission_id, title in enumerate("abcBd")
    ]
    for index, batch in enumerate([submissions[:3], submissions[3:]]):
        pq.write_table(
            arrow_table("job_submissions", batch), input_dir / f"{index}.parquet"
        )
        stream_df = read_input_stream(spark, "job_submissions", str(input_dir))
        catch_up(
            spark, ingest.insert_arriving_jobs(stream_df, store_path, progress_path)
        )
    assert JobStore.open(spark, store_path).version.n_buckets == 4
    assert titles_by_id(spark, store_path) == {1: "a", 2: "b", 3: "c", 4: "d"}
    assert list(
        map(
            tuple,
            ingest.read_insert_counters(spark, store_path, progress_path).collect(),
        )
    ) == [("s", 4, 1, 0, 4)]


def test_maintain_command_reports_action_on_dry_run_and_applies_it_otherwise(
    spark, tmp_path, capsys
):
    store = JobStore.create(spark, tmp_path)
    for title in "ab":
        submit(store, title)
    mtimes_before = get_file_mtimes(tmp_path)
    assert cli.main(["maintain", str(tmp_path), "--dry-run"], spark) == 0
    assert (
        capsys.readouterr().out.endswith("2 batches, no buckets; due: compact\n")
        and get_file_mtimes(tmp_path) == mtimes_before
    )
    assert cli.main(["maintain", str(tmp_path)], spark) == 0
    assert len(JobStore.open(spark, tmp_path).version.batches) == 1
    assert titles_by_id(spark, tmp_path) == {1: "a", 2: "b"}
    assert cli.main(["maintain", str(tmp_path / "missing")], spark) == 1
