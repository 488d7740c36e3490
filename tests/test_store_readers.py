"""Tests that readers see exactly the committed changes to a store and that changes avoid unnecessary writes."""

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest

from jobsieve import api
from jobsieve.operators import maintenance
from jobsieve.plans import browsing, exports, market, views
from jobsieve.plans import store as store_plans
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources.files import OwnedDirectory
from jobsieve.sources.store import ConcurrentWriteError, JobStore
from jobsieve.sources.store_feed import stream_added_jobs
from jobsieve.sources.store_status import check_store
from jobsieve.sources.tables import TableReader
from jobsieve.streaming import store_monitors
from jobsieve.streaming.runner import catch_up
from tests import brute_force
from tests.brute_force import job_hash
from tests.support import (
    at,
    get_file_mtimes,
    make_input_df,
    job,
    collect_rows,
    submit,
    read_table_rows,
)


def test_queries_read_store_as_table(spark, tmp_path):
    store = JobStore.create(spark, tmp_path / "jobs.parquet")
    store.append(make_input_df(spark, "jobs", [job(1, "Sênior a", "x")]))
    files_before = store.read().inputFiles()
    maintenance.merge_stores(
        store, make_input_df(spark, "jobs", [job(1, "Sênior b", "y")])
    )
    assert set(files_before) < set(store.read().inputFiles())
    for n_jobs in (2, 0):
        for query in (
            views.list_jobs,
            views.search_jobs,
            exports.export_csv,
            market.company_spellings,
        ):
            assert query(spark, str(tmp_path)).count() == n_jobs
        scratch_store = create_scratch_store(TableReader(spark, tmp_path))
        assert (scratch_store.read().count(), scratch_store.last_id) == (n_jobs, 2)
        store.clear()


def test_feed_includes_merged_jobs_and_excludes_rejected_writes(spark, tmp_path):
    store = JobStore.create(spark, tmp_path / "my store")
    stale_writer = JobStore.open(spark, store.location, max_attempts=1)
    store.append(make_input_df(spark, "jobs", [job(1, "a")]))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(make_input_df(spark, "jobs", [job(1, "refused")]))
    maintenance.merge_stores(
        store,
        make_input_df(
            spark, "jobs", [job(8, "A", created_at=at("2018-01-01")), job(9, "b")]
        ),
    )
    catch_up(
        spark,
        store_monitors.watch_new_jobs(
            stream_added_jobs(spark, store.location), f"{tmp_path}/feed"
        ),
    )
    outbox_df = store_monitors.read_outbox_jobs(spark, f"{tmp_path}/feed")
    assert sorted((row.id, row.title) for row in outbox_df.collect()) == [
        (1, "a"),
        (2, "b"),
    ]
    assert sorted((row.id, row.title) for row in store.read().collect()) == [
        (1, "A"),
        (2, "b"),
    ]


@pytest.mark.parametrize(
    ("has_published", "status"), [(False, ("empty", 0)), (True, ("populated", 1))]
)
def test_check_store_modifies_no_files_after_writer_crash(
    spark, tmp_path, monkeypatch, has_published, status
):
    store = JobStore.create(spark, tmp_path)
    original_become = OwnedDirectory.become

    def crash_on_publish(directory, target):
        if has_published:
            original_become(directory, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OwnedDirectory, "become", crash_on_publish)
        patch.setattr(OwnedDirectory, "remove", lambda _: None)
        submit(store, "a")
    mtimes_before = get_file_mtimes(tmp_path)
    assert check_store(spark, tmp_path) == status
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_repeated_refresh_writes_nothing(spark, odd_dir):
    tables = TableReader(spark, odd_dir)
    files_per_run = []
    store = create_scratch_store(tables)
    for _ in range(2):
        maintenance.refresh_last_seen(
            store, tables.read("job_cards"), tables.read("boards")
        )
        files_per_run.append(store.read().inputFiles())
    assert files_per_run[0] == files_per_run[1]


def test_ingest_leaves_only_its_report_in_scratch_space(spark, odd_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("jobsieve-*/*"))
    api.ingest_cards(spark, odd_dir, tmp_path)
    assert [
        path.name[:6]
        for path in set(checkpoint_dir.glob("jobsieve-*/*")) - paths_before
    ] == ["result"]


def test_bulk_loads_match_row_by_row_inserts(spark, data_dir):
    def get_id_and_hash(row_id, row):
        hash_fields = row["source"], row["title"], row["company"]
        return row_id, (
            None
            if None in hash_fields
            else row.get("job_hash") or job_hash(*hash_fields)
        )

    ids, hashes = (
        {row[name] for row in read_table_rows(data_dir, "peer_jobs")}
        for name in ("id", "job_hash")
    )
    expected = Counter()
    for batch, (table, id_column) in enumerate(
        [("jobs", "id"), ("job_submissions", "submission_id")], start=1
    ):
        for row_id, digest in sorted(
            get_id_and_hash(row[id_column], row)
            for row in read_table_rows(data_dir, table)
        ):
            violations = {
                "null_field": digest is None,
                "id_taken": row_id in ids,
                "hash_taken": digest in hashes,
            }
            expected[
                batch, row_id, next(filter(violations.get, violations), "stored")
            ] += 1
            if not any(violations.values()):
                ids.add(row_id)
                hashes.add(digest)
    assert {
        row[:3]: row[3]
        for row in store_plans.enforce_store_constraints(spark, data_dir).collect()
    } == expected


def reference_store_stages(data_dir: str) -> Iterator[tuple[str, list[dict]]]:
    """Yield the stage name and expected store rows after a crawl, insert, merge and clear, computed row by row."""
    crawl_inputs = (
        read_table_rows(data_dir, name)
        for name in ("listing_pages", "crawl_runs", "boards", "jobs")
    )
    jobs_by_hash = {
        row["job_hash"]: row for row in brute_force.ingest_pages(*crawl_inputs)[0]
    }

    def insert_if_absent(digest: str, row: dict) -> None:
        jobs_by_hash.setdefault(
            digest,
            {
                **row,
                "job_hash": digest,
                "id": max(stored["id"] for stored in jobs_by_hash.values()) + 1,
            },
        )

    yield "crawled", list(jobs_by_hash.values())
    for row in sorted(
        read_table_rows(data_dir, "job_submissions"), key=itemgetter("submission_id")
    ):
        if None not in (hash_fields := (row["source"], row["title"], row["company"])):
            insert_if_absent(
                job_hash(*hash_fields),
                {**row, "created_at": row["submitted_at"].replace(microsecond=0)},
            )
    yield "inserted", list(jobs_by_hash.values())
    for row in sorted(read_table_rows(data_dir, "peer_jobs"), key=itemgetter("id")):
        insert_if_absent(row["job_hash"], row)
        existing = jobs_by_hash[row["job_hash"]]
        if row["created_at"] and row["created_at"] < (
            existing["created_at"] or at("9999-01-01")
        ):
            jobs_by_hash[row["job_hash"]] = {**row, "id": existing["id"]}
    yield "merged", list(jobs_by_hash.values())
    yield "cleared", []


def test_all_readers_see_each_change(spark, odd_dir):
    def format_local_time(row: dict) -> str:
        return (
            f"{row['created_at'].astimezone(ZoneInfo('America/Sao_Paulo')):%F %T}"
            if row["created_at"]
            else ""
        )

    def matches_keyword(row: dict) -> bool:
        return any(
            "sênior".encode() in row[name].encode().lower()
            for name in ("title", "company")
        )

    expected = []
    cards = brute_force.distinct_complete_cards(read_table_rows(odd_dir, "job_cards"))
    for stage, jobs in reference_store_stages(odd_dir):
        company_counts, hashes = Counter(row["company"] for row in jobs), {
            row["job_hash"] for row in jobs
        }
        sorted_jobs = sorted(
            sorted(jobs, key=itemgetter("id")), key=format_local_time, reverse=True
        )
        expected.append(
            {
                "stage": stage,
                "n_jobs": len(jobs),
                "n_last_24h": sum(
                    row["created_at"] > at("2019-04-29 12:00")
                    for row in jobs
                    if row["created_at"]
                ),
                "top_company": min(
                    company_counts,
                    key=lambda name: (-company_counts[name], name),
                    default=None,
                ),
                "n_listed": len(jobs),
                "latest_ids": [row["id"] for row in sorted_jobs[:10]],
                "n_hits": sum(
                    matches_keyword(row)
                    for row in jobs
                    if row["source"] == "Mural Anil"
                ),
                "n_known": sum(card["job_hash"] in hashes for card in cards),
                "n_companies": len(set(map(brute_force.fold, company_counts))),
                "n_exported": len(jobs),
            }
        )
    assert (
        len(read_table_rows(odd_dir, "jobs"))
        < expected[0]["n_jobs"]
        < expected[1]["n_jobs"]
        < expected[2]["n_jobs"]
    )
    assert collect_rows(browsing.crawl_and_browse(spark, odd_dir)) == expected
