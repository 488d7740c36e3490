"""Tests for streaming jobs across restarts: late data, duplicate rows and replayed micro-batches."""

import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from jobsieve.sources.inserts import PendingInsert
from jobsieve.sources.store import JobStore, read_jobs
from jobsieve.sources.store_feed import stream_added_jobs
from jobsieve.sources.tables import TableReader
from jobsieve.streaming import crawl_monitors, ingest, replay, store_monitors
from jobsieve.streaming.batch_log import BatchLog, AggregateSpec
from jobsieve.streaming.runner import STATE_SETTINGS, catch_up, read_input_stream
from tests import odd_tables
from tests.support import (
    arrow_table,
    at,
    make_input_df,
    job,
    collect_rows,
    submit,
    titles_by_id,
)

NOON = at("2019-03-01 12:00:00")


class StreamHarness:
    """Writes files to an input directory and restarts a streaming job to process each one."""

    def __init__(self, spark, folder, table, define_job, *job_args):
        self.spark = spark
        self.table = table
        self.define_job = define_job
        self.arguments = job_args
        self.inbox = folder / "inbox"
        self.location = str(folder / "job")
        self.inbox.mkdir()

    def deliver(self, *rows, age=timedelta()):
        path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.table, list(rows)), path)
        os.utime(path, (time.time() - age.total_seconds(),) * 2)
        self.resume()

    def resume(self):
        stream_df = read_input_stream(self.spark, self.table, str(self.inbox))
        catch_up(self.spark, self.define_job(stream_df, *self.arguments, self.location))

    def deliver_and_crash_after(self, owner, method, *rows):
        """Write the rows, crash the job right after the given method returns, then restart it."""
        original_method = getattr(owner, method)

        def call_then_crash(*args, **kwargs):
            original_method(*args, **kwargs)
            raise InterruptedError

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(owner, method, call_then_crash)
            self.deliver(*rows)
        self.resume()


def make_submission(submission_id, title):
    return {
        "submission_id": submission_id,
        "source": "s",
        "title": title,
        "company": "c",
        "submitted_at": NOON,
    }


def page(page_id, *titles, **overrides):
    cards = (
        f'<div class="informacoes-header"><a class="link-detalhes-vaga">{title}</a>'
        for title in titles
    )
    html = "".join(f'{card}<span class="emprVaga">c</span></div>' for card in cards)
    request = {"run_id": 1, "source": "s", "keyword_index": 1, "page": page_id}
    return {
        "page_id": page_id,
        **request,
        "html": html,
        "fetched_at": NOON,
        **overrides,
    }


@pytest.mark.parametrize(
    ("owner", "method"), [(BatchLog, "write"), (PendingInsert, "commit")]
)
def test_insert_counters_survive_crash_after_log_write_or_commit(
    spark, tmp_path, owner, method
):
    store_path = str(tmp_path / "store")
    harness = StreamHarness(
        spark, tmp_path, "job_submissions", ingest.insert_arriving_jobs, store_path
    )
    harness.deliver_and_crash_after(
        owner,
        method,
        make_submission(5, "a"),
        make_submission(6, "A"),
        make_submission(7, None),
    )
    harness.deliver(
        make_submission(5, "a"),
        make_submission(7, None),
        make_submission(1, " a"),
        make_submission(2, "b"),
    )
    assert collect_rows(
        ingest.read_insert_counters(spark, store_path, harness.location)
    ) == [{"source": "s", "saved": 2, "duplicates": 2, "errors": 1, "total": 2}]
    assert sorted(
        (row.id, row.title) for row in read_jobs(spark, store_path).collect()
    ) == [(1, "a"), (2, "b")]


def test_deduplication_keeps_first_card_of_earliest_batch(spark, tmp_path):
    store_path = str(tmp_path / "store")
    tables = TableReader(
        spark,
        odd_tables.write(tmp_path, {"crawl_runs": [{"run_id": 1, "keywords": ["ti"]}]}),
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        "listing_pages",
        ingest.ingest_arriving_pages,
        tables,
        store_path,
    )
    harness.deliver_and_crash_after(
        PendingInsert, "commit", page(3, "ti"), page(2, "Ti", "TI")
    )
    harness.deliver(page(1, "tI", "ti 2"), page(2, "Ti", "TI"))
    assert sorted(
        (row.id, row.title) for row in read_jobs(spark, store_path).collect()
    ) == [(1, "Ti"), (2, "ti 2")]


def test_file_is_ingested_and_counted_once_regardless_of_age(spark, tmp_path):
    store_path = str(tmp_path / "store")
    tables = TableReader(
        spark,
        odd_tables.write(tmp_path, {"crawl_runs": [{"run_id": 1, "keywords": ["ti"]}]}),
    )
    (tmp_path / "monitor").mkdir()
    monitor = StreamHarness(
        spark, tmp_path / "monitor", "listing_pages", crawl_monitors.watch_fetch_errors
    )
    for harness in (
        StreamHarness(
            spark,
            tmp_path,
            "listing_pages",
            ingest.ingest_arriving_pages,
            tables,
            store_path,
        ),
        monitor,
    ):
        harness.deliver(page(1, "ti"))
        harness.deliver(page(2, "ti 2"), page(1, "ti"), age=timedelta(days=30))
    assert titles_by_id(spark, store_path) == {1: "ti", 2: "ti 2"}
    assert crawl_monitors.fetch_errors(spark, monitor.location).first().n_pages == 2


def test_job_inserted_first_by_concurrent_writer_counts_as_duplicate(
    spark, tmp_path, monkeypatch
):
    store_path = str(tmp_path / "store")
    original_commit = PendingInsert.commit

    def commit_after_concurrent_write(pending_insert, receipt=None):
        if receipt:
            submit(JobStore.open(spark, store_path), "a")
        return original_commit(pending_insert, receipt)

    monkeypatch.setattr(PendingInsert, "commit", commit_after_concurrent_write)
    harness = StreamHarness(
        spark, tmp_path, "job_submissions", ingest.insert_arriving_jobs, store_path
    )
    harness.deliver(make_submission(1, "A"), make_submission(2, "b"))
    assert tuple(
        ingest.read_insert_counters(spark, store_path, harness.location).first()
    ) == ("s", 1, 1, 0, 2)
    assert titles_by_id(spark, store_path) == {1: "a", 2: "b"}


def test_page_is_deferred_until_its_crawl_run_arrives(spark, tmp_path):
    store_path = str(tmp_path / "store")
    tables = TableReader(spark, odd_tables.write(tmp_path, {}))
    harness = StreamHarness(
        spark,
        tmp_path,
        "listing_pages",
        ingest.ingest_arriving_pages,
        tables,
        store_path,
    )
    harness.deliver_and_crash_after(BatchLog, "write", page(1, "ti"))
    harness.deliver(page(2, "ti 2", run_id=2))
    odd_tables.write(tmp_path, {"crawl_runs": [{"run_id": 1, "keywords": ["ti"]}]})
    for _ in range(2):
        harness.resume()
        assert [row.title for row in read_jobs(spark, store_path).collect()] == ["ti"]


def test_fetch_errors_are_counted_once_after_crash(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "listing_pages", crawl_monitors.watch_fetch_errors
    )
    harness.deliver_and_crash_after(
        BatchLog, "write", page(1, status=503), page(2, status=200)
    )
    harness.deliver(page(1, status=503), page(3, error="timeout"), page(4, status=301))
    [hourly_stats] = crawl_monitors.fetch_errors(spark, harness.location).collect()
    assert (
        hourly_stats.n_pages,
        hourly_stats.n_transport_errors,
        hourly_stats.n_http_errors,
        hourly_stats.error_rate,
    ) == (4, 1, 1, 0.5)


def test_run_progress_is_counted_once_after_crash_and_deferred_until_run_arrives(
    spark, tmp_path
):
    def read_progress():
        rows = crawl_monitors.run_progress(spark, harness.location).collect()
        return [
            (row.run_id, row.n_planned, row.n_fetched, row.n_failed, row.finished)
            for row in rows
        ]

    def define_job(pages_df, location):
        return crawl_monitors.watch_run_progress(
            read_input_stream(spark, "crawl_runs", str(runs_dir)), pages_df, location
        )

    runs_dir = tmp_path / "runs"
    runs_dir.mkdir()
    harness = StreamHarness(spark, tmp_path, "listing_pages", define_job)
    harness.deliver_and_crash_after(BatchLog, "write", page(1, status=503))
    assert read_progress() == []
    pq.write_table(
        arrow_table("crawl_runs", [{"run_id": 1, "keywords": ["ti"], "page_limit": 2}]),
        runs_dir / "0.parquet",
    )
    harness.deliver_and_crash_after(
        BatchLog, "write", page(1, status=503), page(7, page=1, status=200)
    )
    assert read_progress() == [(1, 2, 1, 1, False)]
    harness.deliver(page(2, status=200))
    assert read_progress() == [(1, 2, 2, 1, True)]


def test_late_card_merges_two_listing_sessions(spark, tmp_path):
    def make_card(seq, hours):
        fetched_at = NOON + timedelta(hours=hours)
        return {
            "seq": seq,
            "source": "s",
            "title_raw": "t",
            "company_raw": "c",
            "fetched_at": fetched_at,
        }

    def read_session_sizes():
        return [
            row.n_cards
            for row in crawl_monitors.listing_spells(spark, harness.location).collect()
        ]

    harness = StreamHarness(
        spark, tmp_path, "job_cards", crawl_monitors.watch_listing_spells
    )
    harness.deliver(make_card(1, 0), make_card(3, 168))
    assert read_session_sizes() == [1, 1]
    harness.deliver_and_crash_after(BatchLog, "write", make_card(2, 1), make_card(1, 0))
    assert read_session_sizes() == [3]
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_summary_is_published_after_each_batch_and_reranks_top_companies(
    spark, tmp_path
):
    def read_section(section):
        summary_df = store_monitors.read_latest_summary(
            spark, harness.location
        ).orderBy("place")
        return [
            (row.label, row.n_jobs)
            for row in summary_df.collect()
            if row.section == section
        ]

    harness = StreamHarness(spark, tmp_path, "jobs", store_monitors.watch_summary)
    assert read_section("total") == [(None, 0)]
    harness.deliver(
        *(job(job_id, "t", company) for job_id, company in enumerate("abcdefghijz"))
    )
    assert read_section("company") == [(company, 1) for company in "abcdefghij"]
    harness.deliver_and_crash_after(BatchLog, "write", job(20, "u", "z"))
    assert read_section("company") == [("z", 2)] + [
        (company, 1) for company in "abcdefghi"
    ]
    assert read_section("total") == [(None, 12)]


def test_restart_does_not_duplicate_alerts(spark, tmp_path):
    searches_df = make_input_df(
        spark, "saved_searches", [{"search_id": 1, "keyword": "dados"}]
    )
    harness = StreamHarness(
        spark, tmp_path, "jobs", store_monitors.watch_saved_searches, searches_df
    )
    harness.deliver_and_crash_after(BatchLog, "write", job(1, "Dados"), job(2, "Outro"))
    harness.deliver(job(3, "Metadados"))
    assert sorted(
        row.job_id for row in store_monitors.alerts(spark, harness.location).collect()
    ) == [1, 3]


def test_monitor_tracks_store_appends_across_compaction(spark, tmp_path):
    store = JobStore.create(spark, tmp_path / "store")
    location = str(tmp_path / "job")
    for job_id in (1, 2):
        store.append(make_input_df(spark, "jobs", [job(job_id, f"t{job_id}")]))
        store.compact()
        catch_up(
            spark,
            store_monitors.watch_last_24h(
                stream_added_jobs(spark, store.location), location
            ),
        )
        assert [
            row.n_jobs for row in store_monitors.last_24h(spark, location).collect()
        ] == [job_id] * 24


def test_multi_file_table_is_streamed_without_copying(spark, tmp_path, monkeypatch):
    rows = [job(job_id, f"t{job_id}") for job_id in range(20)]
    location = str(tmp_path / "job")
    make_input_df(spark, "jobs", rows).repartition(4).write.parquet(
        f"{tmp_path}/jobs.parquet"
    )
    monkeypatch.delattr(replay, "scratch_path")
    replay.replay(
        TableReader(spark, tmp_path),
        ["jobs"],
        lambda jobs_df: store_monitors.watch_new_jobs(jobs_df, location),
    )
    assert sorted(
        row.id for row in store_monitors.read_outbox_jobs(spark, location).collect()
    ) == [*range(20)]
    assert len(list(tmp_path.glob("job/results/batch-*"))) == 3


def test_aggregates_are_compacted_without_double_counting_replayed_batches(
    spark, tmp_path
):
    totals = AggregateSpec("id long, n long", {"n": F.sum}, fold_every=2)
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        totals.add(
            spark.range(1).withColumn("n", lit(10**batch_id)), batch_id, tmp_path
        )
        assert totals.current(spark, tmp_path).first().n == int("1" * (batch_id + 1))
    assert all(
        "batch-4" in file for file in totals.current(spark, tmp_path).inputFiles()
    )
