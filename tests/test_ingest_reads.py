"""Tests that ingestion avoids redundant scans of the cards and the job store."""

import pytest

from jobsieve.operators import ingest
from jobsieve.plans.ingest import ingest_restart
from jobsieve.sources.lookups import is_bulk_load
from jobsieve.sources.store import JobStore
from tests import odd_tables
from tests.support import at, make_input_df, job

RUNS = [{"run_id": 1, "source": "a", "keywords": ["dados"]}]


def card(
    seq: int,
    source: str | None,
    title: str | None,
    day: str | None = "2019-03-01",
    **overrides,
) -> dict:
    text_fields = {"source": source, "title_raw": title, "company_raw": "Acme"}
    return {
        "seq": seq,
        "run_id": 1,
        "fetched_at": day and at(day),
        **text_fields,
        **overrides,
    }


@pytest.fixture
def counted(spark, monkeypatch):
    """Spy on DataFrame.count() and return the list of DataFrames it is called on."""
    counted_dfs, df_class = [], type(spark.range(0))
    original_count = df_class.count
    monkeypatch.setattr(
        df_class, "count", lambda df: counted_dfs.append(df) or original_count(df)
    )
    return counted_dfs


def test_bulk_ingest_does_not_count_cards_or_store(
    spark, tmp_path, as_if_large, counted
):
    make_input_df(spark, "jobs", [job(1, "dados 0", source="a")]).coalesce(
        1
    ).write.parquet(str(tmp_path / "jobs"))
    cards_df = make_input_df(
        spark, "job_cards", [card(seq, "a", f"dados {seq}") for seq in range(200)]
    )
    store = JobStore.open(spark, tmp_path / "jobs")
    boards_df = make_input_df(spark, "boards", [])
    result = ingest.ingest_cards(
        store, cards_df, make_input_df(spark, "crawl_runs", RUNS), boards_df
    )
    assert not counted
    assert [tuple(row) for row in result.counters("source").collect()] == [
        ("a", 199, 1, 0, 0)
    ]


def test_is_bulk_load_uses_store_row_count_near_threshold(spark):
    hashes_df = make_input_df(
        spark, "jobs", [job(job_id, f"t{job_id}") for job_id in range(160)]
    ).select("job_hash")
    assert [is_bulk_load(n_rows, hashes_df) for n_rows in (0, 9, 10, 1000)] == [
        False,
        False,
        True,
        True,
    ]


def test_restart_reports_every_card_source_without_rescanning_cards(spark, tmp_path):
    cards = [
        *[card(1, "a", "dados 1")] * 2,
        card(2, "a", "DADOS 1", "2019-05-01"),
        card(3, "late", "dados 3", "2019-05-01"),
        card(4, "skipped", None),
        card(5, None, "dados 5"),
        card(6, "undated", "vendas", None),
        card(7, "a", None, error="timeout"),
    ]
    jobs = [job(1, "x", source="without cards"), job(2, "y", source="undated")]
    report_df = ingest_restart(
        spark,
        odd_tables.write(
            tmp_path, {"job_cards": cards, "crawl_runs": RUNS, "jobs": jobs}
        ),
    )
    assert not [path for path in report_df.inputFiles() if "job_cards.parquet" in path]
    empty_metrics = (0, 0, 0, 0, 0, None)
    expected = {
        "a": [(1, 0, 0, 1, 1, 3), (0, 2, 0, 1, 1, 3), (0, 2, 0, 1, 1, 3)],
        "late": [empty_metrics, (1, 0, 0, 0, 1, 4), (0, 1, 0, 0, 1, 4)],
        "undated": [(0, 0, 0, 0, 1, 2), (0, 0, 1, 0, 1, 2), (0, 0, 1, 0, 1, 2)],
        "skipped": [empty_metrics] * 3,
        None: [empty_metrics] * 3,
    }
    expected_rows = [
        (attempt, source, *metrics)
        for source in expected
        for attempt, metrics in enumerate(expected[source], 1)
    ]
    assert sorted(map(tuple, report_df.collect()), key=repr) == sorted(
        expected_rows, key=repr
    )


def test_restart_computes_totals_for_all_attempts_in_one_store_scan(spark, tmp_path):
    cards = [card(1, "a", "dados 1"), card(2, "a", "dados 2", "2019-05-01")]
    existing_job = job(5, "x", source="a")
    jobs = [
        existing_job,
        existing_job,
        {**job(6, "y", source="a"), "id": None},
        {**job(7, "z"), "source": None},
    ]
    report_df = ingest_restart(
        spark,
        odd_tables.write(
            tmp_path, {"job_cards": cards, "crawl_runs": RUNS, "jobs": jobs}
        ),
    )
    totals = sorted(
        (row.attempt, row.saved, row.total, row.max_id) for row in report_df.collect()
    )
    assert totals == [(1, 1, 4, 8), (2, 1, 5, 9), (3, 0, 5, 9)]
    plan = report_df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("max(id#"), plan.count("Join")) == (1, 0)
