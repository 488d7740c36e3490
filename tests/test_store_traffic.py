"""Tests that reads and writes on a large store avoid unnecessary materialization and shuffles."""

import pytest
from pyspark.sql.functions import udf

from jobsieve.operators import cards, views
from jobsieve.plans.browsing import crawl_and_browse
from jobsieve.sources import scratch
from jobsieve.sources.store import JobStore
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    make_input_df,
    job,
    get_executed_plan,
    collect_rows,
    submit,
)

JOBS = [job(key, f"t{key}") for key in range(20)]


@pytest.fixture
def written(monkeypatch):
    """Record the column names of each DataFrame materialized to scratch space."""
    written_columns = []
    original_write = scratch._written

    def spy_write(df, *args):
        written_columns.append(df.columns)
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_written", spy_write)
    return written_columns


def test_full_listing_is_not_materialized(spark, written):
    listing_df = views.list_jobs(make_input_df(spark, "jobs", JOBS))
    assert [(row.place, row.title) for row in listing_df.collect()] == [
        (job_id + 1, f"t{job_id}") for job_id in range(20)
    ]
    assert not written


def test_large_card_lookup_shuffles_each_side_once(spark, as_if_large, written):
    # Synthetic case: manually edited hashes that match no card.
    edited_jobs = [
        {**JOBS[0], "job_hash": JOBS[0]["job_hash"].upper()},
        {**JOBS[1], "job_hash": "stale"},
    ]
    card = {"source": "Mural Anil", "company_raw": "acme"}
    raw_cards = [{**card, "seq": seq, "title_raw": f"T{seq % 30}"} for seq in range(90)]
    lookup_df = cards.find_in_store(
        make_input_df(spark, "job_cards", raw_cards * 2),
        make_input_df(spark, "jobs", edited_jobs + JOBS[2:]),
    )
    assert get_executed_plan(lookup_df).count("Exchange") == 2 and not written
    assert sorted(map(tuple, lookup_df.collect())) == [
        (
            seq,
            job(job_id, f"t{job_id}")["job_hash"],
            2 <= job_id < 20,
            job_id if 2 <= job_id < 20 else None,
        )
        for seq, job_id in enumerate([*range(30)] * 3)
    ]


@pytest.mark.parametrize("n_stored", [0, 20, 400])
def test_prehashed_and_raw_cards_give_same_lookup_results(spark, as_if_large, n_stored):
    card = {"seq": 1, "source": "Mural Anil", "title_raw": " T1", "company_raw": "acme"}
    edge_cases = [
        {"source": None},
        {"title_raw": None},
        {"title_raw": ""},
        {"error": "timeout"},
    ]
    edge_case_cards = [
        {**card, "seq": seq, **overrides} for seq, overrides in enumerate(edge_cases, 2)
    ]
    raw_df = make_input_df(
        spark,
        "job_cards",
        [
            card,
            card,
            {**card, "title_raw": "t2"},
            {**card, "seq": None},
            *edge_case_cards,
        ],
    )
    stored_df = make_input_df(
        spark, "jobs", [job(job_id, f"t{job_id}") for job_id in range(n_stored)]
    )
    hashed_cards = cards.hash_cards(raw_df)
    assert hashed_cards.count == 6
    assert_same_rows(
        collect_rows(cards.find_in_store(hashed_cards, stored_df)),
        collect_rows(cards.find_in_store(raw_df, stored_df)),
    )


def test_browsing_hashes_cards_once_and_lists_each_version_once(
    spark, tmp_path, monkeypatch
):
    writes, original_write = [], scratch._written

    def spy_write(df, *args):
        writes.append(
            (
                df.columns,
                df.inputFiles(),
                df._jdf.queryExecution().optimizedPlan().toString(),
            )
        )
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_written", spy_write)
    card = {"seq": 1, "source": "Mural Anil", "title_raw": "T1", "company_raw": "acme"}
    stages = crawl_and_browse(
        spark, odd_tables.write(tmp_path, {"jobs": JOBS, "job_cards": [card] * 2})
    ).collect()
    assert [(row.n_listed, row.n_known) for row in stages] == [(20, 1)] * 3 + [(0, 0)]
    assert (
        sum(
            any("job_cards.parquet" in path for path in files) for _, files, _ in writes
        )
        == 1
    )
    listing_counts = [
        plan.count("direct_shuffle_partition_id")
        for columns, _, plan in writes
        if "n_listed" in columns
    ]
    assert listing_counts == [1, 1, 1, 0]


def test_bulk_insert_materializes_jobs_once(spark, tmp_path, as_if_large, written):
    make_input_df(
        spark, "jobs", [job(job_id, f"t{job_id}", "c", "s") for job_id in range(20)]
    ).write.parquet(str(tmp_path / "jobs"))
    outcomes_df = submit(
        JobStore.open(spark, tmp_path / "jobs"), "t1", "new", "NEW", "other"
    )
    assert {row.submission_id: row.id for row in outcomes_df.collect()} == {
        0: None,
        1: 20,
        2: None,
        3: 21,
    }
    assert len(written) == 1


def test_rewrite_evaluates_transform_once(spark, tmp_path):
    make_input_df(spark, "jobs", JOBS).coalesce(1).write.parquet(str(tmp_path / "jobs"))
    store = JobStore.open(spark, tmp_path / "jobs")
    n_calls = spark.sparkContext.accumulator(0)
    upper_udf = udf(lambda title: n_calls.add(1) or title.upper())
    store.rewrite(
        spark.range(1), lambda jobs_df: jobs_df.withColumn("title", upper_udf("title"))
    )
    assert {row.id: row.title for row in store.read().collect()} == {
        job_id: f"T{job_id}" for job_id in range(20)
    }
    assert n_calls.value == len(JOBS)
