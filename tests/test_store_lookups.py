"""Tests that hash and id lookups scan little data and that the store layout does not affect results."""

import pytest
from pyspark.sql.functions import lit

from jobsieve import api
from jobsieve.plans import cards, cards_sql, ingest, ingest_sql, views, views_sql
from jobsieve.plans.workspace import create_scratch_store
from jobsieve.sources import lookups
from jobsieve.sources.store import JobStore
from jobsieve.sources.tables import TableReader, using_store
from tests.support import assert_matches_sql, make_input_df, job, get_executed_plan

JOBS_PER_BATCH = 200


@pytest.fixture(scope="module", params=[None, 1], ids=["plain", "organised"])
def store(request, spark, tmp_path_factory):
    """A store with ids 0 to 399 in two batches whose hash ranges overlap."""
    store = JobStore.create(spark, tmp_path_factory.mktemp("store"))
    if request.param:
        store.reorganize(request.param)
    for first_id in (0, JOBS_PER_BATCH):
        store.append(
            make_input_df(
                spark,
                "jobs",
                [
                    job(job_id, f"t{job_id}")
                    for job_id in range(first_id, first_id + JOBS_PER_BATCH)
                ],
            )
        )
    return store


@pytest.fixture(scope="module")
def organised_odd_jobs(spark, odd_dir):
    store = create_scratch_store(TableReader(spark, odd_dir))
    store.reorganize(2)
    return store.location


def count_scanned_store_rows(df) -> int:
    """Return the output row count of the plan's only store scan. The plan must already have been executed."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    (scan,) = (
        scan for scan in scans if "/batch=added" in scan.relation().inputFiles()[0]
    )
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("title", "ids"), [("t7", [7]), ("T399 ", [399]), ("t400", [])]
)
def test_lookup_skips_row_groups_without_the_hash(spark, store, set_conf, title, ids):
    set_conf("spark.sql.adaptive.enabled", "false")
    found_df = api.find_job(spark, store.location, "Mural Anil", title, "acme")
    assert [row.id for row in found_df.collect()] == ids
    assert len(ids) <= count_scanned_store_rows(found_df) <= JOBS_PER_BATCH * len(ids)


@pytest.mark.parametrize(
    ("ids", "taken", "at_most"),
    [
        ([400, 10**12], [], 0),
        ([399, 400, None], [399], 200),
        ([-1, 0, 250], [0, 250], 400),
    ],
)
def test_id_conflict_check_scans_only_the_incoming_id_range(
    spark, store, as_if_large, set_conf, ids, taken, at_most
):
    set_conf("spark.sql.adaptive.enabled", "false")
    flagged_df = lookups.flag_id_conflicts(
        make_input_df(spark, "jobs", [{"id": job_id} for job_id in ids]), store.read()
    )
    assert {row.id: row.is_taken for row in flagged_df.collect()} == {
        job_id: job_id in taken or None for job_id in ids
    }
    assert len(taken) <= count_scanned_store_rows(flagged_df) <= at_most


def test_id_conflict_check_broadcasts_small_batch_against_large_store(spark):
    stored_df = spark.range(5_000_000).withColumn("job_hash", lit(""))
    flagged_df = lookups.flag_id_conflicts(
        make_input_df(spark, "jobs", [{"id": -1}, {"id": 4_999_999}]), stored_df
    )
    assert any(
        "BroadcastHashJoin" in line and "LeftSemi" in line
        for line in get_executed_plan(flagged_df).splitlines()
    )
    assert {row.id: row.is_taken for row in flagged_df.collect()} == {
        -1: None,
        4_999_999: True,
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cards.jobs_exist, cards_sql.JOBS_EXIST),
        (cards.new_jobs, cards_sql.NEW_JOBS),
        (ingest.insert_jobs, ingest_sql.INSERT_JOBS),
        (views.filter_source, views_sql.FILTER_SOURCE),
        (views.count_for_source, views_sql.COUNT_FOR_SOURCE),
        (views.count_last_24h, views_sql.COUNT_LAST_24H),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_on_bucketed_store_match_reference_sql(
    spark, odd_dir, organised_odd_jobs, as_if_large, query, sql
):
    with using_store(organised_odd_jobs):
        assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
