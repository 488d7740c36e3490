"""Tests for view ordering, limits and parameters, which unordered row comparisons do not cover."""

import pytest
from pyspark.sql.functions import lit

from jobsieve.operators import requests, saved_searches, views
from jobsieve.sources.tables import TableReader
from tests.support import assert_same_rows, at, make_input_df, job, collect_rows


@pytest.fixture(scope="module")
def jobs(spark):
    """Jobs spanning the end of DST at 02:00 UTC: job 3 is the newest but has the earliest local time."""
    return make_input_df(
        spark,
        "jobs",
        [
            job(4, "Dados", created_at=None),
            job(3, "Dados", source="Painel Ocre", created_at=at("2019-02-17 02:10:00")),
            job(2, "Outro", "Metadados", created_at=at("2019-02-17 01:50:00")),
            job(1, "DADOS", "dados", created_at=at("2019-02-17 01:50:00")),
        ],
    )


def ids(df):
    return [row.id for row in df.collect()]


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(2, [1, 2]), *((limit, [1, 2, 3, 4]) for limit in (9, None, 0, -1))],
)
def test_listings_sort_by_local_time(jobs, limit, expected):
    assert ids(views.list_jobs(jobs, limit).orderBy("place")) == expected


def test_preview_and_search_sort_by_utc_timestamp(jobs):
    assert (
        ids(views.preview(jobs))
        == ids(views.search_jobs(jobs, "dados"))
        == [3, 1, 2, 4]
    )


def test_empty_source_or_keyword_does_not_filter(jobs):
    assert ids(views.search_jobs(jobs, "", "")) == [3, 1, 2, 4]
    assert ids(views.search_jobs(jobs, "", "Painel Ocre")) == [3]
    assert views.search_listing(jobs, "dados", "painel ocre").count == 0
    assert views.search_listing(jobs, "_dados").count == 1


def test_last_24h_excludes_window_start_and_includes_future_timestamps(spark):
    timestamps = ["2019-02-27 12:00:00", "2019-02-27 12:00:01", "2019-02-28 13:00:00"]
    jobs_df = make_input_df(
        spark,
        "jobs",
        [
            job(job_id, "t", created_at=at(timestamp))
            for job_id, timestamp in enumerate(timestamps)
        ],
    )
    assert ids(jobs_df.where(views.is_recent(at("2019-02-28 12:00:00.9")))) == [1, 2]


def test_scalar_keyword_is_treated_as_single_element_list(spark):
    runs_df = make_input_df(
        spark, "crawl_runs", [{"run_id": 1, "page_limit": 2}]
    ).withColumn("keywords", lit(" Full Stack"))
    plan_df = requests.build_request_plan(runs_df, make_input_df(spark, "boards", []))
    assert list(map(tuple, plan_df.collect())) == [
        (1, 1, 1, "full stack", None),
        (1, 1, 2, "full stack", None),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_indexed_and_inlined_saved_searches_return_same_matches(spark, request, tables):
    input_dfs = list(
        map(
            TableReader(spark, request.getfixturevalue(tables)).read,
            ("jobs", "saved_searches"),
        )
    )
    inlined_df = saved_searches.match_saved_searches(*input_dfs)
    indexed_df = saved_searches.match_saved_searches(*input_dfs, max_inlined=0)
    assert_same_rows(collect_rows(indexed_df), collect_rows(inlined_df))
