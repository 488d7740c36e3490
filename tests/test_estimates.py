"""Tests that each estimate stays within its documented error bound of the exact result."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from jobsieve.operators import sketches
from jobsieve.plans import estimates
from tests import brute_force
from tests.support import collect_rows, read_table_rows


@pytest.fixture(params=["large_sample", "odd", "empty"])
def data_dir(request):
    """Use the large sample instead of the default one, because sketches are exact on small inputs."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def cards(data_dir):
    return brute_force.distinct_complete_cards(read_table_rows(data_dir, "job_cards"))


def test_approx_distinct_counts(spark, data_dir, cards):
    cards_by_period = defaultdict(list)
    for card in cards:
        day = card["fetched_at"].date()
        for period in ("all", str(day - timedelta(day.weekday()))):
            cards_by_period[card["source"], period].append(
                (card["job_hash"], brute_force.fold(card["company_raw"]))
            )
    actual = collect_rows(estimates.approx_distinct_jobs(spark, data_dir))
    assert sorted((row["source"], row["period"]) for row in actual) == sorted(
        cards_by_period
    )
    for row in actual:
        jobs, companies = zip(*cards_by_period[row["source"], row["period"]])
        assert row["n_cards"] == len(jobs)
        assert row["approx_jobs"] == pytest.approx(len(set(jobs)), rel=0.03)
        assert row["approx_companies"] == pytest.approx(len(set(companies)), rel=0.03)


def assert_frequency_estimates(actual, exact_counts):
    source_totals = Counter()
    for (source, _), count in exact_counts.items():
        source_totals[source] += count
    rows_by_key = {(row["source"], row["company_folded"]): row for row in actual}
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * source_totals[key[0]]
    } <= set(rows_by_key)
    for key, row in rows_by_key.items():
        assert row["source_cards"] == source_totals[key[0]]
        assert exact_counts[key] >= 0.004 * row["source_cards"]
        assert (
            abs(row["approx_cards"] - exact_counts[key]) <= 0.001 * row["source_cards"]
        )


def test_approx_frequent_companies(spark, data_dir, cards):
    exact_counts = Counter(
        (card["source"], brute_force.fold(card["company_raw"])) for card in cards
    )
    assert_frequency_estimates(
        collect_rows(estimates.approx_frequent_companies(spark, data_dir)), exact_counts
    )


def test_frequent_companies_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    company = (
        when(bucket < 50, "just in")
        .when(bucket < 89, "just out")
        .when(bucket < 3000, "")
        .otherwise(F.hex("id"))
    )
    columns = {
        "source": lit("s"),
        "title_raw": lit("t"),
        "company_raw": company,
        "error": lit(None).cast("string"),
    }
    cards_df = spark.range(400_000).withColumns(columns).withColumnRenamed("id", "seq")
    exact_counts = {("s", "just in"): 2000, ("s", "just out"): 1560, ("s", ""): 116_440}
    exact_counts.update({("s", i): 1 for i in range(280_000)})
    assert_frequency_estimates(
        collect_rows(sketches.estimate_frequent_companies(cards_df)), exact_counts
    )


def test_approx_listing_duration_percentiles(spark, data_dir, cards):
    fetch_times = defaultdict(lambda: defaultdict(list))
    for card in cards:
        fetch_times[card["source"]][card["job_hash"]].append(card["fetched_at"])
    actual = collect_rows(estimates.approx_listing_duration(spark, data_dir))
    assert sorted((row["source"], row["percentile"]) for row in actual) == [
        (source, percentile)
        for source in sorted(fetch_times)
        for percentile in (50, 90, 99)
    ]
    for row in actual:
        durations = [
            (max(times) - min(times)) // timedelta(seconds=1)
            for times in fetch_times[row["source"]].values()
        ]
        estimate, n_jobs = row["duration_seconds"], row["n_jobs"]
        assert n_jobs == len(durations) and estimate in durations
        assert (
            100 * sum(duration < estimate for duration in durations)
            <= (row["percentile"] + 1) * n_jobs
        )
        assert (
            100 * sum(duration <= estimate for duration in durations)
            >= (row["percentile"] - 1) * n_jobs
        )


def test_bloom_filter_has_no_false_negatives(spark, data_dir, cards):
    stored_hashes = {row["job_hash"] for row in read_table_rows(data_dir, "jobs")}
    actual = collect_rows(estimates.approx_stored_filter(spark, data_dir))
    assert {row["job_hash"]: row["n_cards"] for row in actual} == Counter(
        card["job_hash"] for card in cards
    )
    assert all(
        row["maybe_stored"] for row in actual if row["job_hash"] in stored_hashes
    )
    false_positive_flags = [
        row["maybe_stored"] for row in actual if row["job_hash"] not in stored_hashes
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)


@pytest.mark.parametrize("n_stored", [1_000, 2_000_000])
def test_bloom_filter_size_and_false_positive_rate_are_bounded(
    spark, tmp_path, n_stored
):
    def make_hashes_df(start, end):
        return spark.range(start, end).select(md5(F.hex("id")).alias("job_hash"))

    sketches.write_bloom_filter(make_hashes_df(0, n_stored), tmp_path)
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*") if path.is_file())
        <= 2 * n_stored + 64_000
    )
    assert (
        sketches.probe_bloom_filter(make_hashes_df(-100_000, 0), tmp_path)
        .where("maybe_stored")
        .count()
        < 600
    )
