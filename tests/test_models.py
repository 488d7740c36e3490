"""Tests for model quality on held-out data and for the absence of data leakage."""

import json
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobsieve.models import forecast, relevance, title_groups
from jobsieve.plans import learning
from jobsieve.sources.tables import TableReader
from tests.brute_force import matches, normalize_keywords, word_set
from tests.support import (
    assert_same_rows,
    at,
    make_input_df,
    job,
    collect_rows,
    read_table_rows,
)


def test_relevance_labels_splits_and_scores(spark, data_dir):
    label_rows = [
        row
        for row in read_table_rows(data_dir, "job_labels")
        if row["relevant"] is not None
    ]
    labels = {
        row["job_id"]: row["relevant"]
        for row in sorted(label_rows, key=lambda r: (r["labeled_at"], r["relevant"]))
    }
    actual_by_id = {
        row["id"]: row
        for row in collect_rows(learning.learn_job_relevance(spark, data_dir))
    }
    score_by_title = {}
    for stored_job in read_table_rows(data_dir, "jobs"):
        row, label = actual_by_id.pop(stored_job["id"]), labels.get(stored_job["id"])
        split = (
            "unlabeled"
            if label is None
            else "test" if stored_job["job_hash"][0] in "0123" else "train"
        )
        assert (row["label"], row["split"]) == (label, split)
        assert (
            0
            <= row["score"]
            == score_by_title.setdefault(stored_job["title"], row["score"])
            <= 1
        )
    assert not actual_by_id


def test_relevance_model_meets_auc_threshold_reloads_and_ignores_test_labels(
    spark, sample_dir, tmp_path
):
    jobs_df, labels_df = map(
        TableReader(spark, sample_dir).read, ("jobs", "job_labels")
    )
    scored_df = relevance.train_relevance_model(
        jobs_df, labels_df, str(tmp_path / "first")
    )
    held_out = scored_df.where("split = 'test'").collect()
    positive_scores, negative_scores = (
        [row.score for row in held_out if row.label is label] for label in (True, False)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        / len(positive_scores)
        / len(negative_scores)
    )
    assert auc > 0.85
    assert json.loads((tmp_path / "first/quality.json").read_text())[
        "auc"
    ] == pytest.approx(auc, abs=0.005)

    expected = collect_rows(scored_df.select("id", "score"))
    reloaded_df = relevance.score(
        jobs_df, relevance.load_model(str(tmp_path / "first"))
    )
    assert_same_rows(collect_rows(reloaded_df.select("id", "score")), expected)
    flipped_labels_df = labels_df.withColumn(
        "relevant", col("relevant") != col("job_id").isin([row.id for row in held_out])
    )
    retrained_df = relevance.train_relevance_model(
        jobs_df, flipped_labels_df, str(tmp_path / "second")
    )
    assert_same_rows(collect_rows(retrained_df.select("id", "score")), expected)


def test_single_class_training_data_yields_neutral_scores(spark, odd_dir, tmp_path):
    jobs_df, labels_df = map(TableReader(spark, odd_dir).read, ("jobs", "job_labels"))
    scored_df = relevance.train_relevance_model(
        jobs_df, labels_df.where("relevant"), str(tmp_path)
    )
    reloaded_df = relevance.score(jobs_df, relevance.load_model(str(tmp_path)))
    assert {row.score for row in scored_df.collect() + reloaded_df.collect()} == {0.5}


def test_titles_with_equal_word_sets_share_a_group(spark, data_dir):
    actual_by_id = {
        row["id"]: row
        for row in collect_rows(learning.learn_title_groups(spark, data_dir))
    }
    group_by_word_set = {frozenset(): None}
    for stored_job in read_table_rows(data_dir, "jobs"):
        row, words = actual_by_id.pop(stored_job["id"]), word_set(stored_job["title"])
        assert row["n_words"] == len(words)
        assert row["group_no"] == group_by_word_set.setdefault(words, row["group_no"])
        assert not words or row["group_no"] in range(20)
    assert not actual_by_id


def scatter(word_sets):
    """Return the sum of squared distances from the word sets' unit vectors to their centroid."""
    vector_sum = Counter()
    for words in word_sets:
        vector_sum.update(dict.fromkeys(words, len(words) ** -0.5))
    return len(word_sets) - sum(value**2 for value in vector_sum.values()) / len(
        word_sets
    )


def test_title_group_model_reduces_scatter_reloads_and_writes_summaries(
    spark, sample_dir, tmp_path
):
    jobs_df = TableReader(spark, sample_dir).read("jobs")
    assignments = {
        row.id: row.group_no
        for row in title_groups.train_title_group_model(
            jobs_df, str(tmp_path)
        ).collect()
    }
    groups = defaultdict(list)
    for row in read_table_rows(sample_dir, "jobs"):
        groups[assignments[row["id"]]].append(word_set(row["title"]))
    groups.pop(None, None)
    assert sum(map(scatter, groups.values())) < 0.85 * scatter(sum(groups.values(), []))
    reloaded_df = title_groups.assign_groups(
        jobs_df, title_groups.load_model(str(tmp_path))
    )
    assert {row.id: row.group_no for row in reloaded_df.collect()} == assignments
    summaries = spark.read.parquet(str(tmp_path / "groups")).collect()
    assert {row.group_no: row.n_jobs for row in summaries} == {
        group_no: len(word_sets) for group_no, word_sets in groups.items()
    }
    assert all(
        set(row.typical_words) <= frozenset().union(*groups[row.group_no])
        for row in summaries
    )


def test_single_distinct_title_yields_one_group(spark, tmp_path):
    jobs_df = make_input_df(
        spark, "jobs", [job(1, "Dados"), job(2, "DADOS 7"), job(3, "7")]
    )
    assert {
        row.id: row.group_no
        for row in title_groups.train_title_group_model(
            jobs_df, str(tmp_path)
        ).collect()
    } == {
        1: 0,
        2: 0,
        3: None,
    }


def test_forecast_rows_have_correct_actuals_and_baselines(spark, data_dir):
    start = date(2019, 2, 15)
    counts_by_source = defaultdict(Counter)
    for row in read_table_rows(data_dir, "jobs"):
        if row["created_at"]:
            counts_by_source[row["source"]][
                row["created_at"].astimezone(ZoneInfo("America/Sao_Paulo")).date()
            ] += 1
    expected = [
        {
            "source": source,
            "day": day,
            "actual": daily_counts[day],
            "baseline": history_total / (start - min(daily_counts)).days,
        }
        for source, daily_counts in counts_by_source.items()
        if (
            history_total := sum(
                n for created_day, n in daily_counts.items() if created_day < start
            )
        )
        for day in (start + timedelta(offset) for offset in range(14))
    ]
    forecast_rows = collect_rows(learning.forecast_new_jobs(spark, data_dir))
    assert all(0 <= row.pop("forecast") < math.inf for row in forecast_rows)
    assert_same_rows(forecast_rows, expected)


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_sample_dir):
    jobs_df = TableReader(spark, large_sample_dir).read("jobs")
    start = date(2019, 2, 15)
    result_df = forecast.forecast_new_jobs(jobs_df, start)
    abs_errors = result_df.agg(
        *(F.sum(F.abs(col(name) - col("actual"))) for name in ("forecast", "baseline"))
    ).first()
    assert abs_errors[0] < 0.5 * abs_errors[1]
    history_only_df = forecast.forecast_new_jobs(
        jobs_df.where(col("created_at") < at("2019-02-15 02:00:00")), start
    )
    assert_same_rows(
        collect_rows(history_only_df.drop("actual")),
        collect_rows(result_df.drop("actual")),
    )


def test_suggestions_exclude_existing_keywords_and_are_ranked_by_similarity(
    spark, data_dir
):
    existing_keywords = {
        keyword
        for run in read_table_rows(data_dir, "crawl_runs")
        for keyword in normalize_keywords(run["keywords"])
    }
    similarities_by_keyword = defaultdict(list)
    for row in learning.suggest_keywords(spark, data_dir).orderBy("place").collect():
        assert row.keyword in existing_keywords and not any(
            matches(row.suggestion, keyword) for keyword in existing_keywords
        )
        similarities_by_keyword[row.keyword].append(row.similarity)
        assert row.place == len(similarities_by_keyword[row.keyword]) <= 5
        assert 0 < row.similarity == min(similarities_by_keyword[row.keyword]) <= 1


def test_known_keyword_variants_rank_first(spark, large_sample_dir):
    variants = {
        "go": "golang",
        "node": "nodejs",
        "back-end": "backend",
        "full stack": "full-stack",
        "php": "php7",
    }
    variants |= {"python": "python3", "dados": "metadados"}
    suggestions = learning.suggest_keywords(spark, large_sample_dir).collect()
    assert (
        variants.items()
        <= {
            row.keyword: row.suggestion for row in suggestions if row.place == 1
        }.items()
    )
    # 'elt' only appears in 'ETL/ELT', which the keyword 'etl' already matches.
    assert "elt" not in {row.suggestion for row in suggestions}
