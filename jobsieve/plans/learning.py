"""Queries that train and apply models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobsieve.models import forecast, keyword_suggestions, relevance, title_groups
from jobsieve.sources.scratch import scratch_path
from jobsieve.sources.tables import TableReader

FORECAST_START = date(2019, 2, 15)


def learn_job_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on user labels and score every stored job for technical relevance."""
    tables = TableReader(spark, data_dir)
    return relevance.train_relevance_model(
        tables.spread("jobs"),
        tables.read("job_labels"),
        scratch_path(spark, "relevance"),
    )


def learn_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored jobs by title into at most 20 groups."""
    return title_groups.train_title_group_model(
        TableReader(spark, data_dir).spread("jobs"), scratch_path(spark, "title-groups")
    )


def forecast_new_jobs(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Forecast two weeks of daily new jobs per board and return the predictions alongside the actual counts."""
    return forecast.forecast_new_jobs(
        TableReader(spark, data_dir).read("jobs"), start_date
    )


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional search keywords from the words and phrases in crawled titles."""
    tables = TableReader(spark, data_dir)
    return keyword_suggestions.suggest_keywords(
        tables.spread("job_cards"), tables.read("crawl_runs")
    )
