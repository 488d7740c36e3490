"""Relevance classifier that learns from user feedback which stored jobs are technical.

The keyword filter lets through false positives, such as a sales role for data plans. The model is
naive Bayes over title words. It is fitted from integer counts in a single pass, so the same
feedback produces the same scores on any cluster.
"""

import json
import logging
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, substring, when

from jobsieve.functions.text import title_word_set
from jobsieve.sources.files import Location
from jobsieve.sources.scratch import materialize

NUM_WORD_FEATURES = 1 << 16
# Jobs whose hash starts with one of these digits (25% of jobs) are held out as the test set.
TEST_HASH_DIGITS = ["0", "1", "2", "3"]
NEUTRAL_SCORE = 0.5

_log = logging.getLogger(__name__)


class ModelMetrics(NamedTuple):
    """Class counts and area under the ROC curve. `auc` is None unless both classes are present."""

    n_relevant: int
    n_irrelevant: int
    auc: float | None


def label_jobs(jobs: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add `label`, the latest non-null feedback (true wins ties), and the train/test `split`."""
    feedback_by_job = feedback.where(col("relevant").isNotNull()).groupBy(
        col("job_id").alias("id")
    )
    labels = feedback_by_job.agg(
        F.max(struct("labeled_at", "relevant"))["relevant"].alias("label")
    )
    is_held_out = substring("job_hash", 1, 1).isin(TEST_HASH_DIGITS)
    split = (
        when(col("label").isNull(), "unlabeled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    return jobs.join(labels, "id", "left").withColumn("split", split)


def train(labeled_jobs: DataFrame) -> PipelineModel:
    """Fit the model. If either class is missing, return an empty pipeline, which scores all jobs equally."""
    if not all(_count_classes(labeled_jobs)):
        return PipelineModel([])
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_WORD_FEATURES,
                binary=True,
            ),
            NaiveBayes(
                labelCol="target", smoothing=0.1, rawPredictionCol="", predictionCol=""
            ),
        ]
    )
    return pipeline.fit(
        labeled_jobs.select(
            title_word_set("title").alias("words"),
            col("label").cast("int").alias("target"),
        )
    )


def score(jobs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the predicted probability that the job is relevant."""
    if not model.stages:
        return jobs.withColumn("score", lit(NEUTRAL_SCORE))
    predictions = model.transform(jobs.withColumn("words", title_word_set("title")))
    return predictions.select(
        *jobs.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def evaluate(scored_jobs: DataFrame) -> ModelMetrics:
    """Compute class counts and AUC from scores and labels."""
    class_counts = _count_classes(scored_jobs)
    if not all(class_counts):
        return ModelMetrics(*class_counts, None)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName="areaUnderROC"
    )
    return ModelMetrics(
        *class_counts,
        evaluator.evaluate(scored_jobs.select("score", col("label").cast("double"))),
    )


def train_relevance_model(
    jobs: DataFrame, feedback: DataFrame, output_dir: str
) -> DataFrame:
    """Train on the 'train' split and score all jobs. Save the model and its test metrics to a new directory."""
    labeled_jobs = materialize(
        label_jobs(jobs, feedback).select("id", "title", "label", "split")
    )
    model = train(labeled_jobs.where(col("split") == "train"))
    metrics = evaluate(score(labeled_jobs.where(col("split") == "test"), model))
    _log.info("relevance on held-out jobs: %s", metrics)
    model.save(f"{output_dir}/model")
    (Location(jobs.sparkSession, output_dir) / "quality.json").write_text(
        json.dumps(metrics._asdict())
    )
    return score(labeled_jobs, model).drop("title")


def load_model(model_dir: str) -> PipelineModel:
    """Load the model saved by `train_relevance_model`, to `score` new jobs without retraining."""
    return PipelineModel.load(f"{model_dir}/model")


def _count_classes(labeled_jobs: DataFrame) -> tuple[int, int]:
    return tuple(labeled_jobs.agg(count_if("label"), count_if(~col("label"))).first())
