"""K-means clustering of stored jobs by the word sets of their titles."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from jobsieve.functions.text import title_word_set
from jobsieve.operators.ordering import top_per_group
from jobsieve.sources.scratch import materialize

MAX_GROUPS = 20
# Feature hashing keeps the model size independent of the vocabulary.
NUM_WORD_FEATURES = 1 << 13
MAX_ITERATIONS = 8
TOP_WORDS_PER_GROUP = 8


def train(
    jobs: DataFrame, max_groups: int = MAX_GROUPS, seed: int = 0
) -> PipelineModel:
    """Fit k-means on job titles. Return an empty pipeline if no title contains a word."""
    titles = materialize(jobs.select(title_word_set("title").alias("words"))).where(
        size("words") > 0
    )
    if titles.isEmpty():
        return PipelineModel([])
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="words",
                outputCol="present",
                numFeatures=NUM_WORD_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="present", outputCol="features"),
            # The block solver fails when there are fewer distinct titles than groups.
            KMeans(
                k=max_groups,
                maxIter=MAX_ITERATIONS,
                seed=seed,
                solver="row",
                predictionCol="group_no",
            ),
        ]
    )
    return pipeline.fit(titles)


def assign_groups(jobs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each job's `words` and its `group_no`, which is null for a title without words."""
    tokenized = jobs.withColumn("words", title_word_set("title"))
    predictions = (
        model.transform(tokenized)
        if model.stages
        else tokenized.withColumn("group_no", lit(0))
    )
    return predictions.select(
        *tokenized.columns, when(size("words") > 0, col("group_no")).alias("group_no")
    )


def describe_groups(
    assignments: DataFrame, n_words: int = TOP_WORDS_PER_GROUP
) -> DataFrame:
    """Return each group's size and top words, ranked by how frequent in and specific to the group they are."""
    members = assignments.where(col("group_no").isNotNull())
    word_counts = (
        members.select("group_no", explode("words").alias("word"))
        .groupBy("group_no", "word")
        .count()
    )
    word_weights = word_counts.withColumn(
        "weight", F.pow("count", 2) / F.sum("count").over(Window.partitionBy("word"))
    )
    top_words = (
        top_per_group(word_weights, ["group_no"], [desc("weight"), "word"], n_words)
        .groupBy("group_no")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias(
                "typical_words"
            )
        )
    )
    return (
        members.groupBy("group_no")
        .agg(count("*").alias("n_jobs"))
        .join(top_words, "group_no")
    )


def train_title_group_model(
    jobs: DataFrame, output_dir: str, max_groups: int = MAX_GROUPS
) -> DataFrame:
    """Cluster all jobs. Save the model and a `groups` summary table to a new directory."""
    model = train(jobs, max_groups)
    model.save(f"{output_dir}/model")
    assignments = materialize(
        assign_groups(jobs.select("id", "title"), model).drop("title")
    )
    describe_groups(assignments).write.parquet(f"{output_dir}/groups")
    return assignments.select("id", size("words").alias("n_words"), "group_no")


def load_model(model_dir: str) -> PipelineModel:
    """Load the model saved by `train_title_group_model`, to run `assign_groups` on new jobs without retraining."""
    return PipelineModel.load(f"{model_dir}/model")
