"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, source mixing, tokenization.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. Every
stage except the last returns the `documents` schema and drops any extra columns. All stages process texts of any
length without truncation and return an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from jobsieve.llm import (
    batch_size,
    jaccard_join,
    line_dedup,
    mixing,
    piece_codec,
    quality,
    queries,
)
from jobsieve.llm.tables import DOCUMENT_COLUMNS, read_table
from jobsieve.session import build_session
from jobsieve.sources.files import Location
from jobsieve.sources.scratch import leaves_only_result, temporary_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

ENCODER_CHUNK_BYTES = 8 << 20


def _with_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to use small Arrow batches, unless the session already configures a batch size.

    The setting is not restored on return, because the stage is evaluated lazily when the caller writes its result.
    `run` and `run_into` restore it when they finish.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(
            batch_size.ARROW_BATCH_BYTES_KEY, batch_size.get_arrow_batch_bytes(spark)
        )
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the documents and labels in `sf_dir`.

    Only the text is scored, so duplicate rows are kept or dropped together. Null text is treated as empty.
    """
    return quality.keep_good_documents(
        docs.select(DOCUMENT_COLUMNS), queries.quality_model(spark, sf_dir)
    )


@_with_small_batches
def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and recompute `n_chars`. Drop documents that lose all their words.

    Rows with null or empty text or a null id pass through unchanged. Rows sharing an id count as one document.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    filtered_df = deduped_df.where(
        (col("n_dropped") == 0) | col("text").rlike(mixing.WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


@_with_small_batches
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Rows with a null id or no words are kept. Rows sharing an id are kept or dropped together.
    """
    return jaccard_join.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


@_with_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of words. Copies keep their id.

    A null source forms its own group. Texts without words are dropped. Duplicate rows get the same number of copies.
    """
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs.select(DOCUMENT_COLUMNS), weights, queries.MIX_VOLUME, queries.MAX_COPIES
    )


@_with_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, verified by round-trip decoding. Null or empty text yields no tokens."""
    return piece_codec.encode(
        docs,
        piece_codec.default_model_path(),
        verify=True,
        chunk_bytes=ENCODER_CHUNK_BYTES,
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    with _pipeline_context(spark):
        return _run_stages(spark, sf_dir)


def run_into(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, int]:
    """Like `run`, but write each stage's output to `<output_dir>/<stage>` and return the row count per stage.

    Output is moved into place only once it is complete, and stages with existing output are skipped. An
    interrupted job therefore resumes where it stopped, and each corpus needs its own `output_dir`.
    """
    output = Location(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    with _pipeline_context(spark):
        for name, stage in STAGES:
            stage_output = output / name
            if not stage_output.exists():
                with temporary_scratch(spark), output.staging() as staging:
                    stage(spark, docs, sf_dir).write.parquet((staging / name).path)
                    (staging / name).move_to(stage_output)
            docs = spark.read.parquet(stage_output.path)
            row_counts[name] = docs.count()
    return row_counts


def _pipeline_context(spark: SparkSession) -> AbstractContextManager[None]:
    """Fail fast if the tokenizer model is missing, and return a context that sets the Arrow batch size for a run."""
    piece_codec.read_model(spark, piece_codec.default_model_path())
    return batch_size.small_arrow_batches(spark)


@leaves_only_result
def _run_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = leaves_only_result(stage)(spark, docs, sf_dir)
    return last_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token ids. Run it again to go on after a stop."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args(argv)
    for name, n_rows in run_into(build_session(), args.corpus, args.output).items():
        print(f"{name}: {n_rows} rows")


if __name__ == "__main__":
    main()
