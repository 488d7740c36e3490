from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from jobsieve.llm import batch_size
from jobsieve.llm.tables import DOCUMENT_COLUMNS
from jobsieve.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    make_labelled_corpus,
    random_sentences,
    table,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows


def test_each_stage_transforms_edge_case_input(spark, tmp_path):
    rng = Random(0)
    corpus, labels = make_labelled_corpus(rng, 240)
    input_dir = write_tables(
        tmp_path,
        documents=table(DOCUMENTS_SCHEMA, corpus),
        labels=table(LABELS_SCHEMA, labels),
    )
    footer = random_sentences(rng, 8)
    duplicate_text = random_sentences(rng, 40)
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None])) for doc_id, text in corpus
    ]
    rows += [(300 + n, f"{random_sentences(rng, 9)}\n{footer}") for n in range(6)] + [
        (299, footer)
    ]
    rows += [
        (400, duplicate_text),
        (401, duplicate_text),
        (402, f"{duplicate_text} Ba ko."),
        (None, random_sentences(rng, 9)),
        rows[1],
    ]
    rows += [(403, random_sentences(rng, 6000))]
    docs_df = documents(spark, [*rows, (500, None), (501, "")])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        conflicting_columns = dict.fromkeys(
            ["score", "n_dropped", "component_id", "n_copies", "token_ids"], lit("mine")
        )
        docs_df = materialize(
            stage(spark, docs_df.withColumns(conflicting_columns), input_dir)
        )
        stage_outputs[name] = collect_rows(docs_df)
        assert name == "sentencepiece_encoding" or docs_df.columns == DOCUMENT_COLUMNS
    id_counts = {
        name: Counter(row["doc_id"] for row in output_rows)
        for name, output_rows in stage_outputs.items()
    }
    assert {row[0] for row in rows} - set(id_counts["quality_classifier"]) == {
        doc_id for doc_id, is_good in labels if not is_good
    }
    assert id_counts["quality_classifier"] - id_counts["line_dedup"] == {299: 1}
    assert [
        row["doc_id"]
        for row in stage_outputs["line_dedup"]
        if footer in (row["text"] or "")
    ] == [305]
    assert id_counts["line_dedup"] - id_counts["jaccard_join"] == {401: 1, 402: 1}
    assert {
        n / id_counts["jaccard_join"][doc_id]
        for doc_id, n in id_counts["source_mixing"].items()
    } == {1, 2}
    assert id_counts["sentencepiece_encoding"] == id_counts["source_mixing"]
    assert all(row["round_trip"] for row in stage_outputs["sentencepiece_encoding"])


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, documents=table(DOCUMENTS_SCHEMA, []), labels=table(LABELS_SCHEMA, [])
    )
    spark.conf.unset(batch_size.ARROW_BATCH_BYTES_KEY)
    result_df = corpus_pipeline.run(spark, input_dir)
    assert spark.conf.get(batch_size.ARROW_BATCH_BYTES_KEY, None) is None
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
    assert result_df.collect() == []


def test_missing_model_fails_before_first_stage(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tmp_path.as_uri())
    with pytest.raises(ValueError, match="no tokenizer file"):
        corpus_pipeline.run(spark, str(tmp_path / "not even a corpus"))


def test_failed_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    input_dir = write_tables(
        tmp_path,
        documents=table(
            DOCUMENTS_SCHEMA, [(1, "Ba ko mi."), (2, "Su ten."), (3, None)]
        ),
    )
    output_dir = tmp_path / "output"
    encoding_stage = corpus_pipeline.encode_tokens
    stages = [
        ("first", lambda spark, docs, sf_dir: docs.where("doc_id > 1")),
        ("second", failing_stage),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_into(spark, input_dir, str(output_dir))
    assert [path.name for path in output_dir.iterdir()] == ["first"]
    stages[:] = [("first", failing_stage), ("second", encoding_stage)]
    corpus_pipeline.main([input_dir, str(output_dir)])
    assert capsys.readouterr().out.endswith("first: 2 rows\nsecond: 2 rows\n")
    expected_df = encoding_stage(
        spark, documents(spark, [(2, "Su ten."), (3, None)]), input_dir
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(output_dir / "second"))),
        collect_rows(expected_df),
    )
