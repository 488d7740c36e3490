from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from jobsieve.llm import queries
from jobsieve.llm.mixing import cyclic_weights, mix_sources, pivotal_round, plan_mix
from tests.llm.corpora import documents, split_words
from tests.support import assert_same_rows, collect_rows, read_table_rows


def expected_word_targets(sizes: Counter) -> dict:
    """Allocate 150% of the total word count by cyclic weights 3, 1, 2, redistributing any excess over two copies of a source."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * sizes[source]
        }
        targets |= capped or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_meets_targets(docs: list[tuple], plan: list[dict]) -> None:
    sources = {doc[0]: doc[3] for doc in docs}
    lengths = {doc[0]: len(split_words(doc[1])) for doc in docs}
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        source = sources[row["doc_id"]]
        sizes[source] += lengths[row["doc_id"]]
        sampled_words[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    targets = expected_word_targets(sizes)
    assert len(plan) == len(docs)
    for row in plan:
        source = sources[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            lengths[row["doc_id"]],
            sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, as_if_large):
    rng = Random(0)
    sources = ["big"] * 600 + ["B", "a"] * 150 + ["é", "tiny", None] * 20
    rows = [
        (n, "w\t" * rng.randint(1, 30), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, None, "void"),
        (-2, " \n", None, "a"),
        (-3, "w\xa0w " * 5000, None, "B"),
    ]
    docs_df = documents(spark, rows)
    sampled_words = col("size") * col("n_copies")
    weights = cyclic_weights(docs_df, [3, 1, 2])
    plan, repartitioned_plan = (
        collect_rows(
            plan_mix(input_df, weights, 1.5, 2, fan_in=10).withColumn(
                "taken", sampled_words
            )
        )
        for input_df in (docs_df, docs_df.repartition(3, "text"))
    )
    assert_meets_targets(rows, plan)
    assert_same_rows(plan, repartitioned_plan)


def test_query_meets_targets(spark, sample_dir):
    docs = [tuple(doc.values()) for doc in read_table_rows(sample_dir, "documents")]
    assert_meets_targets(docs, collect_rows(queries.source_mix(spark, sample_dir)))


def test_upsampling_replicates_entire_rows(spark):
    rows = [
        (1, "a b", "en", "x"),
        (1, "a b", "de", "x"),
        (None, "c d", "en"),
        (2, "e f", "en", "unwanted"),
        (3, ""),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"n_copies": lit("mine"), "unit": lit(0)}
    )
    mixed_df = mix_sources(
        docs_df,
        spark.createDataFrame([("x", 2), (None, 1)], "source string, weight int"),
        volume=1.5,
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.lang) for row in mixed_df.collect()) == {
        (1, "en"): 2,
        (1, "de"): 2,
        (None, "en"): 2,
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df, [1])).collect() == []


def test_pivotal_rounding_preserves_sum_and_expected_values():
    rng = np.random.default_rng(0)
    words = [9.0, 1.0, 2.5, 0.5, 3.0]
    capacities = [10, 10, 5, 1, 4]
    outcomes = np.array(
        [pivotal_round(list(words), capacities, rng.random(5)) for _ in range(20_000)]
    )
    assert np.allclose(outcomes.sum(axis=1), sum(words))
    assert (((outcomes > 0) & (outcomes < capacities)).sum(axis=1) <= 1).all()
    assert outcomes.mean(axis=0) == pytest.approx(words, abs=0.07)


@pytest.mark.parametrize("volume", [0.7, 1.35])
def test_short_documents_offset_rounding_error_of_dominant_document(spark, volume):
    sizes = [10_000, 1500, 900, *range(1, 124)]
    docs_df = documents(
        spark,
        [(doc_id, "ba " * size, None, "books") for doc_id, size in enumerate(sizes)],
    )
    plan = collect_rows(plan_mix(docs_df, cyclic_weights(docs_df, [1]), volume))
    assert {row["n_copies"] for row in plan} == {int(volume), int(volume) + 1}
    assert (
        abs(sum(row["size"] * row["n_copies"] for row in plan) - volume * sum(sizes))
        <= 123 / 2
    )
