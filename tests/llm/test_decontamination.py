import re
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from jobsieve.llm import decontamination, window_set
from tests.llm.corpora import documents, random_sentences, random_words
from tests.support import get_executed_plan, collect_rows


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def reference_contamination_marks(
    text: str | None, items: list[tuple], n_words: int
) -> dict:
    """Compute the columns `mark_contamination` adds by checking every item's n-grams at every word position."""

    def find_words(text: str | None) -> list[re.Match]:
        return list(re.finditer(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    word_matches = find_words(text)
    hit_positions = set()
    item_ids = set()
    words = tuple(word[0] for word in word_matches)
    for item_id, item_text in items:
        item_words = tuple(word[0] for word in find_words(item_text))
        size = min(len(item_words), n_words)
        windows = {
            item_words[i : i + size] for i in range(len(item_words) - size + 1)
        } - {()}
        for i in (
            i for i in range(len(words) - size + 1) if words[i : i + size] in windows
        ):
            hit_positions.update(range(i, i + size))
            item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        {"start": word_matches[run[0]].start(), "end": word_matches[run[-1]].end()}
        for run in runs
    ]
    clean_bytes = bytearray((text or "").encode())
    for span in reversed(spans):
        del clean_bytes[span["start"] : span["end"]]
    sorted_ids = sorted(str(item_id) for item_id in item_ids - {None})
    clean_text = text and clean_bytes.decode()
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted_ids,
        "spans": spans,
        "clean_text": clean_text,
    }


@pytest.mark.parametrize(
    ("n_words", "max_broadcast_bytes"), [(10, 1 << 20), (10, 9000), (3, 1 << 20)]
)
def test_contamination_marks_match_brute_force(
    spark, as_if_large, n_words, max_broadcast_bytes
):
    rng = Random(n_words)
    question = random_words(rng, 30)
    template = " ".join(random_words(rng, 12))
    long_item = random_words(rng, 2500)
    items = [
        (9, " ".join(question)),
        (10, ", ".join(question[15:]).upper()),
        (2, "Ten, RÉ?"),
        (3, "dorzü"),
        (4, None),
    ]
    items += [
        (5, "?! _"),
        (6, " ".join(long_item)),
        (None, "no id here"),
        (7, "first row"),
        (7, "second row"),
        items[0],
    ]
    items += [
        (item_id, f"{template} {random_sentences(rng, 1)}")
        for item_id in range(100, 130)
    ]
    texts = [
        None,
        "",
        "...",
        "ten-RÉ",
        "ten ré",
        "No id\there!",
        "row second",
        "first row second row",
        "dorzü é dorzü",
    ]
    texts += [" ".join(question[:size]) for size in (9, 10, 11)] + [
        " ".join(question[i::2]) for i in (0, 1)
    ]
    texts += [
        " ".join(question[:5]),
        " ".join(question[5:10]),
        "_".join(question).title(),
        f"{template} " * 3,
    ]
    texts += [
        f"{random_sentences(rng, 2)}\n{' '.join(long_item[i : i + 10])} {random_sentences(rng, 2)}"
        for i in (0, 1020, 1024, 2490)
    ]
    texts += [
        random_sentences(rng, 6000) + " ".join(question),
        *(random_sentences(rng, 5) for _ in range(30)),
    ]
    rows = [*enumerate(texts), (None, template), (3, "ten-RÉ"), (3, "other")]
    docs_df = documents(spark, rows).withColumns(
        {"spans": lit(1), "row": lit("mine"), "found": lit("mine")}
    )
    result = collect_rows(
        decontamination.mark_contamination(
            docs_df, benchmark(spark, items), n_words, max_broadcast_bytes
        )
    )
    assert sorted(((row["doc_id"], row["text"]) for row in result), key=str) == sorted(
        rows, key=str
    )
    for row in result:
        assert row == {
            **row,
            **reference_contamination_marks(row["text"], items, n_words),
            "row": "mine",
            "found": "mine",
        }


def test_removes_contaminated_spans_or_documents_and_counts_leaks(spark):
    # The benchmark questions are synthetic.
    items_df = benchmark(spark, [(1, "Which river is longest?"), (2, "Name a prime.")])
    texts = [
        "Quiz: which RIVER is\nlongest? Think hard about it first.",
        "Which river is longest",
        "A river.",
        None,
    ]
    docs_df = documents(spark, enumerate(texts)).withColumn("n_hit", lit("mine"))
    cleaned_df = decontamination.remove_contaminated_spans(docs_df, items_df)
    assert cleaned_df.columns == docs_df.columns
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        "Quiz: ? Think hard about it first.",
        "",
        *texts[2:],
    ]
    for max_share, expected_ids in [(0.0, [2, 3]), (0.5, [0, 2, 3])]:
        filtered_df = decontamination.drop_contaminated_documents(
            docs_df, items_df, max_share=max_share
        )
        assert sorted(filtered_df.collect()) == sorted(
            docs_df.where(col("doc_id").isin(expected_ids)).collect()
        )
    leaked_df = decontamination.count_leaked_items(
        decontamination.mark_contamination(docs_df, items_df)
    )
    assert collect_rows(leaked_df) == [{"item_id": "1", "n_docs": 2}]


def test_corpus_is_scanned_once_without_shuffle(spark, sample_dir):
    docs_df, items_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    plan = get_executed_plan(
        decontamination.drop_contaminated_documents(docs_df, items_df)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_tables(spark):
    assert (
        decontamination.mark_contamination(
            documents(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    [row] = decontamination.mark_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert row[5:] == (2, 0, [], [], "a b")


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        window_set,
        "ngram_hashes",
        lambda words, n: np.zeros(len(words.values), np.uint64),
    )
    windows = window_set.WindowSet.of(
        pa.array(["x", "y", "z"]), pa.array(["a b", "c d", "a b"]), 2
    )
    matches = windows.find(window_set.tokenize_normalised(pa.array(["b c a b d"])))
    assert set(matches[0].first_words) == {2}
    assert windows.items_between(matches, 0, 5) == ["x", "z"]
