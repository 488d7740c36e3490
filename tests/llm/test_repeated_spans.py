from collections import Counter
from hashlib import sha256
from itertools import compress, groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobsieve.llm import bwt, queries
from jobsieve.llm.arrays import to_utf8_bytes
from jobsieve.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_sentences,
    random_words,
)
from tests.support import collect_rows, read_table_rows


def reference_remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        keep_mask = bytearray([1]) * len(data)
        spans = []
        start = 0
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                keep_mask[i : i + length] = bytes(length)
        for is_kept, run in groupby(keep_mask):
            end = start + len(list(run))
            spans += [] if is_kept else [{"start": start, "end": end}]
            start = end
        results.append((spans, bytes(compress(data, keep_mask))))
    return results


def reference_repeated_passage_flags(texts: list[str], n_words: int) -> list[bool]:
    """Return whether each text contains a word n-gram that occurs more than once in the corpus."""
    tokenized = [text.encode().lower().split() for text in texts]
    ngrams = [
        [hash(tuple(words[i : i + n_words])) for i in range(len(words) - n_words + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    return [any(counts[ngram] > 1 for ngram in doc_ngrams) for doc_ngrams in ngrams]


@pytest.mark.parametrize(("length", "pieces_per_anchor"), [(400, 4096), (26, 3)])
def test_span_removal_matches_brute_force(
    spark, as_if_large, length, pieces_per_anchor
):
    rng = Random(length)
    passage = random_sentences(rng, 9)
    base_words = random_words(rng, 500)
    long_text = random_sentences(rng, 3000)
    at_threshold, below_threshold = (
        f"{number}" + random_sentences(rng, 20).encode("ascii", "ignore").decode()
        for number in (1, 2)
    )
    texts = [
        random_sentences(rng, rng.randint(0, 3))
        + passage
        + random_sentences(rng, rng.randint(0, 3))
        for _ in range(20)
    ]
    texts += [" ".join(apply_random_edits(rng, base_words, 4)) for _ in range(6)]
    texts += [
        template % body
        for template in ("<%s>", "[%s]")
        for body in (at_threshold[:length], below_threshold[: length - 1])
    ]
    texts += [
        long_text + long_text[70_000:71_000],
        "q" * length,
        "r" * (length + 1),
        "ab " * 900,
        None,
        "",
        "é" * 150,
        "é" * 149,
    ]
    duplicate_text = random_sentences(rng, 12)
    rows = [
        *enumerate(texts),
        (99, duplicate_text),
        (99, duplicate_text),
        (99, random_sentences(rng, 12)),
        (None, passage),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"spans": lit(1), "start": lit("mine")}
    )
    result = collect_rows(remove_repeated_spans(docs_df, length, pieces_per_anchor))
    expected = dict(
        zip(rows, reference_remove_repeated_spans([text for _, text in rows], length))
    )
    assert len(result) == len(rows)
    assert {
        (row["doc_id"], row["text"]): (row["spans"], row["kept_bytes"])
        for row in result
    } == expected
    assert {row["start"] for row in result} == {"mine"}


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected = {}
    texts = [doc["text"] for doc in docs]
    for doc, (spans, kept_bytes), has_repeated_passage in zip(
        docs,
        reference_remove_repeated_spans(texts, 400),
        reference_repeated_passage_flags(texts, 51),
    ):
        n_bytes = len(doc["text"].encode())
        expected[doc["doc_id"]] = [
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        ]
        expected[doc["doc_id"]] += [
            bool(spans) or has_repeated_passage,
            kept_bytes.decode(errors="replace"),
        ]
    assert any(
        has_repeat and not n_spans
        for _, _, n_spans, _, has_repeat, _ in expected.values()
    )
    assert {
        doc_id: values
        for doc_id, *values in queries.deduplicated_spans(spark, sample_dir).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 13))
def test_merged_bwt_is_sorted_and_finds_all_repeats(data, length):
    shard_strategy = st.lists(
        st.text("ab", min_size=length, max_size=30).map(str.encode),
        min_size=1,
        max_size=3,
    )
    shards = data.draw(st.lists(shard_strategy, min_size=1, max_size=4))
    merged = bwt.merge(
        [bwt.transform(to_utf8_bytes(pa.array(shard)), length) for shard in shards],
        length,
    )
    rotations = [
        sorted((text * 30)[i : i + length] for i in range(len(text)))
        for text in map(b"".join, shards)
    ]
    merged_rotations = [sum(rotations, [])[row] for row in merged.interleave]
    assert merged_rotations == sorted(merged_rotations)
    assert merged.is_tied.tolist() == [
        False,
        *(a == b for a, b in zip(merged_rotations, merged_rotations[1:])),
    ]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)]
        for text in sum(shards, [])
    ]
    counts = Counter(sum(windows, []))
    is_repeated = bwt.find_repeated_windows(
        merged, np.array([len(text_windows) for text_windows in windows])
    )
    assert is_repeated.values.tolist() == [
        counts[window] > 1 for window in sum(windows, [])
    ]


def test_bwt_matches_banana_example():
    assert (
        bwt.transform(to_utf8_bytes(pa.array(["banana$"])), 3).last.tobytes()
        == b"annb$aa"
    )
