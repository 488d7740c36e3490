"""Detect and remove benchmark contamination in a training corpus.

The benchmark's normalized word windows (n-grams) are stored in a broadcast hash set (`window_set`). Each task slides
a window over its documents, verifies candidate matches from the set, and marks the matched words. The corpus is
therefore read once and never shuffled, regardless of how many documents contain the same item.

The benchmark's size is checked first. If it is too large to broadcast, it is split into smaller chunks and the
corpus is scanned once per chunk. Only the hits from earlier scans are materialized, then joined into the final scan.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from jobsieve.functions.search import ascii_lower
from jobsieve.llm.arrays import (
    to_utf8_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
)
from jobsieve.llm.window_set import WindowSet, tokenize_normalised
from jobsieve.operators.joins import lookup_join
from jobsieve.operators.ordering import with_running_total
from jobsieve.sources.scratch import materialize

WINDOW_WORDS = 10
# Maximum bytes of benchmark text per hash set. The set itself uses about six times as much memory.
MAX_BROADCAST_BYTES = 32 << 20
# Matches a word in lowercased text: a run of a-z, 0-9 and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_WINDOWS_PER_SEGMENT = 1024
_ADDED_COLUMNS = ["n_words", "n_hit", "item_ids", "spans", "clean_text"]
_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_SCAN_RESULT_SCHEMA = f"struct<n_words: bigint, n_hit: bigint, item_ids: array<string>, spans: {_SPANS_SCHEMA}, remainder: binary>"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    n_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the `n_words`-word windows in each document's `text` that also occur in a benchmark item's `text`.

    A non-empty item with fewer words is treated as one window. Matching ignores ASCII case, punctuation and
    whitespace. Adds `n_words`; `n_hit`, the number of words covered by a matched window; `item_ids`, the matching
    items as sorted strings; `spans`, the maximal runs of matched words as `start` and `end` UTF-8 byte offsets; and
    `clean_text`, the text with those spans removed. Only the original text is matched; `clean_text` is not rescanned.

    A null text has no words and stays null. Neither documents nor benchmark items are truncated. Rows are processed
    independently, so duplicates get identical results. Benchmark rows that share an `item_id` form one item, but
    windows never cross rows. Items with a null ID still match but are omitted from `item_ids`. Other columns pass
    through unless an added column replaces them. An empty benchmark matches nothing, and empty input produces
    empty output.
    """
    if n_words < 1 or max_broadcast_bytes < 1:
        raise ValueError("n_words and max_broadcast_bytes must be positive")
    *earlier_chunks, last_chunk = _split_for_broadcast(
        _segment_benchmark(benchmark, n_words), max_broadcast_bytes
    )
    keyed_docs = docs.drop(*_ADDED_COLUMNS).select(
        struct("*").alias("row"), sha2("text", 256).alias("digest")
    )
    scan_result = _scan_for_contamination(
        last_chunk, n_words, col("earlier_spans")
    ).alias("found")
    scanned_df = _with_earlier_hits(keyed_docs, earlier_chunks, n_words).select(
        "row", "earlier_items", scan_result
    )
    return scanned_df.select(
        "row.*",
        "found.n_words",
        "found.n_hit",
        sort_array(
            array_union("found.item_ids", coalesce("earlier_items", array()))
        ).alias("item_ids"),
        "found.spans",
        coalesce(col("found.remainder").cast("string"), "row.text").alias("clean_text"),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, n_words: int = WINDOW_WORDS
) -> DataFrame:
    """Replace `text` with the `clean_text` from `mark_contamination`, preserving all rows and other columns."""
    marked_df = mark_contamination(
        docs.select(struct("*").alias("given"), "text"), benchmark, n_words
    )
    return marked_df.select(
        col("given").withField("text", col("clean_text")).alias("given")
    ).select("given.*")


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    n_words: int = WINDOW_WORDS,
    max_share: float = 0.0,
) -> DataFrame:
    """Drop documents whose fraction of contaminated words exceeds `max_share`, leaving the rest unchanged."""
    marked_df = mark_contamination(
        docs.select(struct("*").alias("given"), "text"), benchmark, n_words
    )
    return marked_df.where(col("n_hit") <= max_share * col("n_words")).select("given.*")


def count_leaked_items(marked_df: DataFrame) -> DataFrame:
    """Count the documents (`n_docs`) that match each `item_id` in the output of `mark_contamination`."""
    return (
        marked_df.select(explode("item_ids").alias("item_id"))
        .groupBy("item_id")
        .agg(count("*").alias("n_docs"))
    )


def _segment_benchmark(benchmark: DataFrame, n_words: int) -> DataFrame:
    """Split each item's normalized words into overlapping, bounded-length segments that cover every window."""
    words = regexp_extract_all(ascii_lower("text"), lit(WORD_PATTERN), 0)
    items = benchmark.select(col("item_id").cast("string"), words.alias("words")).where(
        size("words") > 0
    )
    starts = sequence(
        lit(1), greatest(size("words") - n_words + 1, lit(1)), lit(_WINDOWS_PER_SEGMENT)
    )
    segment_length = _WINDOWS_PER_SEGMENT + n_words - 1
    texts = transform(
        starts, lambda start: array_join(F.slice("words", start, segment_length), " ")
    )
    segments = items.select("item_id", explode(texts).alias("text"))
    return segments.withColumn(
        "n_bytes", octet_length(concat_ws(" ", "item_id", "text"))
    )


def _split_for_broadcast(segments: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Pack segments into as few chunks as possible. A chunk may exceed `max_bytes` by at most one segment."""
    if (segments.agg(F.sum("n_bytes")).first()[0] or 0) <= max_bytes:
        return [segments]
    cumulative_df = with_running_total(
        segments.distinct(), [], ["text", "item_id"], "n_bytes", "total"
    )
    chunked_df = materialize(
        cumulative_df.withColumn("part", floor((col("total") - 1) / max_bytes))
    )
    return [
        chunked_df.where(col("part") == row.part)
        for row in chunked_df.select("part").distinct().collect()
    ]


def _with_earlier_hits(
    keyed_docs: DataFrame, chunks: list[DataFrame], n_words: int
) -> DataFrame:
    """Add the `earlier_spans` and `earlier_items` matched by these benchmark chunks, or nulls if nothing matches."""
    null_spans = lit(None).cast(_SPANS_SCHEMA)
    if not chunks:
        return keyed_docs.withColumns(
            {
                "earlier_spans": null_spans,
                "earlier_items": lit(None).cast("array<string>"),
            }
        )

    def find_hits(chunk: DataFrame) -> DataFrame:
        scanned_df = keyed_docs.select(
            "digest", _scan_for_contamination(chunk, n_words, null_spans).alias("found")
        )
        return materialize(
            scanned_df.where(col("found.n_hit") > 0).select(
                "digest", "found.spans", "found.item_ids"
            )
        )

    hits_by_digest = reduce(DataFrame.union, map(find_hits, chunks)).groupBy("digest")
    merged_hits = hits_by_digest.agg(
        flatten(collect_set("spans")).alias("earlier_spans"),
        flatten(collect_set("item_ids")).alias("earlier_items"),
    )
    return lookup_join(keyed_docs, materialize(merged_hits), ["digest"], "left")


def _scan_for_contamination(
    chunk: DataFrame, n_words: int, earlier_spans: Column
) -> Column:
    """Build a column that scans `row.text` against one benchmark chunk, also counting `earlier_spans` as hits."""
    item_ids, texts = (
        column.combine_chunks()
        for column in chunk.select("item_id", "text").toArrow().columns
    )
    broadcast_windows = chunk.sparkSession.sparkContext.broadcast(
        tuple(WindowSet.of(item_ids, texts, n_words))
    )

    @arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = WindowSet(*broadcast_windows.value)
        for documents, spans in batches:
            yield from (
                _scan(windows, documents[rows], spans[rows])
                for rows in slice_by_text_bytes(documents)
            )

    # Mark the UDF nondeterministic so that Spark does not inline it into a downstream filter and evaluate it twice.
    return scan.asNondeterministic()("row.text", earlier_spans)


def _scan(windows: WindowSet, texts: pa.Array, earlier_spans: pa.ListArray) -> pa.Array:
    data, offsets = to_utf8_bytes(texts)
    words = tokenize_normalised(texts)
    matches = windows.find(words)
    is_hit = np.zeros(len(words.starts), bool)
    for hits in matches:
        is_hit[
            concat_ranges(hits.first_words, hits.first_words + hits.windows.length)
        ] = True
    base_offsets = np.repeat(offsets[:-1], earlier_spans.value_lengths().fill_null(0))
    bounds = (
        np.searchsorted(words.starts, base_offsets + bound.to_numpy())
        for bound in earlier_spans.flatten().flatten()
    )
    is_hit[concat_ranges(*bounds)] = True

    n_hit = np.diff(lengths_to_offsets(is_hit)[words.hashes.offsets])
    item_ids = [[]] * len(texts)
    spans = [[]] * len(texts)
    clean_texts = [None] * len(texts)
    for row in np.flatnonzero(n_hit).tolist():
        start_word, end_word = words.hashes.offsets[row : row + 2]
        boundaries = start_word + np.flatnonzero(
            np.diff(is_hit[start_word:end_word], prepend=False, append=False)
        )
        starts = words.starts[boundaries[::2]]
        ends = words.ends[boundaries[1::2] - 1]
        item_ids[row] = windows.items_between(matches, start_word, end_word)
        spans[row] = list(
            zip((starts - offsets[row]).tolist(), (ends - offsets[row]).tolist())
        )
        clean_ranges = zip([offsets[row], *ends], [*starts, offsets[row + 1]])
        clean_texts[row] = b"".join(
            data[start:end].tobytes() for start, end in clean_ranges
        )
    columns = {
        "n_words": words.hashes.lengths,
        "n_hit": n_hit,
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
        "remainder": pa.array(clean_texts, pa.binary()),
    }
    return pa.record_batch(columns).to_struct_array()
