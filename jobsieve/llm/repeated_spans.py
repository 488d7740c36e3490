"""Suffix-array deduplication: remove every long byte substring that occurs more than once in a corpus.

Building a global suffix array would shuffle the entire corpus on every pass. Instead:

1. Each window of `length` bytes selects an anchor (a minimizer) based only on its content. Adjacent
   windows with the same anchor form a piece. Identical windows have identical anchors, so pieces can be
   partitioned into independent buckets by anchor, and pieces with a unique anchor can be skipped.
2. Identical pieces are reduced to two representatives, whose spans apply to every copy. If an anchor has
   only one distinct piece, that piece is bucketed with adjacent ones and their overlapping bytes are stored once.
3. A separate task computes the Burrows-Wheeler transform (BWT) of each shard of a bucket. Only the transforms
   are shuffled and merged (`bwt`). This yields the intervals of suffixes with a common prefix of
   `length` bytes, from which the repeated spans are derived.
4. The pieces of a skewed anchor that would overflow a bucket are split recursively with longer anchors.
   The recursion ends at the latest when the anchor covers the whole window.

Anchors and pieces are identified by 64-bit hashes; the transforms compare the actual bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from jobsieve.llm import bwt
from jobsieve.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    to_binary_array,
    to_utf8_bytes,
    differs_from_previous,
    sliding_uint64,
    concat_ranges,
    split_text_batches,
    hash_spans,
    split_words,
)
from jobsieve.llm.batch_size import small_arrow_batches
from jobsieve.llm.text_joins import hint_shuffle_hash
from jobsieve.operators.joins import lookup_join, get_parallelism
from jobsieve.sources.scratch import leaves_only_result, materialize

MIN_REPEAT_BYTES = 400
PIECES_PER_ANCHOR = 4096
BUCKET_BYTES = 1 << 18
SHARDS_PER_BUCKET = 4

# Columns that identify a text. When a piece is processed as a standalone text, they hold its anchor and digest.
_DOCUMENT_KEY_COLUMNS = ["id_hash", "text_hash"]
_PIECE_KEY_COLUMNS = ["anchor", "digest"]
_SPAN_SCHEMA = "id_hash bigint, text_hash bigint, start bigint, size bigint"
_PIECE_SCHEMA = "id_hash bigint, text_hash bigint, size bigint"
_SHARD_SCHEMA = f"bucket bigint, last binary, is_tied binary, first_rows array<int>, places array<struct<{_PIECE_SCHEMA}>>"
_ROUTING_COLUMNS = ["is_crowded", "lot", "shard", "origin"]
_NEIGHBOURHOOD_BITS = 15
_WINDOWS_PER_BATCH = 1 << 16
_WORD_CODE_DTYPE = np.dtype(np.uint16)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    pieces_per_anchor: int = PIECES_PER_ANCHOR,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove from each `text` every substring of `length` bytes that also occurs at any other position.

    Adds `spans`, the maximal removed ranges as `start` and `end` UTF-8 byte offsets, and `kept_bytes`, which is
    binary because a span boundary may split a character. All occurrences are removed, including the first.
    Repeats within a text and overlapping repeats count. Matches never cross text boundaries and are always
    evaluated against the original input.

    Also adds `has_repeat`, which is true if anything was removed or, when `passage_words` is set, the text contains
    a repeated sequence of that many words. Such a sequence may be too short to remove. It is detected by running the
    same algorithm on texts with each word encoded as a 16-bit hash (case-insensitive for A-Z), so sequences that
    differ in one word collide with probability 1/65,536.

    Null text is treated as empty, and texts are never truncated. Every row counts as an occurrence regardless
    of `doc_id`, so duplicate rows match each other. Other columns pass through, except that existing columns
    with one of the three output names are replaced. Empty input produces empty output.
    """
    if length < 1 or passage_words is not None and passage_words < 1:
        raise ValueError("length and passage_words must be positive")
    with small_arrow_batches(docs.sparkSession):
        spans_to_remove = _collect_spans_to_remove(
            docs.select(*_document_key(), "text"),
            length,
            pieces_per_anchor,
            passage_words,
        )
    remove_spans_udf = arrow_udf(
        _remove_spans,
        "struct<spans: array<struct<start: bigint, end: bigint>>, kept_bytes: binary>",
    )
    keyed_docs = docs.drop("spans", "kept_bytes", "has_repeat").select(
        struct("*").alias("row"), *_document_key()
    )
    joined = keyed_docs.join(
        hint_shuffle_hash(spans_to_remove), _DOCUMENT_KEY_COLUMNS, "left"
    ).withColumn("cut", remove_spans_udf("row.text", "starts", "ends"))
    return joined.select(
        "row.*", "cut.*", col("starts").isNotNull().alias("has_repeat")
    )


def _document_key() -> list[Column]:
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


@leaves_only_result
def _collect_spans_to_remove(
    texts: DataFrame, length: int, pieces_per_anchor: int, passage_words: int | None
) -> DataFrame:
    """Return one row per text that contains a repeat, with the `starts` and `ends` of the spans to remove."""
    spans = _find_repeated_spans(texts, length, pieces_per_anchor)
    if passage_words:
        encoded = materialize(
            texts.mapInArrow(
                _encode_words, "id_hash bigint, text_hash bigint, text binary"
            )
        )
        passages = _find_repeated_spans(
            encoded,
            passage_words * _WORD_CODE_DTYPE.itemsize,
            pieces_per_anchor,
            settled=spans,
        )
        spans = spans.unionByName(
            passages.select(_DOCUMENT_KEY_COLUMNS), allowMissingColumns=True
        )
    return spans.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        collect_list("start").alias("starts"),
        collect_list(col("start") + col("size")).alias("ends"),
    )


@leaves_only_result
def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    pieces_per_anchor: int,
    n_choices: int | None = None,
    settled: DataFrame | None = None,
) -> DataFrame:
    """Return the `start` and `size` of spans covering all repeats. Spans of texts in `settled` may be omitted."""
    n_choices = n_choices or length - ceil(length / 4) + 1
    pieces = _pieces_with_shared_anchors(texts, length, n_choices)
    if settled:
        pending_pieces = pieces.join(
            settled.select(_DOCUMENT_KEY_COLUMNS).distinct(),
            _DOCUMENT_KEY_COLUMNS,
            "left_anti",
        )
        pieces = materialize(
            lookup_join(
                pieces,
                materialize(pending_pieces.select("anchor").distinct()),
                ["anchor"],
            )
        )
    representatives = materialize(
        _with_text(_deduplicate_pieces(pieces, pieces_per_anchor, n_choices > 1), texts)
    )
    matches = _match_pieces(representatives.where("not is_crowded"), length)
    skewed_pieces = representatives.where("is_crowded")
    if not skewed_pieces.isEmpty():
        skewed_matches = _find_repeated_spans(
            skewed_pieces.select(*_DOCUMENT_KEY_COLUMNS, "text"),
            length,
            pieces_per_anchor,
            ceil(n_choices / 20),
        )
        matches = matches.union(skewed_matches)
    piece_spans = materialize(
        matches.distinct().toDF(*_PIECE_KEY_COLUMNS, "offset", "size")
    )
    start = (col("start") + col("offset")).alias("start")
    return lookup_join(pieces.drop("size"), piece_spans, _PIECE_KEY_COLUMNS).select(
        *_DOCUMENT_KEY_COLUMNS, start, "size"
    )


@leaves_only_result
def _pieces_with_shared_anchors(
    texts: DataFrame, length: int, n_choices: int
) -> DataFrame:
    schema = f"{_SPAN_SCHEMA}, anchor bigint, digest bigint, n_anchors bigint"
    pieces = materialize(
        texts.mapInArrow(
            partial(_split_texts_into_pieces, length=length, n_choices=n_choices),
            schema,
        )
    )
    shared_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("n"))
        .where(col("n") > 1)
        .select("anchor")
    )
    # All pieces are joined. The sample is only used to detect skewed anchors that need more than one task.
    return lookup_join(
        pieces.drop("n_anchors"),
        materialize(shared_anchors),
        ["anchor"],
        count_on=pieces.sample(0.05, seed=0),
    )


def _deduplicate_pieces(
    pieces: DataFrame, pieces_per_anchor: int, can_split_further: bool
) -> DataFrame:
    """Keep the first and, if duplicated, the last occurrence of each piece. Two are enough to detect every repeat.

    Pieces with the same `lot` must be co-located in one bucket. Pieces with the same `origin` come from the same
    occurrence of a text.
    """
    location = struct(*_DOCUMENT_KEY_COLUMNS, "start", "size")
    representatives = F.slice(
        array(F.min(location), F.max(location)),
        1,
        least(count("*"), lit(2)).cast("int"),
    )
    distinct_pieces = materialize(
        pieces.groupBy(_PIECE_KEY_COLUMNS).agg(representatives.alias("examples"))
    )
    multi_piece_anchors = (
        distinct_pieces.groupBy("anchor")
        .agg(count("*").alias("n_kinds"))
        .where(col("n_kinds") > 1)
    )
    is_singleton = col("n_kinds").isNull()
    neighbourhood = shiftright(col("examples.start")[0], _NEIGHBOURHOOD_BITS)
    bucket_key = when(
        is_singleton, xxhash64("examples.id_hash", neighbourhood)
    ).otherwise(col("anchor"))
    first_shard = pmod(
        F.hash(when(is_singleton, bucket_key).otherwise(col("digest"))),
        SHARDS_PER_BUCKET,
    )
    routing_exprs = (
        (zeroifnull("n_kinds") > pieces_per_anchor) & can_split_further,
        bucket_key,
        (first_shard + col("copy")) % SHARDS_PER_BUCKET,
        xxhash64("place.id_hash", "place.text_hash", "copy"),
    )
    return (
        lookup_join(
            distinct_pieces, materialize(multi_piece_anchors), ["anchor"], "left"
        )
        .select("*", posexplode("examples").alias("copy", "place"))
        .select(
            "place.*",
            *_PIECE_KEY_COLUMNS,
            *map(Column.alias, routing_exprs, _ROUTING_COLUMNS),
        )
    )


def _with_text(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each piece's text. Pieces are grouped by document before the join to avoid copying a long text per piece."""
    sorted_pieces = sort_array(
        collect_list(
            struct(
                *dict.fromkeys(
                    ["origin", "start", "size", *_PIECE_KEY_COLUMNS, *_ROUTING_COLUMNS]
                )
            )
        )
    )
    joined = texts.join(
        hint_shuffle_hash(
            pieces.groupBy(_DOCUMENT_KEY_COLUMNS).agg(sorted_pieces.alias("pieces"))
        ),
        _DOCUMENT_KEY_COLUMNS,
    )
    schema = f"{_SPAN_SCHEMA}, is_crowded boolean, lot bigint, shard int, origin bigint, text binary"
    return joined.dropDuplicates(_DOCUMENT_KEY_COLUMNS).mapInArrow(
        lambda batches: map(_slice_pieces, split_text_batches(batches)), schema
    )


def _match_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Find the repeated spans within the pieces by merging the per-shard BWTs of each bucket."""
    n_bytes = pieces.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = max(get_parallelism(pieces), ceil(n_bytes / BUCKET_BYTES))

    def transform(shard: pa.Table) -> pa.Table:
        return _transform_shard(shard, length)

    def merge(shards: pa.Table) -> pa.Table:
        return _merge_shards(shards, length)

    return (
        pieces.withColumn("bucket", pmod("lot", n_buckets))
        .groupBy("bucket", "shard")
        .applyInArrow(transform, _SHARD_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge, _SPAN_SCHEMA)
    )


def _encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        hashes, offsets = split_words(batch["text"]).hashes
        codes = Lists(
            hashes.astype(_WORD_CODE_DTYPE).view(np.uint8),
            offsets * _WORD_CODE_DTYPE.itemsize,
        )
        yield batch.select(_DOCUMENT_KEY_COLUMNS).append_column(
            "text", to_binary_array(codes).cast(pa.binary())
        )


def _split_texts_into_pieces(
    batches: Iterable[pa.RecordBatch], length: int, n_choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_utf8_bytes(batch["text"])
        id_hashes, text_hashes = (
            batch[name].to_numpy() for name in _DOCUMENT_KEY_COLUMNS
        )
        for chunk_start in range(0, len(data), _WINDOWS_PER_BATCH):
            chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + length - 1]
            bounds = np.clip(offsets - chunk_start, 0, len(chunk))
            window_starts = concat_ranges(bounds[:-1], bounds[1:] - length + 1)
            if len(window_starts):
                starts, ends, anchors, n_anchors = _group_windows_into_pieces(
                    chunk, window_starts, length, n_choices
                )
                row_indices = (
                    np.searchsorted(offsets, chunk_start + starts, "right") - 1
                )
                yield pa.record_batch(
                    {
                        "id_hash": id_hashes[row_indices],
                        "text_hash": text_hashes[row_indices],
                        "start": chunk_start + starts - offsets[row_indices],
                        "size": ends - starts,
                        "anchor": anchors.view(np.int64),
                        "digest": hash_spans(chunk, starts, ends).view(np.int64),
                        "n_anchors": n_anchors,
                    }
                )


def _group_windows_into_pieces(
    data: np.ndarray, window_starts: np.ndarray, length: int, n_choices: int
) -> tuple[np.ndarray, ...]:
    """Group windows into pieces and return their starts, ends, anchors and anchor occurrence counts.

    A window's anchor starts at the position with the minimum hash among its first `n_choices` positions.
    """
    anchor_length = length - n_choices + 1
    prefixes = sliding_uint64(data) << (64 - 8 * min(anchor_length, 8))
    rolling_min = prefixes * GOLDEN_GAMMA & ~_LOW_32_BITS_MASK | np.arange(
        len(data), dtype=np.uint64
    )
    width = 1
    while width < n_choices:
        step = min(width, n_choices - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    minimizers = rolling_min[window_starts]
    run_starts = np.flatnonzero(differs_from_previous(minimizers))
    anchor_starts = (minimizers[run_starts] & _LOW_32_BITS_MASK).astype(np.int64)
    anchors = hash_spans(data, anchor_starts, anchor_starts + anchor_length)
    # Periodic text repeats the same anchor every few bytes. Merge such runs, up to a bounded size.
    is_boundary = differs_from_previous(
        window_starts[run_starts] - run_starts
    ) | differs_from_previous(run_starts // length)
    first_runs = np.flatnonzero(differs_from_previous(anchors) | is_boundary)
    ends = (
        window_starts[np.append(run_starts[first_runs[1:]], len(window_starts)) - 1]
        + length
    )
    return (
        window_starts[run_starts[first_runs]],
        ends,
        anchors[first_runs],
        np.diff(first_runs, append=len(run_starts)),
    )


def _slice_pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Extract each piece's bytes, omitting any overlap with the previous piece if both are routed together."""
    data, offsets = to_utf8_bytes(batch["text"])
    pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
    starts = (
        offsets[pc.list_parent_indices(batch["pieces"]).to_numpy()]
        + pieces["start"].to_numpy()
    )
    ends = starts + pieces["size"].to_numpy()
    is_skewed, *routing_keys = (np.asarray(pieces[name]) for name in _ROUTING_COLUMNS)
    is_standalone = np.logical_or.reduce(
        [is_skewed, *map(differs_from_previous, routing_keys)]
    )
    starts = np.where(is_standalone, starts, np.maximum(starts, np.roll(ends, 1)))
    texts = [
        data[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    ]
    metadata = pieces.select(
        [*_PIECE_KEY_COLUMNS, "start", "size", *_ROUTING_COLUMNS]
    ).rename_columns(dict(zip(_PIECE_KEY_COLUMNS, _DOCUMENT_KEY_COLUMNS)))
    return metadata.append_column("text", pa.array(texts, pa.binary()))


def _transform_shard(pieces: pa.Table, length: int) -> pa.Table:
    pieces = pieces.sort_by([("origin", "ascending"), ("start", "ascending")])
    data, offsets = to_utf8_bytes(pieces["text"].combine_chunks())
    shard_bwt = bwt.transform(
        Lists(data, np.append(offsets[1:] - pieces["size"].to_numpy(), len(data))),
        length,
    )
    piece_metadata = (
        pieces.select([*_DOCUMENT_KEY_COLUMNS, "size"])
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "bucket": pieces["bucket"][:1],
            "last": [shard_bwt.last.tobytes()],
            "is_tied": [np.packbits(shard_bwt.is_tied).tobytes()],
            "first_rows": [shard_bwt.first_rows],
            "places": pa.ListArray.from_arrays(
                [0, len(piece_metadata)], piece_metadata
            ),
        }
    )


def _merge_shards(shards: pa.Table, length: int) -> pa.Table:
    transforms = []
    for last_column, is_tied, first_rows in zip(
        shards["last"], shards["is_tied"], shards["first_rows"]
    ):
        last_column = np.frombuffer(last_column.as_buffer(), np.uint8)
        is_tied = np.unpackbits(
            np.frombuffer(is_tied.as_buffer(), np.uint8), count=len(last_column)
        ).view(bool)
        transforms.append(
            bwt.ShardBwt(last_column, is_tied, first_rows.values.to_numpy())
        )
    piece_metadata = pa.Table.from_struct_array(pc.list_flatten(shards["places"]))
    is_repeated = bwt.find_repeated_windows(
        bwt.merge(transforms, length), piece_metadata["size"].to_numpy() - length + 1
    )
    piece_indices = is_repeated.owners
    run_starts = np.flatnonzero(
        differs_from_previous(is_repeated.values) | differs_from_previous(piece_indices)
    )
    sizes = (
        np.diff(run_starts, append=len(piece_indices))[is_repeated.values[run_starts]]
        + length
        - 1
    )
    run_starts = run_starts[is_repeated.values[run_starts]]
    columns = [
        *piece_metadata.select(_DOCUMENT_KEY_COLUMNS)
        .take(piece_indices[run_starts])
        .columns,
        run_starts - is_repeated.offsets[piece_indices[run_starts]],
        sizes,
    ]
    return pa.table(columns, [*_DOCUMENT_KEY_COLUMNS, "start", "size"])


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans, and return them with the remaining bytes."""
    spans, kept_bytes = [], []
    for text, span_starts, span_ends in zip(texts.fill_null(""), starts, ends):
        data, merged_spans = text.as_buffer().to_pybytes(), []
        if span_starts.is_valid and len(span_starts):
            sorted_starts = np.sort(span_starts.values.to_numpy())
            sorted_ends = np.sort(span_ends.values.to_numpy())
            is_gap = sorted_starts[1:] > sorted_ends[:-1]
            merged_spans = list(
                zip(
                    sorted_starts[np.append(True, is_gap)].tolist(),
                    sorted_ends[np.append(is_gap, True)].tolist(),
                )
            )
        bounds = [0, *(bound for span in merged_spans for bound in span), len(data)]
        spans.append(merged_spans)
        kept_bytes.append(
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    columns = [pa.array(spans, span_type), pa.array(kept_bytes, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["spans", "kept_bytes"])
