"""Token alignment between two tokenizers over a corpus, as required for cross-vocabulary distillation.

Texts are encoded once and their token ids are materialized in packed form. Each later step aligns them in the task
that reads them (`merge_path`), so neither texts nor tokens are shuffled. Id pairs are pre-aggregated within tasks.
The most frequent pairs, up to a fixed limit, are then broadcast with their counts, so only the links of the
remaining rare pairs need a shuffle join.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    inline,
    length,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
)

from jobsieve.functions.vectorized import coalesce_batches
from jobsieve.llm import merge_path
from jobsieve.llm.arrays import (
    Lists,
    to_binary_array,
    to_utf8_bytes,
    split_text_batches,
    slice_by_text_bytes,
)
from jobsieve.llm.batch_size import small_arrow_batches
from jobsieve.llm.tokenizer_files import read_tokenizer_file
from jobsieve.llm.tokenizer_pair import (
    ByteLevelTokenizer,
    PieceTokenizer,
    encode_both,
    token_lengths,
)
from jobsieve.operators.joins import lookup_join
from jobsieve.sources.scratch import materialize

# A task encodes the distinct words of this much text at a time, which bounds its memory usage.
CHUNK_BYTES = 8 << 20
MAX_BROADCAST_PAIRS = 1 << 21

# Bit width of each field in a packed key: the A token id, the B token id and the row index within the batch.
_TOKEN_ID_BITS = 21
_TOKEN_ID_MASK = (1 << _TOKEN_ID_BITS) - 1
_PAIRS_PER_BATCH = 1 << 21


class CorpusAlignment(NamedTuple):
    """Output of `align_corpus`. `row` identifies each input row and is the join key of the first two DataFrames."""

    # `row`, `doc_id` and `alignment`, a struct of `groups` (each with `a_ids` and `b_ids`) and `links` (each
    # with the zero-based positions `a` and `b` of its two tokens in the document).
    documents: DataFrame
    # `row`, `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, and two aggregates over the links: `n_best`, the number
    # whose pair `is_best`, and `count_sum`, the sum of their pairs' `n_docs`.
    agreement: DataFrame
    # `a_id`, `b_id`, `n_docs` (documents that link them) and `is_best` (whether `n_docs` is the maximum for `a_id`).
    pair_counts: DataFrame


def align_corpus(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> CorpusAlignment:
    """Encode each space-prefixed `text` with a byte-level BPE (A) and a SentencePiece model (B), and align the tokens.

    Tokens are split into groups at the byte offsets where both tokenizers end a token. A link is a pair of A and B
    tokens whose bytes overlap. No special tokens are added, and special token strings are treated as plain text.

    A text has no tokens, groups or links if it is null or empty, or if either tokenizer does not encode it
    losslessly. Texts are never truncated. Every row is a document, even if its id is null or duplicated. All pairs
    tied for the highest count are marked as best. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    a = ByteLevelTokenizer(read_tokenizer_file(spark, a_path))
    b = PieceTokenizer(read_tokenizer_file(spark, b_path))
    packing = _TokenIdPacker(token_lengths(a), token_lengths(b))
    if packing.n_ids > 1 << _TOKEN_ID_BITS:
        raise ValueError(f"vocabularies may have at most {1 << _TOKEN_ID_BITS} ids")
    with small_arrow_batches(spark):
        tokens = materialize(_encode_packed_tokens(docs, a, b, packing))
        counts = _count_pairs(tokens, packing)
        agreement = _compute_agreement(tokens, packing, counts, max_broadcast_pairs)
    a_id = shiftright("pair", _TOKEN_ID_BITS).cast("int")
    b_id = col("pair").bitwiseAND(_TOKEN_ID_MASK).cast("int")
    pair_counts = counts.select(
        a_id.alias("a_id"), b_id.alias("b_id"), "n_docs", "is_best"
    )
    return CorpusAlignment(
        tokens.select("row", "doc_id", _alignment_column(packing)),
        agreement,
        pair_counts,
    )


def format_alignment_groups(alignment: Column | str) -> Column:
    """Format the groups of an `alignment` as `a1,a2|b1;a3|b2,b3` with decimal ids, or an empty string if it has none."""

    def join_ids(ids: pa.ListArray) -> pa.Array:
        return pc.binary_join(ids.cast(pa.list_(pa.string())), ",")

    @arrow_udf("string")
    def format_groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for groups in (batch.field("groups") for batch in batches):
            texts = pc.binary_join_element_wise(
                *map(join_ids, groups.values.flatten()), "|"
            )
            yield pc.binary_join(pa.ListArray.from_arrays(groups.offsets, texts), ";")

    return format_groups(alignment)


class _AlignedBatch(NamedTuple):
    """The token ids of a batch of documents and the alignment of their concatenation."""

    a: Lists
    b: Lists
    path: merge_path.Alignment

    @property
    def links(self) -> Lists:
        """The A token index of each link, grouped by document."""
        return Lists(
            self.path.a_tokens,
            np.searchsorted(self.path.a_tokens, self.a.offsets.astype(np.int32)),
        )

    @property
    def group_offsets(self) -> np.ndarray:
        return np.searchsorted(self.path.a_cuts, self.a.offsets)

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the id pair, document index and link count of each distinct (pair, document), sorted by pair."""
        pairs = (
            self.a.values[self.path.a_tokens].astype(np.int64) << _TOKEN_ID_BITS
            | self.b.values[self.path.b_tokens]
        )
        keys, n_links = np.unique(
            pairs << _TOKEN_ID_BITS | self.links.owners, return_counts=True
        )
        return keys >> _TOKEN_ID_BITS, keys & _TOKEN_ID_MASK, n_links

    def to_arrow(self) -> pa.StructArray:
        doc_indices = self.links.owners
        groups = {
            "a_ids": Lists(self.a.values.astype(np.int32), self.path.a_cuts).to_arrow(),
            "b_ids": Lists(self.b.values.astype(np.int32), self.path.b_cuts).to_arrow(),
        }
        links = {
            "a": (self.path.a_tokens - self.a.offsets[doc_indices]).astype(np.int32),
            "b": (self.path.b_tokens - self.b.offsets[doc_indices]).astype(np.int32),
        }
        fields = [
            _to_struct_list_array(groups, self.group_offsets),
            _to_struct_list_array(links, self.links.offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["groups", "links"])


class _TokenIdPacker(NamedTuple):
    """Packs a document's token ids into one binary value, which Spark transfers much faster than an array."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray

    @property
    def n_ids(self) -> int:
        return max(map(len, self))

    def pack(self, ids: Lists) -> pa.Array:
        values = ids.values.astype(self._id_type())
        return to_binary_array(
            Lists(values.view(np.uint8), ids.offsets * values.itemsize)
        ).cast(pa.binary())

    def aligned(
        self, packed_a: pa.Array, packed_b: pa.Array
    ) -> Iterator[tuple[slice, _AlignedBatch]]:
        """Unpack and align the rows in small consecutive slices, yielding each slice with its alignment."""
        for start in range(0, len(packed_a), _TOKEN_ID_MASK):
            for rows in slice_by_text_bytes(packed_a[start : start + _TOKEN_ID_MASK]):
                rows = slice(start + rows.start, start + rows.stop)
                a = self._unpack(packed_a[rows])
                b = self._unpack(packed_b[rows])
                end_offsets = (
                    self.a_lengths.take(a.values).cumsum(),
                    self.b_lengths.take(b.values).cumsum(),
                )
                yield rows, _AlignedBatch(a, b, merge_path.align(*end_offsets))

    def _unpack(self, packed: pa.Array) -> Lists:
        data, offsets = to_utf8_bytes(packed)
        return Lists(data.view(self._id_type()), offsets // self._id_type().itemsize)

    def _id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")


def _encode_packed_tokens(
    docs: DataFrame, a: ByteLevelTokenizer, b: PieceTokenizer, packing: _TokenIdPacker
) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(
            split_text_batches(batches), CHUNK_BYTES, lambda batch: batch.nbytes
        ):
            for rows, *ids in encode_both(a, b, chunk["text"]):
                yield pa.record_batch(
                    [chunk["doc_id"][rows], *map(packing.pack, ids)],
                    ["doc_id", "a", "b"],
                )

    encoded = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id bigint, a binary, b binary"
    )
    return encoded.withColumn("row", monotonically_increasing_id())


def _alignment_column(packing: _TokenIdPacker) -> Column:
    @arrow_udf(
        "struct<groups: array<struct<a_ids: array<int>, b_ids: array<int>>>, links: array<struct<a: int, b: int>>>"
    )
    def align_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (
            aligned.to_arrow()
            for a, b in batches
            for _, aligned in packing.aligned(a, b)
        )

    return align_tokens("a", "b").alias("alignment")


def _count_pairs(tokens: DataFrame, packing: _TokenIdPacker) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignments = (
            aligned
            for batch in batches
            for _, aligned in packing.aligned(batch["a"], batch["b"])
        )
        for chunk in coalesce_batches(
            (
                pa.record_batch({"pair": aligned.linked_pairs()[0]})
                for aligned in alignments
            ),
            _PAIRS_PER_BATCH,
        ):
            yield pa.record_batch(
                [*np.unique(chunk["pair"].to_numpy(), return_counts=True)],
                ["pair", "n_docs"],
            )

    partial_counts = tokens.select("a", "b").mapInArrow(
        count_partition, "pair bigint, n_docs bigint"
    )
    counts = materialize(
        partial_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    )
    counts = counts.withColumn("a_id", shiftright("pair", _TOKEN_ID_BITS))
    # Safe to broadcast: there is at most one row per A token id.
    max_counts = broadcast(counts.groupBy("a_id").agg(F.max("n_docs").alias("highest")))
    is_best = col("n_docs") == col("highest")
    return materialize(
        counts.join(max_counts, "a_id").select(
            "pair", "n_docs", is_best.alias("is_best")
        )
    )


def _compute_agreement(
    tokens: DataFrame,
    packing: _TokenIdPacker,
    counts: DataFrame,
    max_broadcast_pairs: int,
) -> DataFrame:
    size_cols = ["n_a", "n_b", "n_groups", "n_links"]
    base_schema = ", ".join(
        f"{name} bigint"
        for name in ["row", "doc_id", *size_cols, "n_best", "count_sum"]
    )
    score = partial(
        _score_batches,
        packing=packing,
        common=_broadcast_frequent_pairs(counts, max_broadcast_pairs),
    )
    scored = materialize(
        tokens.mapInArrow(
            score, f"{base_schema}, rare array<struct<pair: bigint, n_links: bigint>>"
        )
    )
    rare_totals = (
        lookup_join(scored.select("row", inline("rare")), counts, ["pair"])
        .groupBy("row")
        .agg(
            F.sum(when(col("is_best"), col("n_links"))).alias("more_best"),
            F.sum(col("n_links") * col("n_docs")).alias("more_counts"),
        )
    )
    return scored.join(rare_totals, "row", "left").select(
        "row",
        "doc_id",
        *size_cols,
        (col("n_best") + zeroifnull("more_best")).alias("n_best"),
        (col("count_sum") + zeroifnull("more_counts")).alias("count_sum"),
    )


def _broadcast_frequent_pairs(counts: DataFrame, limit: int) -> Broadcast:
    """Broadcast the most frequent pairs as column arrays sorted by pair.

    The count threshold is the lowest power of two that keeps at most `limit` pairs.
    """
    bucketed = counts.withColumn("n_bits", length(F.bin("n_docs")))
    histogram = dict(bucketed.groupBy("n_bits").count().collect())
    min_bits = next(
        cutoff
        for cutoff in range(65)
        if sum(n for bits, n in histogram.items() if bits >= cutoff) <= limit
    )
    common = (
        bucketed.where(col("n_bits") >= min_bits)
        .drop("n_bits")
        .toArrow()
        .sort_by("pair")
    )
    # Append a sentinel greater than any pair so that binary search always returns a valid index.
    columns = zip(common.columns, [np.iinfo(np.int64).max, 0, False])
    return counts.sparkSession.sparkContext.broadcast(
        [np.append(column, sentinel) for column, sentinel in columns]
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch], packing: _TokenIdPacker, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Aggregate each document's links over the broadcast pairs, and list its `rare` pairs with their link counts."""
    common_pairs, n_docs, is_best = common.value
    for batch in batches:
        for rows, aligned in packing.aligned(batch["a"], batch["b"]):
            pairs, doc_indices, n_links = aligned.linked_pairs()
            pair_indices = np.searchsorted(common_pairs, pairs)
            n_common = np.where(common_pairs[pair_indices] == pairs, n_links, 0)
            n_best, count_sum = np.zeros((2, rows.stop - rows.start), np.int64)
            np.add.at(n_best, doc_indices, n_common * is_best[pair_indices])
            np.add.at(count_sum, doc_indices, n_common * n_docs[pair_indices])
            rare = np.flatnonzero(n_common == 0)
            rare = rare[np.argsort(doc_indices[rare])]
            rare_offsets = np.searchsorted(
                doc_indices[rare], np.arange(len(n_best) + 1)
            )
            yield pa.record_batch(
                {
                    "row": batch["row"][rows],
                    "doc_id": batch["doc_id"][rows],
                    "n_a": aligned.a.lengths,
                    "n_b": aligned.b.lengths,
                    "n_groups": np.diff(aligned.group_offsets),
                    "n_links": aligned.links.lengths,
                    "n_best": n_best,
                    "count_sum": count_sum,
                    "rare": _to_struct_list_array(
                        {"pair": pairs[rare], "n_links": n_links[rare]}, rare_offsets
                    ),
                }
            )


def _to_struct_list_array(fields: dict, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
    )
