"""Shuffle-free SentencePiece encoding and decoding of whole corpora.

Each task finds the word boundaries in a bounded chunk of text, segments only the distinct words into pieces
(`piece_lattice`), and assembles each text's token ids from those of its words. The driver reads the model once,
from any file system Spark supports, and ships it in the task closure. The `sentencepiece` package is used only
for its file format and the model's text normaliser.
"""

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from jobsieve.functions.vectorized import coalesce_batches
from jobsieve.llm.arrays import (
    Lists,
    to_utf8_bytes,
    differs_from_previous,
    to_lists,
    lengths_to_offsets,
    split_text_batches,
    slice_by_text_bytes,
)
from jobsieve.llm.piece_lattice import Lattice, BoundedCache
from jobsieve.llm.tokenizer_files import (
    SENTENCEPIECE_FILE,
    read_tokenizer_file,
    tokenizer_path,
)

# Each task deduplicates and segments the words in this many bytes of text at a time, which bounds memory usage.
CHUNK_BYTES = 16 << 20
WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_BATCH_BYTES = 1 << 20


def default_model_path() -> str:
    """Return the model path under the TOKENIZER_DIR environment variable, a local directory or a URI."""
    return tokenizer_path(SENTENCEPIECE_FILE)


def encode(
    docs: DataFrame,
    model_path: str,
    verify: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize `text` with SentencePiece and return `doc_id`, `token_ids` and `n_tokens` for each row.

    With `verify`, the ids are decoded again and `round_trip` indicates whether the result matches the text. It
    matches unless the normaliser changed the text, or the text contains an unknown character or `WORD_MARK`.

    A null text is treated as empty and has no ids, and long texts are not truncated. Rows are encoded
    independently, even if their id is null or duplicated. Other columns are dropped. Empty input produces
    empty output.
    """
    model = read_model(docs.sparkSession, model_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for chunk in coalesce_batches(
            split_text_batches(batches, _BATCH_BYTES),
            chunk_bytes,
            lambda batch: batch.nbytes,
        ):
            texts = chunk["text"].fill_null("")
            for rows, ids in codec.encode(texts):
                columns = {
                    "doc_id": chunk["doc_id"][rows],
                    "token_ids": ids.to_arrow(),
                    "n_tokens": ids.lengths,
                }
                if verify:
                    columns["round_trip"] = pc.equal(
                        codec.decode(columns["token_ids"]), texts[rows]
                    )
                yield pa.record_batch(columns)

    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_partition, schema
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add or replace `text`, decoded from `token_ids`. Other columns pass through.

    A null or empty list decodes to an empty string. Control tokens are dropped, null and out-of-vocabulary ids
    decode to the model's unknown-token string, and invalid UTF-8 bytes become U+FFFD.
    """
    model = read_model(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(PieceCodec(model).decode, batches)

    return encoded.withColumn("text", decode_udf("token_ids"))


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a serialized unigram or BPE model. Raises `ValueError` if it cannot be applied word by word."""
    model = read_tokenizer_file(spark, path)
    PieceCodec(model)
    return model


class PieceCodec:
    """Encoder and decoder for a SentencePiece model, for use within a Spark task."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        piece_types = proto.SentencePiece
        trainer = proto.trainer_spec
        scores = {
            entry.piece: entry.score
            for entry in proto.pieces
            if entry.type == piece_types.NORMAL
        }
        user_pieces = [
            entry.piece
            for entry in proto.pieces
            if entry.type == piece_types.USER_DEFINED
        ]
        if trainer.model_type not in (trainer.UNIGRAM, trainer.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if any(entry.type == piece_types.UNUSED for entry in proto.pieces):
            raise ValueError("models with unused pieces are not supported")
        if any(
            WORD_MARK in piece.lstrip(WORD_MARK) for piece in [*scores, *user_pieces]
        ):
            raise ValueError("models whose pieces reach across words are not supported")
        self._lattice = Lattice(scores, trainer.model_type == trainer.BPE, user_pieces)
        longest_first = sorted(self._lattice.whole_words, key=len, reverse=True)
        self._whole_word = re.compile(
            b"|".join(re.escape(word.encode()) for word in longest_first)
        )
        self._normalize = SentencePieceProcessor(model_proto=model).normalize
        self._numbers = {
            entry.piece: piece_id for piece_id, entry in enumerate(proto.pieces)
        }
        self._ids = BoundedCache(self._ids_of_piece)
        self._unknown_id = trainer.unk_id
        self._has_byte_pieces = trainer.byte_fallback
        self._splits_lines = not any("\n" in piece for piece in [*scores, *user_pieces])
        normalizer = proto.normalizer_spec
        quantifier = (
            "*"
            if normalizer.remove_extra_whitespaces
            else "?" if normalizer.add_dummy_prefix else "{0}"
        )
        self._added_marks = re.compile(WORD_MARK + quantifier)
        decoders = {
            piece_types.NORMAL: str.encode,
            piece_types.USER_DEFINED: str.encode,
            piece_types.BYTE: lambda piece: bytes.fromhex(piece[3:5]),
            piece_types.UNKNOWN: lambda _: trainer.unk_surface.encode(),
            piece_types.CONTROL: lambda _: b"",
        }
        self._surfaces = pa.array(
            [decoders[entry.type](entry.piece) for entry in proto.pieces],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Lists]]:
        """Yield consecutive row slices with their token ids. `texts` must not contain nulls."""
        row_slices = list(slice_by_text_bytes(texts, _BATCH_BYTES))
        batch_vocabs, batch_words = zip(
            *(self._distinct_words(texts[rows]) for rows in row_slices)
        )
        vocab = pa.concat_arrays(batch_vocabs).dictionary_encode()
        order = pc.sort_indices(vocab.dictionary).to_numpy()
        word_token_ids = self._encode_words(vocab.dictionary.take(order)).to_arrow()
        word_ranks = Lists(
            np.argsort(order)[vocab.indices],
            lengths_to_offsets([len(words) for words in batch_vocabs]),
        )
        for batch_idx, (rows, words) in enumerate(zip(row_slices, batch_words)):
            token_ids = to_lists(
                word_token_ids.take(word_ranks.at(batch_idx)[words.values])
            )
            yield rows, self._joined_unknowns(
                Lists(token_ids.values, token_ids.offsets[words.offsets])
            )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, offsets = to_utf8_bytes(self._surfaces.take(ids))
        ends = offsets[np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())]
        raw_texts = (
            part.tobytes().decode(errors="replace")
            for part in np.split(data, ends)[:-1]
        )
        texts = [
            text[self._added_marks.match(text).end() :].replace(WORD_MARK, " ")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _distinct_words(self, texts: pa.Array) -> tuple[pa.Array, Lists]:
        """Normalise the texts and split them at boundaries that no piece can span.

        Returns the distinct words and, for each text, its indices into them.
        """
        data, offsets = to_utf8_bytes(
            pa.array(
                [self._normalize(text) for text in texts.to_pylist()], pa.large_string()
            )
        )
        marker = WORD_MARK.encode()
        marker_starts = np.flatnonzero(
            (data[:-2] == marker[0])
            & (data[1:-1] == marker[1])
            & (data[2:] == marker[2])
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_starts] = True
        is_boundary[marker_starts + len(marker)] = False
        if self._splits_lines:
            newlines = np.flatnonzero(data == ord("\n"))
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        for start, end in self._whole_word_spans(data, offsets):
            is_boundary[start:end] = False
            is_boundary[start] = is_boundary[end] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, Lists(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    def _whole_word_spans(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the byte spans of a BPE model's user-defined pieces, using leftmost-longest matching in each text."""
        if self._lattice.whole_words:
            for start, end in pairwise(offsets.tolist()):
                yield from (
                    match.span()
                    for match in self._whole_word.finditer(data, start, end)
                )

    def _encode_words(self, sorted_words: pa.Array) -> Lists:
        ids, offsets = array("i"), array("q", [0])
        words = (
            word
            for rows in slice_by_text_bytes(sorted_words)
            for word in sorted_words[rows].to_pylist()
        )
        for pieces in self._lattice.best_paths(words):
            for piece in pieces:
                ids += self._ids[piece]
            offsets.append(len(ids))
        return Lists(np.array(ids, np.int32), np.array(offsets))

    def _ids_of_piece(self, piece: str) -> array:
        if piece not in self._numbers and self._has_byte_pieces:
            return array(
                "i", [self._numbers[f"<0x{byte:02X}>"] for byte in piece.encode()]
            )
        return array("i", [self._numbers.get(piece, self._unknown_id)])

    def _joined_unknowns(self, ids: Lists) -> Lists:
        """Collapse each run of consecutive unknown tokens into one."""
        if self._has_byte_pieces:
            return ids
        is_run_start = differs_from_previous(ids.values) | differs_from_previous(
            ids.owners
        )
        return ids.where(is_run_start | (ids.values != self._unknown_id))
