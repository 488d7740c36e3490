"""Executor-side encoding of the same texts with two public tokenizers, including the bytes each token represents.

In both tokenizers, a token never crosses the space before a word. Texts are therefore split at those spaces, each
distinct word in a chunk is encoded once, and each text's token ids are gathered from the ids of its words.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobsieve.functions.text import WHITE_SPACE
from jobsieve.llm.arrays import (
    Lists,
    to_binary_array,
    to_utf8_bytes,
    to_lists,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from jobsieve.llm.piece_codec import WORD_MARK

_SPACE_BYTE = ord(" ")
_MAY_START_WHITE_SPACE = np.isin(
    np.arange(256), [char.encode()[0] for char in WHITE_SPACE]
)
_WORDS_PER_CALL = 128
_SLICE_BYTES = 1 << 19


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the `tokenizers` JSON format. Special tokens are treated as plain text."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            spec["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "only byte-level tokenizers with the usual split pattern and no normaliser are supported"
            )
        if not all(token["special"] for token in spec["added_tokens"]):
            raise ValueError("added tokens that are not special are not supported")
        plain_spec = {**spec, "added_tokens": [], "truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(plain_spec))
        char_to_byte = _build_char_to_byte_map()
        vocabulary = self._tokenizer.get_vocab()
        if not char_to_byte.keys() <= vocabulary.keys():
            raise ValueError("the vocabulary must have a token for every byte")
        id_to_bytes = {
            token_id: bytes(char_to_byte.get(char, 0) for char in token)
            for token, token_id in vocabulary.items()
        }
        self.token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        )

    def encode(self, words: list[str]) -> Lists:
        """Encode space-prefixed words, concatenating them into one call where tokens cannot merge across words."""
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunk_starts = [
            i
            for i, word in enumerate(words)
            if i % _WORDS_PER_CALL == 0 or not word[1:2].strip()
        ]
        chunks = [
            "".join(words[start:end])
            for start, end in pairwise([*chunk_starts, len(words)])
        ]
        encodings = (
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0]
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        token_starts = lengths_to_offsets(token_lengths(self)[ids])
        return Lists(
            ids,
            np.searchsorted(
                token_starts, to_utf8_bytes(pa.array(words, pa.large_string())).offsets
            ),
        )


class PieceTokenizer:
    """A SentencePiece tokenizer whose model adds the leading space (dummy prefix) itself."""

    def __init__(self, file: bytes):
        self._model = model = SentencePieceProcessor(model_proto=file)
        pieces = model.id_to_piece(list(range(model.vocab_size())))
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces):
            raise ValueError("models whose pieces reach across words are not supported")
        if not model.normalize("a").startswith(WORD_MARK):
            raise ValueError(
                "only models that add a space before the text are supported"
            )
        piece_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(WORD_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.token_bytes = pa.array(piece_bytes, pa.large_binary())

    def encode(self, words: list[str]) -> Lists:
        """Encode space-prefixed words into token ids."""
        ids_per_word = self._model.encode([word[1:] for word in words], num_threads=1)
        return Lists(
            np.fromiter(chain.from_iterable(ids_per_word), np.int32),
            lengths_to_offsets([*map(len, ids_per_word)]),
        )


def token_lengths(tokenizer: ByteLevelTokenizer | PieceTokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    return to_utf8_bytes(tokenizer.token_bytes).lengths


def encode_both(
    a: ByteLevelTokenizer, b: PieceTokenizer, texts: pa.Array
) -> Iterator[tuple[slice, Lists, Lists]]:
    """Encode each space-prefixed text with both tokenizers, yielding consecutive row slices with their A and B ids.

    A text gets no tokens if it is empty or if either tokenizer does not encode it losslessly.
    """
    row_slices = list(slice_by_text_bytes(texts, _SLICE_BYTES))
    slice_words, slice_word_ids = zip(
        *(_distinct_words(texts[rows]) for rows in row_slices)
    )
    vocabulary = pa.concat_arrays(slice_words).dictionary_encode()
    global_word_ids = Lists(
        vocabulary.indices.to_numpy(),
        lengths_to_offsets([len(words) for words in slice_words]),
    )
    words = vocabulary.dictionary
    encoded = pa.concat_batches(
        [
            _encode_words(a, b, words[word_slice])
            for word_slice in slice_by_text_bytes(words, _SLICE_BYTES // 8)
        ]
    )
    is_lossy = np.asarray(encoded["is_changed"])
    for slice_index, (rows, word_ids) in enumerate(zip(row_slices, slice_word_ids)):
        word_ids = Lists(
            global_word_ids.at(slice_index)[word_ids.values], word_ids.offsets
        )
        has_tokens = (word_ids.where(is_lossy[word_ids.values]).lengths == 0) & (
            to_utf8_bytes(texts[rows]).lengths > 0
        )
        word_ids = word_ids.where(has_tokens[word_ids.owners])
        gathered = (to_lists(encoded[side].take(word_ids.values)) for side in "ab")
        yield rows, *(
            Lists(ids.values, ids.offsets[word_ids.offsets]) for ids in gathered
        )


def _encode_words(
    a: ByteLevelTokenizer, b: PieceTokenizer, words: pa.Array
) -> pa.RecordBatch:
    decoded_words = [word.decode(errors="replace") for word in np.asarray(words)]
    a_ids = a.encode(decoded_words)
    b_ids = b.encode(decoded_words)
    is_lossy = ~(
        _is_lossless_encoding(a, a_ids, words) & _is_lossless_encoding(b, b_ids, words)
    )
    return pa.record_batch(
        {"a": a_ids.to_arrow(), "b": b_ids.to_arrow(), "is_changed": is_lossy}
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, Lists]:
    """Split texts into words, and return the distinct words and each text's indices into them.

    Each text is prefixed with a space, then split before single spaces that are not followed by whitespace.
    """
    data, offsets = to_utf8_bytes(texts)
    data = np.insert(data, offsets[:-1], _SPACE_BYTE)
    offsets = offsets + np.arange(len(offsets))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (data[:-2] != _SPACE_BYTE)
        & (data[1:-1] == _SPACE_BYTE)
        & ~_MAY_START_WHITE_SPACE[data[2:]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_encoded = to_binary_array(Lists(data, boundaries)).dictionary_encode()
    return dict_encoded.dictionary, Lists(
        dict_encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


def _is_lossless_encoding(
    tokenizer: ByteLevelTokenizer | PieceTokenizer, ids: Lists, words: pa.Array
) -> np.ndarray:
    """Return whether each word equals the concatenated bytes of its tokens."""
    data, token_starts = to_utf8_bytes(tokenizer.token_bytes.take(ids.values))
    return np.asarray(
        pc.equal(to_binary_array(Lists(data, token_starts[ids.offsets])), words)
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE characters to the bytes they represent.

    A byte is represented by its Latin-1 character if that is visible, else by the next unused code point from U+0100.
    """
    unused_code_points = count(0x100)
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != _SPACE_BYTE
            else next(unused_code_points)
        ): byte
        for byte in range(256)
    }
