"""Executor-side helpers for viewing Arrow columns as NumPy arrays and hashing words and n-grams."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of roughly this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Lists(NamedTuple):
    """A ragged array in which list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values of each list with a boolean mask."""
        return Lists(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def as_sets(self) -> "Lists":
        """Sort and deduplicate each list."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.append(differs_from_previous(values), True)
        is_first[self.offsets] = True
        return Lists(values, self.offsets).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, end)` into one array."""
    lengths = np.maximum(ends - starts, 0)
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_lists(column: pa.Array | pa.ChunkedArray) -> Lists:
    """Convert a column of numeric arrays to `Lists`. The column must not contain nulls."""
    return Lists(
        pc.list_flatten(column).to_numpy(),
        lengths_to_offsets(pc.list_value_length(column).to_numpy()),
    )


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `width` (default: the longest vector's length)."""
    vectors = to_lists(column)
    max_length = vectors.lengths.max(initial=1)
    matrix = np.zeros((len(column), max(max_length, width or 0)), vectors.values.dtype)
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix[:, :width]


def to_utf8_bytes(texts: pa.Array) -> Lists:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Lists(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(texts: Lists) -> pa.Array:
    """Convert byte lists to an Arrow binary array without copying. The inverse of `to_utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(texts.offsets.astype(np.int64, copy=False)),
        pa.py_buffer(texts.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts.offsets) - 1, buffers)


def slice_by_text_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices that each cover roughly `n_bytes` of text. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(differs_from_previous(starts // n_bytes))
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(texts)])
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly `n_bytes` of `text`."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_text_bytes(batch["text"], n_bytes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    positions = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + 8 * np.arange(
        chunk_offsets[-1]
    )
    n_remaining = (np.repeat(ends, n_chunks) - positions).astype(np.uint64)
    chunks = sliding_uint64(data)[positions] << (64 - 8 * np.minimum(n_remaining, 8))
    return np.add.reduceat(
        mix64(chunks ^ n_remaining * GOLDEN_GAMMA), chunk_offsets[:-1]
    )


class Words(NamedTuple):
    """Tokenized texts: each word's byte offsets in `data`, and the ASCII-lowercased word hashes grouped by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: Lists


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace."""
    data, offsets = to_utf8_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return Words(
        data,
        starts,
        ends,
        Lists(hash_spans(lowercased, starts, ends), np.searchsorted(starts, offsets)),
    )


def ngram_hashes(tokens: Lists, n: int) -> np.ndarray:
    """Hash the n-gram starting at each token. N-grams are truncated at the end of their list."""
    n_remaining = np.repeat(tokens.offsets[1:], tokens.lengths) - np.arange(
        len(tokens.values)
    )
    hashes = tokens.values
    for shift in range(1, n):
        hashes = hashes * GOLDEN_GAMMA + np.roll(tokens.values, -shift) * (
            n_remaining > shift
        )
    return mix64(hashes)


def build_shingle_sets(texts: pa.Array, n_words: int) -> Lists:
    """Return the sorted, distinct hashes of each text's `n_words`-word shingles. A shorter text is one shingle."""
    word_hashes = split_words(texts).hashes
    n_shingles = np.maximum(
        word_hashes.lengths - n_words + 1, np.minimum(word_hashes.lengths, 1)
    )
    starts = concat_ranges(
        word_hashes.offsets[:-1], word_hashes.offsets[:-1] + n_shingles
    )
    return Lists(
        ngram_hashes(word_hashes, n_words)[starts].view(np.int64),
        lengths_to_offsets(n_shingles),
    ).as_sets()
