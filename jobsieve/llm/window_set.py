"""A hash set of the word windows (n-grams) in benchmark items, used on executors to scan texts for matches."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobsieve.llm.arrays import (
    Lists,
    Words,
    to_binary_array,
    to_utf8_bytes,
    differs_from_previous,
    ngram_hashes,
    concat_ranges,
    split_words,
)

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII characters with a space.
_NORMAL_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_MIN_SLOT_BITS = 20


class WindowIndex(NamedTuple):
    """The distinct windows of one `length`, sorted by hash."""

    length: int
    # Whether any hash has this bit prefix. This prefilter rejects most corpus windows with a single lookup.
    is_used: np.ndarray
    hashes: np.ndarray
    first_words: np.ndarray
    # Indices of the items that contain each window, stored as the values and offsets of a `Lists`.
    items: np.ndarray
    item_offsets: np.ndarray


class WindowMatches(NamedTuple):
    """Verified matches, each with its start position in the scanned words and its entry index in `windows`."""

    windows: WindowIndex
    first_words: np.ndarray
    entries: np.ndarray


class WindowSet(NamedTuple):
    """Holds only arrays and plain tuples, so it can be broadcast as a tuple to executors that lack this package."""

    words: pa.Array
    item_ids: pa.Array
    by_length: list[tuple]

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, n_words: int) -> "WindowSet":
        """Index every window of `n_words` words in the texts. A shorter text with at least one word is one window."""
        words = tokenize_normalised(texts)
        items = item_ids.dictionary_encode("encode")
        word_strings = _extract_word_strings(words)
        lengths = np.minimum(words.hashes.lengths, n_words)
        item_by_word, window_length_by_word = (
            values[words.hashes.owners]
            for values in (items.indices.to_numpy(), lengths)
        )
        by_length = []
        for length in np.unique(window_length_by_word).tolist():
            starts = _window_starts(words, length)
            starts = starts[window_length_by_word[starts] == length].astype(np.int32)
            hashes = ngram_hashes(words.hashes, length)[starts]
            by_length.append(
                tuple(
                    _deduplicate_windows(
                        word_strings, length, starts, hashes, item_by_word
                    )
                )
            )
        return cls(word_strings, items.dictionary, by_length)

    def find(self, words: Words) -> list[WindowMatches]:
        """Find all occurrences of indexed windows. Hash matches are verified byte by byte to rule out collisions."""
        found = []
        for windows in map(WindowIndex._make, self.by_length):
            starts = _window_starts(words, windows.length)
            hashes = ngram_hashes(words.hashes, windows.length)[starts]
            is_candidate = windows.is_used[_hash_to_slots(hashes, len(windows.is_used))]
            lows, highs = (
                np.searchsorted(windows.hashes, hashes[is_candidate], side)
                for side in ("left", "right")
            )
            starts = np.repeat(starts[is_candidate], highs - lows)
            entries = concat_ranges(lows, highs)
            if len(entries):
                is_match = _compare_windows(
                    _extract_word_strings(words),
                    starts,
                    self.words,
                    windows.first_words[entries],
                    windows.length,
                )
                found.append(
                    WindowMatches(windows, starts[is_match], entries[is_match])
                )
        return found

    def items_between(
        self, found: list[WindowMatches], first_word: int, end_word: int
    ) -> list[str]:
        """Return the ids of items with a match that starts in the scanned word range [`first_word`, `end_word`)."""
        is_matched = np.zeros(len(self.item_ids), bool)
        for windows, first_words, entries in found:
            in_range = np.unique(
                entries[slice(*np.searchsorted(first_words, [first_word, end_word]))]
            )
            is_matched[
                windows.items[
                    concat_ranges(
                        windows.item_offsets[in_range],
                        windows.item_offsets[in_range + 1],
                    )
                ]
            ] = True
        return self.item_ids.take(np.flatnonzero(is_matched)).drop_null().to_pylist()


def tokenize_normalised(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z and preserving offsets."""
    data, offsets = to_utf8_bytes(texts)
    return split_words(
        to_binary_array(
            Lists(
                np.frombuffer(data.tobytes().translate(_NORMAL_BYTES), np.uint8),
                offsets,
            )
        )
    )


def _window_starts(words: Words, length: int) -> np.ndarray:
    return concat_ranges(
        words.hashes.offsets[:-1], words.hashes.offsets[1:] - length + 1
    )


def _deduplicate_windows(
    words: pa.Array,
    length: int,
    starts: np.ndarray,
    hashes: np.ndarray,
    item_by_word: np.ndarray,
) -> WindowIndex:
    """Merge identical windows into one entry, so a phrase shared by many items is verified once per occurrence."""
    order = np.argsort(hashes)
    starts, hashes = starts[order], hashes[order]
    is_new = differs_from_previous(hashes)
    hash_ties = np.flatnonzero(~is_new)
    is_new[hash_ties] = ~_compare_windows(
        words, starts[hash_ties], words, starts[hash_ties - 1], length
    )
    is_used = np.zeros(1 << max((4 * len(hashes)).bit_length(), _MIN_SLOT_BITS), bool)
    is_used[_hash_to_slots(hashes, len(is_used))] = True
    item_offsets = np.flatnonzero(np.append(is_new, True)).astype(np.int32)
    return WindowIndex(
        length,
        is_used,
        hashes[is_new],
        starts[is_new],
        item_by_word[starts],
        item_offsets,
    )


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> (65 - n_slots.bit_length())).view(np.int64)


def _extract_word_strings(words: Words) -> pa.Array:
    words_and_gaps = to_binary_array(
        Lists(words.data, np.append(np.c_[words.starts, words.ends], len(words.data)))
    )
    return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def _compare_windows(
    words: pa.Array,
    starts: np.ndarray,
    other_words: pa.Array,
    other_starts: np.ndarray,
    n: int,
) -> np.ndarray:
    is_equal = np.ones(len(starts), bool)
    for offset in range(n):
        is_equal &= np.asarray(
            pc.equal(
                words.take(starts + offset), other_words.take(other_starts + offset)
            )
        )
    return is_equal
