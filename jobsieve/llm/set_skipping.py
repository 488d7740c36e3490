"""Exact Jaccard similarity join over one tile of sets, with index-level and answer-level skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", 2017.
"""

import numpy as np
import pyarrow as pa

from jobsieve.llm.arrays import Lists, differs_from_previous, to_lists, concat_ranges


def similar_pairs(tile: pa.Table, is_open: np.ndarray, percent: int) -> np.ndarray:
    """Flag the pairs in `is_open` that meet the threshold and whose first shared posting list belongs to this tile.

    Each row holds its `shingles` and, in global order, the posting `lists` of its prefix, along with its
    `positions` in those lists and the partitions that own them (`homes`).
    """
    sets = to_lists(tile["shingles"])
    sizes = sets.lengths
    overlap_cache = OverlapCache(sets)
    is_local = to_lists(tile["homes"]).values == tile["home"][0].as_py()
    index = BlockIndex(
        to_lists(tile["lists"]),
        to_lists(tile["positions"]).values,
        is_local,
        sizes,
        percent,
    )
    is_match = np.zeros_like(is_open)
    last_match = np.full(len(sizes), -1)
    for probe in np.flatnonzero(is_open.any(axis=1)):
        candidates = index.candidates(probe, is_open[probe])
        if len(candidates):
            # A set that already matched one of the candidates is likely to be very similar to the probe.
            overlaps = overlap_cache.answer(
                probe, candidates, model=last_match[candidates].max()
            )
            matches = candidates[
                overlaps
                >= min_required_overlap(sizes[probe], sizes[candidates], percent)
            ]
            is_match[probe, matches] = True
            last_match[matches] = probe
    return is_match


def min_required_overlap(
    size: int, other_sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Return the minimum intersection size for sets of these sizes to meet the Jaccard threshold."""
    return -(-percent * (size + other_sizes) // (100 + percent))


class BlockIndex:
    """Inverted index with posting lists split into blocks by set size, and each block sorted by position.

    The later the first shared element of two sets, the smaller their maximum overlap. A block scan therefore stops
    at the first entry that fails the position filter, and blocks that fail the length filter are skipped entirely.
    """

    def __init__(
        self,
        prefixes: Lists,
        positions: np.ndarray,
        is_local: np.ndarray,
        sizes: np.ndarray,
        percent: int,
    ):
        self._sizes = sizes
        self._percent = percent
        self._stride = sizes.max() + 1
        list_keys = np.unique(prefixes.values, return_inverse=True)[1] * self._stride
        self._list_keys = Lists(list_keys, prefixes.offsets)
        self._positions = Lists(positions, prefixes.offsets)
        set_ids = prefixes.owners
        block_keys = list_keys + sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        is_block_start = differs_from_previous(block_keys[order])
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = block_keys[order][is_block_start]
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._stride + positions[
            order
        ]
        self._owners = set_ids[order]
        self._is_home = is_local[order]

    def entries(self, probe: int) -> np.ndarray:
        """Return the entries that pass the length and position filters, list by list in the probe's prefix order."""
        size = self._sizes[probe]
        list_keys = self._list_keys.at(probe)
        percent = self._percent
        min_size = -(-percent * size // 100)
        max_sizes = np.minimum(
            (100 + percent) * (size - self._positions.at(probe)) // percent - size,
            self._stride - 1,
        )
        blocks = concat_ranges(
            np.searchsorted(self._block_keys, list_keys + min_size),
            np.searchsorted(self._block_keys, list_keys + max_sizes, "right"),
        )
        set_sizes = self._block_keys[blocks] % self._stride
        max_positions = set_sizes - min_required_overlap(size, set_sizes, percent)
        block_ends = np.searchsorted(
            self._entry_keys, blocks * self._stride + max_positions, "right"
        )
        return concat_ranges(self._block_starts[blocks], block_ends)

    def candidates(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the eligible sets whose first posting list shared with the probe belongs to this tile."""
        entries = self.entries(probe)
        first_occurrence = np.full(len(is_eligible), len(entries))
        np.minimum.at(first_occurrence, self._owners[entries], np.arange(len(entries)))
        return np.flatnonzero(
            is_eligible & np.append(self._is_home[entries], False)[first_occurrence]
        )


class OverlapCache:
    """Cache of intersection sizes, computed incrementally from the results of a similar set where possible."""

    def __init__(self, sets: Lists):
        n_sets = len(sets.offsets) - 1
        _, codes, counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        self._members = Lists((np.cumsum(is_shared) - 1)[codes], sets.offsets).where(
            is_shared[codes]
        )
        self._holder_bits = np.zeros((is_shared.sum(), n_sets // 8 + 1), np.uint8)
        for set_id in range(n_sets):
            self._holder_bits[self._members.at(set_id), set_id >> 3] |= 1 << (
                set_id & 7
            )
        self._answers = np.full((n_sets, n_sets), -1, np.int32)

    def answer(self, probe: int, candidates: np.ndarray, model: int) -> np.ndarray:
        """Return the probe's overlap with each candidate. `model` is an earlier probe whose results to reuse, or -1."""
        members = self._members.at(probe)
        overlaps = self._answers[probe]
        if model >= 0:
            added = np.setdiff1d(members, self._members.at(model), assume_unique=True)
            removed = np.setdiff1d(self._members.at(model), members, assume_unique=True)
            if len(added) + len(removed) < len(members):
                cached = candidates[self._answers[model, candidates] >= 0]
                overlaps[cached] = (
                    self._answers[model, cached]
                    + self.held(added, cached)
                    - self.held(removed, cached)
                )
        uncached = candidates[overlaps[candidates] < 0]
        overlaps[uncached] = self.held(members, uncached)
        return overlaps[candidates]

    def held(self, members: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of `members` each set in `set_ids` contains."""
        bits = self._holder_bits[np.ix_(members, set_ids >> 3)] >> (set_ids & 7).astype(
            np.uint8
        )
        return (bits & 1).sum(axis=0, dtype=np.int32)
