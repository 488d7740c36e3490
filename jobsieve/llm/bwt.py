"""Per-shard Burrows-Wheeler transforms (BWTs), merged by iterative interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications", 2014. As in
Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", 2017, it computes common
prefixes during the merge and skips blocks whose rows all come from one shard. Here, each pass
doubles the compared prefix length instead of extending it by one byte.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from jobsieve.llm.arrays import (
    Lists,
    differs_from_previous,
    sliding_uint64,
    lengths_to_offsets,
)


class ShardBwt(NamedTuple):
    """The BWT of one shard, with one row per sorted rotation. The text and suffix array are not stored."""

    # The last column of the BWT matrix: the byte preceding each rotation.
    last: np.ndarray
    # Whether each row shares a prefix of the requested length with the previous row.
    is_tied: np.ndarray
    # The row at which each of the shard's texts starts.
    first_rows: np.ndarray


class MergedBwt(NamedTuple):
    """The merged BWT of several shards, with rows numbered consecutively across shards."""

    # Row indices in merged order. The order within each shard is preserved.
    interleave: np.ndarray
    # Whether each interleave position shares a prefix of the requested length with the previous position.
    is_tied: np.ndarray
    # For each row, the row that starts one byte later (the inverse LF mapping).
    successors: np.ndarray
    first_rows: np.ndarray


def transform(texts: Lists, length: int) -> ShardBwt:
    """Compute the BWT of a shard's concatenated texts, sorting the rotations by prefix doubling."""
    data, n_rows = texts.values, len(texts.values)
    depth = min(length, 8)
    prefixes = sliding_uint64(np.resize(data, n_rows + 8))[:n_rows].byteswap() >> (
        64 - 8 * depth
    )
    blocks = _PrefixBlocks(prefixes, origins=np.arange(n_rows), kind="quicksort")
    while depth < length:
        step = min(depth, length - depth)
        blocks.refine((blocks.open_rows + step) % n_rows)
        depth += step
    is_tied = blocks.ties()
    while len(blocks.open_rows) and depth < n_rows:
        blocks.refine((blocks.open_rows + depth) % n_rows)
        depth *= 2
    return ShardBwt(data[blocks.order - 1], is_tied, blocks.ranks[texts.offsets[:-1]])


def merge(shards: Sequence[ShardBwt], length: int) -> MergedBwt:
    """Interleave the rows of all shards by their first `length` bytes, using only the BWTs."""
    offsets = lengths_to_offsets([len(shard.last) for shard in shards])
    successors = np.concatenate(
        [
            np.argsort(s.last, kind="stable") + offset
            for s, offset in zip(shards, offsets)
        ]
    )
    successors = successors.astype(np.int32)
    origins = np.repeat(np.arange(len(shards), dtype=np.int16), np.diff(offsets))
    # Binary lifting table: for each power of two k so far, jumps[k] maps a row to the row k bytes ahead.
    jumps = {1: successors}
    prefixes = np.concatenate([shard.last for shard in shards])[successors]
    while 2 * (depth := max(jumps)) <= min(length, 8):
        prefixes = prefixes.astype(f"u{2 * depth}") << 8 * depth | prefixes.take(
            jumps[depth]
        )
        jumps[2 * depth] = jumps[depth].take(jumps[depth])
    blocks = _PrefixBlocks(prefixes, origins, kind="stable")
    while 2 * (depth := max(jumps)) <= length:
        blocks.refine(jumps[depth][blocks.open_rows])
        jumps[2 * depth] = jumps[depth].take(jumps[depth])
    lookahead_rows = blocks.open_rows
    for jump in (jump for size, jump in jumps.items() if size & (length - depth)):
        lookahead_rows = jump[lookahead_rows]
    blocks.refine(lookahead_rows)
    is_tied = (
        blocks.ties()
        | np.concatenate([shard.is_tied for shard in shards])[blocks.order]
    )
    first_rows = np.concatenate(
        [shard.first_rows + offset for shard, offset in zip(shards, offsets)]
    )
    return MergedBwt(blocks.order, is_tied, successors, first_rows)


def find_repeated_windows(merged: MergedBwt, n_windows: np.ndarray) -> Lists:
    """Flag which of each text's first `n_windows` windows share an interval of tied rows with another such window."""
    interval_by_row = np.empty(len(merged.interleave), np.int64)
    interval_by_row[merged.interleave] = np.cumsum(~merged.is_tied)
    offsets = lengths_to_offsets(n_windows)
    intervals = np.empty(offsets[-1], np.int64)
    text_indices = np.arange(len(n_windows))
    rows = merged.first_rows
    for position in range(n_windows.max()):
        has_window = n_windows[text_indices] > position
        text_indices = text_indices[has_window]
        rows = rows[has_window]
        intervals[offsets[text_indices] + position] = interval_by_row[rows]
        rows = merged.successors[rows]
    return Lists(np.bincount(intervals)[intervals] > 1, offsets)


class _PrefixBlocks:
    """Rows grouped into blocks by common prefix. A block is open (unresolved) while its rows have multiple origins."""

    def __init__(self, prefixes: np.ndarray, origins: np.ndarray, kind: str):
        self._origins, self._kind = origins, kind
        self.order = np.argsort(prefixes, kind=kind)
        starts, stays_open = self._blocks_of(self.order, prefixes.take(self.order))
        # A row's rank is the position in `order` at which its block starts.
        self.ranks = np.empty(len(prefixes), np.int32)
        self.ranks[self.order] = starts
        self._places = np.flatnonzero(stays_open)
        self.open_rows, self._starts = self.order.take(self._places), starts.take(
            self._places
        )

    def refine(self, lookahead_rows: np.ndarray) -> None:
        """Split the open blocks by the ranks of `lookahead_rows`, which start a fixed offset after `open_rows`.

        Within a long repeat, most blocks have a single lookahead rank. Those blocks are skipped without sorting.
        """
        keys = self.ranks.take(lookahead_rows)
        needs_split = np.zeros(len(self.order), bool)
        needs_split[
            self._starts[differs_from_previous(keys) & (self._starts != self._places)]
        ] = True
        split_indices = np.flatnonzero(needs_split.take(self._starts))
        if len(split_indices):
            self._split(
                split_indices,
                self._starts.take(split_indices) << 32 | keys.take(split_indices),
            )

    def ties(self) -> np.ndarray:
        """Return a mask of the positions that are in the same open block as the previous position."""
        is_tied = np.zeros(len(self.order), bool)
        is_tied[self._places] = self._starts != self._places
        return is_tied

    def _split(self, split_indices: np.ndarray, keys: np.ndarray) -> None:
        sort_order = np.argsort(keys, kind=self._kind)
        positions = self._places.take(split_indices)
        rows = self.open_rows.take(split_indices).take(sort_order)
        starts, stays_open = self._blocks_of(rows, keys.take(sort_order))
        self.order[positions] = rows
        self.ranks[rows] = self._starts[split_indices] = positions.take(starts)
        is_open = np.ones(len(self._places), bool)
        is_open[split_indices] = stays_open
        open_indices = np.flatnonzero(is_open)
        self._places, self._starts = self._places.take(open_indices), self._starts.take(
            open_indices
        )
        self.open_rows = self.order.take(self._places)

    def _blocks_of(
        self, rows: np.ndarray, sorted_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group `rows` by key and return each row's block start within `rows` and whether that block stays open."""
        block_starts = np.flatnonzero(differs_from_previous(sorted_keys))
        block_ids = np.zeros(len(rows), np.intp)
        block_ids[block_starts[1:]] = 1
        np.cumsum(block_ids, out=block_ids)
        origins = self._origins.take(rows)
        has_mixed_origins = origins.take(block_starts) != origins.take(
            np.append(block_starts[1:], len(rows)) - 1
        )
        return block_starts.take(block_ids), has_mixed_origins.take(block_ids)
