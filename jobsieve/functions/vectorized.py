"""Map-side NumPy routines that run on bounded batches to reduce the number of rows in the next shuffle.

These are optimizations only: the Spark jobs that use them are correct regardless of batch boundaries.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], limit: int, sizer: Callable = len
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their total size, as measured by `sizer`, reaches `limit`."""
    buffer, buffer_size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_size += sizer(batch)
        if buffer_size >= limit:
            yield pa.concat_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_batch(
    batch: pa.RecordBatch, weights: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into consecutive slices, each with a total weight below `limit` excluding its first row."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // limit, prepend=-1)
    ).tolist()
    return (batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)]))


def stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite the `a`-`b` edges as star graphs, linking each node to the lowest-rank node in its component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    roots = connected_component_labels(
        *np.split(np.argsort(rank_order)[codes], 2), len(ranks)
    )
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"a": nodes.take(leaves), "b": nodes.take(roots[leaves])})


def connected_component_labels(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the minimum node id in their component, given edges from `a` to `b`."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def count_subsets(sets: pa.RecordBatch) -> int:
    """Return the number of subsets that `generate_candidate_subsets` has to enumerate."""
    return sum(
        len(rows) * comb(length, n)
        for rows, length, spare in _group_by_shape(sets)
        for n in range(spare + 1)
    )


def generate_candidate_subsets(
    sets: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    """Enumerate subsets of each word set, pruning those that cannot yield a pair meeting the Jaccard threshold.

    Input rows must be sorted by `head`, the hash of a subset's prefix. Each subset drops up to `spare`
    of the remaining words, `rest`. The output has one row per subset, containing the other input columns
    plus `tail`, the sum of the retained words' hashes, and `shared`, the subset size.
    """
    heads, sizes, max_shared = (
        sets[name].to_numpy() for name in ("head", "size", "shared")
    )
    word_hashes = sets["rest"].values.to_numpy()
    offsets = sets["rest"].offsets.to_numpy()
    parts = []
    for rows, length, max_dropped in _group_by_shape(sets):
        masks = _subset_masks(length, max_dropped)
        tails = word_hashes[offsets[rows, None] + np.arange(masks.shape[1])] @ masks.T
        parts.append(
            (
                rows.repeat(len(masks)),
                tails.ravel(),
                (max_shared[rows, None] - (1 - masks).sum(1)).ravel(),
            )
        )
    rows, tails, shared = map(np.concatenate, zip(*parts))
    _, subset_ids, counts = np.unique(
        heads[rows] + tails, return_inverse=True, return_counts=True
    )
    min_sizes = np.full(len(counts), sizes.max())
    np.minimum.at(min_sizes, subset_ids, sizes[rows])
    is_candidate = (counts[subset_ids] > 1) & (
        shared / (sizes[rows] + min_sizes[subset_ids] - shared) >= threshold
    )
    # The first and last `head` groups may span batch boundaries, so their subsets cannot be pruned.
    keep = is_candidate | np.isin(heads, heads[[0, -1]])[rows]
    out = sets.drop_columns(["rest", "spare", "shared"]).take(rows[keep])
    return out.append_column("tail", pa.array(tails[keep])).append_column(
        "shared", pa.array(shared[keep], pa.int32())
    )


def _group_by_shape(sets: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, int]]:
    """Group rows by `rest` length and `spare`, yielding each group's row indexes and those two values."""
    lengths = sets["rest"].value_lengths().to_numpy()
    drop_limits = sets["spare"].to_numpy()
    for length, max_dropped in set(zip(lengths.tolist(), drop_limits.tolist())):
        yield np.flatnonzero(
            (lengths == length) & (drop_limits == max_dropped)
        ), length, max_dropped


def _subset_masks(length: int, max_dropped: int) -> np.ndarray:
    """Return a 0/1 mask matrix with one row per subset of `length` words that drops at most `max_dropped` words."""
    drop_sets = (
        dropped
        for n_dropped in range(max_dropped + 1)
        for dropped in combinations(range(length), n_dropped)
    )
    return np.array(
        [[index not in dropped for index in range(length)] for dropped in drop_sets],
        dtype=np.int64,
    )
