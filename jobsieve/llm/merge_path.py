"""Align two tokenizations of the same bytes by merging their token end offsets with the Merge Path algorithm.

Based on Odeh, Green, Mwassi, Shmueli and Birk, "Merge Path - Parallel Merging Made Simple", 2012. The merge is a
monotonic path through the grid of A's and B's tokens, and a binary search along a diagonal finds where the path
crosses it. Evenly spaced diagonals therefore partition the merge into independent pieces of equal size, which
advance in lockstep using vectorized array operations. Texts are concatenated, so one very long text vectorizes
as well as many short ones.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_PIECE = 96


class Alignment(NamedTuple):
    """An alignment of tokenizations A and B. Tokens are identified by their zero-based index in A or B."""

    # Token indices of each link (a pair of tokens whose byte ranges overlap), in byte order.
    a_tokens: np.ndarray
    b_tokens: np.ndarray
    # Start index of each group, then the end of the last one. A group ends wherever A and B share a token boundary.
    a_cuts: np.ndarray
    b_cuts: np.ndarray


def align(
    a_ends: np.ndarray, b_ends: np.ndarray, steps_per_piece: int = STEPS_PER_PIECE
) -> Alignment:
    """Compute the links and groups for two arrays of token end offsets.

    The byte offsets must be positive and strictly increasing, and both arrays must end with the same value.
    """
    n_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, n_steps, steps_per_piece)
    a_starts = find_diagonal_crossings(a_ends, b_ends, diagonals)
    a_tokens, closes_group = _walk_pieces(
        a_ends, b_ends, a_starts, diagonals - a_starts, steps_per_piece
    )
    return _merge_pieces(a_tokens, closes_group, n_steps)


def find_diagonal_crossings(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the first d merged offsets come from A. A sorts first on ties."""
    lows = np.maximum(diagonals - len(b_ends), 0)
    highs = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(lows < highs)):
        mids = (lows[active] + highs[active]) // 2
        takes_a = a_ends[mids] <= b_ends[diagonals[active] - mids - 1]
        lows[active[takes_a]] = mids[takes_a] + 1
        highs[active[~takes_a]] = mids[~takes_a]
    return lows


def _walk_pieces(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_idx: np.ndarray,
    b_idx: np.ndarray,
    n_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """For each step and piece, return the current A token and whether the step closes a group or emits a link.

    The two tokens at a step overlap unless the B token ends exactly where the A token starts.
    """
    sentinels = np.full(n_steps + 1, np.iinfo(np.int64).max)
    a_bounds = np.concatenate([[0], a_ends, sentinels])
    b_ends = np.concatenate([b_ends, sentinels])
    a_tokens = np.empty((n_steps, len(a_idx)), np.int32)
    closes_group = np.empty((n_steps, len(a_idx)), bool)
    for step in range(n_steps):
        b_end = b_ends[b_idx]
        a_tokens[step], closes_group[step] = a_idx, a_bounds[a_idx] == b_end
        takes_a = a_bounds[1:][a_idx] <= b_end
        a_idx, b_idx = a_idx + takes_a, b_idx + ~takes_a
    return a_tokens, closes_group


def _merge_pieces(
    a_tokens: np.ndarray, closes_group: np.ndarray, n_steps: int
) -> Alignment:
    """Concatenate the pieces. A group still open at the end of a piece extends to the next boundary in a later one."""
    a_tokens = a_tokens.T.ravel()[:n_steps]
    closes_group = closes_group.T.ravel()[:n_steps]
    link_steps = np.flatnonzero(~closes_group)
    closing_steps = np.flatnonzero(closes_group)
    a_links = a_tokens[link_steps]
    a_cuts = a_tokens[closing_steps]
    return Alignment(
        a_links,
        link_steps - a_links,
        np.append(0, a_cuts),
        np.append(0, closing_steps - a_cuts + 1),
    )
