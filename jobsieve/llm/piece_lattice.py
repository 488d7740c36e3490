"""Shared-prefix Viterbi segmentation of sorted words into SentencePiece pieces.

Iterating over sorted words is a depth-first traversal of their trie. The traversal keeps the forward scores
along the current path from the root, so a prefix shared by many words is scored only once.

In a unigram model, an edge's weight is its piece's log probability. A BPE model's scores are merge priorities,
so summing them would not reproduce its encoding. Instead, an edge has weight 0 if applying BPE to just the
previous and current pieces leaves them unchanged, and negative infinity otherwise. Exactly one path is then
feasible, and it is the BPE encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from math import inf

# As in SentencePiece, an unknown character scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0
# In a unigram model, user-defined pieces get a log probability near 0 so that they are almost always selected.
USER_PIECE_SCORE = -0.1
MAX_CACHE_ENTRIES = 500_000


class BoundedCache(dict):
    """A memoization cache that computes values on first access and is cleared when it reaches `MAX_CACHE_ENTRIES`."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Lattice:
    """A lattice for segmenting words into pieces. An out-of-vocabulary character becomes its own piece.

    BPE never splits or merges `user_pieces`, so with a BPE model they must be passed as separate words.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        is_bpe: bool,
        user_pieces: Collection[str] = (),
    ):
        self.whole_words = frozenset(user_pieces if is_bpe else ())
        self._scores = (
            scores
            if is_bpe
            else {**scores, **dict.fromkeys(user_pieces, USER_PIECE_SCORE)}
        )
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in self._scores for end in range(len(piece) + 1)
        } | {""}
        self._steps = BoundedCache(self._pieces_at_end)
        self._weights = BoundedCache(
            self._merge_weight if is_bpe else self._log_probability
        )
        self._unbeatable = 0.0 if is_bpe else inf

    def best_paths(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the highest-scoring segmentation of each word."""
        transitions = self._steps
        weights = self._weights
        max_score = self._unbeatable
        whole_words = self.whole_words
        suffixes = [""]
        forward_scores = [0.0]
        last_pieces = [""]
        prev_word = ""
        for word in sorted_words:
            if word in whole_words:
                yield [word]
                continue
            prefix_len = 0
            for word_char, prev_char in zip(word, prev_word):
                if word_char != prev_char:
                    break
                prefix_len += 1
            del (
                suffixes[prefix_len + 1 :],
                forward_scores[prefix_len + 1 :],
                last_pieces[prefix_len + 1 :],
            )
            for char in word[prefix_len:]:
                suffix, candidates = transitions[suffixes[-1] + char]
                best_score, best_piece = -inf, char
                for offset, piece in candidates:
                    score = forward_scores[offset] + weights[last_pieces[offset], piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if score == max_score:
                            break
                suffixes.append(suffix)
                forward_scores.append(best_score)
                last_pieces.append(best_piece)
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(last_pieces[end])
                end -= len(last_pieces[end])
            yield pieces[::-1]

    def _pieces_at_end(self, text: str) -> tuple[str, list[tuple[int, str]]]:
        """Return the longest suffix of `text` that is a prefix of a piece, and the pieces that `text` ends with.

        Each piece is returned as a `(-length, piece)` pair.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            (-len(suffix), suffix)
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return next(suffix for suffix in suffixes if suffix in self._beginnings), pieces

    def _log_probability(self, pair: tuple[str, str]) -> float:
        return self._scores.get(pair[1], self._unknown_score)

    def _merge_weight(self, pair: tuple[str, str]) -> float:
        symbols = list("".join(pair))
        get_score = self._scores.get
        while scores := [
            get_score(left + right, -inf) for left, right in zip(symbols, symbols[1:])
        ]:
            if (best_score := max(scores)) == -inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
        return 0.0 if symbols == [piece for piece in pair if piece] else -inf
