"""Search for words with one spelling error in a block of words, by an FM-index.

The words of a block are joined by delimiters, and the suffixes of that text are sorted. All
suffixes that start with a pattern are neighbours in that order, so a pattern is a pair of ranks;
one binary search per rank extends it by one character. All queries of a block advance together.
"""

from __future__ import annotations

import numpy as np

WIDE = 64


class FmIndex:
    """The suffix ranks of distinct ``words``, read from their first character to their last."""

    def __init__(self, words: list[str]):
        points = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)[::-1]
        self.alphabet, text = np.unique(points, return_inverse=True)
        self.size = len(text)
        self.order = _sorted_suffixes(text.astype(np.int64), len(self.alphabet))
        self.before = text[self.order - 1].astype(np.int64)
        self.steps = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.ends = np.cumsum([0] + [len(word) + 1 for word in words])

    def extend(self, ranks: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Ranks (first and past the last) of the patterns after one more character each."""
        return np.searchsorted(self.steps, codes * (self.size + 1) + ranks)

    def following(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All characters that can follow each pattern: the pattern's place in ``ranks``, the code."""
        width = ranks[1] - ranks[0]
        wide, narrow = np.flatnonzero(width > WIDE), np.flatnonzero(width <= WIDE)
        place = np.repeat(narrow, width[narrow])
        first = np.cumsum(width[narrow]) - width[narrow]
        row = np.arange(len(place)) + np.repeat(ranks[0][narrow] - first, width[narrow])
        place, code = np.divmod(np.unique(place * len(self.alphabet) + self.before[row]), len(self.alphabet))
        codes = np.arange(1, len(self.alphabet))
        place = np.concatenate([place[code > 0], np.repeat(wide, len(codes))])
        return place, np.concatenate([code[code > 0], np.tile(codes, len(wide))])

    def word_at(self, ranks: np.ndarray) -> np.ndarray:
        """The number of the word whose delimited form each pattern is."""
        return np.searchsorted(self.ends, self.size - 1 - self.order[ranks[0]]) - 1


def _sorted_suffixes(text: np.ndarray, letters: int) -> np.ndarray:
    """Suffix order: first by as many characters as fit a number, then by doubling that length."""
    bits = max(letters.bit_length(), 1)
    length, rank = 62 // bits, np.zeros(len(text), np.int64)
    padded = np.concatenate([text + 1, np.zeros(length, np.int64)])
    for i in range(length):
        rank = (rank << bits) + padded[i:i + len(text)]
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == len(text) - 1:
            return order
        later = np.zeros(len(text), np.int64)
        later[:-length] = rank[length:] + 1
        rank, length = rank * (len(text) + 1) + later, length * 2


def one_error(index: FmIndex, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) where the word has one character more than the query, or another one.

    The first ``exact`` characters of each query must match; the error lies behind them. Returns
    the numbers of the queries and of the words; no pair occurs twice.
    """
    lengths = np.array([len(query) for query in queries], np.int64)
    starts = np.cumsum(lengths) - lengths
    points = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
    codes = np.searchsorted(index.alphabet, points).clip(max=len(index.alphabet) - 1)
    codes = np.append(np.where(index.alphabet[codes] == points, codes, len(index.alphabet)), 0)

    def step(who, ranks, code):
        ranks = index.extend(ranks, code)
        alive = ranks[1] > ranks[0]
        return who[alive], ranks[:, alive]

    everyone = np.arange(len(queries))
    right, right_at = step(everyone, np.repeat([[0], [index.size]], len(queries), axis=1), 0 * everyone)
    wrong, wrong_at = right[:0], right_at[:, :0]
    found = []
    for position in range(lengths.max(initial=0) + 1):
        more = lengths[right] > position
        wanted = np.where(more, codes[np.where(more, starts[right] + position, -1)], 0)
        may_err = np.flatnonzero(exact[right] <= position)
        place, code = index.following(right_at[:, may_err])
        place = may_err[place]
        other = code != wanted[place]
        place, code = place[other], code[other]
        changed, changed_at = step(right[place], right_at[:, place], code)

        wrong, wrong_at = np.concatenate([wrong, changed]), np.concatenate([wrong_at, changed_at], axis=1)
        ended = lengths[wrong] == position
        done, done_at = step(wrong[ended], wrong_at[:, ended], 0 * wrong[ended])
        found.append((done, index.word_at(done_at)))
        wrong, wrong_at = step(wrong[~ended], wrong_at[:, ~ended], codes[starts[wrong[~ended]] + position])

        replaced = lengths[changed] > position
        wrong = np.concatenate([wrong, changed[replaced]])
        wrong_at = np.concatenate([wrong_at, changed_at[:, replaced]], axis=1)
        right, right_at = step(right[more], right_at[:, more], wanted[more])
    return tuple(np.concatenate(part) for part in zip(*found))
