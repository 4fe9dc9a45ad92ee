"""An FM-index of a delimited vocabulary and its search scheme for words one edit away.

The index holds the words backwards, so a pattern grows letter by letter from a word's start, and
its occurrences are always one interval of suffix ranks. A word that is one edit away shares the
first or the second half of the pattern: the half is matched exactly and the search goes on across
the other one, allowing one error. Both halves touch an end of the word, so the second is searched
in an index of the vocabulary in the other direction.
"""

from __future__ import annotations

import numpy as np

END = 0
SEARCHED_WORDS = 2048


class WordIndex:
    """Suffix-rank intervals over ``words`` (distinct and sorted by their reversed letters)."""

    def __init__(self, words: list[str]):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(w[::-1] for w in words).encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(letters)
        ends = np.cumsum(sizes + 1)
        coded = np.zeros(len(letters) + len(words) + 1, np.int64)
        inner = np.ones(len(coded), bool)
        inner[0] = inner[ends] = False
        coded[inner] = np.searchsorted(self.alphabet, letters) + 1
        order = np.argsort(_suffix_ranks(coded, np.concatenate(([0], np.repeat(ends, sizes + 1)))), kind="stable")
        before = coded[order - 1]
        self.size = len(coded)
        # Positions of every letter in the transformed text, letter by letter.
        self.places = np.sort(before * self.size + np.arange(self.size))
        self.first = np.searchsorted(self.places, np.arange(len(self.alphabet) + 2) * self.size)

    def code(self, words: list[str]) -> np.ndarray:
        """The letters of each word as a row, padded; letters that the index lacks are -1."""
        width = max(map(len, words), default=0)
        raw = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.alphabet, raw), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == raw, at + 1, -1).reshape(len(words), width)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter; intervals of letters that the index lacks are empty."""
        known = np.maximum(letter, 0) * self.size
        low, high = np.searchsorted(self.places, known + low), np.searchsorted(self.places, known + high)
        return low, np.where(letter < 0, low, high)


def _suffix_ranks(coded: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The rank of every suffix up to the end of its word, by doubling the compared length."""
    ranks, size, places = coded, 1, np.arange(len(coded))
    longest = int((ends - places).max(initial=0)) + 1
    while size < longest:
        ahead = ranks[np.minimum(places + size, ends)]
        ranks = np.unique(ranks * len(coded) + ahead, return_inverse=True)[1]
        size *= 2
    return ranks


def one_edit_away(index: WordIndex, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``words`` and in the index whose words differ by one letter after ``exact`` letters.

    One letter is inserted, deleted or replaced.
    """
    found = [_search(index, words[a:a + SEARCHED_WORDS], exact[a:a + SEARCHED_WORDS], a) for a in range(0, len(words), SEARCHED_WORDS)]
    pairs = np.unique(np.concatenate([np.empty((0, 2), np.int64), *found]), axis=0)
    return pairs[:, 0], pairs[:, 1]


def _search(index: WordIndex, words: list[str], exact: np.ndarray, offset: int) -> np.ndarray:
    coded = index.code(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    query = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.first[1])
    letters, wrong = np.arange(1, len(index.alphabet) + 1), []
    for at in range(coded.shape[1] + 1):
        open_ = np.flatnonzero((exact[query] <= at) & (at <= lengths[query]))
        if len(open_):
            # Any letter here, in place of the word's own or before it, or the word's own left out.
            many = np.repeat(open_, len(letters))
            any_letter = np.tile(letters, len(open_))
            a, b = index.extend(any_letter, low[many], high[many])
            own = coded[query[many], np.minimum(at, coded.shape[1] - 1)]
            replaces = (at < lengths[query[many]]) & (any_letter != own)
            left_out = open_[at < lengths[query[open_]]]
            for keep, to, x, y in ((many[replaces], at + 1, a[replaces], b[replaces]), (many, at, a, b),
                                   (left_out, at + 1, low[left_out], high[left_out])):
                some = x < y
                wrong.append(np.stack((query[keep[some]], np.full(int(some.sum()), to), x[some], y[some])))
        going = at < lengths[query]
        query, low, high = query[going], low[going], high[going]
        if not len(query):
            break
        low, high = index.extend(coded[query, at], low, high)
        query, low, high = (v[low < high] for v in (query, low, high))
    query, at, low, high = np.concatenate([np.empty((4, 0), np.int64), *wrong], axis=1)
    done = []
    while len(query):
        ended = at == lengths[query]
        letter = np.where(ended, END, coded[query, np.minimum(at, coded.shape[1] - 1)])
        low, high = index.extend(letter, low, high)
        hit = ended & (low < high)
        # The first delimiter stands before the first word and is preceded by none.
        done.append(np.stack((query[hit] + offset, low[hit] - 1), axis=1))
        going = ~ended & (low < high)
        query, at, low, high = query[going], at[going] + 1, low[going], high[going]
    return np.concatenate([np.empty((0, 2), np.int64), *done])
