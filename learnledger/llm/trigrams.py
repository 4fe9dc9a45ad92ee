"""Boolean trigram queries for regular expressions, and an index of the trigrams they need.

A query is a list of alternatives, each a set of trigrams: a text can only match when it has
every trigram of one alternative. An alternative without trigrams means that nothing is
mandatory, so every text has to be scanned.
"""

from __future__ import annotations

from itertools import product
from re import _parser as patterns

import numpy as np

MAX_ALTERNATIVES = 64
MAX_SET = 4
# Stands for characters that are not known; it is never part of a trigram.
GAP = "\0"
BLOCK = 1 << 20

Query = list[frozenset[bytes]]


def _repeat(low: int, high: int, inner: list[str]) -> list[str]:
    if low == 0:
        return ["", *inner] if high == 1 else [GAP]
    if low == high <= 3:
        return _joined([inner] * low)
    # The first and the last repeat, with anything between them; a single one has the same trigrams.
    return _joined([inner, [GAP], inner])


def _joined(parts: list[list[str]]) -> list[str]:
    """Every way to put one text of each part together; parts with too many ways become gaps."""
    texts = [""]
    for part in parts:
        if len(texts) * len(part) > MAX_ALTERNATIVES:
            part = [GAP]
        texts = list(dict.fromkeys(a + b for a, b in product(texts, part)))
    return texts


def _texts(items) -> list[str]:
    """Texts that between them cover every match of a parsed pattern, with gaps for the unknown."""
    parts = []
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            parts.append([chr(value)])
        elif name == "IN" and len(value) <= MAX_SET and all(str(k) == "LITERAL" for k, _ in value):
            parts.append([chr(v) for _, v in value])
        elif name == "SUBPATTERN":
            parts.append(_texts(value[3]))
        elif name == "BRANCH":
            parts.append([text for branch in value[1] for text in _texts(branch)])
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, inner = value
            parts.append(_repeat(low, high if isinstance(high, int) else low + 99, _texts(inner)))
        elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
            parts.append([GAP])
    return _joined(parts)


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text needs for ``pattern`` to match.

    Alternatives that ask for more than another one does are left out.
    """
    found = set()
    for text in _texts(patterns.parse(pattern)):
        runs = [run.lower().encode("utf-8", "surrogatepass") for run in text.split(GAP)]
        found.add(frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2)))
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


class TrigramIndex:
    """Postings of chosen trigrams over a batch of texts."""

    def __init__(self, trigrams: list[bytes]):
        self.trigrams = {t: i for i, t in enumerate(sorted(set(trigrams)))}
        self.number = np.zeros(1 << 24, dtype=np.uint8 if len(self.trigrams) < 255 else np.uint16)
        for trigram, i in self.trigrams.items():
            self.number[int.from_bytes(trigram, "big")] = i + 1

    def postings(self, texts: list[str]) -> dict[bytes, np.ndarray]:
        """For each trigram the sorted indexes of the texts that have it, A-Z taken as a-z."""
        raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
        # Two zero bytes between texts keep trigrams from spanning them.
        joined = np.frombuffer(b"\0\0".join(raw) + b"\0\0", dtype=np.uint8)
        places, found = [], []
        for begin in range(0, len(joined) - 2, BLOCK):
            part = joined[begin:begin + BLOCK + 2]
            codes = part[:-2].astype(np.uint32) << 8
            codes |= part[1:-1]
            codes <<= 8
            codes |= part[2:]
            numbers = self.number[codes]
            at = np.flatnonzero(numbers)
            places.append(at + begin)
            found.append(numbers[at])
        at = np.concatenate([np.empty(0, np.int64), *places])
        numbers = np.concatenate([np.empty(0, np.int64), *found])
        owner = np.searchsorted(np.cumsum([len(r) + 2 for r in raw]), at, side="right")
        pairs = np.unique(numbers.astype(np.int64) * len(texts) + owner)
        which, owner = pairs // max(1, len(texts)), pairs % max(1, len(texts))
        bounds = np.searchsorted(which, np.arange(1, len(self.trigrams) + 2))
        return {t: owner[bounds[i]:bounds[i + 1]] for t, i in self.trigrams.items()}


def candidates(query: Query, postings: dict[bytes, np.ndarray], n_texts: int) -> np.ndarray:
    """Indexes of the texts that can match: postings intersected within each alternative, then united."""
    if any(not alternative for alternative in query):
        return np.arange(n_texts)
    found = np.zeros(n_texts, dtype=bool)
    for alternative in query:
        lists = sorted((postings[t] for t in alternative), key=len)
        common = lists[0]
        for other in lists[1:]:
            common = np.intersect1d(common, other, assume_unique=True)
        found[common] = True
    return np.flatnonzero(found)
