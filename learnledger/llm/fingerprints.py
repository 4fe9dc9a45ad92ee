"""SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SEED = 42
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one text, as a signed integer.

    A-Z are lower-cased and words are runs of characters other than ASCII white space.
    Every shingle counts as often as it occurs; a text with fewer words than a shingle
    is one shingle, and a text without words has fingerprint zero. A bit is set when it
    is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones = np.zeros(64, dtype=np.int64)
    total = max(1, len(words) - shingle_words + 1)
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(ones * 2 > total, bitorder="little")
    return int(packed.view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Column of ``fingerprint`` values of a text column."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)
