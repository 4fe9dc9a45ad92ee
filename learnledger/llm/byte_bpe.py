"""Byte-level BPE encoding and decoding with padded matrices.

A text is split by a pattern and every piece is encoded on its own. Pieces that are not yet
known are sorted into matrices by length, one piece a row and one token a column. In each
round every row merges its leftmost pair of lowest rank, all rows at once, and rows without a
pair left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from learnledger.llm.arrow import replaced, small_batches

# The pattern that the rank files were made for.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

NO_RANK = np.int32(2**31 - 1)
MATRIX_CELLS = 1 << 18
LONGEST_ROW = 512
# Chunks that a worker process remembers between batches, about 80 MB of words; texts without spaces
# are chunks of their own, so their bytes are limited too.
KNOWN_CHUNKS = 150_000
KNOWN_BYTES = 32 << 20
PART_BYTES = 1 << 20
SEGMENT_CHARS = 1 << 20

# A single space between two other characters always starts a piece, so a text can be cut there.
_CUT = re.compile(r" (?=\S)(?<=\S )")


class PairTable:
    """Ranks of token pairs in an open-addressed hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        size = 1 << int(np.ceil(np.log2(max(2, 3 * len(rank)))))
        self.shift = np.uint64(64 - int(np.log2(size)))
        self.mask = size - 1
        self.keys = np.full(size, -1, dtype=np.int64)
        self.ranks = np.full(size, NO_RANK, dtype=np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            taken, first = np.unique(slots[free], return_index=True)
            placed = np.flatnonzero(free)[first]
            self.keys[taken] = keys[placed]
            self.ranks[taken] = rank[placed]
            rest = np.ones(len(keys), dtype=bool)
            rest[placed] = False
            keys, rank, slots = keys[rest], rank[rest], (slots[rest] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``NO_RANK``; a token of -1 has no pairs."""
        shape = left.shape
        left, right = left.ravel(), right.ravel()
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slots_open = (slots[open_] + 1) & self.mask
            slots[open_] = slots_open
            found = self.keys[slots_open]
            hit = found == keys[open_]
            out[open_[hit]] = self.ranks[slots_open[hit]]
            open_ = open_[~hit & (found != -1)]
        out[(left < 0) | (right < 0)] = NO_RANK
        return out.reshape(shape)


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token bytes and rank)."""

    def __init__(self, rank_lines: Iterable[bytes], pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_lines if line.strip())}
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.bytes_to_id = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            by_id[rank] = token
        self.token_bytes = np.array(by_id, dtype=object)
        # Little-endian ids of chunks that begin a text, and of chunks that follow a cut.
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}
        self.known_bytes = 0

    @cached_property
    def pairs(self) -> PairTable:
        """Ranks of all pairs of tokens whose bytes together are a token; only encoding needs them."""
        ranks = self.ranks
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        return PairTable(*np.array(pairs or [(-2, -2, 0)], dtype=np.int32).T)

    def _merge_rows(self, rows: np.ndarray) -> list[bytes]:
        """The ids of every row of a matrix of byte tokens, padded with -1, once nothing merges."""
        done = [b""] * len(rows)

        def finish(index: np.ndarray, ended: np.ndarray) -> None:
            ends = np.cumsum((ended >= 0).sum(axis=1)) * 4
            ids = ended[ended >= 0].astype("<i4").tobytes()
            for i, a, b in zip(index.tolist(), [0, *ends.tolist()], ends.tolist()):
                done[i] = ids[a:b]

        index = np.arange(len(rows))
        ranks = self.pairs.find(rows[:, :-1], rows[:, 1:])
        while len(rows) and ranks.shape[1]:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            go = best != NO_RANK
            if not go.all():
                finish(index[~go], rows[~go])
                rows, ranks, index, at, best = rows[go], ranks[go], index[go], at[go], best[go]
            line, width = np.arange(len(rows)), rows.shape[1]
            rows[line, at] = best
            # Drop the right half of each merged pair: one cell a row, so the matrix stays whole.
            keep = np.ones(rows.shape, dtype=bool)
            keep[line, at + 1] = False
            rows, ranks = rows[keep].reshape(len(line), width - 1), ranks[keep[:, 1:]].reshape(len(line), width - 2)
            if width > 2:
                for pair in (np.maximum(at - 1, 0), np.minimum(at, width - 3)):
                    ranks[line, pair] = self.pairs.find(rows[line, pair], rows[line, pair + 1])
        finish(index, rows)
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one very long piece, with a heap instead of a scan a round."""
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        heap = [(self.ranks[piece[i:i + 2]], i, 2) for i in range(len(piece) - 1) if piece[i:i + 2] in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, size = heapq.heappop(heap)
            j = after[i] if parts[i] is not None else len(parts)
            if j >= len(parts) or len(parts[i]) + len(parts[j]) != size or self.ranks.get(parts[i] + parts[j]) != rank:
                continue
            parts[i], parts[j] = parts[i] + parts[j], None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts):
                    pair = parts[a] + parts[b]
                    if pair in self.ranks:
                        heapq.heappush(heap, (self.ranks[pair], a, len(pair)))
        return [self.ranks[p] for p in parts if p is not None]

    def _encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The ids of each piece. Pieces up to ``LONGEST_ROW`` bytes go into matrices of equal width."""
        found = {}
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode("utf-8", "surrogatepass")
            if raw in self.ranks:
                found[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > LONGEST_ROW:
                found[piece] = np.array(self._merge_long(raw), dtype="<i4").tobytes()
            else:
                buckets.setdefault((len(raw) + 3) // 4 * 4, []).append((piece, raw))
        for width, bucket in buckets.items():
            step = max(1, MATRIX_CELLS // width)
            for start in range(0, len(bucket), step):
                part = bucket[start:start + step]
                joined = np.frombuffer(b"".join(raw.ljust(width, b"\0") for _, raw in part), dtype=np.uint8)
                rows = self.bytes_to_id[joined].reshape(len(part), width)
                sizes = np.array([len(raw) for _, raw in part])
                rows[np.arange(width) >= sizes[:, None]] = -1
                for (piece, _), ids in zip(part, self._merge_rows(rows)):
                    found[piece] = ids
        return found

    def _learn(self, known: dict[str, bytes], chunks: set[str], before: str) -> None:
        """Encode the chunks that are not known yet, each with ``before`` in front of it."""
        new = [(chunk, self.split.findall(before + chunk)) for chunk in chunks.difference(known)]
        ids = self._encode_pieces(set().union(*(pieces for _, pieces in new)))
        for chunk, pieces in new:
            known[chunk] = coded = b"".join([ids[p] for p in pieces])
            self.known_bytes += len(chunk) + len(coded)

    def _segments(self, text: str) -> Iterator[str]:
        """The text in stretches of about a million characters that begin where a piece begins."""
        start = 0
        while len(text) - start > SEGMENT_CHARS:
            cut = _CUT.search(text, start + SEGMENT_CHARS)
            if cut is None:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens. New pieces of all texts share the matrices."""
        if len(self.first) + len(self.later) > KNOWN_CHUNKS or self.known_bytes > KNOWN_BYTES:
            self.first.clear()
            self.later.clear()
            self.known_bytes = 0
        chunks = [_CUT.split(text) for text in texts]
        starts = [parts.pop(0) for parts in chunks]
        self._learn(self.first, set(starts), "")
        self._learn(self.later, set().union(*chunks), " ")
        later = self.later.__getitem__
        return [np.frombuffer(self.first[start] + b"".join(map(later, parts)), dtype="<i4")
                for start, parts in zip(starts, chunks)]

    def encode_long(self, text: str) -> np.ndarray:
        """Token ids of one text of any length, a stretch at a time."""
        return np.concatenate([self.encode([segment])[0] for segment in self._segments(text)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(self.token_bytes[ids].tolist())


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(ranks.splitlines(), pattern)


def _with_columns(df: DataFrame, new: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name not in new] + [T.StructField(*item) for item in new.items()])


def _read_ranks(df: DataFrame, path: str):
    """The rank file (under a megabyte for 50,000 tokens), sent to every executor."""
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_texts(df: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids",
                 decoded_col: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids_col``, the token ids of every whole text.

    With ``decoded_col`` the bytes that these ids stand for are added too, in the same pass.
    All other columns are kept; existing columns of these names are replaced. Null and
    empty texts have no tokens. Repeated rows are encoded alike and no rows give no rows.
    Very long texts are cut where a piece must begin, which does not change their tokens.
    """
    ranks = _read_ranks(df, ranks_path)
    new = {ids_col: T.ArrayType(T.IntegerType(), False)} | ({decoded_col: T.BinaryType()} if decoded_col else {})
    schema = _with_columns(df, new)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(ranks.value, pattern)
        for part in small_batches(batches, text_col, PART_BYTES):
            texts = [t or "" for t in part.column(text_col).to_pylist()]
            ids = bpe.encode(texts) if len(texts) > 1 else [bpe.encode_long(texts[0])]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))
            values = {ids_col: tokens}
            if decoded_col:
                values[decoded_col] = pa.array([bpe.decode(x) for x in ids], pa.binary())
            yield replaced(part, schema.names, values)

    return df.mapInArrow(encode, schema)


def decode_tokens(df: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``, the bytes that the ids in ``ids_col`` stand for (null ids: none)."""
    ranks = _read_ranks(df, ranks_path)
    schema = _with_columns(df, {bytes_col: T.BinaryType()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(ranks.value, SPLIT_PATTERN)
        for part in small_batches(batches, ids_col, PART_BYTES):
            column = part.column(ids_col)
            texts = [bpe.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in column]
            yield replaced(part, schema.names, {bytes_col: pa.array(texts, pa.binary())})

    return df.mapInArrow(decode, schema)
