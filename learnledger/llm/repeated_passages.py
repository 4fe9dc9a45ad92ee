"""Remove passages that stand in an earlier document, with a count-min sketch as a first pass.

A passage is a window of consecutive words. The first pass counts, in a count-min sketch, in how
many documents each window may occur. A window is filed under the smallest hash among its
shorter sub-sequences: equal windows share it, and neighbouring windows mostly do too, so there
are far fewer entries than windows. Counts are never too low, so a window with an estimate of one
stands in one document. The second pass groups exactly the remaining windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from learnledger.llm.arrow import small_batches

WINDOW_WORDS = 50
SKETCH_ROWS = 2
SKETCH_PIECES = 1024
# Bytes of text per counter in a row of the sketch. A row grows with the text up to 2^30 counters,
# which makes 256 MB in all; beyond that only more windows reach the second pass.
TEXT_PER_COUNTER = 16
MAX_COUNTERS = 1 << 30
# Windows that a task compares among themselves before it passes on what is left.
GROUPED_WINDOWS = 1 << 20
HASHED_WORDS = 1 << 16

_BITS = (1 << 64) - 1
_POWER = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes of every word, one a row."""
    out = np.empty((2, len(words)), dtype=np.uint64)
    for begin in range(0, len(words), HASHED_WORDS):
        part = words[begin:begin + HASHED_WORDS]
        sizes = np.fromiter(map(len, part), np.int64, len(part))
        letters = np.frombuffer(b"".join(part), dtype=np.uint8).astype(np.uint64)
        starts = np.cumsum(sizes) - sizes
        place = (np.arange(len(letters)) - np.repeat(starts, sizes)).astype(np.uint64)
        coded = letters | (place << np.uint64(8))
        for row in range(2):
            spread = _mixed(coded * np.uint64(_POWER) + np.uint64(row + 1))
            out[row, begin:begin + len(part)] = _mixed(np.add.reduceat(spread, starts))
    return out


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every sequence of ``length`` consecutive word hashes, built by doubling."""
    count = words.shape[-1] - length + 1
    part, size, power = words, 1, _POWER
    found, done = np.zeros_like(words[..., :count]), 0
    while True:
        if length & size:
            found = found * np.uint64(power) + part[..., done:done + count]
            done += size
        if done == length:
            return _mixed(found)
        part = part[..., :-size] * np.uint64(power) + part[..., size:]
        size, power = size * 2, power * power & _BITS


def _smallest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every ``length`` consecutive values."""
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def sketch_entries(words: np.ndarray, window: int) -> np.ndarray:
    """The entry under which the sketch counts each window, from the first row of word hashes."""
    short = (window + 1) // 2
    return _smallest(sequence_hashes(words[0], short), window - short + 1)


def _counters(entries: np.ndarray, row: int, counters: int) -> np.ndarray:
    """The counter of each entry in one row of the sketch."""
    mixed = _mixed(entries + np.uint64((row + 1) * _POWER & _BITS)) >> np.uint64(32)
    return ((mixed * np.uint64(counters)) >> np.uint64(32)).astype(np.int64)


def _sketch(docs: DataFrame, text_col: str, window: int, width: int) -> np.ndarray:
    """One bit for each counter: whether more than one document counts there.

    Each row of the sketch has ``SKETCH_PIECES`` pieces of ``width`` counters. Tasks send the
    counters that their documents touch; the partitions of a second stage merge the pieces as a
    stream. Only "once" and "more than once" are told apart, as nothing else is asked.
    """
    counters = width * SKETCH_PIECES

    def touch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, text_col):
            hashed = (word_hashes(words_of(t)) for t in part.column(text_col).to_pylist())
            entries = [np.unique(sketch_entries(h, window)) for h in hashed if h.shape[1] >= window]
            if not entries:
                continue
            for row in range(SKETCH_ROWS):
                at, counts = np.unique(_counters(np.concatenate(entries), row, counters), return_counts=True)
                pieces, first = np.unique(at // width, return_index=True)
                ends = [*first[1:], len(at)]
                coded = ((at % width) * 2 + (counts > 1)).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(pieces + row * SKETCH_PIECES, pa.int64()),
                    pa.array([coded[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], names=["piece", "touched"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, touched in zip(batch.column("piece").to_pylist(), batch.column("touched").to_pylist()):
                once, more = seen.setdefault(piece, np.zeros((2, width), dtype=bool))
                coded = np.frombuffer(touched, dtype="<u4")
                at = coded >> 1
                more[at] |= once[at] | (coded & 1).astype(bool)
                once[at] = True
        yield pa.RecordBatch.from_arrays([
            pa.array(list(seen), pa.int64()),
            pa.array([np.packbits(more).tobytes() for _, more in seen.values()], pa.binary())], names=["piece", "more"])

    touched = docs.select(text_col).mapInArrow(touch, "piece long, touched binary").repartition("piece")
    bits = np.zeros((SKETCH_ROWS * SKETCH_PIECES, width // 8), dtype=np.uint8)
    for piece, more in touched.mapInArrow(merge, "piece long, more binary").collect():
        bits[piece] = np.frombuffer(more, np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def _maybe_repeated(bits: np.ndarray, entries: np.ndarray) -> np.ndarray:
    found = np.ones(len(entries), dtype=bool)
    for row in range(SKETCH_ROWS):
        at = _counters(entries, row, bits.shape[1] * 8)
        found &= (bits[row, at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
    return found


def _settled(windows: list[np.ndarray]) -> pa.RecordBatch:
    """Compare windows (rows: two hashes, id, text key, place) among themselves.

    Windows that stand in a smaller id as well are settled and leave as runs of places. Of the
    others one row per window and text is left open, to be compared with what other tasks found:
    an id that repeats may have several texts with the window.
    """
    table = np.concatenate(windows, axis=1)
    table = table[:, np.lexsort((table[4], table[3], table[2], table[1], table[0]))]
    new = np.concatenate(([True], (table[:2, 1:] != table[:2, :-1]).any(axis=0)))
    smallest = table[2][new][np.cumsum(new) - 1]
    new_text = np.concatenate(([True], (table[:4, 1:] != table[:4, :-1]).any(axis=0)))
    later, left = table[2:, table[2] > smallest], table[:, new_text & (table[2] == smallest)]
    later = later[:, np.lexsort((later[2], later[1], later[0]))]
    same = (later[:2, 1:] == later[:2, :-1]).all(axis=0) & (later[2, 1:] == later[2, :-1] + 1)
    starts = np.flatnonzero(np.concatenate(([later.shape[1] > 0], ~same)))[:later.shape[1]]
    sizes = np.diff(np.append(starts, later.shape[1]))
    runs = later[:, starts]
    columns = [np.concatenate((left[0], runs[1])), np.concatenate((left[1], runs[2])), np.concatenate((left[2], runs[0])),
               np.concatenate((left[3], runs[1])), np.concatenate((left[4], runs[2])),
               np.concatenate((np.ones(left.shape[1], np.int64), sizes)),
               np.arange(left.shape[1] + len(sizes)) >= left.shape[1]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                      names=["h1", "h2", "id", "text_key", "place", "size", "settled"])


def _later_windows(docs: DataFrame, window: int, bits) -> DataFrame:
    """``id``, ``text_key`` and ``runs`` (place and size) of windows that stand in a smaller id too.

    Of equal windows one row per task goes on, or a few from a large task, so a window that
    stands in a third of all documents does not gather them in one place.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for part in small_batches(batches, "text"):
            for doc, key, text in zip(*(part.column(c).to_pylist() for c in ("id", "text_key", "text"))):
                hashed = word_hashes(words_of(text))
                if hashed.shape[1] < window:
                    continue
                places = np.flatnonzero(_maybe_repeated(bits.value, sketch_entries(hashed, window)))
                hashes = sequence_hashes(hashed, window)[:, places].view(np.int64)
                waiting.append(np.stack((*hashes, np.full(len(places), doc), np.full(len(places), key), places)))
                count += len(places)
                if count >= GROUPED_WINDOWS:
                    yield _settled(waiting)
                    waiting, count = [], 0
        if count:
            yield _settled(waiting)

    found = docs.where("id is not null").mapInArrow(
        settle, "h1 long, h2 long, id long, text_key long, place long, size long, settled boolean")
    smallest = F.min("id").over(Window.partitionBy("h1", "h2", "settled"))
    run = F.struct(F.col("place").cast("int").alias("place"), F.col("size").cast("int").alias("size"))
    return found.withColumn("smallest", smallest).where("settled or id > smallest") \
        .groupBy("id", "text_key").agg(F.collect_list(run).alias("runs"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """The words that are left when passages known from documents with smaller ids are removed.

    A word goes when it lies in a window of ``window`` consecutive words that also starts in a
    document with a smaller id; windows are judged on the texts as given. Returns ``id_col``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by single spaces.

    Null and empty texts have no words, and texts shorter than a window lose none. Rows with a
    null id lose nothing and take nothing from others. Rows that repeat an id do not affect one
    another. Further columns are ignored; no rows give no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = 8 * (1 + min(MAX_COUNTERS, size // TEXT_PER_COUNTER) // (8 * SKETCH_PIECES))
    bits = docs.sparkSession.sparkContext.broadcast(_sketch(rows, "text", window, width))
    marked = rows.join(_later_windows(rows, window, bits), ["id", "text_key"], "left").select("id", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches, "text"):
            counts, removed, texts = [], [], []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs")):
                words = words_of(text)
                gone = np.zeros(len(words), dtype=bool)
                if runs.is_valid:
                    hashes = sequence_hashes(word_hashes(words)[0], window)
                    places, sizes = (runs.values.field(n).to_numpy() for n in ("place", "size"))
                    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
                    np.add.at(edges, places, 1)
                    np.add.at(edges, places + sizes, -1)
                    # A window that a document repeats was compared once; its other places go as well.
                    later = np.isin(hashes, hashes[np.cumsum(edges)[:-1] > 0])
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    edges[:len(later)] += later
                    edges[window:window + len(later)] -= later
                    gone = np.cumsum(edges)[:-1] > 0
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                counts.append(len(gone))
                removed.append(int(gone.sum()))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=schema.names)

    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    return marked.mapInArrow(cut, schema)
