"""A byte-level convolutional network that scores the quality of texts.

A text is read in overlapping chunks that cover all of its bytes. Learned filters slide over
each chunk and keep their strongest response; the mean and the maximum of these responses over
all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 512
WIDTH = 8
STRIDE = 2
CHANNELS = 6
FILTERS = 24
STEP = CHUNK - WIDTH
BLOCK_CHUNKS = 512

SAMPLE_ROWS = 4000
SAMPLE_CHUNKS = 6
STEPS = 380
BATCH = 64
RATE = 0.01
SEED = 17


def chunks_of(text: str | None) -> np.ndarray:
    """All bytes of a text in rows of ``CHUNK`` bytes that overlap by the width of a filter.

    The last row is filled up with zeros; an empty text is one row of zeros.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    rows = 1 + max(0, -(-(len(raw) - CHUNK) // STEP))
    padded = np.zeros((rows - 1) * STEP + CHUNK, dtype=np.uint8)
    padded[:len(raw)] = raw
    return sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ByteConvNet:
    """Weights: byte channels, filters over ``WIDTH`` bytes, and the final logistic layer."""

    channels: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, seed: int = SEED) -> "ByteConvNet":
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 1, (256, CHANNELS)).astype(np.float32),
            rng.normal(0, (WIDTH * CHANNELS) ** -0.5, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.channels, self.filters, self.bias, self.out, self.out_bias]

    def respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk, and where it was."""
        read = self.channels[chunks].reshape(len(chunks), -1)
        windows = sliding_window_view(read, WIDTH * CHANNELS, axis=1)[:, ::STRIDE * CHANNELS]
        places = windows.shape[1]
        values = np.ascontiguousarray(windows).reshape(-1, WIDTH * CHANNELS) @ self.filters
        values = values.reshape(len(chunks), places, FILTERS)
        at = values.argmax(axis=1)
        top = np.take_along_axis(values, at[:, None], axis=1)[:, 0] + self.bias
        return np.maximum(top, 0), at

    def score(self, text: str | None) -> float:
        """The probability that a text is of good quality."""
        chunks = chunks_of(text)
        total, most = np.zeros(FILTERS), np.zeros(FILTERS)
        for start in range(0, len(chunks), BLOCK_CHUNKS):
            top, _ = self.respond(chunks[start:start + BLOCK_CHUNKS])
            total += top.sum(axis=0)
            most = np.maximum(most, top.max(axis=0))
        features = np.concatenate((total / len(chunks), most))
        return float(1 / (1 + np.exp(-np.clip(features @ self.out + self.out_bias[0], -30, 30))))

    def gradients(self, chunks: np.ndarray, owner: np.ndarray, labels: np.ndarray,
                  weights: np.ndarray) -> list[np.ndarray]:
        """Gradients of the logistic loss for texts whose chunks are given with the text's number."""
        top, at = self.respond(chunks)
        count = np.bincount(owner, minlength=len(labels)).astype(np.float32)
        first = np.searchsorted(owner, np.arange(len(labels)))
        mean = np.add.reduceat(top, first, axis=0) / count[:, None]
        most = np.maximum.reduceat(top, first, axis=0)
        features = np.concatenate((mean, most), axis=1)
        error = (1 / (1 + np.exp(-(features @ self.out + self.out_bias[0]))) - labels) * weights / len(labels)
        to_top = (error / count)[owner, None] * self.out[:FILTERS]
        is_most = (top == most[owner]) & (top > 0)
        to_top = (to_top + is_most * error[owner, None] * self.out[FILTERS:]) * (top > 0)
        # Only the place of the strongest response takes part in the filters' gradients.
        places = at[..., None] * STRIDE + np.arange(WIDTH)
        seen = np.take_along_axis(chunks[:, None, :], places, axis=2)
        read = self.channels[seen].reshape(len(chunks), FILTERS, -1)
        to_filters = np.einsum("cf,cfw->wf", to_top, read)
        to_read = (to_top[..., None] * self.filters.T).reshape(-1, CHANNELS)
        to_channels = np.stack([np.bincount(seen.ravel(), to_read[:, c], 256) for c in range(CHANNELS)], axis=1)
        return [to_channels, to_filters, to_top.sum(axis=0), features.T @ error, error.sum(keepdims=True)]


def fit(texts: list[np.ndarray], labels: np.ndarray, steps: int = STEPS, seed: int = SEED) -> ByteConvNet:
    """Fit a network to texts given as chunks, in a fixed number of Adam steps. Without texts it stays as it starts."""
    net, rng = ByteConvNet.start(seed), np.random.default_rng(seed)
    means, squares = [np.zeros_like(w) for w in net.weights()], [np.zeros_like(w) for w in net.weights()]
    # The rarer kind of text weighs more, by the root of its rarity, so that neither is given up.
    share = np.bincount(labels.astype(int), minlength=2) / max(1, len(labels))
    weights = (0.5 / np.maximum(share, 1e-3)[labels.astype(int)]) ** 0.5
    order = np.empty(0, dtype=int)
    for step in range(steps if len(texts) else 0):
        if len(order) < BATCH:
            order = np.concatenate((order, rng.permutation(len(texts))))
        chosen, order = order[:BATCH], order[BATCH:]
        owner = np.repeat(np.arange(len(chosen)), [len(texts[i]) for i in chosen])
        grads = net.gradients(np.concatenate([texts[i] for i in chosen]), owner, labels[chosen], weights[chosen])
        rate = RATE * (1 - step / steps) * np.sqrt(1 - 0.999**(step + 1)) / (1 - 0.9**(step + 1))
        for w, g, m, s in zip(net.weights(), grads, means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> ByteConvNet:
    """Fit a network to a sample of labelled documents.

    The sample is the ``sample_rows`` labelled ids with the lowest hashes, whatever the size of
    the tables, and of each text up to ``SAMPLE_CHUNKS`` chunks spread evenly over its whole
    length, so the data gathered for fitting stays below ``sample_rows`` * 3 KB. Null labels and
    ids are left out. Without any labelled text every score is close to one half.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")) \
        .orderBy(F.xxhash64("id"), "id").limit(sample_rows)

    @F.pandas_udf("binary")
    def spread(texts: pd.Series) -> pd.Series:
        def pick(text):
            chunks = chunks_of(text)
            rows = np.unique(np.linspace(0, len(chunks) - 1, SAMPLE_CHUNKS).astype(int))
            return chunks[rows].tobytes()
        return texts.map(pick)

    sample = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .join(F.broadcast(chosen), "id").select("id", "label", spread("text").alias("chunks")) \
        .toPandas().sort_values(["id", "chunks"])
    texts = [np.frombuffer(c, dtype=np.uint8).reshape(-1, CHUNK) for c in sample["chunks"]]
    return fit(texts, sample["label"].to_numpy(dtype=np.float32))


def quality_score(net: ByteConvNet, text: Column) -> Column:
    """The score (0 to 1, higher is better) of every whole text; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return score(text)
