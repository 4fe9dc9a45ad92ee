"""Helpers for functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PART_BYTES = 8 << 20


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type):
        kind, width = np.int64, 1
    else:
        kind, width = np.int32, 4 if pa.types.is_list(column.type) else 1
    offsets = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset:column.offset + len(column) + 1]
    return np.diff(offsets.astype(np.int64)) * width


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most about ``limit`` bytes, or one row, in each."""
    for batch in batches:
        if not len(batch):
            continue
        part = np.cumsum(_row_bytes(batch.column(column))) // limit
        starts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        for a, b in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(a, b - a)


def replaced(batch: pa.RecordBatch, names: list[str], values: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with the columns ``names``, of which those in ``values`` hold new values."""
    return pa.RecordBatch.from_arrays([values[n] if n in values else batch.column(n) for n in names], names=names)
