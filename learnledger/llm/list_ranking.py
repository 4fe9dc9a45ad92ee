"""Sums from every element of a linked list to its end, without one task following the list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnledger.session import work_path

# A list of at most this many elements is followed by one task.
TASK_ELEMENTS = 1 << 17


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder.

    A checkpoint would keep the planner's estimate of its size, which grows without bound over the rounds.
    """
    path = work_path(df.sparkSession, "lists", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _follow(columns: list[str]):
    """Sum up a whole short list by pointer doubling."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        item = table.column("item").to_numpy()
        order = np.argsort(item)
        after = table.column("next").fill_null(-1).to_numpy()
        end = len(item)
        at = np.append(np.where(after < 0, end, order[np.searchsorted(item, after, sorter=order) % end]), end)
        sums = np.stack([np.append(table.column(c).to_numpy(), 0) for c in columns])
        while (at != end).any():
            sums, at = sums + sums[:, at], at[at]
        yield pa.RecordBatch.from_arrays([pa.array(item), *(pa.array(s[:end]) for s in sums)], names=["item", *columns])
    return follow


def sums_to_end(links: DataFrame, columns: list[str], task_elements: int = TASK_ELEMENTS) -> DataFrame:
    """For every element of linked lists, the sums of ``columns`` (long) from it to the end, itself included.

    ``links`` has ``item`` (long, unique, not negative), ``next`` (null at an end) and ``columns``.

    Each round takes about a quarter of the elements out of the list: of neighbours whose hashes fall
    on different sides, the later one is spliced out and its values pass to the earlier one. When the
    rest fits one task it is summed there, and the elements taken out follow in reverse order, each
    from its next one. All rounds together handle a few times the list's length.
    """
    links, rounds = _written(links.select("item", "next", *columns)), []
    while links.count() > task_elements:
        out = F.xxhash64("item", F.lit(len(rounds))) % 2 == 0
        later = links.where(out).select(*[F.col(c).alias(f"later_{c}") for c in links.columns])
        pairs = _written(links.where(~out).join(later, F.col("next") == F.col("later_item"), "full"))
        rounds.append(pairs.where("item is not null and later_item is not null").select(
            *[F.col(f"later_{c}").alias(c) for c in links.columns]))
        spliced = F.col("later_item").isNotNull()
        links = pairs.select(
            F.coalesce("item", "later_item").alias("item"),
            F.when(spliced, F.col("later_next")).otherwise(F.col("next")).alias("next"),
            *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"later_{c}", F.lit(0))).alias(c) for c in columns])
    schema = ", ".join(f"{c} long" for c in ["item", *columns])
    done = links.coalesce(1).mapInArrow(_follow(columns), schema)
    for taken in reversed(rounds):
        done = _written(done)
        rest = done.select(F.col("item").alias("next"), *[F.col(c).alias(f"rest_{c}") for c in columns])
        done = done.unionByName(taken.join(rest, "next", "left").select(
            "item", *[(F.col(c) + F.coalesce(f"rest_{c}", F.lit(0))).alias(c) for c in columns]))
    return done
