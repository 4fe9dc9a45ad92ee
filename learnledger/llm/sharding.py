"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a number from the record's key and the shard's own number; the highest
draw takes the record. A shard's draw does not depend on the other shards, so a new shard
only takes records into itself and a removed one only gives its own away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from learnledger.llm.names import unused_names

BUCKETS = 1024
_HASH_BITS = 53


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that takes ``key``, in proportion to the weights.

    With ``u`` uniform in (0, 1), ``-weight / ln(u)`` is highest for a shard with a chance
    equal to its share of all weights. Shards of weight zero take nothing. A null key is a
    key like any other; equal keys go to one shard.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("shards need weights of zero or more, and one above zero")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            drawn = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 64 - _HASH_BITS)
            uniform = (drawn + F.lit(0.5)) / F.lit(float(1 << _HASH_BITS))
            draws.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def number_slots(df: DataFrame, group_col: str, key_col: str, slot_col: str = "slot", buckets: int = BUCKETS) -> DataFrame:
    """Number the rows of every group from 0 without gaps, however large the group is.

    A group is cut into ``buckets`` parts by the key's hash; rows are numbered by key within a
    part, and each part starts where the part before it ends. Only the counts of the parts,
    at most ``buckets`` a group, are added up together. Repeated keys get numbers of their own.
    """
    part, rows, row, group, of, start = unused_names(df, "_part", "_rows", "_row", "_group", "_of", "_start")
    parts = df.withColumn(part, F.pmod(F.xxhash64(key_col), F.lit(buckets)).cast("int"))
    counts = parts.groupBy(group_col, part).agg(F.count(F.lit(1)).alias(rows))
    before = Window.partitionBy(group_col).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(group_col).alias(group), F.col(part).alias(of),
                           F.coalesce(F.sum(rows).over(before), F.lit(0)).alias(start))
    within = Window.partitionBy(group_col, part).orderBy(key_col)
    numbered = parts.withColumn(row, F.row_number().over(within))
    return numbered.join(starts, numbered[group_col].eqNullSafe(starts[group]) & (F.col(part) == F.col(of))) \
        .withColumn(slot_col, F.col(start) + F.col(row) - 1).drop(part, row, group, of, start)


def assign_shards(df: DataFrame, key_col: str, weights: Sequence[float], shard_col: str = "shard",
                  slot_col: str = "slot") -> DataFrame:
    """Add the shard of every row and its place in the shard.

    All columns are kept, except that existing columns named ``shard_col`` or ``slot_col`` are
    replaced. Rows with null or repeated keys are placed like any other; no rows give no rows.
    """
    placed = df.withColumn(shard_col, rendezvous_shard(F.col(key_col), weights))
    return number_slots(placed, shard_col, key_col, slot_col)


def write_shards(df: DataFrame, path: str, shard_col: str = "shard") -> None:
    """Write the rows below ``path``, one folder a shard, in files of one task's rows each."""
    df.write.mode("errorifexists").partitionBy(shard_col).parquet(path)
