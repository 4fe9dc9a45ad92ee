"""Join helpers: a skew-safe full outer join in which NULL keys match.

Lookups against fixed-size catalogue tables are left unhinted throughout the library:
the planner broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, adaptive execution switches a shuffle join to
a broadcast join once a side's real size is known, and a shuffle join stays the
fallback. Explicit broadcasts are kept for tables bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_key(df: DataFrame, key: str) -> DataFrame:
    """Add ``_kn`` (key is NULL) and ``_kv`` (key or '') so NULL keys join each other by equality."""
    return df.withColumn("_kn", F.col(key).isNull()).withColumn("_kv", F.coalesce(F.col(key), F.lit("")))


# A key with more than HOT_ROWS rows on the right side is joined in a part for every ROWS_PER_PART of them.
HOT_ROWS = 200
ROWS_PER_PART = 20
MAX_PARTS = 256


def spread_frequent_keys(left: DataFrame, right: DataFrame, keys: list[str], spread_by: str,
                         hot_rows: int = HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Add ``_part`` to both sides, so that many tasks share the pairs of a key that is frequent in ``right``.

    Such a key can hold few megabytes on either side and still give millions of pairs. Adaptive execution
    splits partitions by their size, so it leaves them to one task. Here the left rows of the key are
    dealt over its parts by the hash of ``spread_by``, and its right rows are repeated for each part.
    """
    hot = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows).select(
        *keys, F.least(F.lit(MAX_PARTS), F.ceil(F.col("_n") / ROWS_PER_PART)).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(F.broadcast(hot), keys, "left").withColumn("_part", F.pmod(F.xxhash64(spread_by), parts).cast("int"))
    repeated = right.join(F.broadcast(hot), keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts"), repeated.drop("_parts")


def null_safe_full_join(left: DataFrame, right: DataFrame, key: str, left_keys: DataFrame | None = None,
                        spread_by: str | None = None, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Many-to-many full outer join on ``key`` where NULL matches NULL, safe for hot keys.

    Every matching pair becomes one row and unmatched rows of either side are kept, with
    the other side's columns NULL. ``key`` appears once, taken from whichever side has
    the row. Other column names must not clash between the two sides.

    Adaptive execution cannot split a skewed partition of a full outer join, and a NULL
    or blank e-mail (or a shared demo account) can hold a large share of both sides. The
    join is therefore written as two joins adaptive execution can split at run time: a
    left outer join (every pair, plus left rows without a partner) and a left anti join
    for right rows without a partner. The NULL-matching key is spelled as
    (key IS NULL, coalesce(key, '')) so both are plain equi-joins on non-null columns.

    The second join needs only the keys of ``left``. ``left_keys``, a DataFrame with the same keys that
    is cheaper to compute, spares a second evaluation of ``left``. With ``spread_by``, a column of ``left``
    with many values, the pairs of a key with over ``hot_rows`` rows in ``right`` are made by many tasks.
    """
    lcols = list(left.columns)
    rcols = [c for c in right.columns if c != key]
    lk = null_safe_key(left, key)
    rk = null_safe_key(right.withColumnRenamed(key, "_rkey"), "_rkey").withColumn("_in_right", F.lit(True))
    keys = ["_kn", "_kv"]
    dealt, repeated, on = lk, rk, keys
    if spread_by:
        dealt, repeated = spread_frequent_keys(lk, rk, keys, spread_by, hot_rows)
        on = [*keys, "_part"]
    left_rows = dealt.join(repeated, on, "left").select(
        *[F.col(c) for c in lcols], *[F.col(c) for c in rcols],
        F.lit(True).alias("_in_left"), F.coalesce(F.col("_in_right"), F.lit(False)).alias("_in_right"))
    known = lk if left_keys is None else null_safe_key(left_keys, key)
    right_only = rk.join(known.select(*keys), keys, "left_anti").select(
        *[F.col("_rkey").alias(c) if c == key else F.lit(None).cast(left.schema[c].dataType).alias(c)
          for c in lcols],
        *[F.col(c) for c in rcols],
        F.lit(False).alias("_in_left"), F.lit(True).alias("_in_right"))
    return left_rows.unionByName(right_only)
