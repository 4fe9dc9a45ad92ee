"""Ordering helpers: top-k with a rank column, positions and running sums without one task per group, medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnledger.session import shared_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank",
          within: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows in ``order``, of each group of ``within`` if given, with a 1-based rank.

    The limit plans as a per-partition top-k followed by a merge of k rows per partition
    (TakeOrderedAndProject), so the numbering window only ever sees k rows. Within groups the planner
    keeps k rows per group and partition before they are exchanged.
    """
    if within:
        rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("int")
        return df.withColumn(rank_name, rank).where(F.col(rank_name) <= k).select(rank_name, *df.columns)
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_name, *[c for c in df.columns])


def ordinal(df: DataFrame, column: str, name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ascending order of a unique ``column``.

    A single unpartitioned window would pull every row into one task. Instead the rows are
    range-partitioned and sorted, each partition numbers its own rows, and a table of
    per-partition counts (one row per partition) gives each partition its offset. The numbered
    rows are checkpointed: range boundaries are sampled anew whenever a plan runs, so counts and
    rows have to come from one and the same run.
    """
    shared_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n, F.col(column).asc_nulls_first()).sortWithinPartitions(column)
    tagged = ordered.withColumn("_id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    result = tagged.join(F.broadcast(offsets), "_part", "left")
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("int")
    return result.select(*df.columns, position.alias(name))


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Mapping[str, Column],
                 partitions: int | None = None) -> DataFrame:
    """Add running sums within each group of ``keys`` in ascending ``order``, the row's own value included.

    A window over the groups would take each group whole to one task. Here the rows are range-partitioned
    by keys and order, so a huge group spreads over many tasks; each task adds up its part of a group, and
    the totals of earlier parts are added afterwards. A partition continues at most one group from earlier
    ones, so at most one total per partition is broadcast. NULL keys form a group and NULL values add
    nothing (a sum before the first value is 0). ``order`` must tell the rows of a group apart, or equal
    rows get sums in any order.

    The rows are checkpointed, because range boundaries are sampled anew whenever a plan runs.
    """
    shared_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    values = {f"_value_{name}": F.coalesce(value, F.lit(0)) for name, value in sums.items()}
    spread = df.select("*", *[v.alias(c) for c, v in values.items()]) \
        .repartitionByRange(n, *keys, *order).withColumn("_part", F.spark_partition_id())
    upto = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = spread.select("*", *[F.sum(c).over(upto).alias(f"_upto{c}") for c in values]).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = local.groupBy("_part", *keys).agg(*[F.sum(c).alias(c) for c in values])
    starts = totals.select(
        F.col("_part").alias("_of"), *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[F.sum(c).over(earlier).alias(f"_before{c}") for c in values]).where(F.col(f"_before{next(iter(values))}").isNotNull())
    same = F.col("_part") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    joined = local.join(F.broadcast(starts), same, "left")
    return joined.select(*df.columns, *[
        (F.col(f"_upto{c}") + F.coalesce(f"_before{c}", F.lit(0))).alias(name) for c, name in zip(values, sums)])


def exact_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    A plain exact percentile keeps every value of a group in one buffer, which a hot
    group cannot afford. Here a quantile sketch first brackets the middle: its rank error
    is at most n / ``accuracy``, so the values ranked in [n/2 - 2n/accuracy,
    n/2 + 2n/accuracy] are guaranteed to lie between the two bracket values. Rows below
    the bracket are only counted; rows inside it are counted per distinct value, and a
    running count over those (at most about 4n/accuracy) values finds the middle ranks
    exactly, however many rows share one value. The result has ``keys`` and ``median``.
    """
    eps = 2.0 / accuracy
    rows = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    sketch = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"))
    bounds = sketch.select(*keys, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = rows.join(bounds, keys)
    below = tagged.groupBy(*keys).agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"))
    inside = tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))) \
        .groupBy(*keys, "_n", "_v").agg(F.count(F.lit(1)).alias("_c")).join(below, keys)
    running = F.col("_below") + F.sum("_c").over(
        Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = inside.withColumn("_upto", running)
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    picked = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("_upto") >= k1, F.col("_v"))).cast("double").alias("_a"),
        F.min(F.when(F.col("_upto") >= k2, F.col("_v"))).cast("double").alias("_z"))
    return picked.select(*keys, (F.col("_a") + (F.col("_z") - F.col("_a")) / 2).alias("median"))
