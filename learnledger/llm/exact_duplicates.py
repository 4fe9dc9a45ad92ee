"""Groups of equal texts by radix partitioning, most significant bytes first.

All texts begin in one group. Each round splits the groups that are too large for a task by the
next bytes of their texts, until a group is small or its texts have ended. Ended texts of one group
are equal, and as they are only counted, a text copied a billion times is never gathered. Small
groups move to tasks, which split them on in the same way. Texts are compared byte by byte; no
digest decides.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnledger.llm.arrow import small_batches
from learnledger.session import shared_dir

FIRST_WIDTH = 64
WIDER = 8
# The largest group that a task splits in its memory, and the smallest number of groups of that size.
TASK_BYTES = 64 << 20
LEAST_GROUPS = 256
ROW_BYTES = 64
# A task splits whole groups together once it holds so many bytes of them.
FLUSH_BYTES = 4 << 20
# Large groups are broadcast up to this size, and joined by a shuffle beyond it.
BROADCAST_BYTES = 16 << 20


def lower_ascii(text: Column) -> Column:
    """Lower-case the letters A to Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def equal_places(texts: list[bytes]) -> list[list[int]]:
    """The places of equal texts, split by successive bytes until a group is single or has ended."""
    waiting, done = [(list(range(len(texts))), 0, FIRST_WIDTH)], []
    while waiting:
        places, at, width = waiting.pop()
        if len(places) == 1:
            done.append(places)
            continue
        parts = defaultdict(list)
        for place in places:
            parts[texts[place][at:at + width]].append(place)
        for digit, found in parts.items():
            if len(digit) < width:
                done.append(found)
            else:
                waiting.append((found, at + width, width * WIDER))
    return done


def _settled(ids: list[int | None], texts: list[bytes]) -> pa.RecordBatch:
    keep, size, kept = [None] * len(ids), [1] * len(ids), [True] * len(ids)
    for places in equal_places(texts):
        best = max(places, key=lambda p: (ids[p] is not None, ids[p] or 0))
        for place in places:
            keep[place], size[place], kept[place] = ids[best], len(places), place == best
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(keep, pa.int64()), pa.array(size, pa.int64()), pa.array(kept),
         pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "keep_id", "group_size", "kept", "text"])


def _split_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split whole groups, which arrive one after the other, a few megabytes of them at a time."""
    ids, texts, last, held = [], [], None, 0
    for part in small_batches(batches, "text"):
        rows = zip(*(part.column(c).to_pylist() for c in ("id", "text", "node", "digit")))
        for doc, text, *group in rows:
            if group != last and held > FLUSH_BYTES:
                yield _settled(ids, texts)
                ids, texts, held = [], [], 0
            last, lowered = group, text.encode().lower()
            ids.append(doc)
            texts.append(lowered)
            held += len(lowered) + ROW_BYTES
    if ids:
        yield _settled(ids, texts)


def _large_groups(split: DataFrame, limit: int, width: int) -> DataFrame:
    """The groups of open rows, by node and digit, that are larger than ``limit``, each with a number."""
    sizes = split.where("open").groupBy("node", "digit").agg(F.sum(F.octet_length("text") + ROW_BYTES).alias("size"))
    # The width differs in every round, so numbers of different rounds do too.
    number = F.monotonically_increasing_id() * 64 + width.bit_length()
    return sizes.where(F.col("size") > limit).select(
        "node", "digit", number.alias("next"), (F.length("digit") < width).alias("now_ended")).checkpoint()


def _split_large_groups(rows: DataFrame, limit: int) -> DataFrame:
    """Give every row its ``node`` and last ``digit``, and whether its group is large but has ``ended``."""
    split = rows.select("*", F.lit(0).cast("long").alias("node"), F.lit("").alias("digit"),
                        F.lit(True).alias("open"), F.lit(False).alias("ended"))
    at, width, going = 0, FIRST_WIDTH, True
    while going:
        digit = lower_ascii(F.substring("text", at + 1, width))
        split = split.withColumn("digit", F.when(F.col("open"), digit).otherwise(F.col("digit")))
        large = _large_groups(split, limit, width)
        count, going = large.agg(F.count(F.lit(1)), F.coalesce(F.bool_or(~F.col("now_ended")), F.lit(False))).first()
        known = F.broadcast(large) if count * width * 4 <= BROADCAST_BYTES else large
        split = split.join(known, ["node", "digit"], "left").select(
            "id", "text", F.coalesce("next", "node").alias("node"), "digit",
            F.coalesce(~F.col("now_ended"), F.lit(False)).alias("open"),
            (F.col("ended") | F.coalesce("now_ended", F.lit(False))).alias("ended"))
        at, width = at + width, width * WIDER
    return split


def _counted(ended: DataFrame) -> DataFrame:
    """The result for large groups of equal texts: only ids are compared, and each text is kept once."""
    places = ended.select("id", "node").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    groups = places.groupBy("node").agg(F.max(F.struct("id", "row")).alias("best"), F.count(F.lit(1)).alias("group_size"))
    texts = ended.groupBy("node").agg(lower_ascii(F.first("text")).alias("text"))
    return places.join(groups.join(texts, "node"), "node").select(
        "id", F.col("best.id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text")


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      task_bytes: int = TASK_BYTES) -> DataFrame:
    """Which documents have the same text when the letters A to Z are lower-cased.

    Returns one row per row of ``docs``: ``id_col``, ``keep_id`` (the largest id of the group, whose
    row stays), ``group_size``, ``kept`` and ``text``, lower-cased.

    A null text counts as empty, and empty texts are equal to each other. Of rows that repeat the
    largest id one stays. Null ids are smaller than all others. A text may be as long as a task can
    hold. Further columns are ignored; no rows give no rows.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    split = _split_large_groups(rows, min(task_bytes, total // LEAST_GROUPS))
    small = split.where("not ended").select("id", "text", "node", "digit") \
        .repartition("node", "digit").sortWithinPartitions("node", "digit") \
        .mapInArrow(_split_groups, "id long, keep_id long, group_size long, kept boolean, text string")
    return small.unionByName(_counted(split.where("ended"))).withColumnRenamed("id", id_col)
