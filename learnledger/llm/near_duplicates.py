"""Near-duplicate groups of documents by SimHash and multi-index hashing.

Two fingerprints that differ in at most ``2 * r + 1`` bits differ in at most ``r`` bits in
one of their two 32-bit halves. Each half therefore has a table of the fingerprints by that
half; a fingerprint looks up the values within a small Hamming distance of its own half and
the complete distance decides. Of two different halves only the smaller one looks up the other.
Documents with equal fingerprints are folded into one entry before the search, so a text copied
a million times is looked up once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnledger.llm.components import connected_components
from learnledger.llm.fingerprints import simhash
from learnledger.llm.names import unused_names
from learnledger.session import shared_dir

HALF_BITS = 32
LOW, HIGH = 0, 1


def _ball(radius: int) -> list[int]:
    """Every 32-bit mask with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(HALF_BITS), n)]


def _probes(half: int, key: Column, radius: int) -> Column:
    """The keys from ``key`` upwards with at most ``radius`` other bits; smaller ones look up ``key`` themselves."""
    masks = F.array(*(F.lit(m).cast("long") for m in _ball(radius)))
    return F.transform(F.filter(masks, lambda mask: key.bitwiseXOR(mask) >= key),
                       lambda mask: F.struct(F.lit(half).alias("half"), key.bitwiseXOR(mask).alias("key")))


def fingerprint_links(entries: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of different fingerprints at most ``max_distance`` bits apart.

    ``entries`` has ``node`` (long) and ``fingerprint`` (long, unique). The result has ``a``
    and ``b``, the nodes of each pair, once.

    If the low halves differ in more than ``max_distance // 2`` bits, the high halves differ in
    fewer than the rest, so the high half needs the smaller ball. The distance is checked
    inside the join: candidates that are too far apart are never written out, and a fingerprint
    has a bounded number of true partners.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF_BITS)
    low_radius = max_distance // 2
    high_radius = max_distance - low_radius - 1
    table = entries.select(F.col("node").alias("b"), F.col("fingerprint").alias("right"), F.inline(F.array(
        F.struct(F.lit(LOW).alias("half"), low.alias("key")),
        F.struct(F.lit(HIGH).alias("half"), high.alias("key")))))
    probes = _probes(LOW, low, low_radius)
    if high_radius >= 0:
        probes = F.concat(probes, _probes(HIGH, high, high_radius))
    lookups = entries.select(F.col("node").alias("a"), F.col("fingerprint").alias("left"), F.inline(probes))
    near = F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_distance
    return lookups.join(table, ["half", "key"]).where((F.col("a") != F.col("b")) & near) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The fingerprint and group of every document.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``: the smallest id that can
    be reached over links of at most ``max_distance`` differing bits, the row's own included.
    A null or empty text has fingerprint zero and is linked like any other. Repeated rows are
    kept. Rows with a null id take part in no group and get their group's id, or null if no
    other row has their fingerprint. Further columns are ignored; no rows give no rows.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).cast("long").alias("id"),
                         simhash(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    entries = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null").checkpoint()
    # An id that repeats with different texts stands for several fingerprints: they form one group.
    groups = connected_components(fingerprint_links(entries, max_distance))
    found = entries.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents with one left of each group of near duplicates, with all their columns.

    The document with the smallest id stays. Rows that repeat an id are judged each by its own
    text: of near duplicates among them one stays, different texts all stay. Rows with a null id
    belong to no group and all stay.
    """
    shared_dir(docs.sparkSession)
    print_col, = unused_names(docs, "fingerprint")
    prints = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias(id_col), simhash(F.col(text_col), shingle_words).alias(print_col)).checkpoint()
    entries = prints.groupBy(print_col).agg(F.min(id_col).alias(id_col)).checkpoint()
    # An id may stand for several texts, so the fingerprints themselves are the nodes.
    nodes = entries.select(F.col(print_col).alias("node"), F.col(print_col).alias("fingerprint"))
    linked = connected_components(fingerprint_links(nodes, max_distance)).withColumnRenamed("node", print_col) \
        .join(entries, print_col).checkpoint()
    first = linked.groupBy("component").agg(F.min(F.struct(id_col, print_col)).alias("first")).select(f"first.{print_col}")
    kept = entries.join(linked.join(first, print_col, "left_anti"), print_col, "left_anti").select(id_col, print_col)
    decided = prints.select(id_col, F.lit(1).alias("rows"), F.lit(0).alias("kept")) \
        .unionByName(kept.select(id_col, F.lit(0).alias("rows"), F.lit(1).alias("kept"))) \
        .groupBy(id_col).agg(F.sum("rows").alias("rows"), F.sum("kept").alias("kept")).checkpoint()
    copies = decided.where("kept = 0").select(id_col)
    repeated = decided.where("kept > 0 and rows > 1").select(id_col)
    if repeated.isEmpty():
        return docs.join(copies, id_col, "left_anti")
    single = docs.join(repeated, id_col, "left_semi").withColumn(print_col, simhash(F.col(text_col), shingle_words)) \
        .dropDuplicates([id_col, print_col]).join(kept, [id_col, print_col], "left_semi").select(*docs.columns)
    return docs.join(copies.unionByName(repeated), id_col, "left_anti").unionByName(single)
