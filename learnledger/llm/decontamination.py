"""Find benchmark passages in training documents with spaced seeds.

A seed is a fixed mask over consecutive words: the words under its ones are hashed, the
others are ignored, so a seed still matches when an ignored word was replaced. The masks
below hit every stretch of 20 words, or shorter item, in which up to a fifth of the words were
replaced, wherever those stand. Each shared seed is verified on the words around it, aligned
word by word.

Everything is built from DataFrame functions and runs inside Spark's generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets of the hashed words of each seed.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 5))
SEED_WORDS = 5
# In an item of 5 to 11 words some five consecutive words have at most one replaced; each mask leaves out one.
SHORT_SEEDS = tuple(tuple(o for o in range(SEED_WORDS) if o != gone) for gone in range(SEED_WORDS))
# The seeds of an item by its least number of words. Below five words no word may be replaced.
SEEDS_FROM = {n: (tuple(range(n)),) for n in range(1, SEED_WORDS)} | {SEED_WORDS: SHORT_SEEDS, 12: SEEDS}
# Scripts written without spaces: each character counts as a word. The range, tested first, spares
# most other characters the slow look-up of their script.
UNSPACED = r"([\x{0E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"
WINDOW = 20
MARGIN = WINDOW - 1
AROUND = 2 * MARGIN + 1
# Most seeds that are sent to every executor with the words around them: 39 word hashes each, below 50 MB in all.
BROADCAST_SEEDS = 100_000
# The Bloom filter for larger benchmarks. It has 16 to 32 bits a seed up to 2^29 bits (64 MB, 33 million seeds);
# beyond that more seeds of documents pass it, and none is lost.
FILTER_BITS = 16
MAX_FILTER_POWER = 29
MIN_FILTER_POWER = 16
PART_POWER = 10


def _hashed_words(text: Column, padding: int) -> Column:
    """Hashes of the lower-cased runs of letters and digits, between margins of a value no word has."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    words = F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")
    margin = F.array_repeat(F.lit(padding).cast("long"), MARGIN)
    return F.concat(margin, F.transform(words, lambda word: F.xxhash64(word)), margin)


def _hashed_seeds(least: int) -> list[Column]:
    """The seeds at the place ``at`` for items of at least ``least`` words."""
    return [F.xxhash64(F.lit(100 * least + number), *(F.get("words", F.col("at") + o) for o in offsets))
            for number, offsets in enumerate(SEEDS_FROM[least])]


def _seeds(texts: DataFrame, hashes: Column, span: Column) -> DataFrame:
    """One row per seed of each text: ``seed``, ``at`` (index in ``words``) and the text's columns.

    ``hashes`` has the seeds of a place; the last place is ``span`` words before the text's end.
    """
    last = F.size("words") - MARGIN - span
    # The outer form keeps Spark from testing the array's size first, which would hash the words twice.
    places = texts.withColumn("at", F.explode_outer(F.when(last >= MARGIN, F.sequence(F.lit(MARGIN), last)))) \
        .where("at is not null")
    return places.withColumn("seed", F.explode(hashes))


def _around(name: str) -> Column:
    return F.slice("words", F.col("at") - MARGIN + 1, AROUND).alias(name)


def _most_equal(left: str, right: str, width: Column) -> Column:
    """The most equal places in any ``width`` consecutive places of two arrays of ``AROUND`` hashes.

    Equal places become the ones of an integer, whose stretches are then counted bit by bit.
    """
    equal = F.zip_with(left, right, lambda a, b: F.when(a == b, F.lit(1)).otherwise(F.lit(0)).cast("long"))
    bits = F.aggregate(equal, F.lit(0).cast("long"), lambda total, bit: total * 2 + bit)
    stretch = F.array_repeat(F.lit(1).cast("long"), width)
    ones = F.aggregate(stretch, F.lit(0).cast("long"), lambda total, bit: total * 2 + bit)
    counts = F.transform(F.array(F.struct(bits.alias("bits"), ones.alias("ones"))), lambda x: F.greatest(
        *(F.bit_count(F.shiftright(x["bits"], i).bitwiseAND(x["ones"])) for i in range(WINDOW))))
    return F.get(counts, F.lit(0))


def _filter_places(seed: Column, power: int) -> list[Column]:
    """The four bits of a seed in a filter of ``2 ** power`` bits, from different bits of two hashes."""
    return [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << power) - 1).cast("long"))
            for value in (seed, F.xxhash64(seed)) for shift in (0, MAX_FILTER_POWER)]


def _maybe_asked(passages: DataFrame, count: int) -> Column:
    """Whether ``seed`` may be one of the ``count`` seeds of ``passages``; never false for one that is.

    The filter is a single value, an array of parts with 1,024 integers each, whose bits are set by a grouping.
    """
    power = min(MAX_FILTER_POWER, max(MIN_FILTER_POWER, (count * FILTER_BITS).bit_length()))
    one = F.lit(1).cast("long")
    places = passages.select(F.explode(F.array(*_filter_places(F.col("seed"), power))).alias("place"))
    marks = places.select(F.shiftright("place", 6).alias("number"), F.call_function(
        "shiftleft", one, F.col("place").bitwiseAND(F.lit(63)).cast("int")).alias("bits"))
    blank = passages.sparkSession.range(1 << power - 6).select(F.col("id").alias("number"), F.lit(0).cast("long").alias("bits"))
    numbers = marks.unionByName(blank).groupBy("number").agg(F.bit_or("bits").alias("bits"))
    parts = numbers.groupBy(F.shiftright("number", PART_POWER).alias("part")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("number", "bits"))), lambda n: n["bits"]).alias("numbers"))
    whole = parts.agg(F.transform(F.sort_array(F.collect_list(F.struct("part", "numbers"))), lambda p: p["numbers"])).scalar()

    def is_set(place: Column) -> Column:
        number = F.get(F.get(whole, F.shiftright(place, 6 + PART_POWER).cast("int")),
                       F.shiftright(place, 6).bitwiseAND(F.lit((1 << PART_POWER) - 1)).cast("int"))
        return F.getbit(number, place.bitwiseAND(F.lit(63)).cast("int")) == 1

    return reduce(Column.__and__, map(is_set, _filter_places(F.col("seed"), power)))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """Documents that contain a benchmark passage: ``id_col``, ``item_id_col``, ``similarity``, ``first_word``.

    A document contains an item when 20 consecutive words of the item (the whole item, if it is
    shorter) stand in the document with at least ``min_similarity`` of them equal, place by
    place. ``similarity`` is the best such share and ``first_word`` the index of the first
    shared seed. There is one row per document and item; documents without a passage have none.
    Items of fewer than five words have to stand there unchanged. Case and punctuation are ignored,
    and in scripts without spaces each character is a word. Null and empty texts match nothing;
    rows with a null id are left out; repeated rows count once.

    Documents are read once, whatever the benchmark's size. Benchmark seeds are counted first: up to
    ``broadcast_seeds`` they are sent to every executor. Of a larger benchmark only a Bloom filter is
    sent, and the few seeds of documents that pass it are shuffled to meet the benchmark's.
    """
    items = benchmark.where(F.col(item_id_col).isNotNull()).select(
        F.col(item_id_col).alias("item"), _hashed_words(F.col(item_text_col), -1).alias("words")).distinct()
    size = F.size("words") - 2 * MARGIN
    least = reduce(lambda other, n: F.when(size >= n, n).otherwise(other), SEEDS_FROM, F.lit(0))
    own = reduce(lambda other, n: F.when(F.col("least") == n, F.array(*_hashed_seeds(n))).otherwise(other),
                 SEEDS_FROM, F.lit(None))
    passages = _seeds(items.withColumn("least", least).where("least > 0"), own, F.least("least", F.lit(SEED_WORDS))) \
        .select("seed", "item", "least", _around("passage"), F.least(F.lit(WINDOW), size).alias("width"))
    # Documents get only the seeds that some item has.
    counts = dict(passages.groupBy("least").count().collect()) or {max(SEEDS_FROM): 0}
    count = sum(counts.values())
    passages = passages.drop("least")
    asked = F.array(*(seed for n in sorted(counts) for seed in _hashed_seeds(n)))
    span = F.lit(min(SEED_WORDS, *counts))
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), _hashed_words(F.col(text_col), 0).alias("words"))
    places = _seeds(texts, asked, span)
    # Only the words around a known seed go on, so a long document is not repeated for each seed it shares.
    if count <= broadcast_seeds:
        known = places.join(F.broadcast(passages.select("seed").distinct()), "seed", "left_semi")
        passages = F.broadcast(passages)
    else:
        known = places.where(_maybe_asked(passages, count))
    # Equal words around a seed are compared once a document. The grouping also keeps Spark from holding all
    # comparisons of a document at a time, which are many where it repeats words that many items share.
    around = known.select("seed", "doc", _around("found"), (F.col("at") - MARGIN).alias("first_word")) \
        .groupBy("seed", "doc", "found").agg(F.min("first_word").alias("first_word"))
    hits = around.join(passages, "seed")
    hits = hits.select("doc", "item", "first_word", (_most_equal("found", "passage", F.col("width")) / F.col("width"))
                       .alias("similarity"))
    near = F.col("similarity") >= min_similarity
    return hits.groupBy("doc", "item") \
        .agg(F.max("similarity").alias("similarity"), F.min(F.when(near, F.col("first_word"))).alias("first_word")) \
        .where(near).select(F.col("doc").alias(id_col), F.col("item").alias(item_id_col), "similarity", "first_word")


def without_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no benchmark passage, with all their columns."""
    leaked = benchmark_overlaps(docs, benchmark, id_col=id_col, **options).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti")
