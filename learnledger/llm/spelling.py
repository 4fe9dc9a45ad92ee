"""Group spelling variants of the words of a corpus.

Words that occur often enough form a vocabulary. Words one edit apart are found in FM-indexes over
parts of it: words that share their first half share a part, and so do words that share their second
half, which covers both halves that a search can match exactly. No task holds more than a part of the
vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnledger.llm.arrow import small_batches
from learnledger.llm.word_index import WordIndex, one_edit_away
from learnledger.session import shared_dir

# Letters A to Z in either case and the code points U+00C0 to U+00FF, in UTF-8.
RUNS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
# Words in a part of the vocabulary, and different words that a task counts before it passes them on.
PART_WORDS = 1 << 15
COUNTED_WORDS = 1 << 18


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts, the letters A to Z lower-cased."""
    def counted(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in small_batches(batches, text_col):
            for text in part.column(text_col).cast(pa.binary()).to_pylist():
                counts.update(RUNS.findall((text or b"").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield counted(counts)
                    counts = Counter()
        yield counted(counts)

    return docs.select(text_col).mapInArrow(count, "word string, n long").where(F.length("word") >= min_letters) \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _near_in_part(key: tuple, queries: pa.Table, indexed: pa.Table) -> pa.Table:
    """Words of ``queries`` and words of ``indexed`` one edit away that share the exact half."""
    side = key[0].as_py()
    words, others = ([w[::-1] if side else w for w in t.column("word").to_pylist()] for t in (queries, indexed))
    exact = np.array([(len(w) + side) // 2 for w in words], np.int64)
    order = np.array(sorted(range(len(others)), key=lambda i: others[i][::-1]), np.int64)
    a, b = one_edit_away(WordIndex([others[i] for i in order]), words, exact) if words and others else ([], [])
    near = indexed.take(pa.array(order[b] if len(b) else [], pa.int64()))
    word = queries.column("word").take(pa.array(a, pa.int64()))
    return pa.table({"side": pa.array([side] * len(word), pa.int32()), "word": word, "near": near.column("word"), "near_n": near.column("n")})


def words_one_edit_apart(vocabulary: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``vocabulary`` that differ by one letter.

    ``vocabulary`` has ``word`` (unique, four letters at least) and ``n``. Side 0 matches the first half of
    a word exactly, side 1 the second half. A word is looked up in the part of its own half and filed under
    the halves of words one letter shorter, as long and one longer, of which two differ. A part that stays
    too large, since many words share a half, is cut further: its cuts are compared with one another.
    """
    parts = 1 + 4 * vocabulary.count() // part_words
    spelled = F.when(F.col("side") == 0, F.col("word")).otherwise(F.reverse("word"))

    def part(longer: int) -> Column:
        """The part for the exact half of a word that is ``longer`` letters longer."""
        half = F.floor((F.length("word") + F.col("side") + longer) / 2).cast("int")
        return F.pmod(F.xxhash64("side", F.left(spelled, half)), F.lit(parts))

    sides = vocabulary.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
    filed = sides.select("side", F.explode(F.array_distinct(F.array(part(-1), part(1)))).alias("part"), "word", "n")
    # One row for thousands of different words, so the words need not be shuffled to learn their cuts.
    cuts = F.broadcast(filed.groupBy("side", "part").agg(F.ceil(F.count(F.lit(1)) / part_words).alias("cuts")))
    cut, every = F.pmod(F.xxhash64("word"), "cuts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1))
    queries = sides.select("side", part(0).alias("part"), "word").join(cuts, ["side", "part"]) \
        .select("side", "part", cut.alias("own_cut"), every.alias("other_cut"), "word")
    indexed = filed.join(cuts, ["side", "part"]) \
        .select("side", "part", every.alias("own_cut"), cut.alias("other_cut"), "word", "n") \
        .toDF("of_side", "of_part", "of_cut", "cut", "word", "n")
    grouped = queries.groupBy("side", "part", "own_cut", "other_cut")
    near = grouped.cogroup(indexed.groupBy("of_side", "of_part", "of_cut", "cut")).applyInArrow(
        _near_in_part, "side int, word string, near string, near_n long")
    # Side 0 finds every pair with the same first half; an edit in the middle lets side 1 find it again.
    half = F.floor(F.length("word") / 2).cast("int")
    return near.where((F.col("side") == 0) | (F.left("word", half) != F.left("near", half))).drop("side")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of words with a form: the last word reached over forms, found by doubling the steps."""
    steps = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")).checkpoint()
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                      part_words: int = PART_WORDS) -> DataFrame:
    """The usual form of every word of a corpus, among the words one edit away.

    Words are runs of Latin letters (A to Z and U+00C0 to U+00FF), A to Z lower-cased, with at least
    ``min_letters`` (four or more) letters and ``min_count`` occurrences. Returns ``word``; ``n``, its occurrences;
    ``n_near``, the words that differ from it by one inserted, deleted or replaced letter; ``form``, the most
    frequent of them (of equally frequent ones the first in code-point order) if it is at least
    twice as frequent as the word; ``form_n``; and ``root``, the word that is reached by going from form to form.

    Null and empty texts have no words; repeated rows count each time. Further columns are ignored,
    and no rows give no rows.
    """
    shared_dir(docs.sparkSession)
    vocabulary = word_counts(docs, text_col, min_letters, min_count).checkpoint()
    best = words_one_edit_apart(vocabulary, part_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= F.col("n") * 2
    forms = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")).checkpoint()
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
