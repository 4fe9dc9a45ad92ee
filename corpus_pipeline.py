"""From raw documents to token ids: the cleaning steps of a training corpus, one after the other.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps, with the columns
of ``documents``; the last one adds their tokens. ``run`` writes the result of every stage to the
shared folder and reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnledger.llm.byte_bpe import encode_texts
from learnledger.llm.decontamination import without_overlaps
from learnledger.llm.near_duplicates import without_near_duplicates
from learnledger.llm.quality import fit_quality, quality_score
from learnledger.llm.queries import GOOD_SCORE, rank_file, read_table
from learnledger.llm.secrets import mask_secrets
from learnledger.session import work_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    net = fit_quality(docs, read_table(spark, source_dir, "labels"))
    return docs.where(quality_score(net, F.col("text")) >= GOOD_SCORE)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return without_overlaps(docs, read_table(spark, source_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets in the texts and count the characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the texts; ``intact`` tells whether the tokens decode to the same text."""
    tokens = encode_texts(docs, rank_file(), decoded_col="decoded")
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long")) \
        .withColumn("intact", F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")) \
        .select("doc_id", "lang", "source", "n_tokens", "token_ids", "intact")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    folder = work_path(spark, "corpus", unique=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
