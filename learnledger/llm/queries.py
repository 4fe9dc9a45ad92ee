"""Jobs that apply one corpus operator each to a whole table.

Each function takes the session and the folder of ``<table>.parquet`` and returns one row per
input row, with digests in place of long results.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnledger.llm.byte_bpe import encode_texts
from learnledger.llm.conversation_tree import conversation_tree
from learnledger.llm.decontamination import benchmark_overlaps
from learnledger.llm.exact_duplicates import equal_text_groups
from learnledger.llm.near_duplicates import near_duplicate_groups
from learnledger.llm.quality import fit_quality, quality_score
from learnledger.llm.repeated_passages import remove_repeated_passages
from learnledger.llm.secrets import BASE_RULES, find_secrets
from learnledger.llm.sharding import assign_shards, rendezvous_shard
from learnledger.llm.vector_search import scaled_vectors, top_k
from learnledger.llm.warc import read_archives, write_archives
from learnledger.session import work_path
from learnledger.sources.tables import source_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The path of the rank file in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


SHARDS = 8
QUERY_EVERY = 100
HOLD_OUT_FOLDS = 5
GOOD_SCORE = 0.3


def _hex64(value: str) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to archives in the shared folder and list the records read back from them."""
    path = work_path(spark, "archives", unique=True)
    write_archives(read_table(spark, source_dir, "pages"), path)
    page = F.element_at(F.split("record_id", ":"), -1).cast("long")
    return read_archives(spark, path).where("problem is null").select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.element_at(F.split("refers_to", ":"), -1).cast("long").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of documents it belongs to."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", _hex64("fingerprint").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = scaled_vectors(read_table(spark, source_dir, "embeddings"), "embedding").select("vec_id", "vector")
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), k=10)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, how many were removed as repeats, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, with the item and the share of equal words."""
    return benchmark_overlaps(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document and digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, rank_file(tokenizer_dir), decoded_col="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document, and the shard it would have with one more shard."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each basic kind of secret in every document, and the spans of all kinds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    base = [rule.kind for rule in BASE_RULES]
    found = find_secrets(docs).select("doc_id", "secrets")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a network fitted to four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_FOLDS == 0, F.lit(False))
    net = fit_quality(docs, read_table(spark, source_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(net, F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts of every document, which of its rows stays, and a digest of the text."""
    groups = equal_text_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.sha2("text", 256).alias("text_sha256"))


LISTED_IDS = 1 << 16


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's list, whose parts arrive in order and are not held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for depth, conv_id, part in zip(*(batch.column(c).to_pylist() for c in ("depth", "node_conv_id", "part"))):
            if (depth, conv_id) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, conv_id), hashlib.sha256()
            digest.update(part.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(DIGEST_COLUMNS, row)) for row in done], schema=_DIGESTS)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(DIGEST_COLUMNS, (*node, digest.hexdigest())))], schema=_DIGESTS)


DIGEST_COLUMNS = ("depth", "conv_id", "ends_sha256")
_DIGESTS = pa.schema(list(zip(DIGEST_COLUMNS, (pa.int64(), pa.int64(), pa.string()))))


def conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared beginning of conversations, what its subtree saves, and a digest of those that end there.

    The ids that end at a node are joined in parts of bounded size, and one task reads the parts in order.
    """
    nodes, ends = conversation_tree(turns, conversations)
    parts = ends.groupBy("depth", "node_conv_id", F.floor(F.col("conv_id") / LISTED_IDS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part"))
    digests = parts.repartition("depth", "node_conv_id").sortWithinPartitions("depth", "node_conv_id", "block") \
        .mapInArrow(_digest_lists, "depth long, conv_id long, ends_sha256 string")
    return nodes.join(digests, ["depth", "conv_id"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
