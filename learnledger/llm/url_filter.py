"""Allow or block URLs by host and path rules and by a long list of blocked URLs.

Listed URLs go into a blocked Bloom filter: each URL sets a few bits of one 512-bit block, so a
lookup reads one row of a small table that every executor holds. URLs that the filter passes
are joined with the list itself, which removes its false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 8
WORD_BITS = 64
URLS_PER_BLOCK = 32
# 2^18 blocks hold 16 MB of bits; a longer list makes the filter pass more URLs to the join.
MAX_BLOCKS = 1 << 18
BIT_SEEDS = (1, 2, 3, 4, 5, 6)

Rule = tuple[str, str]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host and path without a leading ``www.``, a default port or trailing slashes, and the query.

    Scheme and fragment do not matter. A null URL, or one without ``://``, is null.
    """
    text = F.coalesce(url, F.lit(""))
    host = F.regexp_replace(F.regexp_replace(url_host(url), r":(80|443)$", ""), r"^www\.", "")
    path = F.regexp_replace(url_path(url), r"/+$", "")
    query = F.regexp_extract(text, r"(?s)^[^?#]*(\?[^#]+)", 1)
    return F.when(text.contains("://"), F.concat(host, path, query))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, Rule]]) -> Column:
    """The longest of ``rules`` (verdict, (host, path)) that fits, as a struct of ``rule`` and ``verdict``.

    A rule fits its host and all subdomains when the path starts with the rule's. Null if none fits.
    """
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, (of_host, of_path) in sorted(rules, key=lambda r: len(r[1][0] + r[1][1])):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(of_path)
        choice = F.when(fits, F.struct(F.lit(of_host + of_path).alias("rule"), F.lit(verdict).alias("verdict"))) \
            .otherwise(choice)
    return choice


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), url), F.lit(blocks)).cast("int")


def _bits(url: Column) -> list[Column]:
    """The bits, 0 to 511, that a URL sets in its block."""
    return [F.pmod(F.xxhash64(F.lit(seed), url), F.lit(BLOCK_WORDS * WORD_BITS)).cast("int") for seed in BIT_SEEDS]


def _word_masks(url: Column) -> list[Column]:
    """The bits that a URL sets in each 64-bit word of its block."""
    one = F.lit(1).cast("long")
    return [reduce(lambda a, b: a.bitwiseOR(b), (
        F.when(F.shiftright(bit, 6) == word, F.call_function("shiftleft", one, bit.bitwiseAND(F.lit(63))))
        .otherwise(F.lit(0).cast("long")) for bit in _bits(url))) for word in range(BLOCK_WORDS)]


def bloom_filter(listed: DataFrame, url_col: str, blocks: int) -> DataFrame:
    """The filter's blocks that have bits: ``block`` and ``w0`` to ``w7``. At most ``blocks`` rows."""
    masks = [mask.alias(f"w{i}") for i, mask in enumerate(_word_masks(F.col(url_col)))]
    return listed.select(_block(F.col(url_col), blocks).alias("block"), *masks) \
        .groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(BLOCK_WORDS)))


def filter_urls(pages: DataFrame, blocklist: DataFrame, rules: Sequence[tuple[str, Rule]] = (),
                id_col: str = "page_id", url_col: str = "url", listed_col: str = "url",
                max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """The verdict on every page's URL: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides. Without one, a URL is blocked when its canonical form is
    that of a URL in ``blocklist``, and allowed otherwise. Null URLs and URLs without a host part
    have empty host and path, fit no rule and are allowed. Repeated rows are judged alike and kept;
    null and repeated entries of the list, further columns and empty tables do no harm.

    The filter grows with the list up to ``max_blocks`` blocks, which bounds what is broadcast;
    beyond that only the share of URLs that reach the join grows. The join can be split when one
    URL is very frequent, as the list has each URL once.
    """
    listed = blocklist.select(canonical_url(F.col(listed_col)).alias("listed")).where("listed is not null").distinct()
    blocks = min(max_blocks, 1 + listed.count() // URLS_PER_BLOCK)
    judged = pages.select(id_col, url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                          canonical_url(F.col(url_col)).alias("canonical"))
    judged = judged.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"))
    open_ = judged.where(F.col("found").isNull() & F.col("canonical").isNotNull())
    filled = bloom_filter(listed, "listed", blocks)
    passes = reduce(lambda a, b: a & b, (
        F.col(f"w{i}").bitwiseAND(mask) == mask for i, mask in enumerate(_word_masks(F.col("canonical")))))
    tested = open_.withColumn("block", _block(F.col("canonical"), blocks)).join(F.broadcast(filled), "block", "left") \
        .withColumn("possible", F.coalesce(passes, F.lit(False)))
    names = (id_col, "host", "path", "rule", "verdict")
    no_rule = F.lit(None).cast("string").alias("rule")
    hits = tested.where("possible").join(listed, F.col("canonical") == F.col("listed"), "left").select(
        id_col, "host", "path", no_rule,
        F.when(F.col("listed").isNotNull(), "block").otherwise("allow").alias("verdict"))
    clean = tested.where("not possible").select(id_col, "host", "path", no_rule, F.lit("allow").alias("verdict"))
    decided = judged.where(F.col("found").isNotNull() | F.col("canonical").isNull()).select(
        id_col, "host", "path", "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict"))
    return decided.select(*names).unionByName(clean).unionByName(hits)
