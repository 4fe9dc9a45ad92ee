"""Archives, URL verdicts, shards and vector search against brute force on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import random
import tempfile
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnledger.llm import sharding, url_filter, vector_search, warc


def _archive_rows():
    return [(1, "http://a.example/ x\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""),
            (5, "http://b.example/", "WARC/1.1\r\n\r\nnot a record"), (6, "u", "x" * 100_000), (7, "u", "<p>é</p>")]


@pytest.mark.parametrize("least,kinds", [(0, "vvvrrrr"), (1, "vvrrrrr")])
def test_archives_round_trip(spark, least, kinds):
    pages = spark.createDataFrame([(*r, 0) for r in _archive_rows()], "page_id long, url string, html string, digest int")
    path = tempfile.mkdtemp(prefix="warc-") + "/archives"
    warc.write_archives(pages, path, min_revisit_bytes=least)
    found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert all(r.problem is None for r in found.values()) and len(found) == 7
    for (page, _, html) in _archive_rows():
        r, data = found[f"urn:page:{page}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.payload_digest(data))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == data
    types = Counter(r.record_type for r in found.values())
    assert types["revisit"] == kinds.count("v") and found["urn:page:2"].refers_to == "urn:page:7"


def _records(compressed):
    raw = [warc._record(f"urn:page:{i}", "u", f"payload {i} ".encode() * 40, None) for i in range(6)]
    return [warc._member(r) for r in raw] if compressed else raw


@pytest.mark.parametrize("compressed", [True, False])
def test_salvage_recovers_the_records_around_damage(compressed):
    # The archives are damaged on purpose.
    rng = random.Random(4)
    parts = _records(compressed)
    for broken in range(6):
        damaged = bytearray(parts[broken])
        for _ in range(3):
            damaged[rng.randrange(len(damaged) // 2, len(damaged) - 12)] ^= 0xFF
        for content in (bytes(damaged), parts[broken][:-30], b"noise" + b"\x1f\x8b\x08" + b"WARC/1.1\r\n"):
            data = b"".join([*parts[:broken], content, *parts[broken + 1:]])
            rows = list(warc.salvage(data))
            kept = [r["record_id"] for r in rows if not r["problem"]]
            assert kept == [f"urn:page:{i}" for i in range(6) if i != broken]
            gap, = [r for r in rows if r["problem"]]
            assert gap["offset"] == sum(map(len, parts[:broken])) and gap["length"] == len(content)
            assert sum(r["length"] for r in rows) == len(data)
    assert list(warc.salvage(b"")) == []


def test_digests_are_checked_as_their_label_says():
    payload = b"page"
    sha1, sha256 = hashlib.sha1(payload), hashlib.sha256(payload)
    own = f"sha1:{warc.payload_digest(payload)}".encode()
    record = warc._record("urn:page:1", "u", payload, None)
    sound = [f"sha1:{sha1.hexdigest()}", f"sha256:{sha256.hexdigest()}", f"SHA-256:{sha256.hexdigest().upper()}",
             f"sha256:{base64.b32encode(sha256.digest()).decode()}", "other:abc", warc.payload_digest(payload)]
    for digest in sound:
        assert [r["problem"] for r in warc.salvage(record.replace(own, digest.encode()))] == [None]
    for digest in (f"sha1:{sha256.hexdigest()}", f"sha256:{'0' * 64}", "sha1:abc"):
        assert [r["problem"] for r in warc.salvage(record.replace(own, digest.encode()))] == ["wrong payload digest"]


def test_a_member_always_ends_with_a_zero_byte():
    data = b"\0" * (1 << 24)
    member = warc._member(data)
    assert member[-1] == 0 and zlib.decompress(member, 31) == data


RULES = (("allow", ("org", "/")), ("block", ("a.org", "/x/")), ("allow", ("a.org", "/x/y")))


def test_url_verdicts(spark):
    urls = ["http://A.org/x/1", "https://b.a.org/x/yes", "ftp://org", "http://morg/", "http://Z.com:80/p/?q=1#f", None, "",
            "no host", "http://www.z.com/p?q=1", "http://z.com/p", "http://z.com/P?q=1", "x://a.org/?://b/x/"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate([*urls, urls[4]])], "page_id long, url string, block int")
    listed = spark.createDataFrame([("https://z.com/p?q=1",), ("https://z.com/p?q=1",), (None,), ("bad",), ("http://org",)], "url string")
    for blocks in (1, 1 << 10):
        rows = {r.page_id: r for r in url_filter.filter_urls(pages, listed, RULES, max_blocks=blocks).collect()}
        assert len(rows) == 13
        assert [rows[i].rule for i in range(13)] == ["a.org/x/", "a.org/x/y", *[None] * 9, "org/", None]
        assert [i for i in rows if rows[i].verdict == "block"] and \
            sorted(i for i in rows if rows[i].verdict == "block") == [0, 2, 4, 8, 12]
        assert (rows[4].host, rows[4].path, rows[5].host, rows[2].path) == ("z.com:80", "/p/", "", "")
    assert url_filter.filter_urls(pages, listed.limit(0), RULES).where("verdict = 'block'").count() == 1


def test_the_bloom_filter_passes_every_listed_url_and_few_others(spark):
    urls = spark.range(4000).select(F.concat(F.lit("http://h.example/"), "id").alias("url"), "id")
    listed = urls.where("id % 2 = 0").select(url_filter.canonical_url(F.col("url")).alias("u"))
    filled = url_filter.bloom_filter(listed, "u", 64)
    masks = url_filter._word_masks(F.col("c"))
    tested = urls.select("id", url_filter.canonical_url(F.col("url")).alias("c")) \
        .withColumn("block", url_filter._block(F.col("c"), 64)).join(filled, "block")
    for i, mask in enumerate(masks):
        tested = tested.where(F.col(f"w{i}").bitwiseAND(mask) == mask)
    passed = [r.id for r in tested.select("id").collect()]
    assert sum(i % 2 == 0 for i in passed) == 2000 and sum(i % 2 for i in passed) < 100


def test_shards_are_weighted_stable_and_gapless(spark):
    rows = spark.range(8000).select("id", F.lit(1).alias("slot"), F.lit("x").alias("_start"), F.lit("y").alias("_part"))
    odd = spark.createDataFrame([(None, 1, "x", "y"), (None, 1, "x", "y"), (5, 1, "x", "y")], "id long, slot int, _start string, _part string")
    placed = sharding.assign_shards(rows.unionByName(odd), "id", [1, 2, 1, 0]).toPandas()
    counts = placed.groupby("shard").size()
    assert set(placed["_start"]) == {"x"} and set(placed["_part"]) == {"y"}
    assert counts.sum() == 8003 and set(counts.index) == {0, 1, 2} and abs(counts[1] - 4000) < 200
    for _, part in placed.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    moved = rows.select(sharding.rendezvous_shard(F.col("id"), [1] * 4).alias("a"),
                        sharding.rendezvous_shard(F.col("id"), [1] * 5).alias("b")).where("a != b").toPandas()
    assert set(moved["b"]) == {4} and abs(len(moved) - 1600) < 200
    assert sharding.assign_shards(rows.limit(0), "id", [1]).count() == 0
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.lit(1), [0])


@pytest.mark.parametrize("shard,block", [(7, 3), (1000, 1000)])
def test_top_k_equals_brute_force(spark, shard, block):
    rng = random.Random(8)
    vectors = [(i, [rng.randrange(-9, 10) for _ in range(12)]) for i in range(150)]
    vectors += [(i, vectors[3][1]) for i in range(150, 190)] + [(200, [5]), (201, [])]
    odd = [(300, None), (301, [None, 1]), (None, [1, 2])]
    df = spark.createDataFrame([(*v, 0) for v in vectors + odd], "vec_id long, vector array<long>, shard int")
    found = vector_search.top_k(df, df.where("vec_id % 10 = 0"), k=5, shard_vectors=shard, query_block=block)
    expected = []
    for q, v in vectors:
        if q % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q)[:5]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.top_k(df.limit(0), df, k=5).count() == 0


def test_vectors_are_scaled_and_unsound_ones_left_out(spark):
    rows = [(1, [0.5, -0.0001]), (2, [float("nan")]), (3, [float("inf")]), (4, None), (5, [1.0, None]), (6, [])]
    found = vector_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, e array<float>"), "e").collect()
    assert {r.vec_id: r.vector for r in found} == {1: [512, -1], 6: []}
