"""Corpus jobs over whole small tables against brute force on the columns that they return."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import regex
import tiktoken
import xxhash

from learnledger.llm import queries
from learnledger.llm.byte_bpe import SPLIT_PATTERN, ByteBpe

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows(table_dir, table):
    return pq.read_table(os.path.join(table_dir, f"{table}.parquet")).to_pylist()


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_equal_documents(spark, sf_small):
    groups = defaultdict(list)
    for r in _rows(sf_small, "documents"):
        groups["".join(c.lower() if c.isascii() else c for c in r["text"] or "")].append(r["doc_id"])
    expected = {(d, max(ids), len(ids), d == max(ids), _sha256(text)) for text, ids in groups.items() for d in ids}
    found = queries.equal_documents(spark, sf_small).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_archived_pages(spark, sf_small):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in _rows(sf_small, "pages")}
    last = {}
    for page in sorted(pages):
        last[pages[page]] = page
    expected = {(p, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if last[data] == p else "revisit",
                 None if last[data] == p else last[data]) for p, data in pages.items()}
    found = queries.archived_pages(spark, sf_small).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_documents_without_repeats(spark, sf_small):
    texts = {r["doc_id"]: WORD.findall(r["text"] or "") for r in _rows(sf_small, "documents")}
    first, size, expected = {}, 50, set()
    for doc in sorted(texts):
        words, gone = texts[doc], set()
        for at in range(len(words) - size + 1):
            if first.setdefault(tuple(words[at:at + size]), doc) < doc:
                gone.update(range(at, at + size))
        expected.add((doc, len(words), len(gone), _sha256(" ".join(w for i, w in enumerate(words) if i not in gone))))
    found = queries.documents_without_repeats(spark, sf_small).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_sharded_documents(spark, sf_small):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in _rows(sf_small, "documents")}
    found, slots = queries.sharded_documents(spark, sf_small).collect(), defaultdict(list)
    assert {(r.doc_id, r.size, r.text_crc32) for r in found} == {(d, len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.law == "key" and 0 <= r.shard < 8 and r.grown_shard in (r.shard, 8)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values()) and len(found) == len(texts)


def test_near_duplicate_documents(spark, sf_small):
    prints = {}
    for r in _rows(sf_small, "documents"):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in r["text"] or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[r["doc_id"]] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    groups = {d: d for d in prints}
    for _ in prints:
        nearest = {d: min(groups[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
        if nearest == groups:
            break
        groups = nearest
    found = queries.near_duplicate_documents(spark, sf_small).collect()
    assert sorted(map(tuple, found)) == sorted((d, f"{prints[d]:016x}", groups[d]) for d in prints)
    assert len(set(groups.values())) < len(groups)


def test_nearest_vectors(spark, sf_small):
    rows = [(r["vec_id"], np.floor(1024 * np.array(r["embedding"], dtype=float))) for r in _rows(sf_small, "embeddings")
            if r["embedding"] is not None and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    expected = []
    for query, vector in rows:
        if query % 100 == 0:
            best = sorted((-int(vector @ other), i) for i, other in rows if i != query)[:10]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, sf_small).collect())) == sorted(expected)


def test_document_secrets(spark, sf_medium):
    kinds = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24),
    }
    expected, spans = {}, {}
    for r in _rows(sf_medium, "documents"):
        found = {kind: [m.span() for m in re.finditer(pattern, r["text"] or "") if len(m[group]) >= least]
                 for kind, (pattern, group, least) in kinds.items()}
        listed = sorted((start, list(kinds).index(kind), f"{kind}:{start}:{end}") for kind, at in found.items() for start, end in at)
        spans[r["doc_id"]] = {text for *_, text in listed}
        expected[r["doc_id"]] = (*map(len, found.values()), _sha256(",".join(text for *_, text in listed)))
    rows = queries.document_secrets(spark, sf_medium).collect()
    assert len(rows) == len(expected)
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows} == expected
    assert any(spans.values()) and all(spans[r.doc_id] <= set(r.spans.split(",")) for r in rows)


def test_token_round_trip(spark, sf_small):
    with open(queries.rank_file(), "rb") as file:
        ranks = ByteBpe(file.read().splitlines()).ranks
    other = tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = set()
    for r in _rows(sf_small, "documents"):
        ids = other.encode_ordinary(r["text"] or "")
        expected.add((r["doc_id"], len(ids), _sha256(" ".join(map(str, ids))), _sha256(r["text"] or "")))
    found = queries.token_round_trip(spark, sf_small).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_benchmark_leaks(spark, sf_small):
    def words(text):
        return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    def most_equal(item, text):
        width = min(20, len(item))
        return max((sum(a == b for a, b in zip(item[i:i + width], text[j:j + width])) / width
                    for i in range(len(item) - width + 1) for j in range(len(text) - width + 1)), default=0)

    docs = {r["doc_id"]: words(r["text"]) for r in _rows(sf_small, "documents")}
    items = {r["item_id"]: words(r["text"]) for r in _rows(sf_small, "benchmark")}
    copied = defaultdict(set)
    for item, text in items.items():
        copied[tuple(text[:20])].add(item)
    exact = {(d, i) for d, text in docs.items() for at in range(len(text) - 19) for i in copied.get(tuple(text[at:at + 20]), ())}
    found = {(r.doc_id, r.item_id): r.similarity for r in queries.benchmark_leaks(spark, sf_small).collect()}
    assert exact and exact <= found.keys()
    assert all(most_equal(items[i], docs[d]) == share >= 0.8 for (d, i), share in found.items())


def test_document_quality(spark, sf_medium):
    labels = {r["doc_id"]: r["quality"] for r in _rows(sf_medium, "labels")}
    found = queries.document_quality(spark, sf_medium).collect()
    assert len(found) == len(_rows(sf_medium, "documents"))
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    good, poor = ([r.score for r in found if r.held_out and labels.get(r.doc_id) == kind] for kind in (1, 0))
    pairs = [(g > p) + (g == p) / 2 for g in good for p in poor]
    assert pairs and sum(pairs) / len(pairs) >= 0.9
