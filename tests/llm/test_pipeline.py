"""The stages of the corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("rin", "sto", "vel", "mor")]


def _prose(seed: int, size: int = 80) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


def _documents(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], DOCUMENT)


def _ids(df) -> list:
    return sorted((row.doc_id for row in df.select("doc_id").collect()), key=lambda i: (i is None, i or 0))


def test_one_document_of_each_group_stays(spark):
    docs = _documents(spark, [
        (1, _prose(1)), (2, _prose(1)), (3, _prose(1).upper()), (4, _prose(4)), (4, _prose(4)),
        (5, None), (6, ""), (7, _prose(7)), (None, _prose(1)), (None, _prose(1))])
    kept = pipeline.keep_one_of_each_group(spark, docs, "")
    assert _ids(kept) == [1, 4, 5, 7, None, None]
    assert kept.columns == docs.columns
    assert _ids(pipeline.keep_one_of_each_group(spark, docs.where("doc_id != 4"), "")) == [1, 5, 7]
    assert _ids(pipeline.keep_one_of_each_group(spark, docs.where("false"), "")) == []


def test_different_texts_under_one_id_are_judged_each_by_its_own_text(spark):
    docs = _documents(spark, [
        (1, _prose(1)), (2, _prose(1)), (2, _prose(2)), (3, _prose(3)), (3, _prose(4)), (3, _prose(4)), (5, _prose(4))])
    kept = pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == \
        sorted([(1, _prose(1)), (2, _prose(2)), (3, _prose(3)), (3, _prose(4))])


@pytest.fixture
def corpus(spark) -> str:
    """Good prose, poor texts of one repeated mark, a copy, a benchmark passage and a made-up password."""
    folder = tempfile.mkdtemp()
    passage = _prose(900, 30)
    texts = [(i, _prose(i) if i % 2 else "$$$ !!! " * 40 + str(i)) for i in range(1, 201)]
    texts += [(301, _prose(1)), (302, f"{_prose(302)} {passage} {_prose(303)}"),
              (304, f"{_prose(304)} password: hunter2hunter2 {_prose(305)}")]
    _documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(1, 201)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_decisions_of_all_stages_take_effect(spark, corpus):
    rows = {row.doc_id: row for row in pipeline.run(spark, corpus).collect()}
    assert set(rows) == {*range(1, 201, 2), 304}
    assert all(row.intact and row.n_tokens == len(row.token_ids) > 0 for row in rows.values())
    masked = pipeline.hide_secrets(spark, spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id = 304"), corpus).first()
    assert "hunter2" not in masked.text and masked.n_chars == len(masked.text)


def test_a_long_document_full_of_benchmark_passages_is_dropped(spark):
    folder, passage = tempfile.mkdtemp(), _prose(900, 60)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = _documents(spark, [(1, f"{passage} and then " * 500), (2, _prose(2))])
    assert _ids(pipeline.drop_benchmark_leaks(spark, docs, folder)) == [2]
