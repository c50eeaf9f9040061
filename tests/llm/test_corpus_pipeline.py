"""The stages of the corpus pipeline, each on its own input, odd rows included."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    """The documents, one of them again under new ids, and made-up rows without text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = docs.filter("n_chars > 600").orderBy("doc_id").first()
    odd = [(9_000_001, text.text, text.lang, text.source, text.n_chars), (9_000_002, None, None, None, None), (9_000_003, "", "en", "web", 0)]
    return docs.union(spark.createDataFrame(odd, docs.schema)).cache()


STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_a_stage_returns_documents(spark, folder, documents, name):
    out = STAGES[name](spark, documents, folder)
    assert out.columns == documents.columns
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in documents.select("doc_id").collect()}
    assert len(ids) > 0.5 * documents.count()
    if name == "near copies":
        assert 9_000_001 not in ids and {9_000_002, 9_000_003} <= set(ids)
    if name == "private data":
        assert len(ids) == documents.count()
    assert STAGES[name](spark, documents.limit(0), folder).count() == 0


def test_the_last_stage_packs_every_document(spark, folder, documents):
    pieces = STAGES["packing"](spark, documents, folder)
    assert pieces.select("doc_id").distinct().count() == documents.count()
