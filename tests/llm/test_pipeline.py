"""The corpus pipeline from documents to packed sequences."""

import os

import pytest

import corpus_pipeline
from tidemark.sources.tables import read_table


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_the_columns_of_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.store(stage(spark, docs, small_dir), "stage")
        counts.append(docs.count())
        assert docs.columns == columns or name == "pack"
    assert counts[0] > counts[1] > 0 and counts[1] >= counts[2] >= counts[3] > 0
    assert docs.agg({"length": "sum"}).first()[0] > 0


def test_near_copies_share_most_passages_of_five_words(spark, documents):
    words = [f"w{i}" for i in range(200)]
    copy = [*words[:90], *(f"x{i}" for i in range(12)), *words[102:]]  # 180 of 212 passages are shared: 0.85
    far = [w if i % 20 else "v" for i, w in enumerate(words)]  # less than 0.7
    docs = documents([(1, " ".join(words)), (2, " ".join(copy)), (3, " ".join(far))])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
