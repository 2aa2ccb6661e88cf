"""Quality and language: held-out accuracy on stored documents, and odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, quality
from tidemark.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_held_out_quality(spark, stored):
    scored = quality.document_quality(spark, stored)
    labels = read_table(spark, stored, "labels")
    rows = scored.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 0


def test_quality_by_wording_alone(documents):
    """Both kinds have the same shape and differ only in some of their words, which are made up for this test."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(300)]
    own = {0: words[:40], 1: words[40:80]}
    rows = [(i, " ".join(rng.choice(own[i % 2] if rng.random() < 0.2 else words[80:]) for _ in range(100)) + ".") for i in range(400)]
    docs = documents(rows)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).where(quality.is_held_out(F.col("doc_id"))).collect()
    assert sum((r.quality_score >= 0.5) == r.doc_id % 2 for r in scored) >= 0.95 * len(scored) > 50


def test_held_out_languages(spark, stored):
    found = language.document_languages(spark, stored)
    rows = found.where("held_out").join(read_table(spark, stored, "documents"), "doc_id").where("lang is not null").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows) > 0


def test_quality_of_odd_rows(spark, documents, clashing):
    docs = clashing(documents([(i, t) for i, t in enumerate(["plain words here", None, "", " ", "|", "a" * 200_000])] + [(None, "x"), (1, "x")]))
    labels = spark.createDataFrame([(0, 1), (4, 0), (None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    out = quality.score_quality(docs, model)
    assert out.columns == [c for c in docs.columns] + ["quality_score"] and out.count() == 8
    scores = [r[-1] for r in out.collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[1] == scores[2] == 0
    empty = quality.fit_quality(documents([]), labels)
    assert {r[-1] for r in quality.score_quality(docs, empty).collect()} == {0.0}


def test_language_of_odd_rows(documents):
    rows = [(0, "the cat sat on the mat and the dog", "en", "a"), (1, "le chat est sur la table et le chien", "fr", "a"),
            (3, "sans langue", None, "a"), (4, None, "en", "a"), (5, "123 !?", "en", "a"), (6, "the dog and the cat", "en", "a"),
            (7, "中文", "en", "a"), (None, "le chien et la table", None, None)]
    docs = documents(rows)
    model = language.fit_languages(language.sample_languages(docs))
    out = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert out[4].lang_pred == out[5].lang_pred == "und" and out[4].score == 0
    assert out[6].lang_pred == "en" and out[None].lang_pred == "fr" and out[7].lang_pred in ("en", "fr")
    assert {r.lang_pred for r in language.identify_languages(docs, language.fit_languages({})).collect()} == {"und"}


def test_phrases_follow_the_longest_match():
    model = language.fit_languages({"x": ["abcab "]})
    assert model.phrases([model.read(t) for t in ("abcab", "cabc", "aaa", "zz")]).ravel().tolist() == [1, 2, 3, 3]


def test_languages_with_many_letters_and_long_texts():
    rng = random.Random(6)
    scripts = {"one": range(0x4E00, 0x4E00 + 400), "two": range(0x5600, 0x5600 + 400)}
    write = lambda script, size: "".join(chr(rng.choice(script)) for _ in range(size))
    model = language.fit_languages({name: [write(script, 60_000)] for name, script in scripts.items()}, most_chars=20_000)
    assert all(len(table) <= 2 * 4 * 20_000 * model.width for table in model.tables)
    for name, script in scripts.items():
        names, scores = model.predict([write(script, 200)])
        assert names == [name] and scores[0] > 0.6
