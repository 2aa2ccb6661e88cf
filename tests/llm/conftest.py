"""Hand-written document tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds a table from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows; the texts are made up."""
    def build(rows):
        full = [(r[0], r[1], *(r[2:] or ("en", "a")), len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build


@pytest.fixture()
def clashing(spark):
    """Adds columns whose names operators might use for themselves."""
    def add(docs):
        from pyspark.sql import functions as F
        for name in ("digest", "row", "id", "keep_id", "size", "quality_score", "key", "first", "own_id", "copy"):
            docs = docs.withColumn(name, F.lit(name))
        return docs
    return add
