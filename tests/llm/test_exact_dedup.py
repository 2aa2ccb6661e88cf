"""Exact deduplication, within one delivery and against earlier ones."""

import hashlib

from tidemark.llm import exact_dedup

ROWS = [(1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, "a "), (7, "A"), (7, "A"), (None, "n"), (8, "é" * 50_000)]


def test_largest_id_stays(spark, documents):
    out = exact_dedup.find_copies(documents(ROWS), exact_dedup.new_index(spark)).collect()
    assert len(out) == len(ROWS)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in out if r.doc_id != 7}
    assert got == {1: (3, 2, False), 3: (3, 2, True), 2: (2, 1, True), 4: (5, 2, False), 5: (5, 2, True),
                   6: (6, 1, True), None: (None, 1, True), 8: (8, 1, True)}
    assert sorted(r.kept for r in out if r.doc_id == 7) == [False, True]
    assert {r.text_sha256 for r in out if r.doc_id in (4, 5)} == {hashlib.sha256(b"").hexdigest()}


def test_later_delivery_is_compared_with_the_index(spark, documents):
    index = exact_dedup.new_index(spark)
    exact_dedup.find_copies(documents([(1, "a"), (2, "b")]), index).collect()
    out = exact_dedup.find_copies(documents([(3, "a"), (4, "c"), (5, "c")]), index).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in out} == {3: (1, False), 4: (5, False), 5: (5, True)}
    assert index.read().count() == 3


def test_drop_copies_keeps_all_columns(spark, documents, clashing):
    docs = clashing(documents(ROWS))
    out = exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in out.collect()) == [0, 2, 3, 5, 6, 7, 8]
    assert exact_dedup.drop_copies(documents([]), exact_dedup.new_index(spark)).count() == 0
