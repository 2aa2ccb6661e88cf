"""Near copies, compared with all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 3:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 3]) for i in range(len(words) - 2))


def components(sets):
    """Smallest id reachable by links of at least 90 percent, from all pairs."""
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, one in sets.items():
        for j, other in sets.items():
            if i < j and one and 100 * len(one & other) >= 90 * len(one | other):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("small", [False, True])
def test_matches_all_pairs(documents, monkeypatch, small):
    if small:  # large groups are cut, and few of their documents are centres
        monkeypatch.setattr(near_copies, "TEXTS_AT_ONCE", near_copies.BlockSize(8, 1500))
        monkeypatch.setattr(near_copies, "SKETCHES_AT_ONCE", near_copies.BlockSize(6, 2000))
        monkeypatch.setattr(near_copies, "CENTRES", 1)
    rng = random.Random(5)
    texts = [None, "", " ", "one", "One", "one two", "one two three", "a a a a", "A a a a a a"]
    for size in (9, 10, 11, 20, 60, 200):
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, size // 40) + 1)):
                copy[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy[rng.randrange(2):]))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    sets = {i: shingles(t) for i, t in rows}
    expected = components(sets)
    out = near_copies.find_near_copies(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert len(set(expected.values())) < len(expected) - 20


def test_common_phrases_do_not_join_unrelated_texts(documents, monkeypatch):
    sizes = {}
    blocks = near_copies.link_blocks

    def counted(rows, links):
        sizes["largest"] = max(sizes.get("largest", 0), *[r["count"] for r in rows.groupBy("block").count().collect()], 0)
        return blocks(rows, links)
    monkeypatch.setattr(near_copies, "link_blocks", counted)
    rng = random.Random(8)
    phrases = [" ".join(f"p{k}x{i}" for i in range(12)) for k in range(5)]
    largest = []
    for count in (300, 1500):
        sizes.clear()
        rows = [(i, " ".join([*(f"w{rng.randrange(10**6)}" for _ in range(60)), *rng.sample(phrases, 3)])) for i in range(count)]
        out = near_copies.find_near_copies(documents(rows), words_per_gram=5, percent=80)
        assert out.where("doc_id != component_id").isEmpty()
        largest.append(sizes["largest"])
    assert max(largest) <= 10


def test_one_of_each_group_stays(documents, clashing):
    text = " ".join(f"w{i}" for i in range(100))
    docs = clashing(documents([(4, text), (2, text + " end"), (9, "other words here"), (None, text), (9, "second text of nine")]))
    out = near_copies.drop_near_copies(docs)
    assert out.columns == docs.columns
    assert sorted(str(r.doc_id) for r in out.collect()) == ["2", "9", "9", "None"]
    assert near_copies.drop_near_copies(documents([])).count() == 0


def test_common_grams_are_counted_in_all_documents(documents):
    texts = [f"only{i} in{i} one{i}" for i in range(5000)] + ["shared by ten"] * 10 + ["shared by nine"] * 9
    docs = documents([(i, text) for i, text in enumerate(texts)]).select(F.col("doc_id").alias("id"), "text").repartition(3)
    common = near_copies.common_places(near_copies.sketch_sets(docs, 3).where("part is not null").select("part", "having"), 10)
    place = near_copies.gram_places(next(near_copies.gram_sets(pa.array(["shared by ten"]), 3)))
    assert np.flatnonzero(common).tolist() == place.tolist()
