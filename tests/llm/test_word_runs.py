"""Runs of words, compared with a search over all periods."""

import random

import numpy as np
import pytest

from tidemark.llm import text_bytes, word_runs


def all_runs(words, repeats, least_words):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least_words, repeats * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_words(rng):
    words = []
    while len(words) < rng.randrange(150):
        passage = [f"w{rng.randrange(rng.choice([1, 2, 4, 50]))}" for _ in range(rng.randrange(1, 14))]
        words += (passage * 8)[:rng.choice([len(passage), rng.randrange(2 * len(passage), 8 * len(passage))])]
    return words


@pytest.mark.parametrize("repeats, least_words", [(4, 6), (2, 1), (3, 10)])
def test_matches_search_over_all_periods(documents, clashing, repeats, least_words):
    rng = random.Random(repeats)
    texts = [None, "", " \n", "a " * 5, "b\t" * 6, "a b " * 3, "a b " * 4, *(" ".join(made_up_words(rng)) for _ in range(300))]
    long = " ".join(f"u{i % 700}" for i in range(30_000))
    rows = [*enumerate(texts), (-1, long), (3, "c " * 9), (None, "d " * 9)]
    out = word_runs.collapse_runs(clashing(documents(rows)), repeats=repeats, least_words=least_words).collect()
    found = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in out), key=str)
    expected = []
    for i, text in rows:
        words = (text or "").split()
        runs = [(0, 30_000, 700)] if i == -1 else all_runs(words, repeats, least_words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert found == sorted(expected, key=str)


def test_summary(documents):
    out = word_runs.summarize_runs(word_runs.collapse_runs(documents([(1, "x a b a b a b a b y y y y y y"), (2, "x"), (3, None)])))
    first, second, third = out.orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 1, 8, 2, 4000)
    assert (second.n_runs, second.start, second.length) == (0, None, None)
    assert second.runs_sha256 == third.runs_sha256 == third.collapsed_sha256 != second.collapsed_sha256
    assert word_runs.summarize_runs(word_runs.collapse_runs(documents([]))).count() == 0


def test_words_of_long_texts_are_found_in_pieces(monkeypatch):
    text = ("ab  c\n" * 40 + "x" * 90 + " end").encode()
    data, offsets = np.frombuffer(text * 2, np.uint8), np.array([0, len(text), 2 * len(text)])
    whole = text_bytes.WordHasher().words(data, offsets)
    monkeypatch.setattr(text_bytes, "CHUNK_BYTES", 16)
    cut = text_bytes.WordHasher().words(data, offsets)
    for one, other in zip(vars(whole).values(), vars(cut).values()):
        assert np.array_equal(one, other)
    assert len(whole.starts) == 2 * 82
