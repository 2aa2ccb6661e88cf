"""Removed passages, compared with a table of all windows."""

import hashlib
import random

from tidemark.llm import repeated_passages


def test_matches_all_windows(documents):
    rng = random.Random(1)
    passage = [f"p{i}" for i in range(60)]
    rows = [(0, None), (1, ""), (2, " a  b\n"), (3, "x " * 40), (40, "x " * 40), (41, " ".join(passage[:13])), (41, " ".join(passage[:12]))]
    for i in range(4, 40):
        words = [f"w{rng.randrange(30)}" for _ in range(rng.randrange(5, 120))]
        cut = rng.randrange(48)
        words[rng.randrange(5):0] = passage[cut:cut + rng.randrange(11, 40)]
        rows.append((i, "\t".join(words)))
    rows += [(50, rows[-1][1]), (None, rows[-1][1])]
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for j in range(len(words) - 12):
            if i is not None:
                first[tuple(words[j:j + 13])] = min(i, first.get(tuple(words[j:j + 13]), i))
    expected = []
    for i, text in rows:
        words = (text or "").split()
        gone = {k for j in range(len(words) - 12) if i is not None and first[tuple(words[j:j + 13])] < i for k in range(j, j + 13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((str(i), len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    out = repeated_passages.remove_repeated_passages(documents(rows)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in out) == sorted(expected)
    assert sum(e[2] > 0 for e in expected) > 10


def test_empty_table(documents):
    assert repeated_passages.remove_repeated_passages(documents([])).count() == 0
