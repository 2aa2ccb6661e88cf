"""License notices, compared with a plain search."""

import re

from tidemark.llm import licenses

TEXTS = [
    "Licensed under CC BY-NC 4.0.", "ALL RIGHTS RESERVED. all rights, reserved", "general public\nlicense general public license",
    "cc cc by by", None, "", "by", "the the the of the", "çc by", "Permission is hereby GRANTED, free of charge, to any person who is obtaining a copy of this software!",
    "Released under the MIT License.", "general license public", "İ cc by", "x " * 5000 + "cc by",
]


def places(words):
    found = [(i, label) for phrase, label in licenses.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return sorted(i for i, _ in found), ",".join(sorted({label for _, label in found}))


def test_matches_a_plain_search(documents):
    out = {r.doc_id: r for r in licenses.scan_licenses(documents([*enumerate(TEXTS), (0, "cc by"), (2, TEXTS[2])])).collect() if r.doc_id > 2}
    for i, text in list(enumerate(TEXTS))[3:]:
        words = re.findall(licenses.WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        at, labels = places(words)
        r = out[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(at), labels)
        assert (r.first_word, r.last_word) == ((at[0], at[-1]) if at else (None, None))
        assert set(filter(None, labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert out[9].labels == "mit" and out[10].labels == "mit" and out[7].labels == ""


def test_repeated_rows_are_scanned_alone(documents):
    out = licenses.scan_licenses(documents([(1, "cc by cc by"), (1, "cc by cc by"), (1, "gpl")])).collect()
    assert sorted(r.n_base for r in out) == [0, 2, 2]
    assert licenses.scan_licenses(documents([])).count() == 0


def test_one_added_word_at_every_place(documents):
    notices = [(notice.split(), label) for notice, label in licenses.NOTICES]
    rows = [(" ".join([*words[:at], "completely", *words[at:]]), label) for words, label in notices for at in range(len(words) + 1)]
    out = {r.doc_id: r for r in licenses.scan_licenses(documents([(i, text) for i, (text, _) in enumerate(rows)])).collect()}
    assert [text for i, (text, label) in enumerate(rows) if label not in out[i].labels.split(",")] == []
