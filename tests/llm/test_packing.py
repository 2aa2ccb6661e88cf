"""Packed sequences hold every token once, without gaps and with little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import packing

tokenizers = pytest.importorskip("tokenizers")
if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

ODD = ["", " ", "a\x1cb c\x85d　e", "don't 'S x<|endoftext|>y <|startoftext|> z", "É ́a", "İstanbul ΣΑΣ 123 ４", "a_b c_ d-- e%%% f.$$$ g_. (h) i)\" j@k l~`^ m{}", "\n\n a\tb\r\n"]


def test_words_tokenized_alone_give_the_ids_of_the_text():
    vocabulary = packing.read_vocabulary()
    whole, by_word = tokenizers.Tokenizer.from_str(vocabulary), packing.WordTokenizer(vocabulary)
    for text in ODD:
        assert list(by_word.encode(text)) == whole.encode(text, add_special_tokens=False).ids


def test_round_trip(documents):
    texts = [*ODD, None, *(f"water level {i} " * (i * i % 97) for i in range(150)), "long text " * 9000]
    vocabulary = packing.read_vocabulary()
    whole = tokenizers.Tokenizer.from_str(vocabulary)
    out = packing.pack_documents(documents(list(enumerate(texts))), vocabulary, sequence_tokens=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = [t for _, part, _ in sorted(pieces[i]) for t in part]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert {n for *_, n in pieces[i]} == {len(ids)}
    padding = total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
        total += end
        padding += 0 if end & (end - 1) == 0 else 512 - end
    assert padding < 0.05 * total


def test_differencing_balances():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 1000, 200).tolist()
    split = packing.difference(lengths, 16)
    assert sorted(i for part in split for i in part) == list(range(200))
    sums = [sum(lengths[i] for i in part) for part in split]
    assert max(sums) - min(sums) < 20
    assert packing.difference([], 3) == [[], [], []]


def test_empty_table(documents):
    assert packing.pack_documents(documents([]), packing.read_vocabulary()).count() == 0
