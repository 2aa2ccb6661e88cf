"""Whole documents in few sequences: every token once, no document cut that fits, all capacities kept."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidemark.llm import vector_packing
from tidemark.llm.vector_packing import BestFitPacker, Capacities

tokenizers = pytest.importorskip("tokenizers")


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_all_capacities_hold(rule):
    rng = random.Random(3)
    capacities = Capacities(tokens=100, documents=5, attention=6000, rule=rule)
    packer = BestFitPacker(capacities)
    lengths = [rng.choice([1, 2, 3, 20, 40, 60, capacities.longest_piece]) for _ in range(9000)]
    sequences = [s for i, n in enumerate(lengths) for s in packer.add(n, (i, n))] + list(packer.finish())
    assert sorted(i for s in sequences for i, _ in s) == list(range(len(lengths)))
    for sequence in sequences:
        sizes = [n for _, n in sequence]
        assert sum(sizes) <= 100 and len(sizes) <= 5 and sum(n * n for n in sizes) <= 6000
    with pytest.raises(ValueError):
        Capacities(rule="first")


def test_pieces_that_fill_sequences_exactly_leave_no_room():
    packer = BestFitPacker(Capacities(tokens=100))
    lengths = [1, 99, 50, 50, 30, 30, 40, 100, 75, 20, 5]
    sequences = [s for n in lengths for s in packer.add(n, (n,))] + list(packer.finish())
    assert sorted(sum(n for n, in s) for s in sequences) == [100] * 5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_round_trip(documents, clashing):
    vocabulary = vector_packing.read_vocabulary()
    whole = tokenizers.Tokenizer.from_str(vocabulary)
    rng = random.Random(4)
    texts = ["", None, " \n", *("water level " * rng.randrange(150) for _ in range(400)), "a very long text " * 3000]
    rows = [*enumerate(texts), (7, "the same id again"), (None, "no id")]
    docs = clashing(documents(rows)).repartition(6)
    out = vector_packing.pack_whole_documents(docs, vocabulary, capacities=Capacities(tokens=512)).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = [(k, s, ids[s:s + 512]) for k, s in enumerate(range(0, len(ids), 512))]
        assert all(p in found[i] for p in pieces)
    assert sum(map(len, found.values())) == sum(-(-(len(whole.encode(t or "", add_special_tokens=False).ids) + 1) // 512) for _, t in rows)
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 512
    # What the six partitions left unfilled was packed together.
    assert len(sequences) <= 1.02 * sum(r.length for r in out) / 512 + 1


def test_empty_table(documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    assert vector_packing.pack_whole_documents(documents([]), vector_packing.read_vocabulary()).count() == 0
