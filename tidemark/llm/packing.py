"""Packing documents into training sequences of equal length.

Documents are tokenized and cut into windows of the sequence length; what is
left of each is packed by multiway differencing (Karmarkar and Karp): partial
partitions are merged so that the largest sum of one meets the smallest of the
other, until one partition into near-equal sequences remains.

The work is a single pass over the documents: every task packs the documents
it reads, a bounded number at a time, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import share, shared_value
from tidemark.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SEQUENCES_AT_ONCE = 32
MOST_TOKENS_PER_PIECE = 1024
SPARE_TOKENS = 24
WORDS_CACHED = 1_000_000

# Words that a tokenizer takes apart into lower-cased letters and punctuation.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([-.,;:!?\"()\[\]{}#$%&*+/=@\\^_`~]*)")
PLAIN_EXAMPLES = ["Été,", "word", "A.", "No!!", "Straße?", "ab%%%", "É.-&", "a_", "b).", 'c"#$*+/=@\\^`~[]{}(']


def difference(lengths: list[int], parts: int) -> list[list[int]]:
    """Partition pieces into ``parts`` lists with near-equal sums; returns positions in ``lengths``."""
    heap = []
    for i, n in enumerate(lengths):
        sums = [(0, [])] * (parts - 1) + [(n, [i])]
        heap.append((-n, i, sums))
    heapq.heapify(heap)
    ties = len(lengths)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = sorted(((a + b, x + y) for (a, x), (b, y) in zip(one, reversed(other))), key=lambda s: s[0])
        low = merged[0][0]
        # Only differences matter for what is merged next.
        merged = [(s - low, x) for s, x in merged]
        heapq.heappush(heap, (-merged[-1][0], ties, merged))
        ties += 1
    return [items for _, items in heap[0][2]] if heap else [[] for _ in range(parts)]


class Packer:
    """Packs one task's documents; ``add`` and ``finish`` yield placed pieces."""

    def __init__(self, first_id: int, capacity: int):
        self.next_id, self.capacity = first_id, capacity
        self.open: list[tuple] = []  # (document, start, length)
        self.tokens = 0

    def add(self, document, length: int) -> Iterator[tuple]:
        """Full windows are placed at once; the rest waits for others to be packed with."""
        start = 0
        while length - start >= self.capacity:
            yield from self._place([(document, start, self.capacity)])
            start += self.capacity
        budget = SEQUENCES_AT_ONCE * (self.capacity - min(SPARE_TOKENS, self.capacity // 8))
        while start < length:
            piece = min(length - start, max(1, self.capacity // 4, min(MOST_TOKENS_PER_PIECE, self.capacity)),
                        budget - self.tokens)
            self.open.append((document, start, piece))
            self.tokens += piece
            start += piece
            if self.tokens == budget:
                yield from self._pack(SEQUENCES_AT_ONCE)

    def finish(self) -> Iterator[tuple]:
        """Pack what is left: whole sequences first, then lengths that are powers of two.

        Sequences of such lengths need no padding.
        """
        size = 1 << (self.capacity.bit_length() - 1)
        while self.tokens:
            while size > self.tokens:
                size >>= 1
            taken, room = [], size
            while room:
                document, start, length = self.open.pop()
                use = min(room, length)
                if use < length:
                    self.open.append((document, start + use, length - use))
                taken.append((document, start, use))
                room -= use
            self.tokens -= size
            yield from self._place(taken)

    def _pack(self, parts: int) -> Iterator[tuple]:
        lengths = [length for _, _, length in self.open]
        while True:
            split = difference(lengths, parts)
            if all(sum(lengths[i] for i in items) <= self.capacity for items in split):
                break
            parts += 1
        for items in split:
            yield from self._place([self.open[i] for i in sorted(items)])
        self.open, self.tokens = [], 0

    def _place(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for document, start, length in pieces:
            yield document, start, length, self.next_id, offset
            offset += length
        self.next_id += bool(pieces)


class WordTokenizer:
    """Token ids of texts by a vocabulary that never joins words across blanks.

    Each distinct word is tokenized once; a text is then put together from
    its words.  The cache is emptied when it holds ``WORDS_CACHED`` words.
    Plain words go straight to the vocabulary's model, past the slow general
    normalization, if the tokenizer treats the examples that way.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._empty()
        self.plain = all(self._plain_ids(*PLAIN_WORD.fullmatch(w).groups())
                         == self.tokenizer.encode(w, add_special_tokens=False).ids for w in PLAIN_EXAMPLES)

    def _empty(self) -> None:
        self.codes: dict[str, int] = {"": 0}
        self.parts: dict[str, list[int]] = {"": []}
        self.starts, self.lengths, self.ids = array("q", [0]), array("q", [0]), array("I")

    def _part_ids(self, part: str) -> list[int]:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part if part.isascii() else self.spell(part)[0][0]
            ids = self.parts[part] = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        return ids

    def _plain_ids(self, letters: str, marks: str) -> list[int]:
        return self._part_ids(letters.lower()) + self._part_ids(marks)

    def _learn(self, word: str) -> int:
        plain = self.plain and PLAIN_WORD.fullmatch(word)
        ids = self._plain_ids(*plain.groups()) if plain else self.tokenizer.encode(word, add_special_tokens=False).ids
        code = self.codes[word] = len(self.starts)
        self.starts.append(len(self.ids))
        self.lengths.append(len(ids))
        self.ids.extend(ids)
        return code

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        if len(self.codes) > WORDS_CACHED:
            self._empty()
        codes = list(map(self.codes.get, words))
        if None in codes:
            for i, code in enumerate(codes):
                if code is None:
                    known = self.codes.get(words[i])
                    codes[i] = self._learn(words[i]) if known is None else known
        codes = np.array(codes, np.int64)
        lengths = np.frombuffer(self.lengths, np.int64)[codes]
        starts = np.frombuffer(self.starts, np.int64)[codes]
        ends = np.cumsum(lengths)
        if not ends[-1]:
            return np.zeros(0, np.uint32)
        return np.frombuffer(self.ids, np.uint32)[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class Vocabulary:
    """A tokenizer file to broadcast; tasks that follow each other in a worker share its tokenizer and word cache."""

    def __init__(self, text: str):
        self.text, self.words = text, None

    def tokenizer(self) -> WordTokenizer:
        if self.words is None:
            self.words = WordTokenizer(self.text)
        return self.words


def pack_documents(docs: DataFrame, vocabulary: str, *, doc_id: str = "doc_id", text: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT,
                   with_ids: bool = True) -> DataFrame:
    """Place the tokens of all documents in sequences of at most ``sequence_tokens``.

    ``vocabulary`` is the text of a tokenizer file.  A document is its token
    ids and ``end_id``.  Returns one row per piece: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset`` and, unless ``with_ids`` is
    false, the ``ids``.  Every token lies in one piece, and the pieces of a
    sequence follow each other without gaps.

    Null and empty texts are documents of one token.  Rows that repeat an id
    are packed as documents of their own.  Null ids are kept.
    """
    shared = share(docs.sparkSession, Vocabulary(vocabulary))
    id_type = docs.select(doc_id).schema[0].dataType
    schema = f"doc_id {id_type.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    if with_ids:
        schema += ", ids array<int>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_value(shared).tokenizer()
        packer = Packer(TaskContext.get().partitionId() << 33, sequence_tokens)
        rows: list[tuple] = []

        def keep(pieces) -> None:
            for (name, ids, total), start, length, sequence, offset in pieces:
                part = ids[start:start + length]
                row = (name, start, length, zlib.crc32(part.astype("<u4").tobytes()), total, sequence, offset)
                rows.append((*row, part.astype(np.int32)) if with_ids else row)

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[] for _ in names]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"][:7 + with_ids]
        types = [None, *[pa.int64()] * 6, pa.list_(pa.int32())]
        for given in batches:
            types[0] = given.schema.field(0).type
            for name, value in zip(given.column(0), given.column(1)):
                ids = np.append(tokenizer.encode(value.as_py() or ""), np.uint32(end_id))
                keep(packer.add((name.as_py(), ids, len(ids)), len(ids)))
                if len(rows) >= 2000:
                    yield batch()
        if types[0] is not None:
            keep(packer.finish())
            yield batch()

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences, without the token ids themselves."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir), with_ids=False)


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file, from the given folder or the one that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()
