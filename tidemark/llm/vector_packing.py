"""Packing whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut.  A sequence has room for a
number of tokens and of documents, and for a cost of attention, which grows
with the square of each document's length.  Pieces are placed longest first
(vector best fit): of all open sequences that can take a piece in every
respect, the one that suits it best by a weighted sum over the three
capacities gets it.

Every task packs the documents it reads, a bounded number of tokens at a
time.  Sequences that a task leaves unfilled are taken apart and packed again
together with those of other tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.packing import Vocabulary, read_vocabulary
from tidemark.llm.shared import share, shared_value
from tidemark.llm.storage import store
from tidemark.sources.tables import read_table

END_OF_DOCUMENT = 1
SORTED_SEQUENCES = 256
MOST_OPEN = 256
ROWS_PER_BATCH = 2000
REPACKED_TOKENS = 1 << 24
REPACKED_ID = 1 << 62


@dataclass(frozen=True)
class Capacities:
    """What one sequence can hold, and how much each kind of room counts in the choice of a sequence.

    ``attention`` limits the sum of squared piece lengths; unset, it allows a
    sequence filled by one document.  ``rule`` is ``norm`` (the sequence left
    with the smallest weighted square norm of free room) or ``dot`` (the one
    whose free room has the largest weighted dot product with the piece).
    """

    tokens: int = 4096
    documents: int = 1024
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: str = "norm"

    def __post_init__(self):
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule}")
        if min(self.tokens, self.documents, self.most_attention) < 1:
            raise ValueError("capacities must be positive")

    @property
    def most_attention(self) -> int:
        return self.tokens ** 2 if self.attention is None else self.attention

    @property
    def longest_piece(self) -> int:
        """Tokens of the longest piece that fits an empty sequence."""
        return min(self.tokens, int(self.most_attention ** 0.5))


class BestFitPacker:
    """Places pieces, given as rows, in sequences; finished sequences come back as lists of rows."""

    def __init__(self, capacities: Capacities):
        self.capacities = capacities
        self.full = (capacities.tokens, capacities.documents, capacities.most_attention)
        # Room is counted in whole numbers and weighed as a share of the capacity.
        self.scale = [w / c ** 2 for w, c in zip(capacities.weights, self.full)]
        self.room = np.zeros((3, 2 * MOST_OPEN), np.int64)
        self.held: list[list] = []
        self.waiting: list[tuple[int, int, tuple]] = []
        self.waiting_tokens = 0

    def add(self, length: int, row: tuple) -> Iterator[list]:
        if length == self.capacities.tokens:
            yield [row]
            return
        self.waiting.append((-length, len(self.waiting), row))
        self.waiting_tokens += length
        if self.waiting_tokens >= SORTED_SEQUENCES * self.capacities.tokens:
            self._place_waiting()
            yield from self._close(MOST_OPEN)

    def finish(self) -> Iterator[list]:
        self._place_waiting()
        yield from self._close(0)

    def _place_waiting(self) -> None:
        self.waiting.sort()
        for shortness, _, row in self.waiting:
            self._place(-shortness, row)
        self.waiting, self.waiting_tokens = [], 0

    def _choose(self, need: tuple[int, int, int]) -> int | None:
        room = self.room[:, :len(self.held)]
        fits = np.flatnonzero((room[0] >= need[0]) & (room[1] >= need[1]) & (room[2] >= need[2]))
        if not len(fits):
            return None
        room = room[:, fits]
        if self.capacities.rule == "dot":
            return int(fits[np.argmax(sum(s * n * r for s, n, r in zip(self.scale, need, room)))])
        return int(fits[np.argmin(sum(s * (r - n).astype(float) ** 2 for s, n, r in zip(self.scale, need, room)))])

    def _place(self, length: int, row: tuple) -> None:
        need = (length, 1, length * length)
        chosen = self._choose(need)
        if chosen is None:
            chosen = len(self.held)
            self.held.append([])
            if chosen == self.room.shape[1]:
                self.room = np.concatenate([self.room, np.zeros_like(self.room)], axis=1)
            self.room[:, chosen] = self.full
        self.held[chosen].append(row)
        self.room[:, chosen] -= need

    def _close(self, keep: int) -> Iterator[list]:
        """Finish the fullest sequences until ``keep`` are open."""
        emptiest = np.argsort(-self.room[0, :len(self.held)], kind="stable")
        stay = [i for i in emptiest[:keep] if self.room[0, i] and self.room[1, i]]
        staying = set(stay)
        for i in emptiest:
            if i not in staying:
                yield self.held[i]
        self.room[:, :len(stay)] = self.room[:, stay]
        self.held = [self.held[i] for i in stay]


def _pack_rows(pieces: Iterator[tuple[int, tuple]], capacities: Capacities, first_id: int,
               least_filled: float) -> Iterator[tuple]:
    """Rows with their sequence id and offset; sequences filled less than ``least_filled`` have none yet."""
    packer, number = BestFitPacker(capacities), first_id

    def numbered(sequences: Iterator[list]) -> Iterator[tuple]:
        nonlocal number
        for rows in sequences:
            if sum(r[3] for r in rows) < least_filled * capacities.tokens:
                yield from ((*r, None, None) for r in rows)
                continue
            offset = 0
            for r in rows:
                yield (*r, number, offset)
                offset += r[3]
            number += 1

    for length, row in pieces:
        yield from numbered(packer.add(length, row))
    yield from numbered(packer.finish())


def _batches(rows: Iterator[tuple], fields: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [[]] * len(fields)
        made = pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])
        held.clear()
        return made

    for row in rows:
        held.append(row)
        if len(held) >= ROWS_PER_BATCH:
            yield batch()
    yield batch()


def pack_whole_documents(docs: DataFrame, vocabulary: str, *, doc_id: str = "doc_id", text: str = "text",
                         capacities: Capacities = Capacities(), end_id: int = END_OF_DOCUMENT,
                         with_ids: bool = True) -> DataFrame:
    """Place all documents in sequences within ``capacities``.

    ``vocabulary`` is the text of a tokenizer file.  A document is its token
    ids and ``end_id``.  Returns one row per piece: ``doc_id, piece, start,
    length, ids_crc32, sequence_id, offset`` and, unless ``with_ids`` is
    false, the ``ids``.  A document that fits a sequence is one piece; longer
    ones are cut into pieces that fill one, and a rest.  The pieces of a
    sequence follow each other without gaps.

    Null and empty texts are documents of one token.  Rows that repeat an id,
    or have none, are documents of their own.
    """
    shared = share(docs.sparkSession, Vocabulary(vocabulary))
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    numbers = [("piece", "int", pa.int32()), ("start", "long", pa.int64()), ("length", "long", pa.int64()),
               ("ids_crc32", "long", pa.int64()), *[("ids", "array<int>", pa.list_(pa.int32()))][:with_ids],
               ("sequence_id", "long", pa.int64()), ("offset", "long", pa.int64())]
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} {kind}" for name, kind, _ in numbers)
    longest = capacities.longest_piece

    def pieces(tokenizer, batches: list[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(value.as_py() or ""), np.uint32(end_id))
                for piece, start in enumerate(range(0, len(ids), longest)):
                    part = ids[start:start + longest]
                    row = (name, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()))
                    yield len(part), (*row, part.astype(np.int32)) if with_ids else row

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            fields = [("doc_id", first.schema.field(0).type), *[(name, kind) for name, _, kind in numbers]]
            given = pieces(shared_value(shared).tokenizer(), (b for part in ([first], batches) for b in part))
            yield from _batches(_pack_rows(given, capacities, TaskContext.get().partitionId() << 33, 0.995), fields)

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            given = ((row[3], row) for part in ([first], batches) for b in part
                     for row in zip(*[c.to_pylist() for c in b.columns[:-2]]))
            first_id = REPACKED_ID + (TaskContext.get().partitionId() << 33)
            yield from _batches(_pack_rows(given, capacities, first_id, 0), list(zip(first.schema.names, first.schema.types)))

    packed = store(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(pack, schema), "packed")
    unfilled = packed.where("sequence_id is null")
    tokens = unfilled.agg(F.sum("length")).first()[0] or 0
    # Reading the stored rows again gives the same partitions, so a task that is run again repeats its sequences.
    repacked = unfilled.coalesce(1 + tokens // REPACKED_TOKENS).mapInArrow(repack, schema)
    return packed.where("sequence_id is not null").unionByName(repacked)


def whole_document_sequences(spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed whole, without the token ids themselves."""
    return pack_whole_documents(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_dir), with_ids=False)
