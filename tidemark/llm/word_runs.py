"""Passages that repeat themselves: words that go round in a loop.

A run is a stretch of words with a period: words that far apart are identical,
the period is the smallest such distance, it recurs often enough, and no
neighbouring word would continue it.

Runs are found on a grammar of the words (Re-Pair).  Each round turns pairs of
neighbouring symbols into new symbols, the most frequent pairs first, until a
stretch is one symbol.  The lowest symbol that holds a whole run crosses it
with the boundary between its two halves.  So only runs across that boundary
are searched, once for each distinct symbol, and copied to all places where the
symbol was formed.  What other symbols saw of a run lies inside it and is merged.

All texts of a batch share the rounds.  Words and pairs that a text holds too
rarely to be part of a run cut it into stretches first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import BASE, WordHasher, mix, text_chunks

REPEATS = 4
LEAST_WORDS = 6


@dataclass
class Runs:
    """Runs as word positions ``start`` to ``end`` (not included) with their ``period``."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, rows: np.ndarray) -> Runs:
        return Runs(self.start[rows], self.end[rows], self.period[rows])

    @staticmethod
    def join(parts: list[Runs]) -> Runs:
        none = np.zeros(0, np.int64)
        return Runs(*[np.concatenate([none, *(getattr(p, c) for p in parts)]) for c in ("start", "end", "period")])

    def maximal(self) -> Runs:
        """Without runs inside another of the same period, and with only the smallest period of each stretch."""
        by_period = self.take(np.lexsort((-self.end, self.start, self.period)))
        # A larger period starts again above all ends of the smaller ones.
        lift = (by_period.period - by_period.period.min(initial=0)) * (self.end.max(initial=0) + 1)
        reached = np.maximum.accumulate(np.append(-1, by_period.end + lift))[:-1]
        whole = by_period.take(np.flatnonzero(by_period.end + lift > reached))
        whole = whole.take(np.lexsort((whole.period, whole.end, whole.start)))
        new = np.ones(len(whole.start), bool)
        new[1:] = (np.diff(whole.start) != 0) | (np.diff(whole.end) != 0)
        return whole.take(np.flatnonzero(new))


class Passages:
    """Compares passages of a word sequence by running sums of the words' hashes."""

    def __init__(self, words: np.ndarray):
        self.powers = np.full(len(words) + 1, BASE, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words) * self.powers[:-1], out=self.sums[1:])

    def equal(self, start: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``start`` on are those ``distance`` words later."""
        later = start + distance
        return ((self.sums[start + length] - self.sums[start]) * self.powers[distance]
                == self.sums[later + length] - self.sums[later])

    def extend(self, runs: Runs, first: np.ndarray, last: np.ndarray) -> Runs:
        """Lengthen runs as far as their periods hold between ``first`` and ``last`` (not included)."""
        start, end, period = runs.start.copy(), runs.end.copy(), runs.period
        step = 1 << int((last - first).max(initial=1)).bit_length()
        while step:
            rows = np.flatnonzero(end + step <= last)
            rows = rows[self.equal(end[rows] - period[rows], period[rows], np.full(len(rows), step))]
            end[rows] += step
            rows = np.flatnonzero(start - step >= first)
            rows = rows[self.equal(start[rows] - step, period[rows], np.full(len(rows), step))]
            start[rows] -= step
            step >>= 1
        return Runs(start, end, period)


def runs_across(passages: Passages, first: np.ndarray, middle: np.ndarray, last: np.ndarray,
                repeats: int, least_words: int) -> tuple[np.ndarray, Runs]:
    """Runs that lie between ``first`` and ``last`` and cross ``middle``; also the row that each belongs to."""
    longest = np.where(last - first >= least_words, (last - first) // repeats, 0)
    row = np.repeat(np.arange(len(first)), longest)
    period = np.arange(1, len(row) + 1) - np.repeat(np.cumsum(longest) - longest, longest)
    # A run of four periods has two of them on one side of the middle; for fewer repeats one period is compared.
    beside = period * (repeats // 2)
    found = []
    for start in (middle[row], middle[row] - beside):
        inside = np.flatnonzero((start >= first[row]) & (start + beside <= last[row]))
        inside = inside[passages.equal(start[inside], period[inside], beside[inside] - period[inside])]
        found.append((row[inside], Runs(start[inside], start[inside] + beside[inside], period[inside])))
    row, runs = np.concatenate([r for r, _ in found]), Runs.join([r for _, r in found])
    runs = passages.extend(runs, first[row], last[row])
    long = np.flatnonzero(runs.end - runs.start >= np.maximum(least_words, repeats * runs.period))
    row, runs = row[long], runs.take(long)
    order = np.lexsort((runs.period, runs.end, runs.start, row))
    row, runs = row[order], runs.take(order)
    new = np.ones(len(row), bool)
    new[1:] = (np.diff(row) != 0) | (np.diff(runs.start) != 0) | (np.diff(runs.end) != 0)
    return row[new], runs.take(np.flatnonzero(new))


def chosen_pairs(pairs: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs to replace in one round: those more frequent than the pairs that overlap them.

    Returns their positions, the distinct pair of each, and one position for
    each distinct pair.  Equal pairs in a row overlap; every other one counts.
    """
    places = np.flatnonzero(linked)
    distinct, kind, count = np.unique(pairs[places], return_inverse=True, return_counts=True)
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((distinct, count))] = np.arange(1, len(distinct) + 1)
    ranks = np.zeros(len(pairs) + 2, np.int64)  # 0: no pair, lower than all
    ranks[places + 1] = rank[kind]
    change = np.flatnonzero(np.diff(ranks, prepend=-1))
    block = np.zeros(len(ranks), np.int64)
    block[change] = 1
    block = np.cumsum(block) - 1
    values = ranks[change]
    peak = (values > np.append(0, values[:-1])) & (values > np.append(values[1:], 0))
    even = (np.arange(len(ranks)) - change[block]) % 2 == 0
    chosen = np.flatnonzero(peak[block] & even & (ranks > 0)) - 1
    _, example, kinds = np.unique(ranks[chosen + 1], return_index=True, return_inverse=True)
    return chosen, kinds, chosen[example]


def grammar_runs(words: np.ndarray, passages: Passages, linked: np.ndarray, repeats: int, least_words: int) -> Runs:
    """All runs of a word sequence; ``linked`` tells whether a word and the next can be in one run."""
    place = np.flatnonzero(linked | np.append(False, linked[:-1]))
    symbol, linked = words[place], linked[place]
    ends = place + 1
    found = []
    while linked.any():
        pairs = mix(symbol[:-1] * np.uint64(3) + mix(symbol[1:]))
        at, kind, example = chosen_pairs(pairs, linked[:-1])
        row, runs = runs_across(passages, place[example], place[example + 1], ends[example + 1], repeats, least_words)
        # Every place of a symbol has the runs of its example.
        order = np.argsort(kind, kind="stable")
        begins = np.searchsorted(kind[order], np.arange(len(example) + 1))
        copies = (begins[1:] - begins[:-1])[row]
        which = np.repeat(np.arange(len(row)), copies)
        nth = np.arange(len(which)) - np.repeat(np.cumsum(copies) - copies, copies)
        shift = place[at[order[begins[row[which]] + nth]]] - place[example[row[which]]]
        found.append(Runs(runs.start[which] + shift, runs.end[which] + shift, runs.period[which]))

        symbol[at], ends[at], linked[at] = pairs[at], ends[at + 1], linked[at + 1]
        stays = np.ones(len(symbol), bool)
        stays[at + 1] = False
        # Stretches that have become one symbol are done.
        symbol, place, ends, linked = symbol[stays], place[stays], ends[stays], linked[stays]
        stays = linked | np.append(False, linked[:-1])
        symbol, place, ends, linked = symbol[stays], place[stays], ends[stays], linked[stays]
    return Runs.join(found).maximal()


def frequent(keys: np.ndarray, least: int) -> np.ndarray:
    """Whether each key may occur ``least`` times; keys that share a slot count together, so none is missed."""
    bits = max(8, (2 * len(keys)).bit_length())
    slots = (keys >> np.uint64(64 - bits)).astype(np.int64)
    return np.bincount(slots, minlength=1 << bits)[slots] >= least


def find_runs(words: np.ndarray, text: np.ndarray, repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> Runs:
    """Runs of word hashes; ``text`` numbers the text of each word, and no run leaves its text."""
    salt = mix(text.astype(np.uint64) + np.uint64(1))
    usable = frequent(mix(words ^ salt), repeats)
    linked = np.zeros(len(words), bool)
    linked[:-1] = usable[:-1] & usable[1:] & (text[:-1] == text[1:])
    pairs = np.flatnonzero(linked)
    linked[pairs] = frequent(mix(mix(words[pairs] ^ salt[pairs]) + words[pairs + 1]), repeats - 1)
    # Stretches too short for a run.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
    for_short = edges.reshape(-1, 2)
    for_short = for_short[for_short[:, 1] - for_short[:, 0] < least_words - 1]
    cut = np.zeros(len(words) + 1, np.int64)
    cut[for_short[:, 0]] += 1
    cut[for_short[:, 1]] -= 1
    linked &= np.cumsum(cut[:-1]) == 0
    if not linked.any():
        return Runs.join([])
    return grammar_runs(words, Passages(words), linked, repeats, least_words)


def without_loops(text: bytes, runs: Runs) -> bytes:
    """The words of a text joined by one space; of each run only the first period stays."""
    words = text.split()
    if len(runs.start):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs.start + runs.period, 1)
        np.add.at(depth, runs.end, -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  repeats: int = REPEATS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of every document, and its text without them.

    Returns ``doc_id``, ``runs`` (structs ``start, length, period`` in words,
    by start, then period) and ``collapsed`` (words joined by one space; of a
    run only its first period stays) for every row, also for rows that share
    an id or have none.  A run has at least ``repeats`` (2 or more) periods
    and ``least_words`` words.  Words are runs without ASCII white space,
    compared exactly by 64-bit hashes.  Null, empty and blank texts have no
    runs and collapse to an empty text.
    """
    if repeats < 2:
        raise ValueError("a run needs at least two periods")
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                words = hasher.words(data, offsets)
                sizes = np.diff(words.first)
                runs = find_runs(words.hashes, np.repeat(np.arange(end - row), sizes), repeats, least_words)
                runs = runs.take(np.lexsort((runs.period, runs.start)))
                ends = np.searchsorted(runs.start, words.first)
                own = np.repeat(words.first[:-1], np.diff(ends))
                runs = Runs(runs.start - own, runs.end - own, runs.period)
                raw = data.tobytes()
                texts = [without_loops(raw[offsets[i]:offsets[i + 1]], runs.take(slice(ends[i], ends[i + 1])))
                         for i in range(end - row)]
                found = pa.StructArray.from_arrays(
                    [pa.array(runs.start), pa.array(runs.end - runs.start), pa.array(runs.period)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found),
                     pa.array(texts, pa.binary()).view(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        collapse, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """One row per document of :func:`collapse_runs`: number of runs, the longest one, and digests.

    Of runs of equal length the first, then the one with the smallest period
    is the longest.  ``runs_sha256`` is the digest of all runs as lines
    ``start,length,period``, ``collapsed_sha256`` that of the collapsed text.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    length = -F.col("longest.shortness")
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
        length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
