"""Removing passages that an earlier document holds already.

A passage repeats when a window of consecutive words occurs in a document with
a smaller id.  Windows are looked up in compressed full-text indexes
(FM-index: Burrows-Wheeler transform in a wavelet matrix, searched backwards).

One index over the whole corpus would have to be searched by every document.
Here text is sharded by content instead: a window belongs to the shard of its
smallest word 5-gram (by hash), so equal windows share a shard and every
window is searched once.  Neighbouring windows mostly share that 5-gram and
travel as one segment.  Only segments whose 5-gram occurs more than once in
the corpus are indexed at all, and equal segments are indexed once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import store
from tidemark.llm.text_bytes import WordHasher, mix, text_chunks
from tidemark.sources.tables import read_table

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
SEGMENTS_PER_SHARD = 20_000


class WaveletMatrix:
    """A sequence of small integers with rank queries, stored as one bit vector per bit."""

    def __init__(self, values: np.ndarray, bits: int):
        self.size, self.levels = len(values), []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, ones.dtype)).astype(np.uint8), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.int32)
            self.levels.append((bit, packed, before, int(self.size - ones.sum())))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the prefixes of the given lengths end among the occurrences of their symbols."""
        for bit, packed, before, zeros in self.levels:
            block = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & below)
            places = np.where((symbols >> bit) & 1, zeros + ones, places - ones)
        return places


class PassageIndex:
    """FM-index of word segments that answers searches of up to 16 words."""

    def __init__(self, segments: list[np.ndarray]):
        words, symbols = np.unique(np.concatenate(segments), return_inverse=True)
        # A separator (0) follows each segment, so that no match crosses two.
        lengths = np.array([len(s) for s in segments])
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        self.text = np.zeros(int(lengths.sum()) + len(segments), np.int64)
        self.text[np.arange(len(symbols)) + np.repeat(np.arange(len(segments)), lengths)] = symbols + 1
        ranks, reach = self.text.copy(), 1
        while reach < 16:  # order suffixes by their first 16 words; longer searches aren't needed
            after = np.append(ranks[reach:], np.zeros(min(reach, len(ranks)), np.int64))
            ranks = np.unique(ranks * (int(ranks.max()) + 1) + after, return_inverse=True)[1]
            reach *= 2
        self.order = np.argsort(ranks, kind="stable")
        self.bits = max(1, int(len(words)).bit_length())
        self.matrix = WaveletMatrix(self.text[self.order - 1], self.bits)
        every = np.arange(len(words) + 1)
        self.first_of = np.searchsorted(self.text[self.order], every)
        self.base = self.matrix.follow(every, np.zeros(len(every), np.int64))

    def search(self, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges that begin with the ``words`` words before each end, extended word by word to the left."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text))
        for back in range(1, words + 1):
            symbols = self.text[ends - back]
            shift = self.first_of[symbols] - self.base[symbols]
            low, high = self.matrix.follow(symbols, low) + shift, self.matrix.follow(symbols, high) + shift
        return low, high


def window_anchors(grams_of: np.ndarray, first: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows inside one text: first word, place of the smallest anchor, and the anchor's hash."""
    count = len(grams_of) - window + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    grams = np.zeros(len(grams_of) - anchor + 1, np.uint64)
    for k in range(anchor):
        grams = mix(grams + grams_of[k:k + len(grams)] + np.uint64(k + 1))
    grams >>= np.uint64(16)  # 48 bits are selective enough and travel lighter
    places = np.lib.stride_tricks.sliding_window_view(grams, window - anchor + 1).argmin(1) + np.arange(count)
    owner = np.searchsorted(first, np.arange(len(grams_of)), "right")
    inside = np.flatnonzero(owner[:count] == owner[window - 1:])
    return inside, places[inside], grams[places[inside]].view(np.int64)


def segment_bounds(windows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of windows with one anchor begin and end."""
    turns = np.flatnonzero((np.diff(places) != 0) | (np.diff(windows) != 1)) + 1
    return np.concatenate([[0], turns]).astype(np.int64), np.append(turns, len(windows))


def corpus_anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``id, anchor`` for every segment of every document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids = batch.column(0)
            for row, _, data, offsets in text_chunks(batch.column(1)):
                words = hasher.words(data, offsets)
                windows, places, anchors = window_anchors(words.hashes, words.first[1:], window, anchor)
                if len(windows):
                    begins, _ = segment_bounds(windows, places)
                    owner = np.searchsorted(words.first, windows[begins], "right") - 1 + row
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(anchors[begins])], ["id", "anchor"])

    return docs.select("id", "text").mapInArrow(find, "id long, anchor long")


def repeated_segments(suspects: DataFrame, window: int, anchor: int) -> DataFrame:
    """``id, copy, start, windows, anchor, words`` for the segments whose anchor is in ``anchors``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            listed = batch.column("anchors")
            for row, end, data, offsets in text_chunks(batch.column("text")):
                words = hasher.words(data, offsets)
                windows, places, anchors = window_anchors(words.hashes, words.first[1:], window, anchor)
                if not len(windows):
                    continue
                begins, ends = segment_bounds(windows, places)
                # Anchors of any text of this chunk: a superset costs little and is searched exactly.
                known = np.unique(listed.slice(row, end - row).flatten().to_numpy(zero_copy_only=False))
                chosen = np.isin(anchors[begins], known)
                begins, ends = begins[chosen], ends[chosen]
                starts = windows[begins]
                owner = np.searchsorted(words.first, starts, "right") - 1
                codes = (words.hashes >> np.uint64(32)).astype("<u4")
                lengths = ends - begins + window - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(owner + row)), batch.column("copy").take(pa.array(owner + row)),
                    pa.array(starts - words.first[owner], pa.int64()), pa.array(ends - begins, pa.int64()), pa.array(anchors[begins]),
                    pa.array([codes[s:s + n].tobytes() for s, n in zip(starts, lengths)], pa.binary()),
                ], ["id", "copy", "start", "windows", "anchor", "words"])

    return suspects.select("id", "copy", "text", "anchors").mapInArrow(
        cut, "id long, copy long, start long, windows long, anchor long, words binary")


def search_shard(segments: list[np.ndarray], owners: np.ndarray, window: int) -> list[int]:
    """For each segment, a bit per window that also occurs in a segment of a smaller owner."""
    index = PassageIndex(segments)
    counts = np.array([len(s) - window + 1 for s in segments])
    segment = np.repeat(np.arange(len(segments)), counts)
    place = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    low, high = index.search(index.starts[segment] + place + window, window)
    found, which = np.unique(low, return_inverse=True)
    until = np.zeros(len(found), np.int64)
    until[which] = high
    lengths = np.append(np.diff(index.starts), len(index.text) - index.starts[-1])
    by_suffix = np.append(np.repeat(owners, lengths)[index.order], 0)
    smallest = np.minimum.reduceat(by_suffix, np.stack([found, until], 1).ravel())[::2]
    earlier = smallest[which] < owners[segment]
    bits = np.zeros(len(segments), np.int64)
    np.bitwise_or.at(bits, segment[earlier], np.int64(1) << place[earlier])
    return bits


def remove_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                             window_words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS,
                             with_text: bool = True) -> DataFrame:
    """Drop every word covered by a window that starts in a document with a smaller id as well.

    Windows are judged on the input, not on what is left of it.  Returns one
    row per document: ``doc_id, n_words, n_removed, kept_sha256`` and, unless
    ``with_text`` is false, ``kept_text``: the words that stay, joined by one
    space.  Words are runs without ASCII white space, unchanged.  Null and
    empty texts have no words.  Rows that share an id don't count as earlier
    than each other; rows without an id lose nothing and remove nothing.
    Windows hold 13 to 16 words at most; words are compared by 32-bit codes,
    so two windows that differ in one word are confused once in four billion.
    """
    if not anchor_words < window_words <= 16:
        raise ValueError("window_words must exceed anchor_words and be at most 16")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    anchors = corpus_anchors(rows.where("id is not null"), window_words, anchor_words)
    repeated = store(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    # The tables joined here grow with the data, so none of them is broadcast.
    listed = anchors.join(repeated.hint("merge"), "anchor", "left_semi").groupBy("id").agg(F.collect_set("anchor").alias("anchors"))
    suspects = store(rows.join(listed.hint("merge"), "id").withColumn("copy", F.xxhash64("text")), "suspects")
    found = store(repeated_segments(suspects, window_words, anchor_words), "segments")

    distinct = store(found.groupBy("anchor", "words").agg(
        F.min("id").alias("first"), F.max("id").alias("last")), "distinct")
    shards = max(1, distinct.count() // SEGMENTS_PER_SHARD)

    def search(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(w, "<u4") for w in table.column("words").to_pylist()]
        bits = search_shard(words, table.column("first").to_numpy(), window_words)
        table = table.append_column("earlier", pa.array(bits, pa.int64()))
        return table.select(["words", "first", "last", "earlier"])

    verdicts = (distinct.withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy("shard")
                .applyInArrow(search, "words binary, first long, last long, earlier long")
                .where("earlier != 0 or first < last").select(F.xxhash64("words").alias("segment"), "first", "earlier"))
    every = F.expr("shiftleft(1L, cast(windows as int)) - 1")
    removed = (found.select("id", "copy", "start", "windows", F.xxhash64("words").alias("segment"))
               .join(store(verdicts, "verdicts"), "segment")
               .withColumn("gone", F.when(F.col("id") > F.col("first"), every).otherwise(F.col("earlier"))).where("gone != 0")
               .groupBy("id", "copy").agg(F.collect_set(F.struct("start", "gone")).alias("gone")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for value, gone in zip(batch.column("text"), batch.column("gone")):
                words = (value.as_py() or "").encode().split()
                total = len(words)
                if gone.is_valid:
                    starts = gone.values.field("start").to_numpy()
                    bits = gone.values.field("gone").to_numpy()
                    cover = np.zeros(total + 1, np.int64)
                    for k in range(int(bits.max()).bit_length()):
                        at = starts[(bits >> k) & 1 == 1] + k
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + window_words, -1)
                    words = [w for w, c in zip(words, np.cumsum(cover)) if not c]
                kept = b" ".join(words)
                out.append((total, total - len(words), hashlib.sha256(kept).hexdigest(), kept.decode() if with_text else None))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy"), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    names = ["doc_id", "copy", "n_words", "n_removed", "kept_sha256", "kept_text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    schema = "doc_id long, copy long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    whole = rows.withColumn("copy", F.xxhash64("text")).withColumn(
        "gone", F.lit(None).cast("array<struct<start: long, gone: long>>")).mapInArrow(rewrite, schema)
    changed = store(suspects.join(removed.hint("merge"), ["id", "copy"]).select("id", "text", "copy", "gone").dropDuplicates(["id", "copy"])
                    .mapInArrow(rewrite, schema), "changed").withColumnsRenamed({c: f"new_{c}" for c in names})
    results = names[2:] if with_text else names[2:-1]
    return (whole.join(changed, F.col("doc_id").eqNullSafe(F.col("new_doc_id")) & (F.col("copy") == F.col("new_copy")), "left")
            .select("doc_id", *[F.coalesce(f"new_{c}", c).alias(c) for c in results]))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` without the passages of earlier ones, as digests of the text that stays."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False)
