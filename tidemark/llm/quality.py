"""Scoring the quality of documents by their nearest labelled neighbours.

A document is described by its words, by its runs of a few bytes (parts of
words and what joins them), by how often short patterns of character classes
occur in it (letters, capitals, digits, symbols, ...) and by how often it
repeats a word.  Words and runs are hashed into a fixed number of counters.  A
truncated singular value decomposition of a labelled sample turns these counts
into latent-semantic vectors.  The labelled vectors are
broadcast; every document is compared with all of them in blocked matrix
products, and the labels of the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_bytes import WordHasher, text_chunks
from tidemark.llm.shared import share, shared_value
from tidemark.sources.tables import read_table

SAMPLE_ROWS = 4096
DIMENSIONS = 128
NEIGHBOURS = 25
SHARPNESS = 8
ACCEPTED = 0.7

# Classes of bytes; letters outside ASCII count as small letters.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r\v\f", b".,;:'\"-()", b"!?", b"|<>{}[]\\/_=~^`", b"*#$%&@+"]
KINDS = len(CLASSES) + 1
COUNTER_BITS = 12
COUNTERS = 1 << COUNTER_BITS
RUN_BYTES = 4
FEATURES = 2 * COUNTERS + KINDS**3 + 2


def hash_runs(data: np.ndarray) -> np.ndarray:
    """The counter of the ``RUN_BYTES`` bytes from each place on, A-Z lower-cased."""
    codes = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    runs = codes[:max(0, len(codes) - RUN_BYTES + 1)].copy()
    for k in range(1, RUN_BYTES):
        runs |= codes[k:k + len(runs)] << np.uint32(8 * k)
    return ((runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - COUNTER_BITS)).astype(np.int64)


def frequencies(codes: np.ndarray, size: int) -> np.ndarray:
    """Square roots of the shares of each code, so that they have length 1."""
    return np.sqrt(np.bincount(codes, minlength=size) / max(1, len(codes)))


def describe(texts: pa.Array, hasher: WordHasher, classes: np.ndarray) -> np.ndarray:
    """One row per text: frequencies of words, runs and patterns, and repeats; empty texts give zeros."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, end, data, offsets in text_chunks(texts):
        kinds = classes[data]
        codes = kinds.copy()
        codes[:-1] = codes[:-1] * KINDS + kinds[1:]
        codes[:-2] = codes[:-2] * KINDS + kinds[2:]
        runs = hash_runs(data)
        words = hasher.words(data, offsets)
        terms = (words.hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
        repeats = np.zeros(len(words.hashes) + 1, np.int64)
        np.cumsum(words.hashes[1:] == words.hashes[:-1], out=repeats[2:]) if len(words.hashes) > 1 else None
        for i in range(end - row):
            start, stop = offsets[i], offsets[i + 1]
            if stop == start:
                continue
            first, last = words.first[i], words.first[i + 1]
            out[row + i, :COUNTERS] = frequencies(terms[first:last], COUNTERS)
            out[row + i, COUNTERS:2 * COUNTERS] = frequencies(runs[start:max(start, stop - RUN_BYTES + 1)], COUNTERS)
            out[row + i, 2 * COUNTERS:-2] = frequencies(codes[start:max(start + 1, stop - 2)] % KINDS**3, KINDS**3)
            share = (repeats[last] - repeats[min(first + 1, last)]) / max(1, last - first - 1) if last > first else 0.0
            out[row + i, -2:] = np.sqrt(share), np.sqrt(1 - share)
    return out


def byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.int64)
    for kind, members in enumerate(CLASSES, 1):
        classes[list(members)] = kind
    return classes


def is_held_out(doc_id: Column) -> Column:
    """The fourth of all ids that is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def main_directions(features: np.ndarray, weights: np.ndarray, count: int, block: int = 256) -> np.ndarray:
    """The first right singular vectors of the weighted rows as columns.

    Found by subspace iteration from a fixed start, with a block of rows at a
    time, so that no second copy of ``features`` is held.
    """
    space = np.random.default_rng(3).standard_normal((features.shape[1], min(count + 16, *features.shape))).astype(np.float32)
    starts = range(0, max(1, len(features)), block)
    for _ in range(5):
        turned = np.zeros_like(space)
        for start in starts:
            rows = features[start:start + block] * weights
            turned += rows.T @ (rows @ space)
        space = np.linalg.qr(turned)[0]
    seen = np.concatenate([(features[start:start + block] * weights) @ space for start in starts])
    _, sizes, turned = np.linalg.svd(seen, full_matrices=False)
    return space @ turned[:count][sizes[:count] > 1e-5 * sizes[:1].sum()].T


class QualityModel:
    """Labelled latent-semantic vectors and the projection that makes them."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS):
        # Rare words, runs and patterns weigh more, as in TF-IDF.
        weights = np.log1p(len(features) / (1.0 + np.count_nonzero(features, 0))).astype(np.float32)
        self.basis = weights[:, None] * main_directions(features, weights, dimensions)
        self.labels = labels.astype(np.float32)
        self.vectors = np.concatenate([self.project(features[i:i + 256].astype(np.float32)) for i in range(0, max(1, len(features)), 256)])

    def project(self, features: np.ndarray) -> np.ndarray:
        vectors = features @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, features: np.ndarray, neighbours: int = NEIGHBOURS, block: int = 512) -> np.ndarray:
        """Share of label 1 among the nearest; 0 for texts without any pattern.

        Votes weigh by a power of the cosine.  A small sample has fewer
        neighbours, so that a rare label can still win.
        """
        scores = np.zeros(len(features))
        if not len(self.labels):
            return scores
        neighbours = min(neighbours, 1 + int(len(self.labels) ** 0.5 / 2), len(self.labels))
        for start in range(0, len(features), block):
            part = features[start:start + block]
            cosines = self.project(part) @ self.vectors.T
            nearest = np.argpartition(-cosines, neighbours - 1, axis=1)[:, :neighbours]
            weights = np.maximum(np.take_along_axis(cosines, nearest, 1), 0) ** SHARPNESS
            votes = (weights * self.labels[nearest]).sum(1) / np.maximum(weights.sum(1), 1e-12)
            scores[start:start + block] = np.where(part.any(1), np.clip(votes, 0, 1), 0)
        return scores


def fit_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Held-out ids, null labels and null ids are never used.  Without any
    labelled document every score is 0.
    """
    usable = labels.select(F.col(doc_id).alias("sample_id"), F.col(label).cast("int").alias("label")).where(
        F.col("sample_id").isNotNull() & F.col("label").isNotNull() & ~is_held_out(F.col("sample_id")))
    chosen = usable.groupBy("sample_id").agg(F.max("label").alias("label")).orderBy(
        F.xxhash64("sample_id"), "sample_id").limit(sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, classes = WordHasher(lower=True), byte_classes()
        for batch in batches:
            rows = describe(batch.column(1), hasher, classes).astype(np.float16)
            places = [np.flatnonzero(r).astype(np.uint16) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.tobytes() for p in places], pa.binary()),
                 pa.array([r[p].tobytes() for r, p in zip(rows, places)], pa.binary())], ["label", "places", "shares"])

    rows = (docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("sample_id"))
            .select("label", F.col(text).alias("text")).mapInArrow(features, "label int, places binary, shares binary").collect())
    vectors = np.zeros((len(rows), FEATURES), np.float16)
    for vector, r in zip(vectors, rows):
        vector[np.frombuffer(r["places"], np.uint16)] = np.frombuffer(r["shares"], np.float16)
    return QualityModel(vectors, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, *, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Adds ``quality_score`` (0 to 1) to every row; ``keep`` names the columns to return (default all)."""
    shared = share(docs.sparkSession, model)
    kept = docs.columns if keep is None else keep
    place = kept.index(text) if text in kept else len(kept)
    names = [f"c{i}" for i in range(len(kept))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, classes = WordHasher(lower=True), byte_classes()
        for batch in batches:
            scores = [shared_value(shared).score(describe(batch.column(place).slice(i, 1024), hasher, classes))
                      for i in range(0, batch.num_rows, 1024)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                [*names, "quality_score"])

    # Numbered columns, so that no name of the input can clash with another.
    given = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)],
                        *([F.col(text).alias("text")] if place == len(kept) else []))
    schema = ", ".join([*[f"{n} {given.schema[n].dataType.simpleString()}" for n in names], "quality_score double"])
    return given.mapInArrow(score, schema).select(*[F.col(n).alias(c) for c, n in zip(kept, names)], "quality_score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"))
