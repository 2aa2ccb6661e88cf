"""Whitening of embeddings: uncorrelated components of equal variance.

The leading eigenvectors of the vectors' covariance V are found without
forming V.  A block of directions Q is multiplied by V in passes over the
vectors: every task adds up its share of X'(XQ), centred, and only those small
sums reach the driver.  A Chebyshev polynomial of V, built up by such passes,
damps the unwanted end of the spectrum (subspace iteration).  QR and a
Rayleigh-Ritz step then give the eigenvectors within the block.  This goes on
until their residuals certify them.

Entries are counted in whole steps, so sums and squared distances are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import store
from tidemark.sources.tables import read_table

COMPONENTS = 32
STEPS = 64
DEGREE = 8
PRECISION = 1e-13
LARGEST_STEP = 1 << 46


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``directions`` has one unit eigenvector per column, by falling ``variances``."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance


def count_steps(vectors: DataFrame, vec_id: str, vector: str, steps: int) -> DataFrame:
    """``vec_id, steps``: every entry in whole steps of ``1 / steps``, rounded down.

    Vectors that are null, or hold null or non-finite entries, are left out,
    and so are those of another length than most.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    lengths = rows.where("vector is not null").groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 0
    id_type = rows.schema["vec_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            whole = np.isfinite(entries).all(1)  # null entries have become NaN
            counted = np.floor(steps * entries[whole]).clip(-LARGEST_STEP, LARGEST_STEP).astype(np.int64)
            ends = np.arange(len(counted) + 1, dtype=np.int32) * length
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(whole)), pa.ListArray.from_arrays(ends, pa.array(counted.ravel()))],
                ["vec_id", "steps"])

    usable = rows.where((F.size("vector") == length) & (F.size("vector") > 0))
    return usable.mapInArrow(count, f"vec_id {id_type}, steps array<long>")


def matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if len(batch):
            yield batch.column(column).flatten().to_numpy().reshape(len(batch), -1)


def sum_over(counted: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum of ``part(rows)`` over all vectors; each task sends one array of the given shape."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in matrices(batches, 0):
            total = part(rows) if total is None else total + part(rows)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    entries = counted.select("steps").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    total = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else np.float64)
    for place, value in entries:
        total[place] = value
    return total.reshape(shape)


def damp(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray,
         cutoff: float, largest: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``.

    It stays small for eigenvalues from 0 to ``cutoff`` and grows quickly
    above; it is scaled to 1 at ``largest``.  ``product`` is the covariance
    times ``block``.
    """
    half = cutoff / 2
    scale = first = half / (largest - half)
    before, now = block, (product - half * block) * (scale / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - half * now) * (2 * after / half) - before * (scale * after)
        scale = after
    return now


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int,
                         degree: int = DEGREE, precision: float = PRECISION) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors (columns) of a covariance given by its products.

    The residual of every pair is at most ``precision`` of the largest
    eigenvalue, or as small as rounding lets it become.  Where eigenvalues lie
    so close that a round gains little, the block takes in more directions;
    with as many as there are dimensions it is exact.
    """
    rng = np.random.default_rng(7)
    width = min(dimensions, wanted + max(8, wanted // 2))
    block = np.linalg.qr(rng.standard_normal((dimensions, width)))[0]
    last = np.inf
    while True:
        product = multiply(block)
        inner = block.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        largest = values[0]
        if largest <= 0 or block.shape[1] == dimensions:
            return values[:wanted], block[:, :wanted]
        error = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / largest
        if error <= precision or (error <= 100 * precision and error > last / 2):
            return values[:wanted], block[:, :wanted]
        slow, last = error > last / 10, error
        cutoff = max(values[-1], 1e-6 * largest)
        if cutoff < largest * (1 - 1e-6):
            block = damp(multiply, block, product, cutoff, largest, degree)
        if slow:
            more = min(dimensions - block.shape[1], wanted)
            block = np.hstack([block / np.linalg.norm(block, axis=0).max(), rng.standard_normal((dimensions, more))])
        block = np.linalg.qr(block)[0]


def fit_whitening(counted: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all vectors of :func:`count_steps`; None where no two vectors differ."""
    count, example = counted.count(), counted.first()
    if example is None:
        return None
    dimensions = len(example["steps"])
    sums = sum_over(counted, lambda rows: rows.sum(0), (dimensions,), "long")
    centre = sums / count

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - centre
            return centred.T @ (centred @ block)
        return sum_over(counted, part, block.shape, "double") / count

    total = float(sum_over(counted, lambda rows: ((rows - centre) ** 2).sum(keepdims=True), (1,), "double")[0]) / count
    if not total:
        return None
    variances, directions = leading_eigenvectors(multiply, dimensions, min(components, dimensions))
    varied = variances > 1e-12 * variances[0]
    variances, directions = variances[varied], directions[:, varied]
    scaled = directions / np.sqrt(variances)

    def moments(rows: np.ndarray) -> np.ndarray:
        white = (rows - centre) @ scaled
        return np.vstack([white.T @ white, white.sum(0)])

    found = sum_over(counted, moments, (len(variances) + 1, len(variances)), "double") / count
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    return Whitening(count, sums, directions, variances, total, float(np.abs(covariance - np.eye(len(variances))).max()))


def whiten(counted: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for all vectors of :func:`count_steps`.

    ``whitened`` holds the centred vector's part along each direction in
    standard deviations.  ``deviation`` is the exact squared distance from
    the centre, times the squared number of vectors; null where it exceeds 64 bits.
    """
    count, sums = model.count, model.sums
    scaled = model.directions / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in matrices([batch], 1):
                white = ((rows - sums / count) @ scaled).ravel()
                largest = int(np.abs(rows).max()) * count + int(np.abs(sums).max())
                if largest ** 2 * rows.shape[1] < 1 << 63:
                    deviation = ((count * rows - sums) ** 2).sum(1).tolist()
                else:  # Python's integers have no limit
                    exact = ((count * rows.astype(object) - sums.astype(object)) ** 2).sum(1)
                    deviation = [d if d < 1 << 63 else None for d in exact]
                ends = np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(white))],
                    ["vec_id", "deviation", "whitened"])

    id_type = counted.schema["vec_id"].dataType.simpleString()
    return counted.mapInArrow(project, f"vec_id {id_type}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding",
                        components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Whitened vectors, one row per vector and component.

    Returns ``vec_id, component`` (from 1, by falling variance), ``n`` (number
    of vectors), ``deviation`` and ``whitened`` (see :func:`whiten`),
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (largest difference of the whitened vectors' covariance
    from the identity, measured on all of them).

    Vectors that are null or hold null or non-finite entries give no rows, nor
    do those of another length than most.  Rows that repeat an id, or have
    none, count as vectors of their own.  Directions in which no vectors differ are no
    components, so equal vectors alone give no rows.
    """
    counted = store(count_steps(vectors, vec_id, vector, steps), "steps")
    model = fit_whitening(counted, components)
    if model is None:
        empty = counted.where("false").select("vec_id", F.lit(0).cast("long").alias("deviation"),
                                              F.array().cast("array<double>").alias("whitened"))
        return _by_component(empty, 0, np.zeros(0), 0.0)
    return _by_component(whiten(counted, model), model.count, model.explained, model.identity_error)


def _by_component(rows: DataFrame, count: int, explained: np.ndarray, identity_error: float) -> DataFrame:
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(float(identity_error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``embeddings`` whitened."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
