"""Ordered scans per key that stay parallel when one key is huge.

Running aggregates, "previous reading" lookups and watermarks all follow one
key's rows in arrival order.  A plain ``Window.partitionBy(key)`` would send
every row of a key to one task; with one sensor holding a third of a feed that
task would have to sort a third of the data.

:func:`chunk_ordered` therefore cuts the rows of *hot* keys (more rows than
``rows_per_chunk``) into consecutive runs of about ``rows_per_chunk`` rows,
"chunks".  The cuts lie at row-count quantiles of the whole order, so a stray
date or a bulk load with a single arrival time doesn't upset their sizes.  Cold
keys stay whole.  The scan then runs in two levels:

1. inside each ``(key, chunk)`` partition, an ordinary window function gives
   the chunk-local result;
2. a per-chunk summary (one row per hot chunk) is folded into an exclusive
   prefix over the key's earlier chunks -- the *carry* -- and joined back.

A task sorts and deduplicates the rows laid out to it in memory, so every chunk
has a partition of its own and the cold keys share as many as they have runs of
``rows_per_chunk`` rows: larger inputs get more tasks, not larger ones.  Cold
keys with a sizeable part of a chunk are packed by their row counts, as hashing
would put several of them into one task; only small keys are hashed.

Hot rows are written once with their chunk numbers: the rows and the summary
then agree on the cuts, and each reads only the columns that it needs.  When no
key is hot the carry is all null and no summary is computed at all.

Null keys are a group of their own: each key column is replaced by a pair of
non-null surrogate columns (value with a typed default, and an is-null flag)
so that partitioning, grouping and joins treat null like any other value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import write_once

DEFAULT_ROWS_PER_CHUNK = 500_000
MIN_GLOBAL_CHUNK_ROWS = 100_000
SMALL_KEYS_PER_SHARE = 16  # a key that fits a share this often is small

INTERNAL = "__"  # prefix of helper columns, dropped by :func:`public`


def public(df: DataFrame) -> DataFrame:
    """Drop the helper columns added by the scan machinery."""
    return df.select([c for c in df.columns if not c.startswith(INTERNAL)])


def _default_for(dt: T.DataType):
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(0).cast(dt)
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.lit(0).cast(dt)
    if isinstance(dt, T.BooleanType):
        return F.lit(False)
    if isinstance(dt, T.BinaryType):
        return F.lit(b"").cast("binary")
    return None


def key_surrogates(df: DataFrame, keys: Sequence[str], prefix: str = "__key"
                   ) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for ``keys`` so that null compares equal to null."""
    cols, names = [], []
    for i, k in enumerate(keys):
        dt = df.schema[k].dataType
        default = _default_for(dt)
        value = F.col(k) if default is not None else F.col(k).cast("string")
        if default is None:
            default = F.lit("")
        cols += [F.coalesce(value, default).alias(f"{prefix}{i}"),
                 F.col(k).isNull().alias(f"{prefix}{i}_null")]
        names += [f"{prefix}{i}", f"{prefix}{i}_null"]
    return df.select("*", *cols), names


def lay_out(df: DataFrame, by: Sequence[str], rows: int) -> DataFrame:
    """Bring equal values of ``by`` together, in about a chunk of the ``rows`` rows of ``df`` to a task.

    Spark sizes shuffle partitions by their compressed bytes, which for narrow
    rows means millions of them in one task.  A stated number stays as it is.
    """
    if rows <= DEFAULT_ROWS_PER_CHUNK:
        return df.repartition(*by)
    tasks = math.ceil(rows / DEFAULT_ROWS_PER_CHUNK)
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, tasks), *by)


@dataclass(frozen=True)
class Chunked:
    """Rows deduplicated, tagged with their chunk and laid out by ``(key, chunk)``."""

    df: DataFrame
    keys: tuple[str, ...]
    order: tuple[Column, ...]
    split: bool  # some key has several chunks
    numbered: bool  # partitions follow the chunk column
    rows: int  # copies included

    @property
    def part(self) -> list[str]:
        # Inputs that fit one chunk are laid out by key alone: a constant chunk
        # column would be folded away by the optimizer and the layout would no
        # longer match the windows' partitioning, costing extra shuffles.
        return [*self.keys, f"{INTERNAL}chunk"] if self.numbered else list(self.keys)

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.part).orderBy(*self.order)

    def running(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, -1)

    def whole(self) -> WindowSpec:
        return self.window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _order_cols(order: Sequence[str | Column]) -> tuple[Column, ...]:
    return tuple(F.col(c) if isinstance(c, str) else c for c in order)


def _large_keys(df: DataFrame, keys: Sequence[str], rows_per_chunk: int, rows_per_share: int) -> DataFrame:
    """Row count ``__n`` of every key that isn't small, and the ``__share`` that holds it (null: too large for one).

    Keys above half a share have one to themselves, the others fill the
    following ones in turn, so none has more than one and a half chunks of rows.
    """
    n = F.col(f"{INTERNAL}n")
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{INTERNAL}n"))
              .where(n > rows_per_share // SMALL_KEYS_PER_SHARE))
    room = F.when(n > rows_per_chunk, 0).when(n > rows_per_share / 2, rows_per_share).otherwise(n)
    # At most SMALL_KEYS_PER_SHARE keys per rows_per_share input rows are put in one order.
    before = F.sum(room).over(Window.orderBy(n.desc(), *keys).rowsBetween(Window.unboundedPreceding, -1))
    share = F.floor(F.coalesce(before, F.lit(0)) / rows_per_share).cast("int")
    return counts.select(*keys, n, F.when(n <= rows_per_chunk, share).alias(f"{INTERNAL}share"))


def chunk_ordered(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], *,
                  dedupe_on: Sequence[str] | str | None = None,
                  rows_per_chunk: int | None = None) -> Chunked:
    """Lay ``df`` out for an ordered scan per ``keys`` (none: one global scan).

    ``order`` must be unique within a key after deduplication.  Rows equal in
    ``dedupe_on`` are copies of one record and kept once.
    """
    rows_per_chunk = rows_per_chunk or DEFAULT_ROWS_PER_CHUNK
    chunk, is_hot = f"{INTERNAL}chunk", f"{INTERNAL}hot"
    by = _order_cols(order)
    d, sk = key_surrogates(df, keys)
    rows = d.count()
    hot_rows, hot, cold = 0, d, None
    if not sk:
        # A global scan has no key to spread over, so split it into at least
        # as many chunks as the cluster runs tasks at once (chunks of at
        # least MIN_GLOBAL_CHUNK_ROWS), never larger than rows_per_chunk.
        tasks = d.sparkSession.sparkContext.defaultParallelism
        rows_per_chunk = min(rows_per_chunk, max(MIN_GLOBAL_CHUNK_ROWS, math.ceil(rows / tasks)))
        hot_rows = rows if rows > rows_per_chunk else 0
    elif rows > rows_per_chunk:
        n, share = F.col(f"{INTERNAL}n"), F.col(f"{INTERNAL}share")
        # Cold keys share partitions of at most rows_per_chunk rows, and as many as the cluster runs tasks at once.
        rows_per_share = min(rows_per_chunk, math.ceil(rows / d.sparkSession.sparkContext.defaultParallelism))
        large = write_once(_large_keys(d, sk, rows_per_chunk, rows_per_share), "large-keys")
        hot_rows, large_rows, shares = large.agg(
            F.coalesce(F.sum(F.when(share.isNull(), n)), F.lit(0)), F.coalesce(F.sum(n), F.lit(0)),
            F.coalesce(F.max(share) + 1, F.lit(0))).first()
        placed = d.join(F.broadcast(large), on=sk, how="left")
        hot = placed.where(share.isNull() & n.isNotNull()).select(*d.columns)
        small = max(1, math.ceil((rows - large_rows) / rows_per_share))
        cold = placed.where(share.isNotNull() | n.isNull()).select(
            *d.columns, F.coalesce(share, F.pmod(F.hash(*sk), F.lit(small)) + shares).alias(chunk), F.lit(False).alias(is_hot))
    split, numbered = hot_rows > 0, hot_rows > 0 or cold is not None
    if numbered:
        chunks = math.ceil(hot_rows / rows_per_chunk)
        if cold is not None:
            d = cold.withColumn(chunk, F.col(chunk) + chunks)
        if split:
            # Range partitions are consecutive runs of the order, cut by row
            # counts.  The cuts are sampled, hence fixed by writing the rows.
            cut = write_once(hot.repartitionByRange(chunks, *sk, *by).withColumn(chunk, F.spark_partition_id()),
                             "chunks").withColumn(is_hot, F.lit(True))
            d = cut if cold is None else cut.unionByName(d)
        if cold is not None:
            chunks += shares + small
        d = d.repartitionById(chunks, F.col(chunk))
    else:
        d = d.select("*", F.lit(0).alias(chunk), F.lit(False).alias(is_hot))
        if sk:
            d = d.repartition(*sk)
    if dedupe_on:
        # Copies are equal in every column, so a distinct inside the layout
        # keeps one of each: a hash aggregate on the row, no extra shuffle.
        d = d.distinct()
    return Chunked(d, tuple(sk), by, split, numbered, rows)


_MERGES = ("sum", "max", "min", "first", "last")


def with_carry(ch: Chunked, specs: Sequence[tuple[str, Column, str]],
               source: DataFrame | None = None) -> DataFrame:
    """Join to every row the fold of its key's *earlier* chunks.

    ``specs`` holds ``(name, chunk_aggregate, merge)``: the aggregate is
    computed per chunk, then merged over the key's earlier chunks with
    ``merge`` -- ``sum``, ``max``, ``min``, ``first`` (the earliest chunk's
    value) or ``last`` (the immediately preceding chunk's value).  Rows of
    a key's first chunk, and all rows when nothing was split, get null.
    ``source`` (default ``ch.df``) must keep the layout columns of ``ch``.
    """
    src = ch.df if source is None else source
    for _, _, merge in specs:
        if merge not in _MERGES:
            raise ValueError(f"unknown merge {merge!r}")
    if not ch.split:
        shape = src.groupBy(*ch.part).agg(*[e.alias(n) for n, e, _ in specs]).schema
        return src.select("*", *[F.lit(None).cast(shape[n].dataType).alias(n) for n, _, _ in specs])
    summary = (src.where(F.col(f"{INTERNAL}hot"))
               .groupBy(*ch.part)
               .agg(*[e.alias(f"{INTERNAL}s_{n}") for n, e, _ in specs]))
    by_key = Window.partitionBy(*ch.keys) if ch.keys else Window.partitionBy()
    w = by_key.orderBy(f"{INTERNAL}chunk")
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    merged = []
    for n, _, merge in specs:
        c = F.col(f"{INTERNAL}s_{n}")
        if merge == "sum":
            m = F.sum(c).over(prev)
        elif merge == "max":
            m = F.max(c).over(prev)
        elif merge == "min":
            m = F.min(c).over(prev)
        elif merge == "first":
            m = F.first(c).over(prev)
        else:
            m = F.lag(c).over(w)
        merged.append(m.alias(n))
    prefix = summary.select(*ch.part, *merged)
    return src.join(F.broadcast(prefix), on=ch.part, how="left")  # one row per chunk


def group_chunks(ch: Chunked, source: DataFrame, by: Sequence[str], specs: Sequence[tuple[str, Column, str]], *,
                 together: Sequence[str] | None = None) -> DataFrame:
    """Aggregate ``source``, scanned rows that keep the layout columns of ``ch``, per ``by``.

    ``specs`` are those of :func:`with_carry`, merged with ``sum``, ``max`` or
    ``min``.  Each chunk is aggregated where it lies, so a group with very many
    rows leaves one result per chunk.  These results are then merged in about a
    chunk of them to a task.  Groups that are equal in ``together`` (default
    ``by``) stay in one task.
    """
    if not ch.numbered:
        return source.groupBy(*by).agg(*[e.alias(n) for n, e, _ in specs])
    parts = source.groupBy(f"{INTERNAL}chunk", *by).agg(*[e.alias(n) for n, e, _ in specs])
    merges = {"sum": F.sum, "max": F.max, "min": F.min}
    return lay_out(parts, together or by, ch.rows).groupBy(*by).agg(*[merges[m](n).alias(n) for n, _, m in specs])


def plus(a: Column | str, b: Column | str) -> Column:
    """Null-tolerant sum: the sum when both are set, else whichever is set."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.coalesce(a + b, a, b)
