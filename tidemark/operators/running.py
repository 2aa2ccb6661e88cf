"""Running results per key, one output row per input row.

Each operator follows a key's rows in ``order`` (arrival order by default,
``(arrival_time, seq)``) and emits, for every row, the state after that row:
running totals, averages, maxima, the best row so far, the top values so far,
a histogram so far, the previous value, and so on.  All of them are ordered
scans from :mod:`tidemark.operators.scan`, so a hot key is split into
arrival-time chunks and its earlier chunks' state is carried in.

Rows equal in ``dedupe_on`` (default ``seq``) are copies of one reading and
count once.  Null keys form one group.  Null values are skipped by the
aggregates, as SQL aggregates do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.scan import (
    INTERNAL, Chunked, chunk_ordered, plus, public, with_carry,
)

ARRIVAL_ORDER = ("arrival_time", "seq")


def _chunks(df: DataFrame, key: str | Sequence[str], order, dedupe_on,
            rows_per_chunk) -> Chunked:
    keys = [key] if isinstance(key, str) else list(key)
    return chunk_ordered(df, keys, order, dedupe_on=dedupe_on,
                         rows_per_chunk=rows_per_chunk)


def _order_struct(ch: Chunked) -> Column:
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(ch.order)])


def running_count(df: DataFrame, key: str | Sequence[str] = "id", *, name: str = "n",
                  order=ARRIVAL_ORDER,
                  dedupe_on="seq", rows_per_chunk: int | None = None) -> DataFrame:
    """Rows of the key so far, this one included (1, 2, 3, ...)."""
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    c = f"{INTERNAL}c_n"
    d = with_carry(ch, [(c, F.count(F.lit(1)), "sum")])
    return public(d.withColumn(name, F.coalesce(F.col(c), F.lit(0)) + F.row_number().over(ch.window())))


def running_total(df: DataFrame, key: str | Sequence[str] = "id", value: str = "vc", *,
                  name: str = "total", order=ARRIVAL_ORDER,
                  dedupe_on="seq", rows_per_chunk: int | None = None) -> DataFrame:
    """64-bit sum of the non-null values so far; null while there is none."""
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    v = F.col(value).cast("long")
    c = f"{INTERNAL}c_sum"
    d = with_carry(ch, [(c, F.sum(v), "sum")])
    return public(d.withColumn(name, plus(F.sum(v).over(ch.running()), c)))


def running_average(df: DataFrame, key: str | Sequence[str] = "id", value: str = "vc", *,
                    name: str = "avg", order=ARRIVAL_ORDER,
                    dedupe_on="seq", rows_per_chunk: int | None = None) -> DataFrame:
    """Exact sum divided by the count of non-null values so far, as a double."""
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    v = F.col(value).cast("long")
    cs, cn = f"{INTERNAL}c_sum", f"{INTERNAL}c_cnt"
    d = with_carry(ch, [(cs, F.sum(v), "sum"), (cn, F.count(v), "sum")])
    total = plus(F.sum(v).over(ch.running()), cs)
    count = F.count(v).over(ch.running()) + F.coalesce(F.col(cn), F.lit(0))
    return public(d.withColumn(name, F.when(count > 0, total.cast("double") / count)))


def _first_of_key(ch: Chunked, d: DataFrame, carry: str, what: Column) -> Column:
    """``what`` evaluated on the key's first row (carried across chunks)."""
    local = F.first(F.struct(what.alias("v"))).over(ch.running())
    return F.coalesce(F.col(carry), local)["v"]


def running_max(df: DataFrame, key: str = "id", value: str = "vc", *, first_of: str = "ts",
                name: str = "vc_max", order=ARRIVAL_ORDER,
                dedupe_on="seq", rows_per_chunk: int | None = None) -> DataFrame:
    """Largest non-null value so far; ``first_of`` is replaced by the key's first row's."""
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    cm, cf = f"{INTERNAL}c_max", f"{INTERNAL}c_first"
    d = with_carry(ch, [(cm, F.max(value), "max"),
                        (cf, F.min_by(F.struct(F.col(first_of).alias("v")), _order_struct(ch)), "first")])
    return public(d.select(
        *[c for c in d.columns if c != first_of],
        _first_of_key(ch, d, cf, F.col(first_of)).alias(first_of),
        F.greatest(F.max(value).over(ch.running()), F.col(cm)).alias(name),
    ))


def running_sum_first(df: DataFrame, key: str = "id", value: str = "vc", *, first_of: str = "ts",
                      first_name: str = "ts", name: str = "vc_sum", order=ARRIVAL_ORDER,
                      dedupe_on="seq",
                      rows_per_chunk: int | None = None) -> DataFrame:
    """Running 64-bit sum of ``value`` with ``first_of`` taken from the key's first row.

    This is the fold "keep the first record's fields, add up the value": the
    first row passes unchanged and each later row adds its value.
    """
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    v = F.col(value).cast("long")
    cs, cf = f"{INTERNAL}c_sum", f"{INTERNAL}c_first"
    d = with_carry(ch, [(cs, F.sum(v), "sum"),
                        (cf, F.min_by(F.struct(F.col(first_of).alias("v")), _order_struct(ch)), "first")])
    keep = [c for c in d.columns if c not in (first_of, first_name)]
    return public(d.select(
        *keep,
        _first_of_key(ch, d, cf, F.col(first_of)).alias(first_name),
        plus(F.sum(v).over(ch.running()), cs).alias(name),
    ))


def running_max_by(df: DataFrame, key: str = "id", value: str = "vc", *,
                   carry_cols: Sequence[str] = ("seq", "ts"), prefix: str = "best_",
                   order=ARRIVAL_ORDER, dedupe_on="seq",
                   rows_per_chunk: int | None = None) -> DataFrame:
    """The whole row with the largest value so far; the earlier row wins a tie.

    Adds ``best_<value>`` and ``best_<col>`` for every ``carry_cols``; all are
    null while no row of the key had a value.
    """
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    # Larger value first, then earlier position: negate the order columns.
    neg = []
    for i, c in enumerate(order):
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType)):
            col = F.unix_micros(col)
        neg.append((-col).alias(f"o{i}"))
    cand = F.when(F.col(value).isNotNull(), F.struct(
        F.col(value).alias("v"), *neg, *[F.col(c).alias(f"c_{c}") for c in carry_cols]))
    cb = f"{INTERNAL}c_best"
    d = with_carry(ch, [(cb, F.max(cand), "max")])
    best = F.greatest(F.max(cand).over(ch.running()), F.col(cb))
    d = d.withColumn(f"{INTERNAL}best", best)
    return public(d.select(
        "*", *[F.col(f"{INTERNAL}best")[f"c_{c}"].alias(f"{prefix}{c}") for c in carry_cols],
        F.col(f"{INTERNAL}best")["v"].alias(f"{prefix}{value}")))


def running_top_values(df: DataFrame, key: str = "id", value: str = "vc", *, k: int = 3,
                       name: str = "top3", order=ARRIVAL_ORDER,
                       dedupe_on="seq", rows_per_chunk: int | None = None) -> DataFrame:
    """The ``k`` largest non-null values so far, descending, duplicates kept.

    Built level by level without collecting lists: the i-th largest after a
    row is the running maximum of ``least(value, (i-1)-th largest before the
    row)``.  Each level is one running maximum, so a hot key splits into
    chunks like any other running aggregate.
    """
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    d = ch.df
    prev_level = None
    levels = []
    for i in range(1, k + 1):
        cand = F.col(value) if prev_level is None else F.when(
            F.col(value).isNotNull() & F.col(prev_level).isNotNull(),
            F.least(F.col(value), F.col(prev_level)))
        cand_name = f"{INTERNAL}cand{i}"
        d = d.withColumn(cand_name, cand)
        carry = f"{INTERNAL}c_m{i}"
        d = with_carry(ch, [(carry, F.max(cand_name), "max")], source=d)
        level = f"{INTERNAL}m{i}"
        d = d.withColumn(level, F.greatest(F.max(cand_name).over(ch.running()), F.col(carry)))
        levels.append(level)
        if i < k:
            # The level just before this row: previous row's level, or the
            # earlier chunks' maximum for a chunk's first row.
            before = f"{INTERNAL}b{i}"
            d = d.withColumn(before, F.coalesce(
                F.lag(F.struct(F.col(level).alias("v"))).over(ch.window()),
                F.struct(F.col(carry).alias("v")))["v"])
            prev_level = before
    arr = F.filter(F.array(*[F.col(x) for x in levels]), lambda x: x.isNotNull())
    return public(d.withColumn(name, arr))


def previous_value(df: DataFrame, key: str = "id", value: str = "vc", *, first_default=None,
                   name: str = "prev_vc", order=ARRIVAL_ORDER, time_col: str = "arrival_time",
                   dedupe_on="seq", rows_per_chunk: int | None = None,
                   ttl_seconds: float | None = None) -> DataFrame:
    """The key's previous row's ``value``.

    The key's first row gets ``first_default``.  With ``ttl_seconds`` the
    previous value is forgotten (null) unless this row arrived less than that
    long after the previous row, measured on ``time_col``.
    """
    return public(scan_previous(df, key, value, first_default=first_default, name=name, order=order, time_col=time_col,
                                dedupe_on=dedupe_on, rows_per_chunk=rows_per_chunk, ttl_seconds=ttl_seconds)[1])


def scan_previous(df: DataFrame, key: str = "id", value: str = "vc", *, first_default=None,
                  name: str = "prev_vc", order=ARRIVAL_ORDER, time_col: str = "arrival_time",
                  dedupe_on="seq", rows_per_chunk: int | None = None,
                  ttl_seconds: float | None = None) -> tuple[Chunked, DataFrame]:
    """:func:`previous_value` before its layout is dropped, to aggregate the rows where they lie."""
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    t = F.unix_micros(F.col(time_col))
    rec = F.struct(F.col(value).alias("v"), t.alias("t"))
    cl = f"{INTERNAL}c_last"
    d = with_carry(ch, [(cl, F.max_by(rec, _order_struct(ch)), "last")])
    prev = F.coalesce(F.lag(rec).over(ch.window()), F.col(cl))
    d = d.withColumn(f"{INTERNAL}prev", prev)
    p = F.col(f"{INTERNAL}prev")
    if ttl_seconds is not None:
        out = F.when(p.isNotNull() & (t - p["t"] < F.lit(int(ttl_seconds * 1_000_000))), p["v"])
    else:
        dflt = F.lit(first_default).cast(df.schema[value].dataType)
        out = F.when(p.isNull(), dflt).otherwise(p["v"])
    return ch, d.withColumn(name, out)


def previous_time(df: DataFrame, key: str | Sequence[str], *, name: str = "prev_time",
                  order=ARRIVAL_ORDER, time_col: str = "arrival_time", dedupe_on="seq",
                  rows_per_chunk: int | None = None) -> DataFrame:
    """``time_col`` of the key's previous row (null for its first row)."""
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    cl = f"{INTERNAL}c_last"
    d = with_carry(ch, [(cl, F.max_by(F.col(time_col), _order_struct(ch)), "last")])
    return public(d.withColumn(name, F.coalesce(F.lag(time_col).over(ch.window()), F.col(cl))))


def running_histogram(df: DataFrame, key: str = "id", value: str = "vc", *,
                      name: str = "histogram", order=ARRIVAL_ORDER,
                      dedupe_on="seq", rows_per_chunk: int | None = None,
                      keep: Sequence[str] = ("seq", "id")) -> DataFrame:
    """Count of each distinct non-null value so far, as a full map on every row.

    Python walks each ``(key, chunk)`` in order, one Arrow batch at a time.  A
    chunk begins with the counts of the key's earlier chunks, which Spark
    aggregates.
    """
    ch = _chunks(df, key, order, dedupe_on, rows_per_chunk)
    chunk, known = f"{INTERNAL}chunk", f"{INTERNAL}known"
    order_names = [f"{INTERNAL}o{i}" for i in range(len(ch.order))]
    d = ch.df.select(*ch.part, *keep, value, F.lit(0).cast("long").alias(known), *[c.alias(n) for c, n in zip(ch.order, order_names)])
    if ch.split:
        hot = ch.df.where(f"{INTERNAL}hot")
        ends = hot.groupBy(*ch.keys).agg(F.max(chunk).alias("end"))
        # A value's count up to a chunk holds for the following chunks, up to
        # and with the next one that has the value.
        w = Window.partitionBy(*ch.keys, value).orderBy(chunk)
        earlier = (hot.where(F.col(value).isNotNull()).groupBy(*ch.keys, chunk, value).agg(F.count(F.lit(1)).alias("n"))
                   .join(ends, on=list(ch.keys))
                   .select(*ch.keys, value, F.sum("n").over(w).alias(known), F.col(chunk).alias("after"),
                           F.coalesce(F.lead(chunk).over(w), "end").alias("until"))
                   .where("after < until")
                   .select(*ch.keys, value, known, F.explode(F.sequence(F.col("after") + 1, "until")).alias(chunk)))
        d = d.unionByName(earlier, allowMissingColumns=True).repartition(*ch.part)
    # Snapshots leave Python as key and count arrays; the JVM builds the maps
    # (much cheaper than converting a Python dict per row).
    hk, hn = f"{INTERNAL}hk", f"{INTERNAL}hn"
    schema = T.StructType([d.schema[c] for c in keep] +
                          [T.StructField(hk, T.ArrayType(T.IntegerType())),
                           T.StructField(hn, T.ArrayType(T.LongType()))])
    keep_cols, part = list(keep), list(ch.part)

    def snapshots(batches):
        # Self-contained: runs in the Python workers.
        here, counts = None, {}
        for pdf in batches:
            keys, values = [], []
            for place, v, n in zip(zip(*(pdf[c].tolist() for c in part)), pdf[value].tolist(), pdf[known].tolist()):
                if place != here:
                    here, counts = place, {}
                if v is not None and v == v:
                    v = int(v)
                    counts[v] = counts.get(v, 0) + (n or 1)
                if not n:
                    keys.append(list(counts))
                    values.append(list(counts.values()))
            out = pdf.loc[pdf[known] == 0, keep_cols].copy()
            out[hk] = keys
            out[hn] = values
            yield out

    snaps = d.sortWithinPartitions(*part, F.col(known).desc(), *order_names).mapInPandas(snapshots, schema)
    return snaps.select(*keep, F.map_from_arrays(hk, hn).alias(name))


def block_index(df: DataFrame, key: str = "id", *, name: str = "k", order=ARRIVAL_ORDER,
                dedupe_on="seq",
                rows_per_chunk: int | None = None) -> DataFrame:
    """Position of every row within its key (1, 2, ...), for count windows."""
    return running_count(df, key, name=name, order=order,
                         dedupe_on=dedupe_on, rows_per_chunk=rows_per_chunk)
