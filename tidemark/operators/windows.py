"""Time windows, sessions, count windows and whole-history aggregates.

Time windows are ``[start, end)``, aligned to the epoch, and give no row when
empty; a window's time column is event time (``ts`` seconds) or arrival time.
Copies of a reading (rows equal in ``seq``) count once: the rows are first
laid out by ``(key, window)`` and deduplicated inside that layout, so the
deduplication costs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.running import ARRIVAL_ORDER, running_count
from tidemark.operators.scan import INTERNAL, chunk_ordered, group_chunks, lay_out, with_carry

WINDOWS_PER_BLOCK = 10  # at most a tenth of the rows then belong to two blocks


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros(interval: str) -> Column:
    return F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL '{interval}'"))


def window_column(time: Column | str, size: str, slide: str | None = None) -> Column:
    """``struct<start, end>`` of each window holding ``time`` (sliding when ``slide``).

    Sliding windows are exploded: unlike ``F.window``, that keeps rows known
    to be laid out by a key, so they can be grouped where they lie.
    """
    if not slide:
        return F.window(_col(time), size)
    t, back = F.unix_micros(_col(time)), -F.expr(f"INTERVAL '{slide}'")
    latest, earliest = t - F.pmod(t, _micros(slide)), t - _micros(size) + 1
    starts = F.sequence(F.timestamp_micros(latest), F.timestamp_micros(earliest), back)
    ends = F.sequence(F.timestamp_micros(latest + _micros(size)), F.timestamp_micros(t + 1), back)
    return F.explode(F.arrays_zip(starts.alias("start"), ends.alias("end")))


def _one_per_seq(df: DataFrame, layout: Sequence[str], dedupe_on: str | None, rows: int | None = None) -> DataFrame:
    if not dedupe_on:
        return df
    return lay_out(df, layout, df.count() if rows is None else rows).distinct()


def _block_start(micros: Column, window_length: Column) -> Column:
    """Start of the block of ``WINDOWS_PER_BLOCK`` window lengths that holds a time."""
    return micros - F.pmod(micros, window_length * WINDOWS_PER_BLOCK)


def window_agg(df: DataFrame, keys: Sequence[str], time: Column | str, size: str,
               slide: str | None = None, *, value: str = "vc", dedupe_on: str | None = "seq",
               extra: Sequence[Column] = ()) -> DataFrame:
    """Per key and window: ``n`` rows and ``vc_sum`` (64-bit sum of non-null values).

    ``extra`` adds further aggregate columns.  Output columns: keys,
    ``window_start``, ``window_end``, ``n``, ``vc_sum``, extras.
    """
    block, blocks = f"{INTERNAL}block", []
    if slide and dedupe_on:
        # Overlapping windows share rows, so a key's time is cut into blocks.
        # A block gets the rows of all windows that start in it: the few near
        # its end go to the next block as well.  Copies are removed and whole
        # windows aggregated where the block lies, after one shuffle of the rows.
        # A task takes half the usual rows, as it holds two tables of its windows.
        t, length = F.unix_micros(_col(time)), _micros(size)
        both = F.array(_block_start(t, length), _block_start(t - length + 1, length))
        placed = df.withColumn(block, F.explode(F.array_distinct(both)))
        df, blocks = _one_per_seq(placed, [*keys, block], dedupe_on, 2 * df.count()), [block]
    d = df.select("*", window_column(time, size, slide).alias(f"{INTERNAL}w"))
    d = d.select("*", F.col(f"{INTERNAL}w.start").alias("window_start"),
                 F.col(f"{INTERNAL}w.end").alias("window_end")).drop(f"{INTERNAL}w")
    if blocks:
        d = d.where(_block_start(F.unix_micros("window_start"), length) == F.col(block))
    if not slide:
        # One window per row: remove copies inside the (key, window) layout
        # the aggregate needs anyway, so deduplication costs no extra shuffle.
        d = _one_per_seq(d, [*keys, "window_start"], dedupe_on)
    return (d.groupBy(*keys, *blocks, "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias("vc_sum"), *extra).drop(*blocks))


def window_all_agg(df: DataFrame, time: Column | str, size: str, *, value: str = "vc",
                   dedupe_on: str | None = "seq") -> DataFrame:
    """Windows over all keys together.

    One window gathers every key's rows, so copies are removed by ``seq``
    first and the window counts are then pre-aggregated on the map side.
    """
    d = _one_per_seq(df, df.columns, dedupe_on)
    w = window_column(time, size)
    return (d.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(value).cast("long")).alias("vc_sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "vc_sum"))


def window_first_and_sum(df: DataFrame, key: str, time: Column | str, size: str, *,
                         first_of: str = "ts", value: str = "vc",
                         order: Sequence[str] = ARRIVAL_ORDER, dedupe_on: str | None = "seq") -> DataFrame:
    """Each window reduced to one record: the first row's ``first_of`` and the value sum."""
    order_key = F.struct(*[F.col(c) for c in order])
    return window_agg(df, [key], time, size, value=value, dedupe_on=dedupe_on,
                      extra=[F.min_by(F.struct(F.col(first_of).alias("v")), order_key)["v"].alias("first_ts")])


def window_contents(df: DataFrame, key: str, time: Column | str, size: str, *,
                    fields: Sequence[str] = ("seq", "ts", "vc"), dedupe_on: str | None = "seq") -> DataFrame:
    """Bounds, row count and every row of each window, sorted by the first field."""
    rows = F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields])))
    return window_agg(df, [key], time, size, dedupe_on=dedupe_on, extra=[rows.alias("readings")])


def sessions(df: DataFrame, key: str, time: str, gap_seconds: float, *, value: str = "vc",
             order: Sequence[str] = ARRIVAL_ORDER, dedupe_on: str | None = "seq",
             rows_per_chunk: int | None = None) -> DataFrame:
    """Sessions per key that end after ``gap_seconds`` of silence.

    Rows exactly one gap apart share a session; a session starts at its first
    row and ends at its last row plus the gap.  Built as an ordered scan: a
    row opens a session when the key's previous row is more than the gap
    before it, the session number is the running count of such rows, and the
    sessions are then aggregated chunk by chunk.  A busy key is split into
    chunks like any other ordered scan, so no task ever holds all of one key's
    rows.
    """
    ch = chunk_ordered(df, [key], order, dedupe_on=dedupe_on, rows_per_chunk=rows_per_chunk)
    t = F.unix_micros(F.col(time))
    cl = f"{INTERNAL}c_last"
    d = with_carry(ch, [(cl, F.max_by(F.col(time), F.struct(*ch.order)), "last")])
    prev = F.coalesce(F.lag(time).over(ch.window()), F.col(cl))
    gap_us = int(gap_seconds * 1_000_000)
    d = d.withColumn(f"{INTERNAL}open", (prev.isNull() | (t - F.unix_micros(prev) > gap_us)).cast("long"))
    cs = f"{INTERNAL}c_opened"
    d = with_carry(ch, [(cs, F.sum(f"{INTERNAL}open"), "sum")], source=d)
    d = d.withColumn("session", F.sum(f"{INTERNAL}open").over(ch.running()) + F.coalesce(F.col(cs), F.lit(0)))
    out = group_chunks(ch, d, [key, "session"], [
        ("session_start", F.min(time), "min"), (f"{INTERNAL}last", F.max(time), "max"),
        ("n", F.count(F.lit(1)), "sum"), ("vc_sum", F.sum(F.col(value).cast("long")), "sum")])
    end = F.timestamp_micros(F.unix_micros(F.col(f"{INTERNAL}last")) + gap_us)
    return out.select(key, "session_start", end.alias("session_end"), "n", "vc_sum")


def count_blocks(df: DataFrame, key: str = "id", size: int = 100, *, value: str = "vc",
                 order: Sequence[str] = ARRIVAL_ORDER,
                 dedupe_on: str | None = "seq", rows_per_chunk: int | None = None) -> DataFrame:
    """Every complete block of ``size`` consecutive rows of a key; tails are dropped."""
    d = running_count(df, key, name="_pos", order=order,
                      dedupe_on=dedupe_on, rows_per_chunk=rows_per_chunk)
    d = d.withColumn("block", F.floor((F.col("_pos") - 1) / size).cast("long"))
    pos = F.col("_pos")
    out = (d.groupBy(key, "block")
           .agg(F.count(F.lit(1)).alias(f"{INTERNAL}n"),
                F.min_by("seq", pos).alias("first_seq"), F.max_by("seq", pos).alias("last_seq"),
                F.sum(F.col(value).cast("long")).alias("vc_sum")))
    return out.where(F.col(f"{INTERNAL}n") == size).drop(f"{INTERNAL}n")


def count_sliding(df: DataFrame, key: str = "id", size: int = 10, slide: int = 2, *,
                  value: str = "vc", order: Sequence[str] = ARRIVAL_ORDER,
                  dedupe_on: str | None = "seq",
                  rows_per_chunk: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a key, the sum over its last ``size`` rows.

    Uses key-wide prefix sums: the sum over rows ``k-n+1..k`` is
    ``S(k) - S(k-n)``.  ``S(k-n)`` comes from ``lag`` inside a chunk; for the
    first rows of a split chunk it comes from the previous chunks' last
    ``size`` rows through a small exact join on ``(key, position)``.
    """
    ch = chunk_ordered(df, [key], order, dedupe_on=dedupe_on, rows_per_chunk=rows_per_chunk)
    v = F.col(value).cast("long")
    cs, cc, cn = f"{INTERNAL}c_s", f"{INTERNAL}c_c", f"{INTERNAL}c_n"
    d = with_carry(ch, [(cs, F.sum(v), "sum"), (cc, F.count(v), "sum"), (cn, F.count(F.lit(1)), "sum")])
    local_pos = F.row_number().over(ch.window())
    d = d.select("*",
                 local_pos.alias(f"{INTERNAL}p"),
                 F.count(F.lit(1)).over(ch.whole()).alias(f"{INTERNAL}size"),
                 (F.coalesce(F.col(cn), F.lit(0)) + local_pos).alias("k"),
                 (F.coalesce(F.col(cs), F.lit(0)) + F.coalesce(F.sum(v).over(ch.running()), F.lit(0))).alias(f"{INTERNAL}S"),
                 (F.coalesce(F.col(cc), F.lit(0)) + F.count(v).over(ch.running())).alias(f"{INTERNAL}C"))
    k, p = F.col("k"), F.col(f"{INTERNAL}p")
    S, C = F.col(f"{INTERNAL}S"), F.col(f"{INTERNAL}C")
    n = F.least(F.lit(size).cast("long"), k)
    lag_s = F.lag(S, size).over(ch.window())
    lag_c = F.lag(C, size).over(ch.window())
    d = d.select("*",
                 F.when(k <= size, F.lit(0)).when(p > size, lag_s).alias(f"{INTERNAL}S0"),
                 F.when(k <= size, F.lit(0)).when(p > size, lag_c).alias(f"{INTERNAL}C0"))
    d = d.where(k % slide == 0) if ch.split is False else d
    if ch.split:
        # Rows whose window reaches into earlier chunks fetch S(k - size) from
        # those chunks' tails; such a row is among the last `size` rows of its
        # own chunk, so both sides of the join are small.
        tail = (d.where(F.col(f"{INTERNAL}size") - p < size)
                .select(*[F.col(c).alias(f"{INTERNAL}t{c}") for c in ch.keys],
                        (k + size).alias(f"{INTERNAL}target"),
                        S.alias(f"{INTERNAL}tS"), C.alias(f"{INTERNAL}tC")))
        need = F.col(f"{INTERNAL}S0").isNull() & (k % slide == 0)
        cond = F.col("k") == F.col(f"{INTERNAL}target")
        for c in ch.keys:
            cond = cond & (F.col(c) == F.col(f"{INTERNAL}t{c}"))
        fix = (d.where(need).join(tail, on=cond, how="left")
               .withColumn(f"{INTERNAL}S0", F.col(f"{INTERNAL}tS"))
               .withColumn(f"{INTERNAL}C0", F.col(f"{INTERNAL}tC"))
               .select(*d.columns))
        d = d.where(~need & (k % slide == 0)).unionByName(fix)
    nonnull = C - F.col(f"{INTERNAL}C0")
    out = d.select(key, "k", "seq", n.alias("n"),
                   F.when(nonnull > 0, S - F.col(f"{INTERNAL}S0")).alias("vc_sum"))
    return out


def global_agg(df: DataFrame, key: str, *, value: str = "vc", dedupe_on: str | None = "seq") -> DataFrame:
    """All-history aggregates per key: rows, 64-bit sum and maximum of the value.

    Copies are removed by ``seq`` (an evenly spread shuffle); the aggregate
    is then pre-combined per partition, so a hot key costs no more than a
    cold one.
    """
    d = _one_per_seq(df, df.columns, dedupe_on)
    return d.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                              F.sum(F.col(value).cast("long")).alias("vc_sum"),
                              F.max(value).alias("vc_max"))


def hourly_series(df: DataFrame, key: str = "id", value: str = "vc", *, ts: str = "ts",
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Rows and last known value per key and hour, also for hours in which the key was silent.

    The series has the hours in which any key has a row; each key has those
    from its first to its last.  ``level`` is the value with the largest event
    time before the hour's end, of equal ones the last in ``order``.

    Rows are pre-combined per key and hour, so what follows grows with the
    number of hours, not with a hot key's rows.
    """
    hour = F.floor(F.col(ts) / 3600).cast("long")
    own = df.distinct().groupBy(key, hour.alias("hour")).agg(
        F.count("*").alias("n"), F.max_by(value, F.struct(ts, *order)).alias("level"))
    # The few distinct hours are numbered, so a stray date leaves no gap to fill.
    hours = own.select("hour").distinct().withColumn("number", F.row_number().over(Window.orderBy("hour")))
    own = own.join(hours, "hour").withColumn("next", F.lead("number").over(Window.partitionBy(key).orderBy("number")))
    last = F.coalesce(F.col("next") - 1, F.col("number"))
    rows = own.withColumn("at", F.explode(F.sequence("number", last))).join(
        hours.select(F.col("number").alias("at"), F.col("hour").alias("own_hour")), "at")
    return rows.select(key, F.timestamp_seconds(F.col("own_hour") * 3600).alias("hour_start"),
                       F.when(F.col("at") == F.col("number"), F.col("n")).otherwise(0).cast("long").alias("n"), "level")
