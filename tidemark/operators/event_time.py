"""Event time, watermarks and late data, replayed exactly over a stored log.

A stream's watermark at a row is ``largest event time among the rows that
arrived before it - delay - 1 ms``, shared by all keys.  With ``E`` a window's
end minus 1 ms and ``L`` the allowed lateness, a row is

* on time when the watermark at its arrival is below ``E`` (or not set yet),
* late but accepted when ``E <= watermark < E + L``,
* too late otherwise.

Spark's own streaming watermark advances per micro-batch, so its late-row
decisions depend on where batches were cut.  These operators compute the
per-row rule from the arrival order ``(arrival_time, seq)`` instead, as one
global ordered scan split into arrival-time chunks (see
:mod:`tidemark.operators.scan`): the largest event time before each row is a
running maximum inside its chunk combined with the maximum of all earlier
chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.running import ARRIVAL_ORDER
from tidemark.operators.scan import INTERNAL, Chunked, chunk_ordered, group_chunks, public, with_carry

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"


def with_watermark(df: DataFrame, *, ts: str = "ts", delay_ms: int = 3000,
                   order: Sequence[str] = ARRIVAL_ORDER,
                   dedupe_on="seq", rows_per_chunk: int | None = None,
                   seen_before: int | None = None) -> DataFrame:
    """Add ``max_seen`` (largest earlier ``ts``, epoch seconds) and ``watermark_ms``.

    Rows with a null ``ts`` are dropped; rows equal in ``dedupe_on`` count once.
    Both columns are null for the first row, unless ``seen_before`` gives the
    largest ``ts`` of rows that arrived before all of ``df``.
    """
    return public(_scan_watermark(df, ts=ts, delay_ms=delay_ms, order=order, dedupe_on=dedupe_on,
                                  rows_per_chunk=rows_per_chunk, seen_before=seen_before)[1])


def _scan_watermark(df: DataFrame, *, ts: str = "ts", delay_ms: int = 3000, order: Sequence[str] = ARRIVAL_ORDER,
                    dedupe_on="seq", rows_per_chunk: int | None = None,
                    seen_before: int | None = None) -> tuple[Chunked, DataFrame]:
    """:func:`with_watermark` before its layout is dropped, to aggregate the rows where they lie."""
    ch = chunk_ordered(df.where(F.col(ts).isNotNull()), [], order,
                       dedupe_on=dedupe_on, rows_per_chunk=rows_per_chunk)
    carry = f"{INTERNAL}c_max"
    d = with_carry(ch, [(carry, F.max(ts), "max")])
    d = d.withColumn("max_seen", F.greatest(F.max(ts).over(ch.before()), F.col(carry), F.lit(seen_before).cast("long")))
    return ch, d.withColumn("watermark_ms", F.col("max_seen") * 1000 - F.lit(delay_ms) - 1)


def lateness_class(watermark_ms: Column, window_end_ms: Column, lateness_ms: int) -> Column:
    """``on_time`` / ``late`` / ``too_late`` of a row against one window."""
    e = window_end_ms - 1
    return (F.when(watermark_ms.isNull() | (watermark_ms < e), F.lit(ON_TIME))
            .when(watermark_ms < e + lateness_ms, F.lit(LATE))
            .otherwise(F.lit(TOO_LATE)))


def tumbling_start(ts: Column, size_s: int) -> Column:
    """Epoch-aligned window start (seconds) of an event time in seconds."""
    return F.floor(ts / size_s) * size_s


def classify_lateness(df: DataFrame, *, ts: str = "ts", size_s: int = 10,
                      delay_ms: int = 3000, lateness_ms: int = 2000, **scan) -> DataFrame:
    """Tag each row with its tumbling window and its lateness ``class``."""
    return public(_scan_lateness(df, ts=ts, size_s=size_s, delay_ms=delay_ms, lateness_ms=lateness_ms, **scan)[1])


def _scan_lateness(df: DataFrame, *, ts: str = "ts", size_s: int = 10, delay_ms: int = 3000,
                   lateness_ms: int = 2000, **scan) -> tuple[Chunked, DataFrame]:
    ch, d = _scan_watermark(df, ts=ts, delay_ms=delay_ms, **scan)
    start = tumbling_start(F.col(ts), size_s)
    d = d.withColumn("window_start", F.timestamp_seconds(start))
    end_ms = (start + size_s) * 1000
    return ch, d.withColumn("class", lateness_class(F.col("watermark_ms"), end_ms, lateness_ms))


def count_on_time(df: DataFrame, key: str = "id", *, ts: str = "ts", size_s: int = 10,
                  delay_ms: int = 3000, **scan) -> DataFrame:
    """Tumbling event-time counts per key over the rows a watermark lets through.

    A row counts only if the watermark at its arrival is before its window's
    end minus 1 ms; later rows are dropped, as a streaming window would.
    """
    ch, d = _scan_lateness(df, ts=ts, size_s=size_s, delay_ms=delay_ms, lateness_ms=0, **scan)
    return (group_chunks(ch, d.where(F.col("class") == ON_TIME), [key, "window_start"], [("n", F.count(F.lit(1)), "sum")])
            .select(key, "window_start",
                    (F.col("window_start") + F.make_dt_interval(secs=F.lit(size_s))).alias("window_end"),
                    "n"))


def lateness_counts(df: DataFrame, key: str = "id", **kw) -> DataFrame:
    """Per key and window, how many rows were on time, late and too late."""
    ch, d = _scan_lateness(df, **kw)
    return group_chunks(ch, d, [key, "window_start"], [
        (f"n_{c}", F.count(F.when(F.col("class") == c, 1)), "sum") for c in (ON_TIME, LATE, TOO_LATE)])


def allowed_lateness_firings(df: DataFrame, key: str = "id", value: str = "vc", *,
                             ts: str = "ts", size_s: int = 10, delay_ms: int = 3000,
                             lateness_ms: int = 3000, **scan) -> DataFrame:
    """Every firing of tumbling windows that accept late rows for ``lateness_ms``.

    A window fires once over its on-time rows when the watermark passes its
    end, then again, in full, after each accepted late row (in arrival
    order).  With no on-time row its first firing is at its first accepted
    row.  Too-late rows are ignored.
    """
    d = classify_lateness(df, ts=ts, size_s=size_s, delay_ms=delay_ms,
                          lateness_ms=lateness_ms, **scan)
    d = d.where(F.col("class") != TOO_LATE)
    v = F.col(value).cast("long")
    late = (F.col("class") == LATE).cast("int")
    # One pass per (key, window): on-time rows first, then late rows in
    # arrival order, with running count and sum.  The last on-time row gives
    # the first firing; every late row gives one more.
    w = Window.partitionBy(key, "window_start").orderBy(late, "arrival_time", "seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key, "window_start")
    d = d.select(key, "window_start", late.alias("late"),
                 F.count(F.lit(1)).over(upto).alias("n"), F.sum(v).over(upto).alias("vc_sum"),
                 F.sum(1 - late).over(whole).alias("n_on"))
    on_time_done = (F.col("late") == 0) & (F.col("n") == F.col("n_on"))
    firing = F.when(F.col("late") == 0, F.lit(0)).otherwise(
        F.col("n") - F.col("n_on") - F.when(F.col("n_on") > 0, 0).otherwise(1))
    out = d.where(on_time_done | (F.col("late") == 1))
    return out.select(key, "window_start",
                      (F.col("window_start") + F.make_dt_interval(secs=F.lit(size_s))).alias("window_end"),
                      firing.cast("int").alias("firing"), "n", "vc_sum")


def idle_gaps(df: DataFrame, source: str = "source_partition", *, timeout_s: float = 5.0,
              time_col: str = "arrival_time", order: Sequence[str] = ARRIVAL_ORDER,
              dedupe_on="seq", rows_per_chunk: int | None = None) -> DataFrame:
    """Stretches where a source delivered nothing for at least ``timeout_s``.

    One row per gap between consecutive records of a source:
    ``idle_from = earlier arrival + timeout`` and ``idle_until = later arrival``.
    Silence after a source's last record is not reported.
    """
    from tidemark.operators.running import previous_time
    d = previous_time(df, source, name="_prev", order=order, time_col=time_col,
                      dedupe_on=dedupe_on, rows_per_chunk=rows_per_chunk)
    us = int(timeout_s * 1_000_000)
    prev = F.col("_prev")
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(prev)
    return (d.where(prev.isNotNull() & (gap >= us))
            .select(source,
                    F.timestamp_micros(F.unix_micros(prev) + us).alias("idle_from"),
                    F.col(time_col).alias("idle_until")))


def deadlines(df: DataFrame, key: str, due: Column, *, name: str = "deadline",
              dedupe_on: str | None = "seq") -> DataFrame:
    """One firing per distinct ``(key, due time)``; equal registrations collapse.

    ``registrations`` counts the rows that set the deadline.  Timers that are
    set again before they fire do not fire twice.
    """
    d = df.distinct() if dedupe_on else df
    return (d.select(key, due.alias(name)).where(F.col(name).isNotNull())
            .groupBy(key, name).agg(F.count(F.lit(1)).alias("registrations")))


def delays_needed(df: DataFrame, key: str = "id", *, ts: str = "ts", size_s: int = 10, **scan) -> DataFrame:
    """What each watermark delay, in whole seconds, would let through.

    A reading needs the smallest delay with which the watermark at its arrival
    is before the end of its window.  One row per ``delay`` that some reading
    needs: the readings on time with it (``n_on_time``) and the windows per
    key whose readings all are (``n_complete``).  The last step sorts one row
    per distinct delay, so at most one per second of disorder.
    """
    start = tumbling_start(F.col(ts), size_s)
    needed = F.greatest(F.col("max_seen") - start - size_s + 1, F.lit(0).cast("long"))
    ch, d = _scan_watermark(df, ts=ts, **scan)
    counts = group_chunks(ch, d.withColumns({"start": start, "delay": needed}), [key, "start", "delay"],
                          [("n", F.count(F.lit(1)), "sum")], together=[key, "start"])
    longest = F.max("delay").over(Window.partitionBy(key, "start"))
    totals = (counts.withColumn("completes", (F.col("delay") == longest).cast("long")).groupBy("delay")
              .agg(F.sum("n").alias("n"), F.sum("completes").alias("completes")))
    up_to = Window.orderBy("delay")
    return totals.select("delay", F.sum("n").over(up_to).alias("n_on_time"), F.sum("completes").over(up_to).alias("n_complete"))
