"""Stream joins expressed as equi-joins Spark can plan and partition.

* window join: equal key and the same tumbling event-time window;
* interval join: equal key and ``left.ts + lower <= right.ts <= left.ts + upper``.
  Both sides get a time bucket; each right row is copied to the (at most
  two) left buckets it can match, so the join is an equi-join on
  ``(key, bucket)`` with a residual range filter and a hot key is spread
  over its buckets instead of forming one giant group;
* interval join with late outputs: rows behind the join watermark (the
  smaller of the two inputs' watermarks) go to their side's late output;
* unbounded join: all pairs with an equal id over all history;
* as-of lookup: each row gets the latest control value that arrived at or
  before it, by one ordered scan over the merged streams.

Rows with a null key never join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import INTERNAL, chunk_ordered, public, with_carry
from tidemark.session import write_once


def window_join(left: DataFrame, right: DataFrame, *, key: str = "key", ts: str = "ts",
                size_s: int = 5, left_cols=("seq", "ts"), right_cols=("seq", "ts")) -> DataFrame:
    """Pairs with an equal key whose event times fall in the same window.

    Output: ``key``, ``left_<c>`` and ``right_<c>`` for the chosen columns,
    and ``window_start``.
    """
    def side(df, cols, prefix):
        return (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                .select(F.col(key).alias(key), (F.floor(F.col(ts) / size_s) * size_s).alias(f"{INTERNAL}w"),
                        *[F.col(c).alias(f"{prefix}{c}") for c in cols]))
    pairs = side(left, left_cols, "left_").join(side(right, right_cols, "right_"), on=[key, f"{INTERNAL}w"])
    return pairs.withColumn("window_start", F.timestamp_seconds(F.col(f"{INTERNAL}w"))).drop(f"{INTERNAL}w")


def interval_join(left: DataFrame, right: DataFrame, *, key: str = "key", ts: str = "ts",
                  lower: int = -2, upper: int = 2, bucket: int | None = None,
                  left_cols=("seq", "ts"), right_cols=("seq", "ts")) -> DataFrame:
    """Pairs with equal key and ``left.ts + lower <= right.ts <= left.ts + upper``.

    ``bucket`` (seconds, default ``upper - lower``) sets the time bucket;
    each right row lands in every left bucket its range can reach.
    """
    if lower > upper:
        raise ValueError("lower must not exceed upper")
    width = bucket or max(1, upper - lower)
    lt, rt = f"left_{ts}", f"right_{ts}"
    lsel = [F.col(c).alias(f"left_{c}") for c in left_cols]
    rsel = [F.col(c).alias(f"right_{c}") for c in right_cols]
    if ts not in left_cols:
        lsel.append(F.col(ts).alias(lt))
    if ts not in right_cols:
        rsel.append(F.col(ts).alias(rt))
    b = f"{INTERNAL}b"
    lft = (left.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
           .select(F.col(key).alias(key), *lsel, F.floor(F.col(ts) / width).alias(b)))
    rgt = (right.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
           .select(F.col(key).alias(key), *rsel,
                   F.explode(F.sequence(F.floor((F.col(ts) - upper) / width),
                                        F.floor((F.col(ts) - lower) / width))).alias(b)))
    pairs = lft.join(rgt, on=[key, b])
    pairs = pairs.where((F.col(rt) >= F.col(lt) + lower) & (F.col(rt) <= F.col(lt) + upper))
    return pairs.drop(b)


def join_watermark_lateness(left: DataFrame, right: DataFrame, *, ts: str = "ts",
                            delay_ms: int = 3000, time_col: str = "arrival_time",
                            rows_per_chunk: int | None = None,
                            seen_before: tuple[int | None, int | None] = (None, None)) -> DataFrame:
    """Merge two inputs in arrival order and flag rows behind the join watermark.

    The inputs arrive as one sequence ordered by ``time_col``, left before
    right at equal times, then by ``seq``.  Each side's watermark is its
    largest earlier ``ts`` minus ``delay_ms`` minus 1 ms; the join watermark
    is the smaller one, unset until both sides have delivered a row.  Output:
    the union of both inputs (rows with a null ``ts`` dropped) with ``side``
    (0 left, 1 right) and ``late``.  ``seen_before`` holds each side's largest
    ``ts`` among rows that arrived before all of these.
    """
    cols = sorted(set(left.columns) | set(right.columns))

    def tagged(df, side):
        present = set(df.columns)
        return df.where(F.col(ts).isNotNull()).select(
            *[F.col(c) if c in present else F.lit(None).alias(c) for c in cols],
            F.lit(side).alias("side"))
    merged = tagged(left, 0).unionByName(tagged(right, 1), allowMissingColumns=True)
    ch = chunk_ordered(merged, [], [time_col, "side", "seq"], rows_per_chunk=rows_per_chunk)
    lts = F.when(F.col("side") == 0, F.col(ts))
    rts = F.when(F.col("side") == 1, F.col(ts))
    cl, cr = f"{INTERNAL}c_l", f"{INTERNAL}c_r"
    d = with_carry(ch, [(cl, F.max(lts), "max"), (cr, F.max(rts), "max")])
    seen_l, seen_r = (F.lit(seen).cast("long") for seen in seen_before)
    max_l = F.greatest(F.max(lts).over(ch.before()), F.col(cl), seen_l)
    max_r = F.greatest(F.max(rts).over(ch.before()), F.col(cr), seen_r)
    wm = F.least(max_l * 1000, max_r * 1000) - delay_ms - 1
    d = d.withColumn("join_watermark_ms", F.when(max_l.isNotNull() & max_r.isNotNull(), wm))
    d = d.withColumn("late", F.coalesce(F.col(ts) * 1000 < F.col("join_watermark_ms"), F.lit(False)))
    return public(d)


CONTROL_BROADCAST_ROWS = 100_000
MAX_LOOKUP_BUCKETS = 200_000


def as_of_control(data: DataFrame, control: DataFrame, *, value: str = "threshold",
                  default=0, time_col: str = "arrival_time", name: str = "threshold",
                  data_dedupe: str | None = "seq", rows_per_chunk: int | None = None) -> DataFrame:
    """Each data row with the latest control ``value`` arrived at or before it.

    Control rows are ``(arrival_time, seq, value)``; on equal arrival times a
    control row applies to data rows of that instant and the later ``seq``
    wins among control rows.  ``default`` applies before the first control.

    A control stream is usually small: when it has at most
    ``CONTROL_BROADCAST_ROWS`` rows (counted first), the data rows look the
    value up in a broadcast table of time buckets, with no shuffle or sort of
    the data.  Otherwise both inputs are merged and scanned in time order,
    so the control stream never has to fit in one task or one broadcast.
    """
    if data_dedupe:
        data = data.distinct()
    t = F.unix_micros(F.col(time_col))
    entry = F.struct(t.alias("at"), F.col("seq").alias("cseq"), F.col(value).alias("v"))
    info = control.agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi"),
                       F.max(entry).alias("last")).first()
    if info["n"] <= CONTROL_BROADCAST_ROWS:
        return _as_of_lookup(data, control, info, value=value, default=default, time_col=time_col,
                             name=name)
    return _as_of_scan(data, control, value=value, default=default, time_col=time_col,
                       name=name, rows_per_chunk=rows_per_chunk)


def _as_of_lookup(data: DataFrame, control: DataFrame, info, *, value, default, time_col,
                  name) -> DataFrame:
    """Broadcast lookup: per time bucket, the control values that can apply in it.

    Buckets cover the control rows' time span.  A bucket's list holds the
    last control row before the bucket and every control row inside it, in
    order; a data row keeps the last entry not after its own time.  Data
    rows after the last bucket take the last control value, rows before the
    first control the default.  There are at most about as many buckets as
    control rows, and never more than ``MAX_LOOKUP_BUCKETS``.
    """
    from pyspark.sql import Window
    dtype = control.schema[value].dataType
    if not info["n"]:
        return data.withColumn(name, F.lit(default).cast(dtype))
    t = F.unix_micros(F.col(time_col))
    lo, hi = info["lo"], info["hi"]
    span = hi - lo + 1
    width = max(1_000_000, -(-span // info["n"]), -(-span // MAX_LOOKUP_BUCKETS))
    b0, b1 = lo // width, hi // width
    ctl = control.select(t.alias("at"), F.col("seq").alias("cseq"), F.col(value).alias("v"))
    entry = F.struct(F.col("at"), F.col("cseq"), F.col("v"))
    buckets = data.sparkSession.range(b0, b1 + 1).withColumnRenamed("id", "b")
    inside = ctl.select(F.floor(F.col("at") / width).alias("b"), entry.alias("e"))
    # Latest entry strictly before each bucket, carried through empty buckets.
    ends = ctl.groupBy((F.floor(F.col("at") / width) + 1).alias("b")).agg(F.max(entry).alias("e"))
    before = (buckets.join(ends, "b", "left")
              .withColumn("e", F.max("e").over(
                  Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    lists = (before.where(F.col("e").isNotNull()).unionByName(inside)
             .groupBy("b").agg(F.array_sort(F.collect_list("e")).alias(f"{INTERNAL}entries")))
    b = f"{INTERNAL}b"
    d = data.withColumn(b, F.floor(t / width))
    d = d.join(F.broadcast(lists.withColumnRenamed("b", b)), on=b, how="left")
    usable = F.filter(F.col(f"{INTERNAL}entries"), lambda e: e["at"] <= t)
    last = F.lit(info["last"]["v"]).cast(dtype)
    found = (F.when(F.col(b) > b1, last)
             .when(F.size(usable) > 0, F.element_at(usable, -1)["v"]))
    d = d.withColumn(name, F.coalesce(found, F.lit(default).cast(dtype)))
    return d.drop(b, f"{INTERNAL}entries")


def _as_of_scan(data: DataFrame, control: DataFrame, *, value, default, time_col, name,
                rows_per_chunk) -> DataFrame:
    """Merge both inputs and carry the latest control value along the time order."""
    dcols = data.columns
    merged = (control.select(F.col(time_col), F.col("seq").alias(f"{INTERNAL}cseq"),
                             F.col(value).alias(f"{INTERNAL}cv"), F.lit(0).alias(f"{INTERNAL}kind"))
              .unionByName(data.select("*", F.lit(1).alias(f"{INTERNAL}kind")), allowMissingColumns=True))
    order = [time_col, f"{INTERNAL}kind", F.coalesce(F.col(f"{INTERNAL}cseq"), F.col("seq"))]
    ch = chunk_ordered(merged, [], order, rows_per_chunk=rows_per_chunk)
    cv = F.col(f"{INTERNAL}cv")
    latest = F.when(cv.isNotNull(), F.struct(*[c.alias(f"o{i}") for i, c in enumerate(ch.order)], cv.alias("v")))
    carry = f"{INTERNAL}c_last"
    d = with_carry(ch, [(carry, F.max(latest), "max")])
    local = F.last(cv, ignorenulls=True).over(ch.running())
    d = d.withColumn(name, F.coalesce(local, F.col(carry)["v"], F.lit(default)))
    return public(d.where(F.col(f"{INTERNAL}kind") == 1)).select(*dcols, name)


PAIRS_PER_TASK = 20_000_000


def salted_join(left: DataFrame, right: DataFrame, key: str, *, left_id: str, right_id: str,
                pairs_per_task: int | None = None) -> DataFrame:
    """Inner equi-join on ``key`` (non-null) that spreads hot keys over many tasks.

    A key is hot when its rows make more than ``pairs_per_task`` pairs.  Its
    pairs form a grid: left rows are dealt over the grid's rows by a hash of
    ``left_id`` and right rows over its columns by a hash of ``right_id``,
    each copied to all cells of its row or column, so that every pair is made
    once, in one cell.  The hashes are stable under retries.  With no hot key
    this is a plain join.
    """
    pairs_per_task = pairs_per_task or PAIRS_PER_TASK
    left, right = left.where(F.col(key).isNotNull()), right.where(F.col(key).isNotNull())
    n_left, n_right, rows, cols = (f"{INTERNAL}{x}" for x in ("n_left", "n_right", "rows", "cols"))
    sizes = (left.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(n_left))
             .join(right.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias(n_right)), key))
    cells = F.ceil(F.col(n_left) * F.col(n_right) / pairs_per_task)
    hot = sizes.where(cells > 1).select(
        key, cells.alias("cells"), F.least(cells, F.ceil(F.sqrt(cells * F.col(n_left) / F.col(n_right)))).alias(rows))
    hot = write_once(hot.select(key, rows, F.ceil(F.col("cells") / F.col(rows)).alias(cols)), "hot_keys")
    if hot.isEmpty():
        return left.join(right, on=key)
    row, col = f"{INTERNAL}row", f"{INTERNAL}col"

    def dealt(df: DataFrame, by: str, own: str, own_size: str, other: str, other_size: str) -> DataFrame:
        df = df.join(hot, on=key, how="left").withColumn(
            own, F.pmod(F.xxhash64(F.col(by)), F.coalesce(F.col(own_size), F.lit(1))))
        copies = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(other_size), F.lit(1)) - 1)
        return df.withColumn(other, F.explode(copies)).drop(rows, cols)

    return (dealt(left, left_id, row, rows, col, cols)
            .join(dealt(right, right_id, col, cols, row, rows), on=[key, row, col]).drop(row, col))
