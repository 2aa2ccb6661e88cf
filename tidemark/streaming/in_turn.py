"""Streams whose results depend on the order in which rows arrived.

Files reach a stream in any grouping: a micro-batch may hold an hour of one
input and a minute of the other.  These jobs therefore hold rows back until
every input, or a clock, has moved past them, and then take them in order.
Their results don't depend on where micro-batches were cut.

What a job remembers lies in tables of its own, one folder per micro-batch.
A micro-batch that is run again reads what the one before it left and
replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.joins import interval_join, join_watermark_lateness
from tidemark.operators.running import running_count
from tidemark.streaming.jobs import write_batch
from tidemark.streaming.upsert import CurrentRows

LEFT, RIGHT, CLOCK = 0, 1, 2


class Memory:
    """The rows that a job keeps from one micro-batch to the next."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        """What the micro-batch before ``batch_id`` kept."""
        if not batch_id:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{batch_id - 1}")

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{batch_id}")


class Progress:
    """Largest values seen so far, by name; null before the first."""

    def __init__(self, spark: SparkSession, path: str, names: str):
        self.names = names.split()
        self.memory = Memory(spark, path, ", ".join(f"{name} bigint" for name in self.names))

    def before(self, batch_id: int) -> dict[str, int | None]:
        row = self.memory.before(batch_id).first()
        return row.asDict() if row else dict.fromkeys(self.names)

    def keep(self, seen: dict[str, int | None], batch_id: int) -> None:
        self.memory.keep(self.memory.spark.createDataFrame([tuple(seen[n] for n in self.names)], self.memory.schema), batch_id)


def later(*values: int | None) -> int | None:
    return max((v for v in values if v is not None), default=None)


def _start(rows: DataFrame, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


MARK = "side int, seq bigint, key string, ts bigint, arrival_time timestamp"
PAIRS = "key string, left_seq bigint, right_seq bigint, left_ts bigint, right_ts bigint"
LATE_MARKS = "seq bigint, key string, ts bigint"


def run_interval_join(left: DataFrame, right: DataFrame, clock: DataFrame, out: str, checkpoint: str, *, lower: int = -2,
                      upper: int = 2, delay_ms: int = 3000, available_now: bool = True) -> StreamingQuery:
    """Join two streams of marks (``seq, key, ts, arrival_time``) on key where ``left.ts + lower <= right.ts <= left.ts + upper``.

    Pairs go to ``out/pairs``.  Marks behind the join watermark (see
    :func:`tidemark.operators.joins.join_watermark_lateness`) never join; they
    go to ``out/left_late`` and ``out/right_late``.  A mark is taken once both
    streams have delivered a later one, or the ``clock`` (a stream with a
    ``timestamp``) has passed its arrival.  Marks that can't join any more are
    forgotten, so what is kept is bounded by the tolerated disorder.
    """
    spark = left.sparkSession
    memory = Memory(spark, f"{out}/kept", f"{MARK}, taken boolean")
    progress = Progress(spark, f"{out}/progress", "left_at right_at clock left_ts right_ts")
    reach = max(abs(lower), abs(upper))

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen, kept = progress.before(batch_id), memory.before(batch_id)
        at = F.unix_micros("arrival_time")
        newest = batch.agg(*[F.max(F.when(F.col("side") == side, at)) for side in (LEFT, RIGHT, CLOCK)]).first()
        seen |= {name: later(seen[name], new) for name, new in zip(("left_at", "right_at", "clock"), newest)}
        both = None if None in (seen["left_at"], seen["right_at"]) else min(seen["left_at"], seen["right_at"])
        due = F.coalesce(at < F.lit(later(both, seen["clock"])).cast("long"), F.lit(False))
        marks = batch.where((F.col("side") != CLOCK) & F.col("ts").isNotNull()).unionByName(kept.where("not taken").drop("taken"))
        ready = marks.where(due)
        tagged = join_watermark_lateness(ready.where(F.col("side") == LEFT).drop("side"),
                                         ready.where(F.col("side") == RIGHT).drop("side"), delay_ms=delay_ms,
                                         seen_before=(seen["left_ts"], seen["right_ts"])).persist()
        try:
            tops = tagged.agg(*[F.max(F.when(F.col("side") == side, F.col("ts"))) for side in (LEFT, RIGHT)]).first()
            seen |= {name: later(seen[name], new) for name, new in zip(("left_ts", "right_ts"), tops)}
            known = (tagged.where("not late").select(*ready.columns, F.lit(True).alias("fresh"))
                     .unionByName(kept.where("taken").select(*ready.columns, F.lit(False).alias("fresh"))))
            columns = ("seq", "ts", "fresh")
            pairs = interval_join(known.where(F.col("side") == LEFT), known.where(F.col("side") == RIGHT),
                                  lower=lower, upper=upper, left_cols=columns, right_cols=columns)
            write_batch(pairs.where("left_fresh or right_fresh").drop("left_fresh", "right_fresh"), f"{out}/pairs", batch_id)
            for side, name in ((LEFT, "left_late"), (RIGHT, "right_late")):
                write_batch(tagged.where(F.col("late") & (F.col("side") == side)).select("seq", "key", "ts"), f"{out}/{name}", batch_id)
            if None not in (seen["left_ts"], seen["right_ts"]):
                watermark_ms = min(seen["left_ts"], seen["right_ts"]) * 1000 - delay_ms - 1
                known = known.where((F.col("ts") + reach) * 1000 >= watermark_ms)
            memory.keep(known.select(*ready.columns, F.lit(True).alias("taken"))
                        .unionByName(marks.where(~due).withColumn("taken", F.lit(False))), batch_id)
            progress.keep(seen, batch_id)
        finally:
            tagged.unpersist()

    def side(marks: DataFrame, number: int) -> DataFrame:
        return marks.select(F.lit(number).alias("side"), "seq", "key", "ts", "arrival_time")

    ticks = clock.select(F.lit(CLOCK).alias("side"), F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("key"),
                         F.lit(None).cast("long").alias("ts"), F.col("timestamp").alias("arrival_time"))
    return _start(side(left, LEFT).unionByName(side(right, RIGHT)).unionByName(ticks), sink, checkpoint, available_now)


def joined_and_late(spark: SparkSession, out: str) -> DataFrame:
    """All outputs of :func:`run_interval_join` as one table, told apart by ``kind``."""
    def late(name: str, own: str, other: str) -> DataFrame:
        return spark.read.schema(LATE_MARKS).parquet(f"{out}/{name}").select(
            F.lit(name).alias("kind"), F.col("seq").alias(f"{own}_seq"), F.lit(None).cast("long").alias(f"{other}_seq"), "key",
            F.col("ts").alias(f"{own}_ts"), F.lit(None).cast("long").alias(f"{other}_ts"))

    pairs = spark.read.schema(PAIRS).parquet(f"{out}/pairs")
    return (pairs.select(F.lit("pair").alias("kind"), "left_seq", "right_seq", "key", "left_ts", "right_ts")
            .unionByName(late("left_late", "left", "right")).unionByName(late("right_late", "right", "left")))


RECORD = "message string, kafka_time timestamp, kafka_partition int, kafka_offset bigint"
UPDATE = "message string, kafka_time timestamp, n bigint"
RANKED = "window_start timestamp, window_end timestamp, rank int, message string, n bigint"


def windows_of(updates: DataFrame, size_s: int = 5, slide_s: int = 3) -> DataFrame:
    """Count updates (:data:`UPDATE`) once for each sliding window that holds them."""
    rows = updates.select(F.window("kafka_time", f"{size_s} seconds", f"{slide_s} seconds").alias("w"), "message", "n")
    return rows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "message", "n")


def ranked(rows: DataFrame) -> DataFrame:
    """The updates of each window by highest count, then by message.

    The rank is a running count in that order, which splits a window with
    very many updates over several tasks.
    """
    out = running_count(rows, ["window_start", "window_end"], name="rank", order=[F.col("n").desc(), F.col("message")], dedupe_on=None)
    return out.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "message", "n")


def run_leaderboard(messages: DataFrame, clock: DataFrame, out: str, checkpoint: str, *, size_s: int = 5, slide_s: int = 3,
                    delay_s: float = 60, available_now: bool = True) -> StreamingQuery:
    """Count a stream of messages (:data:`RECORD`) and rank the count updates of each sliding window once, in ``out/windows``.

    Producer times may be up to ``delay_s`` out of order.  A message older
    than that is counted when it comes, and ranked only in windows that are
    still open.  The ``clock`` (a stream with a ``timestamp``) closes windows
    while no messages come.
    """
    spark = messages.sparkSession
    waiting, opened = Memory(spark, f"{out}/waiting", RECORD), Memory(spark, f"{out}/open", UPDATE)
    counts = CurrentRows(spark, f"{out}/counts", "message string, n bigint", ["message"], ["n"], buckets=8)
    progress = Progress(spark, f"{out}/progress", "newest clock closed")

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = progress.before(batch_id)
        at, is_tick = F.unix_micros("kafka_time"), F.col("message").isNull()
        newest = batch.agg(F.max(F.when(~is_tick, at)), F.max(F.when(is_tick, at))).first()
        seen |= {"newest": later(seen["newest"], newest[0]), "clock": later(seen["clock"], newest[1])}
        ordered = None if seen["newest"] is None else seen["newest"] - int(delay_s * 1_000_000)
        closed, now = seen["closed"], later(seen["closed"], ordered, seen["clock"])
        records = batch.where(~is_tick).unionByName(waiting.before(batch_id))
        due = F.coalesce(at < F.lit(now).cast("long"), F.lit(False))
        fresh = running_count(records.where(due), "message", order=("kafka_time", "kafka_partition", "kafka_offset"), dedupe_on=None)
        earlier = counts.read(before=batch_id).withColumnRenamed("n", "n_before")
        fresh = fresh.join(earlier, "message", "left").select(
            "message", "kafka_time", (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("n")).persist()
        try:
            counts.merge(fresh.select("message", "n"), batch_id)
            updates = fresh.unionByName(opened.before(batch_id))
            end = F.unix_micros("window_end")
            over = end <= F.lit(now).cast("long")
            if closed is not None:
                over &= end > closed
            write_batch(ranked(windows_of(updates, size_s, slide_s).where(over)), f"{out}/windows", batch_id)
            still = F.lit(True) if now is None else at > now - size_s * 1_000_000
            opened.keep(updates.where(still), batch_id)
            waiting.keep(records.where(~due), batch_id)
            progress.keep(seen | {"closed": now}, batch_id)
        finally:
            fresh.unpersist()

    ticks = clock.select(F.lit(None).cast("string").alias("message"), F.col("timestamp").alias("kafka_time"),
                         F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("long").alias("kafka_offset"))
    rows = messages.where("message is not null").select(*ticks.columns)
    return _start(rows.unionByName(ticks), sink, checkpoint, available_now)
