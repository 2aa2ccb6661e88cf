"""Pairing the marks of two streams one to one, with timers for marks that stay alone."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidemark.streaming.stateful import use_rocksdb

SETTLED = "kind string, key string, left_seq bigint, right_seq bigint, settled_at timestamp"
ALONE = ("left_alone", "right_alone")
EPOCH = dt.datetime(1970, 1, 1)


class OneToOne(StatefulProcessor):
    """Pairs each mark of a key with the earliest waiting mark of the other side, at most ``wait_us`` older.

    The state holds marks as ``[arrival, side, seq]``: those ``ahead`` of the
    watermark, which are taken in order once it has passed them, and those
    ``waiting`` for a partner.  One timer stands for whatever is due next.
    """

    def __init__(self, wait_us: int):
        self.wait_us = wait_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.marks = handle.getValueState("marks", T.StructType([T.StructField("json", T.StringType())]))

    def _load(self) -> tuple[list, list, int | None]:
        return json.loads(self.marks.get()[0]) if self.marks.exists() else ([], [], None)

    def _store(self, ahead: list, waiting: list, timer: int | None) -> None:
        """Keep the marks, and set the timer to the first moment at which one of them is due."""
        due = min([at for at, *_ in ahead] + [at + self.wait_us for at, *_ in waiting], default=None)
        wanted = None if due is None else due // 1000 + 1
        if timer is not None and timer != wanted:
            self.handle.deleteTimer(timer)
        if wanted is not None and timer != wanted:
            self.handle.registerTimer(wanted)
        if wanted is None:
            self.marks.clear()
        else:
            self.marks.update((json.dumps([ahead, waiting, wanted]),))

    def handleInputRows(self, key, rows, timerValues):
        if key[0] is None:  # ticks of the clock
            return
        ahead, waiting, timer = self._load()
        for part in rows:
            times = part["arrival_time"].astype("datetime64[us]").astype("int64")
            ahead += map(list, zip(times.tolist(), part["side"].tolist(), part["seq"].tolist()))
        self._store(ahead, waiting, timer)
        yield from ()

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        import pandas as pd

        passed = timerValues.getCurrentWatermarkInMs() * 1000
        ahead, waiting, _ = self._load()
        settled = []

        def give_up(before: int) -> None:
            for mark in [m for m in waiting if m[0] + self.wait_us < before]:
                waiting.remove(mark)
                at, side, seq = mark
                settled.append((ALONE[side], *((None, seq) if side else (seq, None)), at + self.wait_us))

        for at, side, seq in sorted(m for m in ahead if m[0] < passed):
            give_up(at)
            partner = next((m for m in waiting if m[1] != side), None)
            if partner:
                waiting.remove(partner)
                settled.append(("pair", *((partner[2], seq) if side else (seq, partner[2])), at))
            else:
                waiting.append([at, side, seq])
        give_up(passed)
        self._store([m for m in ahead if m[0] >= passed], waiting, None)
        if settled:
            kinds, lefts, rights, times = zip(*settled)
            yield pd.DataFrame({"kind": kinds, "key": key[0], "left_seq": pd.array(lefts, dtype="Int64"),
                                "right_seq": pd.array(rights, dtype="Int64"),
                                "settled_at": [EPOCH + dt.timedelta(microseconds=t) for t in times]})

    def close(self) -> None:
        pass


def matched_once(left: DataFrame, right: DataFrame, clock: DataFrame, *, wait_seconds: float = 5,
                 delay: str = "1 second") -> DataFrame:
    """Each mark (``seq, key, arrival_time``) of two streams in one row: with its partner, or alone.

    A mark is paired with the earliest mark of the other stream that has the
    same key, arrived at most ``wait_seconds`` before it and is still free.
    The ``clock`` (a stream with a ``timestamp``) moves time on where a stream
    is silent.  Marks without a key are alone from the start.  Each stream may
    be up to ``delay`` out of order.
    """
    spark = left.sparkSession
    use_rocksdb(spark)
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    wait_us = int(wait_seconds * 1_000_000)
    ticks = clock.select(F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("key"),
                         F.col("timestamp").alias("arrival_time"))
    sides, alone = [], []
    for side, marks in enumerate((left, right)):
        marks = marks.select("seq", "key", "arrival_time")
        keyed = marks.where("key is not null").unionByName(ticks).withWatermark("arrival_time", delay)
        sides.append(keyed.withColumn("side", F.lit(side)))
        seqs = [F.col("seq") if side == own else F.lit(None).cast("long") for own in (0, 1)]
        alone.append(marks.where("key is null").select(
            F.lit(ALONE[side]).alias("kind"), "key", seqs[0].alias("left_seq"), seqs[1].alias("right_seq"),
            F.timestamp_micros(F.unix_micros("arrival_time") + wait_us).alias("settled_at")))
    settled = sides[0].unionByName(sides[1]).groupBy("key").transformWithStateInPandas(
        OneToOne(wait_us), outputStructType=SETTLED, outputMode="Append", timeMode="EventTime")
    return settled.unionByName(alone[0]).unionByName(alone[1])
