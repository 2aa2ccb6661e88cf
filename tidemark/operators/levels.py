"""Water levels compared with the sensor's own past, and with the rest of the fleet."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.running import running_total, scan_previous
from tidemark.operators.scan import group_chunks
from tidemark.session import write_once


def high_at_once(df: DataFrame, level: int = 10, **scan) -> DataFrame:
    """How many sensors stand above ``level``, at every ``changed_at`` where that number changes.

    A sensor is high from a reading above ``level`` until its next reading
    that isn't.  Only the changes, summed per instant, are put in one order.
    They are written once, as the order is found in several passes.
    """
    ch, rows = scan_previous(df.where("id is not null and vc is not null"), **scan)
    now, before = F.col("vc") > level, F.coalesce(F.col("prev_vc") > level, F.lit(False))
    changes = group_chunks(ch, rows.where(now != before), ["arrival_time"], [("change", F.sum(F.when(now, 1).otherwise(-1)), "sum")])
    changes = write_once(changes.where("change != 0"), "changes")
    total = running_total(changes, [], "change", name="n_high", order=("arrival_time",), dedupe_on=None, **scan)
    return total.select(F.col("arrival_time").alias("changed_at"), "n_high")


class Levels:
    """A bag of levels that knows its lower median while levels come and go."""

    def __init__(self):
        self.size, self.sorted, self.counts = 0, [], {}
        self.at, self.below = 0, 0  # a place in ``sorted``, and how many levels are smaller than the one there

    def add(self, level: int, n: int) -> None:
        if level not in self.counts:
            place = bisect_left(self.sorted, level)
            self.at += bool(self.sorted) and place <= self.at
            self.sorted.insert(place, level)
            self.counts[level] = 0
        self.counts[level] += n
        self.size += n
        if level < self.sorted[self.at]:
            self.below += n

    def median(self) -> int | None:
        if not self.size:
            return None
        rank = (self.size - 1) // 2
        while self.below > rank:
            self.at -= 1
            self.below -= self.counts[self.sorted[self.at]]
        while self.below + self.counts[self.sorted[self.at]] <= rank:
            self.below += self.counts[self.sorted[self.at]]
            self.at += 1
        return self.sorted[self.at]


KNOWN, READING, LEAVING = 0, 1, 2


def _with_usual(batches):
    """Readings with the number and median of the levels before them, from the events of each slice in order."""
    import pandas as pd

    place, levels = None, None
    for batch in batches:
        found = []
        for *here, kind, seq, level, n in zip(*(batch[c].tolist() for c in ("id", "slice", "kind", "seq", "vc", "n"))):
            if here != place:
                place, levels = here, Levels()
            if kind == READING:
                found.append((seq, here[0], level, levels.size, levels.median()))
            levels.add(level, n)
        out = pd.DataFrame(found, columns=["seq", "id", "vc", "n_before", "usual"])
        yield out.assign(usual=pd.array(out["usual"].tolist(), dtype="Int32"))


def unusual_levels(df: DataFrame, above: int = 10, *, span_s: int = 3600, slices: int = 3) -> DataFrame:
    """Each reading with the median of its sensor's readings in the ``span_s`` before it, and an alert if it is far higher.

    A sensor's time is cut into slices, ``slices`` to a span, which are worked
    on apart.  A slice starts with the counts of the levels of the span before
    it, and then takes its readings and those that grow too old in the order
    of time.  A task holds only the distinct levels of one slice.
    """
    width = span_s * 1_000_000 // slices
    rows = df.where("id is not null and vc is not null").select("seq", "id", "vc", F.unix_micros("arrival_time").alias("at")).distinct()
    rows = rows.withColumn("slice", F.floor(F.col("at") / width))
    nothing, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    readings = rows.select("id", "slice", "at", F.lit(READING).alias("kind"), "seq", "vc", one.alias("n"))
    leaving = rows.select("id", (F.col("slice") + slices).alias("slice"), (F.col("at") + width * slices).alias("at"),
                          F.lit(LEAVING).alias("kind"), nothing.alias("seq"), "vc", (-one).alias("n"))
    later = F.explode(F.sequence(F.col("slice") + 1, F.col("slice") + slices))
    known = rows.groupBy("id", "slice", "vc").agg(F.count("*").alias("n")).select(
        "id", later.alias("slice"), nothing.alias("at"), F.lit(KNOWN).alias("kind"), nothing.alias("seq"), "vc", "n")
    events = readings.unionByName(leaving).unionByName(known.withColumn("at", F.col("slice") * width))
    found = (events.repartition("id", "slice").sortWithinPartitions("id", "slice", "at", "kind", "seq")
             .mapInPandas(_with_usual, "seq bigint, id string, vc int, n_before bigint, usual int"))
    higher = F.col("vc").cast("long") - F.col("usual") > above
    return found.withColumn("alert", F.coalesce(higher, F.lit(False)))
