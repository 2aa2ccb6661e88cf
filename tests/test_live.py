"""Streams that keep alarms and tables up to date, cut into micro-batches and restarted in several ways."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import T0, at, readings
from pyspark.sql import functions as F
from tidemark.streaming import feeds, in_turn


def test_merging_again_adds_only_what_is_new(spark, scratch):
    # Made-up records: a repeated row, a broken line, an aborted and an empty record.
    record = "topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, key binary, value binary, txn_state string"
    stored = readings(spark, [("a", 1, 5), ("a", 1, 5), ("b", None, 5)])
    tables = {"stored": stored.union(stored), "lines": spark.createDataFrame([(1, "a 1 5 x"), (2, "a one 5")], "seq bigint, value string"),
              "topic": spark.createDataFrame([("sensor-lines", 0, i, T0, None, v, s) for i, (v, s) in enumerate(
                  [(b"a 1 5", None), (b"c 2 7", "committed"), (b"c 2 7", "aborted"), (None, "committed")])], record)}

    def run():
        rows = []
        for name, table in tables.items():
            rows.append(spark.readStream.schema(table.schema).parquet(f"{scratch}/{name}"))
        feeds.run_merge(feeds.deliveries(*rows), f"{scratch}/history", f"{scratch}/left", f"{scratch}/merge").awaitTermination()
        return sorted(map(tuple, feeds.merged_history(spark, f"{scratch}/history").collect()))

    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}")
    once = run()
    assert once == [("a", 1, 5, 2, 1, 1), ("c", 2, 7, 0, 0, 1)]
    assert run() == once
    left = spark.read.parquet(f"{scratch}/left")
    assert sorted((r.feed, r.value) for r in left.collect() if r.value) == [("lines", "a one 5"), ("stored", "b 5")]
    assert left.count() == 3
    spark.createDataFrame([(3, "a 1 5")], "seq bigint, value string").write.mode("append").parquet(f"{scratch}/lines")
    assert run()[0] == ("a", 1, 5, 2, 2, 1)


def test_merging_keeps_the_text_of_what_holds_no_reading_only(spark, scratch):
    spark.createDataFrame([("a", 1, 5), ("b", None, 6)], "id string, ts bigint, vc int").write.parquet(f"{scratch}/in")
    rows = spark.readStream.schema("id string, ts bigint, vc int").parquet(f"{scratch}/in")
    text = F.when(F.col("ts").isNotNull(), F.raise_error(F.lit("text of a whole reading"))).otherwise(F.col("id"))
    rows = rows.select(F.lit("lines").alias("feed"), F.col("id").alias("place"), "id", "ts", "vc", text.alias("value"))
    feeds.run_merge(rows, f"{scratch}/history", f"{scratch}/left", f"{scratch}/merge").awaitTermination()
    assert [tuple(r) for r in feeds.merged_history(spark, f"{scratch}/history").collect()] == [("a", 1, 5, 0, 1, 0)]
    assert [(r.feed, r.place, r.value) for r in spark.read.parquet(f"{scratch}/left").collect()] == [("lines", "b", "b")]


def landed_in_cuts(spark, scratch, name, tables, cuts, run):
    """Land the tables' rows cut by cut, each cut followed by a restart of the job; then the clock strikes."""
    clock = f"{scratch}/{name}-clock"
    spark.createDataFrame([], "timestamp timestamp").write.parquet(clock)
    for step in range(len(cuts[0]) - 1):
        for i, (table, bounds) in enumerate(zip(tables, cuts)):
            part = table.where(f"seq >= {bounds[step]} and seq < {bounds[step + 1]}")
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{name}-{i}")
        streams = [spark.readStream.schema(t.schema).parquet(f"{scratch}/{name}-{i}") for i, t in enumerate(tables)]
        run(streams, spark.readStream.schema("timestamp timestamp").parquet(clock)).awaitTermination()
    spark.createDataFrame([(at(10_000),)], "timestamp timestamp").write.mode("append").parquet(clock)
    for _ in range(2):  # the second run finds nothing new
        run(streams, spark.readStream.schema("timestamp timestamp").parquet(clock)).awaitTermination()


def marks_joined_by_hand(left, right):
    """Pairs and late marks of (seq, key, ts, arrival) rows, taken one by one in arrival order."""
    tops, taken, found = [None, None], [[], []], set()
    rows = sorted([(r[3], 0, *r[:3]) for r in left] + [(r[3], 1, *r[:3]) for r in right])
    for _, side, seq, key, ts in rows:
        if ts is None:
            continue
        if None not in tops and ts * 1000 < min(tops) * 1000 - 3001:
            found.add((("left_late", "right_late")[side], *((seq, None) if side == 0 else (None, seq))))
        else:
            taken[side].append((seq, key, ts))
        tops[side] = ts if tops[side] is None else max(tops[side], ts)
    pairs = {("pair", a[0], b[0]) for a in taken[0] for b in taken[1] if a[1] and a[1] == b[1] and abs(a[2] - b[2]) <= 2}
    return found | pairs


@pytest.mark.parametrize("cuts", [([0, 200, 200], [0, 200, 200]), ([0, 10, 150, 200], [0, 120, 121, 200])])
def test_interval_join_does_not_depend_on_cuts(spark, scratch, cuts):
    rng = random.Random(5)
    left, right = ([(i, rng.choice(["a", "b", "c", None]), rng.choice([None] + [int(i * 0.7) - rng.choice([0, 1, 2, 9])] * 20), at(i * 0.7))
                    for i in range(200)] for _ in range(2))
    schema = "seq bigint, key string, ts bigint, arrival_time timestamp"
    out = f"{scratch}/joined"
    landed_in_cuts(spark, scratch, "marks", [spark.createDataFrame(rows, schema) for rows in (left, right)], cuts,
                   lambda streams, clock: in_turn.run_interval_join(*streams, clock, out, f"{scratch}/checkpoint"))
    got = [(r.kind, r.left_seq, r.right_seq) for r in in_turn.joined_and_late(spark, out).collect()]
    want = marks_joined_by_hand(left, right)
    assert len(got) == len(set(got)) and set(got) == want
    assert {kind for kind, *_ in want} == {"pair", "left_late", "right_late"}


def matched_by_hand(left, right, wait=5):
    """Rows (kind, left_seq, right_seq, settled_at) of (seq, key, arrival) marks, taken one by one."""
    wait, free, found = dt.timedelta(seconds=wait), [], set()
    for at_, side, seq, key in sorted([(r[2], 0, r[0], r[1]) for r in left] + [(r[2], 1, r[0], r[1]) for r in right], key=lambda m: m[:3]):
        partner = next((m for m in free if m[1] != side and m[3] == key is not None and m[0] >= at_ - wait), None)
        if partner:
            free.remove(partner)
            found.add(("pair", *((seq, partner[2]) if side == 0 else (partner[2], seq)), at_))
        else:
            free.append((at_, side, seq, key))
    return found | {(("left_alone", seq, None), ("right_alone", None, seq))[side] + (at_ + wait,) for at_, side, seq, _ in free}
