"""Results that must not depend on how a hot key is split, and transaction states of topic records."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import T0, readings
from tidemark.operators import event_time, partitioning, running, scan, udfs, windows
from tidemark.operators.running import running_histogram
from tidemark.operators.scan import chunk_ordered
from tidemark.plans import topics


def test_fold_with_leading_nulls_is_the_same_when_split(spark):
    def keep_first_add(acc, row):
        known = all(r["vc"] is not None and r["vc"] == r["vc"] for r in (acc, row))
        return {"ts": acc["ts"], "vc": acc["vc"] + row["vc"] if known else None}

    df = readings(spark, [("a", None, None), ("a", None, None), ("a", 3, 1), ("a", 4, 2), ("b", 5, 1), ("b", 6, 2), ("b", 7, 3)])
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType())])
    whole, split = ([tuple(r) for r in udfs.fold_by_key(df, "id", keep_first_add, ["ts", "vc"], schema, rows_per_chunk=n)
                     .orderBy("seq").collect()] for n in (100, 2))
    assert whole == split
    assert [r[1] for r in whole] == [None] * 4 + [5, 5, 5]


def test_only_committed_readings_are_appended(spark, scratch):
    at = dt.datetime(2025, 6, 1)
    rows = [("sensor-lines", 0, i, at, None, value, state) for i, (value, state) in enumerate([
        (b"s1 1 10", "committed"), (b"s1 2 11", "aborted"), (b"s1 3 12", None), (b"junk", "committed"), (None, "committed"), (b"s2 4 13", "committed")])]
    rows += [rows[0], ("messages", 0, 9, at, None, b"s1 5 5", "committed")]
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_time timestamp, key binary, value binary, txn_state string"
                          ).write.parquet(f"{scratch}/topic_records.parquet")
    skipped = Observation()
    out = topics.topic_readings_to_jdbc(spark, scratch, skipped).collect()
    assert sorted(map(tuple, out)) == [("s1", 1, 10), ("s2", 4, 13)]
    assert skipped.get == {"skipped": 2}


def test_chunks_follow_row_counts_not_times(spark):
    # A stray date, and a bulk load whose rows all arrived at one time.
    rows = [("a", i, 1, i) for i in range(1000)] + [("a", 0, 1, -1_700_000_000)] + [("a", i, 1, 5000) for i in range(1000)] + [("b", 1, 1)]
    df = readings(spark, rows)
    for keys, n in ((["id"], 2001), ([], 2002)):
        ch = chunk_ordered(df, keys, ["arrival_time", "seq"], dedupe_on="seq", rows_per_chunk=100)
        sizes = [r["count"] for r in ch.df.where("__hot").groupBy("__chunk").count().collect()]
        assert sum(sizes) == n and len(sizes) >= 15 and max(sizes) <= 200
        assert ch.df.count() == 2002


def test_tasks_hold_about_one_chunk_of_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_CHUNK", 100)
    df = readings(spark, [("hot", i, 1) for i in range(1500)] + [(f"s{i % 250}", i, 1) for i in range(1500)])
    for rows in (chunk_ordered(df, ["id"], ["arrival_time", "seq"], dedupe_on="seq").df,
                 chunk_ordered(df, [], ["arrival_time", "seq"], dedupe_on="seq").df,
                 chunk_ordered(df.where("id != 'hot'"), ["id"], ["arrival_time", "seq"], dedupe_on="seq").df,
                 windows._one_per_seq(df, df.columns, "seq")):
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) in (1500, 3000) and max(sizes) <= 250


@pytest.mark.parametrize("size, slide", [(10, 2), (5, 3), (4, 4)])
def test_sliding_windows_across_blocks(spark, size, slide):
    # Times at and around block edges, before 1970 too; null ids and levels, and every third reading stored twice.
    start = -int(T0.timestamp())
    times = [0, 0.000001, 1.999999, size * 10 - 0.000001, size * 10, size * 10 + 1, size * 11, start, start - 1, start - 0.5]
    rows = [(ident, i, vc, t) for ident in ("a", "b", None) for i, (t, vc) in enumerate(zip(times, [1, None, 2**31 - 1] * 4))]
    df = readings(spark, rows).select("seq", "id", "vc", "arrival_time")
    want = {}
    for r in df.withColumn("at", F.unix_micros("arrival_time")).collect():
        first = r["at"] // (slide * 10**6) * slide * 10**6
        for s in range(first, r["at"] - size * 10**6, -slide * 10**6):
            want.setdefault((r["id"], s, s + size * 10**6), []).append(r["vc"])
    out = windows.window_agg(df.unionByName(df.where("seq % 3 = 0")), ["id"], "arrival_time", f"{size} seconds", f"{slide} seconds")
    assert out.columns == ["id", "window_start", "window_end", "n", "vc_sum"]
    found = out.select("id", F.unix_micros("window_start"), F.unix_micros("window_end"), "n", "vc_sum").collect()
    sums = {k: (len(v), sum(x for x in v if x is not None) if any(x is not None for x in v) else None) for k, v in want.items()}
    assert len(found) == len(sums) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == sums
    assert windows.window_agg(df.where("false"), ["id"], "arrival_time", "10 seconds", "2 seconds").count() == 0


def test_keys_of_nearly_a_chunk_do_not_meet_in_one_task(spark):
    sizes = [90] * 20 + [40] * 20 + [5] * 40
    cold = [(f"s{k}", i, 1) for k, n in enumerate(sizes) for i in range(n)]
    for rows in (cold, cold + [("hot", i, 1) for i in range(500)]):
        ch = chunk_ordered(readings(spark, rows), ["id"], ["arrival_time", "seq"], dedupe_on="seq", rows_per_chunk=100)
        held = ch.df.where("id != 'hot'").groupBy(F.spark_partition_id().alias("task"), "id").count().collect()
        assert len(held) == len(sizes)
        tasks = Counter()
        for r in held:
            tasks[r["task"]] += r["count"]
        assert sum(tasks.values()) == sum(sizes) and max(tasks.values()) <= 150


def test_histogram_is_the_same_when_split(spark):
    df = readings(spark, [("a", 1, v) for v in (3, 3, None, 5, 3, 7, None, None, 5, 3)] + [("b", 1, 3), (None, 1, 4), (None, 1, 4), (None, 1, 5)])
    whole, split = ([(r["seq"], r["histogram"]) for r in running_histogram(df, "id", "vc", rows_per_chunk=n).orderBy("seq").collect()] for n in (100, 2))
    assert whole == split
    assert dict(whole)[9] == {3: 4, 5: 2, 7: 1}


def test_accumulators_passed_on_early_give_the_same_result(spark, monkeypatch):
    df = readings(spark, [("a", 1, 1), ("b", 1, 2), (None, 1, 3), ("a", 1, 4), ("c", 1, 5), (None, 1, 6)]).repartition(2, "seq")
    total = T.StructType([T.StructField("total", T.LongType())])

    def sums():
        return {tuple(r) for r in udfs.aggregate_by_key(
            df, "id", lambda: (0,), lambda acc, row: (acc[0] + int(row["vc"]),), lambda a, b: (int(a[0] + b[0]),), lambda acc: acc,
            total, total, columns=["vc"]).collect()}
    whole = sums()
    monkeypatch.setattr(udfs, "KEYS_HELD", 1)
    assert sums() == whole == {("a", 5), ("b", 2), ("c", 5), (None, 9)}


def test_rows_survive_rescaling_and_even_placement(spark):
    df = readings(spark, [("a", 1, i) for i in range(103)])
    for placed, n in ((partitioning.rescale(df, 8, 3), 3), (partitioning.rescale(df, 2, 5), 5), (partitioning.round_robin(df, 4), 4)):
        rows = placed.collect()
        assert sorted(r["seq"] for r in rows) == list(range(103))
        assert {r["partition_id"] for r in rows} == set(range(n))
    sizes = Counter(r["partition_id"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_join_cuts_hot_keys_into_a_grid(spark):
    from tidemark.operators.joins import salted_join
    left = [(i, [7, 7, 7, 1, None][i % 5]) for i in range(60)]
    right = [(i, [7, 7, 2, 1, None][i % 5]) for i in range(25)]
    a = spark.createDataFrame(left, "left_seq bigint, id bigint")
    b = spark.createDataFrame(right, "right_seq bigint, id bigint")
    want = sorted((x, y) for x, k in left for y, j in right if k is not None and k == j)
    for pairs_per_task in (7, 100, 10_000):
        out = salted_join(a, b, "id", left_id="left_seq", right_id="right_seq", pairs_per_task=pairs_per_task)
        assert sorted(out.columns) == ["id", "left_seq", "right_seq"]
        assert sorted((r.left_seq, r.right_seq) for r in out.collect()) == want


def test_results_of_scans_are_grouped_in_tasks_of_about_one_chunk(spark, monkeypatch):
    monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_CHUNK", 100)
    # Every reading is a window and a session of its own; every second one changes how many sensors are high.
    df = readings(spark, [(f"s{i % 40}", 100 * i, 20 * (i // 40 % 2), 100 * i) for i in range(4000)])
    ch, rows = running.scan_previous(df)
    jobs = {
        "window_session": windows.sessions(df, "id", "arrival_time", 5),
        "event_time_ordered": event_time.count_on_time(df, delay_ms=0),
        "lateness_summary": event_time.lateness_counts(df),
        "high and low": scan.group_chunks(ch, rows, ["arrival_time"], [("n", F.count("*"), "sum")]),
    }
    for name, out in jobs.items():
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and max(sizes) <= 200, name
