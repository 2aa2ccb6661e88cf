"""Hand-checked cases: the example inputs of the original jobs and our own."""

from __future__ import annotations

import pyspark.sql.functions as F

from helpers import at, column, readings
from tidemark.operators import event_time as ev
from tidemark.operators import joins, running, transforms as tr, windows as win
from tidemark.operators.parse import parse_readings
from tidemark.plans.readings import consecutive_alerts
from tidemark.plans.text import count_words, tokens

SET_A = [("s1", 1, 1), ("s2", 2, 2), ("s3", 3, 3)]
SET_B = [("s1", 1, 1), ("s1", 1, 11), ("s2", 2, 2), ("s3", 3, 3)]
SET_C = [("s1", 1, 1), ("s1", 13, 11), ("s2", 2, 2), ("s3", 3, 3)]
SET_D = [("s1", 1, 1), ("s1", 13, 11), ("s1", 13, 12), ("s2", 2, 2), ("s3", 3, 3)]
LEVELS = [("s1", i + 1, v) for i, v in enumerate([11, 12, 10, 12, 30])]


def test_project_and_filter(spark):
    assert column(readings(spark, SET_A), "id") == ["s1", "s2", "s3"]
    df = readings(spark, SET_B).where(tr.id_equals("s1"))
    assert [(r.id, r.ts, r.vc) for r in df.orderBy("seq").collect()] == [("s1", 1, 1), ("s1", 1, 11)]


def test_expand_conditional(spark):
    out = tr.expand_by_id(readings(spark, SET_B), {"s1": tr.level_text(), "s2": tr.level_and_time_text()})
    assert column(out, "text") == ["1", "11", "2, 2"]


def test_running_sum_max_and_max_by_keep_first_fields(spark):
    df = readings(spark, SET_C)
    s = running.running_sum_first(df, first_of="ts", first_name="ts", name="vc_sum")
    assert [(r.id, r.ts, r.vc_sum) for r in s.orderBy("seq").collect()] == [
        ("s1", 1, 1), ("s1", 1, 12), ("s2", 2, 2), ("s3", 3, 3)]
    m = running.running_max(df, first_of="ts")
    assert [(r.ts, r.vc_max) for r in m.orderBy("seq").collect()] == [(1, 1), (1, 11), (2, 2), (3, 3)]
    b = running.running_max_by(df)
    assert [(r.best_ts, r.best_vc) for r in b.orderBy("seq").collect()] == [(1, 1), (13, 11), (2, 2), (3, 3)]


def test_reduce(spark):
    s = running.running_sum_first(readings(spark, SET_D), first_of="ts", first_name="ts", name="vc_sum")
    assert [(r.ts, r.vc_sum) for r in s.orderBy("seq").collect()] == [(1, 1), (1, 12), (1, 24), (2, 2), (3, 3)]


def test_keyed_state_cases(spark):
    df = readings(spark, LEVELS)
    alerts = consecutive_alerts(df)
    assert column(alerts, "alert") == [False, True, False, False, True]
    assert column(running.running_top_values(df), "top3") == [
        [11], [12, 11], [12, 11, 10], [12, 12, 11], [30, 12, 12]]
    assert column(running.running_total(df), "total") == [11, 23, 33, 45, 75]
    assert column(running.running_average(df), "avg") == [11, 11.5, 11, 11.25, 15]
    assert column(running.running_histogram(df.select("seq", "id", "vc", "arrival_time")),
                  "histogram")[-1] == {10: 1, 11: 1, 12: 2, 30: 1}


def test_max_by_ties_go_to_the_earlier_row(spark):
    df = readings(spark, [("s1", i + 1, v) for i, v in enumerate([11, 12, 10, 12, 30])])
    assert column(running.running_max_by(df), "best_ts") == [1, 2, 2, 2, 5]


def test_previous_with_ttl(spark):
    df = readings(spark, [("s1", 0, 1, 0), ("s1", 4, 2, 4), ("s1", 9, 3, 9)])
    out = running.previous_value(df, name="prev_vc", ttl_seconds=5)
    assert column(out, "prev_vc") == [None, 1, None]


def test_session_gap_is_inclusive(spark):
    df = readings(spark, [("s1", 0, 1, 0), ("s1", 5, 1, 5), ("s1", 11, 1, 11)])
    out = win.sessions(df, "id", "arrival_time", 5).orderBy("session_start").collect()
    assert [(r.session_start, r.session_end, r.n) for r in out] == [(at(0), at(10), 2), (at(11), at(16), 1)]


def test_count_windows(spark):
    df = readings(spark, [("s1", i, v) for i, v in enumerate([1, 2, 3, 4, 5])])
    assert column(win.count_blocks(df, "id", 2), "vc_sum", "block") == [3, 7]
    df7 = readings(spark, [("s1", i, v) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7])])
    assert column(win.count_sliding(df7, "id", 4, 2), "vc_sum", "k") == [3, 10, 18]


def test_window_top_n(spark):
    from tidemark.operators.ranking import most_frequent
    df = readings(spark, [("s", 1, 7), ("s", 2, 7), ("s", 3, 8), ("s", 6, 9)])
    d = ev.with_watermark(df, delay_ms=3000)
    w = F.window(F.timestamp_seconds("ts"), "10 seconds", "5 seconds")
    d = d.select("vc", w.end.alias("end"))
    top = most_frequent(d, ["end"], "vc", 2).orderBy("end", "rank").collect()
    assert [(r.end.second, r.vc, r.n) for r in top] == [(5, 7, 2), (5, 8, 1), (10, 7, 2), (10, 8, 1), (15, 9, 1)]


def test_lateness_classes(spark):
    df = readings(spark, [("s1", t, 1) for t in [1, 12, 2, 13, 3, 15, 4]])
    d = ev.classify_lateness(df, delay_ms=3000, lateness_ms=2000)
    assert column(d, "class") == ["on_time", "on_time", "on_time", "on_time", "late", "on_time", "too_late"]
    f = ev.allowed_lateness_firings(df, delay_ms=3000, lateness_ms=2000)
    first = f.where(F.col("window_start") == F.timestamp_seconds(F.lit(0))).orderBy("firing").collect()
    assert [r.n for r in first] == [2, 3]


def test_interval_and_window_joins(spark):
    left = spark.createDataFrame([(0, "a", 1), (1, "a", 2), (2, "b", 3), (3, "c", 4), (4, "e", 4)],
                                 "seq bigint, key string, ts bigint")
    right = spark.createDataFrame(
        [(0, "a", 1), (1, "a", 11), (2, "b", 2), (3, "b", 12), (4, "c", 14), (5, "d", 15),
         (6, "e", 0), (7, "e", 2), (8, "e", 6), (9, "e", 7)], "seq bigint, key string, ts bigint")
    wj = joins.window_join(left, right, size_s=5).select("key", "left_ts", "right_ts").collect()
    ij = joins.interval_join(left, right, lower=-2, upper=2).select("key", "left_ts", "right_ts").collect()
    base = {("a", 1, 1), ("a", 2, 1), ("b", 3, 2)}
    assert {tuple(r) for r in wj} == base | {("e", 4, 0), ("e", 4, 2)}
    assert {tuple(r) for r in ij} == base | {("e", 4, 2), ("e", 4, 6)}


def test_interval_join_late_rows(spark):
    # Arrival order: left 10, right 10, left 7, right 6, right 8.
    left = spark.createDataFrame([(0, "k", 10, at(0)), (1, "k", 7, at(2))],
                                 "seq bigint, key string, ts bigint, arrival_time timestamp")
    right = spark.createDataFrame([(0, "k", 10, at(1)), (1, "k", 6, at(3)), (2, "k", 8, at(4))],
                                  "seq bigint, key string, ts bigint, arrival_time timestamp")
    tagged = joins.join_watermark_lateness(left, right, delay_ms=3000)
    late = {(r.side, r.ts) for r in tagged.where("late").collect()}
    assert late == {(1, 6)}
    ok = tagged.where(~F.col("late"))
    pairs = joins.interval_join(ok.where("side = 0"), ok.where("side = 1"), lower=-2, upper=2)
    assert {(r.left_ts, r.right_ts) for r in pairs.collect()} == {(10, 10), (10, 8), (7, 8)}


def test_dynamic_threshold(spark):
    data = spark.createDataFrame([(0, "s", 1, at(0)), (1, "s", 10, at(2)), (2, "s", 11, at(3))],
                                 "seq bigint, id string, vc int, arrival_time timestamp")
    ctl = spark.createDataFrame([(0, at(1), 10)], "seq bigint, arrival_time timestamp, threshold int")
    out = joins.as_of_control(data, ctl).withColumn("alert", tr.above("vc", F.col("threshold")))
    assert column(out, "alert") == [True, False, True]


def test_word_count_rules(spark):
    lines = spark.createDataFrame([(1, "Hello hello  x", at(0)), (2, "", at(1)), (3, "   ", at(2)),
                                   (4, " lead trail  ", at(3))],
                                  "line_id bigint, value string, arrival_time timestamp")
    counts = {r.word: r.n for r in count_words(lines).collect()}
    assert counts == {"Hello": 1, "hello": 1, "": 3, "x": 1, "lead": 1, "trail": 1}
    toks = tokens(lines).where("line_id = 4").orderBy("pos").collect()
    assert [(t.pos, t.word) for t in toks] == [(1, ""), (2, "lead"), (3, "trail")]


def test_parse_reading_lines(spark):
    lines = spark.createDataFrame([(0, "s1 1 2 x"), (1, "s1 1"), (2, "s1 a 2"), (3, "s1 +5 -3"),
                                   (4, "s1 1 2147483648"), (5, "s1 1 2\r")],
                                  "seq bigint, value string")
    out = parse_readings(lines, keep=("seq",)).orderBy("seq").collect()
    assert [(r.id, r.ts, r.vc, r.rejected) for r in out] == [
        ("s1", 1, 2, False), (None, None, None, True), (None, None, None, True),
        ("s1", 5, -3, False), (None, None, None, True), (None, None, None, True)]


def test_routing_and_parity(spark):
    df = readings(spark, [("s1", 1, -1), ("S1", 1, 2), ("s1 ", 1, 3), (None, 1, None), ("s2", 1, 4)])
    tags = column(df.select("seq", tr.first_match_tag([("s1", tr.id_equals("s1")), ("s2", tr.id_equals("s2"))]).alias("t")), "t")
    assert tags == ["s1", "main", "main", "main", "s2"]
    assert column(df.select("seq", tr.parity_side().alias("p")), "p") == ["odd", "even", "odd", None, "even"]
