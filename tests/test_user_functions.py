"""Jobs that run user functions, on hand-written readings with nulls and stored copies."""

from __future__ import annotations

import os

import pytest

from helpers import READING_SCHEMA, at
from tidemark.operators import joins, udfs
from tidemark.plans import custom, placement
from tidemark.sinks.files import write_single_file

ROWS = [(0, "a", 1, 5, at(0), 0), (1, "a", 2, 12, at(1), 0), (1, "a", 2, 12, at(1), 0), (2, None, None, None, at(2), 0),
        (3, "b", 4, -1, at(3), 0), (4, "a", 5, None, at(12), 0), (5, "b", 6, 65535, at(13), 0), (6, "a", 7, 3, at(14), 0)]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame(ROWS, READING_SCHEMA).coalesce(1).write.parquet(os.path.join(scratch, "sensor_readings.parquet"))
    return scratch


def rows(df, *cols):
    """All rows as tuples in a fixed order, NaN as null."""
    found = [tuple(None if r[c] != r[c] else r[c] for c in cols) for r in df.collect()]
    return sorted(found, key=repr)


def same(found, *expected):
    assert found == sorted(expected, key=repr)


def test_scalar_function(spark, folder):
    same(rows(custom.udf_scalar(spark, folder), "seq", "text"), (0, "a@1=5"), (1, "a@2=12"), (2, "null@null=null"),
         (3, "b@4=-1"), (4, "a@5=null"), (5, "b@6=65535"), (6, "a@7=3"))


def test_table_function(spark, folder):
    same(rows(custom.udtf_expand(spark, folder), "seq", "condition"), (1, "high"), (2, "no_level"), (2, "no_time"),
         (3, "fault"), (4, "no_level"), (5, "fault"))


def test_function_with_lifecycle(spark, folder):
    same(rows(custom.udf_with_lifecycle(spark, folder), "seq", "doubled"), (0, 10), (1, 24), (3, -2), (5, 131070), (6, 6))


def test_user_fold(spark, folder):
    same(rows(custom.udaf_reduce(spark, folder), "seq", "id", "ts", "vc"), (0, "a", 1, 5), (1, "a", 1, 17),
         (2, None, None, None), (3, "b", 4, -1), (4, "a", 1, 17), (5, "b", 4, 65534), (6, "a", 1, 20))


def test_user_accumulator(spark, folder):
    same(rows(custom.udaf_accumulator(spark, folder), "id", "n", "vc_sum", "vc_avg"), ("a", 4, 20, 20 / 3),
         (None, 1, None, None), ("b", 2, 65534, 32767.0))


def test_user_window_function(spark, folder):
    found = rows(custom.udf_window(spark, folder), "id", "window_start", "n", "median_vc", "spread")
    same(found, ("a", at(0), 2, 8.5, 7), ("a", at(10), 2, 3.0, 0), (None, at(0), 1, None, None),
         ("b", at(0), 1, -1.0, 0), ("b", at(10), 1, 65535.0, 0))


def test_user_stateful_function(spark, folder):
    found = rows(custom.udf_stateful(spark, folder), "seq", "id", "vc", "change", "rises")
    same(found, (0, "a", 5, None, 0), (1, "a", 12, 7, 1), (2, None, None, None, 0), (3, "b", -1, None, 0),
         (4, "a", None, None, 1), (5, "b", 65535, 65536, 1), (6, "a", 3, -9, 1))


@pytest.mark.parametrize("whole_groups", [True, False])
def test_groups_over_many_batches_stay_whole(spark, whole_groups):
    df = spark.range(700).selectExpr("id", "case when id < 500 then 'hot' when id < 600 then null else 'k' || id % 40 end k")

    def sizes(pdf):
        return pdf.groupby("k", dropna=False, sort=False).size().reset_index(name="n")

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = rows(udfs.apply_per_group(df, ["k"], sizes, "k string, n bigint", whole_groups=whole_groups), "k", "n")
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    same(found, *rows(df.groupBy("k").count(), "k", "count"))


def test_control_values_by_lookup_and_by_scan_agree(spark, monkeypatch):
    data = spark.createDataFrame([(i, at(i * 0.5)) for i in range(40)], "seq bigint, arrival_time timestamp")
    control = spark.createDataFrame([(0, at(3), 7), (1, at(3), 8), (2, at(11.5), -1), (3, at(60), 5)],
                                    "seq bigint, arrival_time timestamp, threshold int")
    looked_up = rows(joins.as_of_control(data, control), "seq", "threshold")
    monkeypatch.setattr(joins, "CONTROL_BROADCAST_ROWS", 0)
    same(rows(joins.as_of_control(data, control, rows_per_chunk=6), "seq", "threshold"), *looked_up)
    same(looked_up, *[(i, 0 if i < 6 else 8 if i < 23 else -1) for i in range(40)])


def test_rescaled_rows_and_single_file(spark, folder, scratch):
    placed = placement.partition_rescale(spark, folder).collect()
    assert sorted(r.seq for r in placed) == list(range(7)) and {r.partition_id for r in placed} <= set(range(4))
    out = os.path.join(scratch, "single")
    write_single_file(spark.range(0, 100, 1, 8), out)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1 and spark.read.parquet(out).count() == 100
