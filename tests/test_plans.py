"""Plan shape: pushdown, pruning, no Python in built-in jobs, placement invariants."""

from __future__ import annotations

import pyspark.sql.functions as F
import pytest

from tidemark.plans import lines, placement, readings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_reaches_the_scan(spark, small_dir):
    p = plan(readings.filter_rows(spark, small_dir))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,s1)]" in p
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in p


@pytest.mark.parametrize("job", [readings.running_total, readings.window_top_n, readings.lateness_audit,
                                 readings.window_sliding, lines.ingest_readings, readings.alert_consecutive])
def test_builtin_jobs_run_without_python(spark, small_dir, job):
    p = plan(job(spark, small_dir))
    for marker in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in p


@pytest.mark.parametrize("job", [readings.running_total, readings.window_sliding, readings.window_sliding_arrival])
def test_job_shuffles_once(spark, small_dir, job):
    assert plan(job(spark, small_dir)).count("Exchange hashpartitioning") == 1


def test_placement_invariants(spark, small_dir):
    n_readings = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").select("seq").distinct().count()
    rr = placement.partition_round_robin(spark, small_dir, n=16)
    sizes = [r["count"] for r in rr.groupBy("partition_id").count().collect()]
    assert sum(sizes) == n_readings and max(sizes) - min(sizes) <= 1
    bk = placement.partition_by_key(spark, small_dir, n=16)
    assert bk.groupBy("id").agg(F.countDistinct("partition_id").alias("k")).where("k > 1").count() == 0
    assert bk.where(F.col("partition_id") != F.spark_partition_id()).count() == 0
    rnd = placement.partition_random(spark, small_dir, n=16)
    again = placement.partition_random(spark, small_dir, n=16)
    assert sorted(rnd.collect()) == sorted(again.collect())
    rnd_sizes = [r["count"] for r in rnd.groupBy("partition_id").count().collect()]
    mean = n_readings / 16
    assert all(abs(s - mean) <= 5 * mean ** 0.5 + 1 for s in rnd_sizes)


@pytest.mark.parametrize("name", [n for n in dir(readings) if n.startswith("running_")] + ["window_counts_to_hourly_files"])
def test_running_jobs_read_only_their_columns(spark, small_dir, name):
    plan = getattr(readings, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "source_partition" not in plan
