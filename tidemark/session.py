"""Session settings the jobs rely on, and the shared folder for job state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Window bounds are epoch-aligned either way; the zone matters for text
    renderings such as hourly directory names.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job state (stream checkpoints, written sinks, lineage cuts) lives under
    it so that it survives the loss of any executor.  Where the setting is
    missing, a folder in the warehouse serves, which executors share as well.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/tidemark/{name}-{uuid.uuid4().hex}"


def write_once(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Every later use sees the same rows, whatever the order in which they were
    computed, and a lost executor costs no recomputation.
    """
    spark = table.sparkSession
    path = fresh_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
