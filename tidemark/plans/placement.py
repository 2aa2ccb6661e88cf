"""Placement jobs over ``sensor_readings``: where each reading goes.

Copies of a reading (equal ``seq``) are removed first; each job returns
``seq`` with the ``partition_id`` the reading was placed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import partitioning as part
from tidemark.session import use_utc
from tidemark.sources.tables import READINGS, read_table


def _readings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, READINGS).select("seq", *cols).distinct()


def partition_by_key(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Readings of one sensor share a partition."""
    use_utc(spark)
    df = read_table(spark, data_dir, READINGS).select("seq", "id")
    # Lay out by id first; copies then meet inside their partition.
    placed = part.by_key(df, n, "id").distinct()
    return placed.select("seq", "id", "partition_id")


def partition_random(spark: SparkSession, data_dir: str, n: int = 16, seed: int = 42) -> DataFrame:
    return part.random_spread(_readings(spark, data_dir), n, seed=seed).select("seq", "partition_id")


def partition_round_robin(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    return part.round_robin(_readings(spark, data_dir), n).select("seq", "partition_id")


def partition_rescale(spark: SparkSession, data_dir: str, n: int = 4, current: int = 16) -> DataFrame:
    return part.rescale(_readings(spark, data_dir), current, n).select("seq", "partition_id")


def partition_replicate(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    return part.replicate(_readings(spark, data_dir), n).select("seq", "partition_id")


def partition_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings in one partition; :func:`tidemark.sinks.files.write_single_file` writes it."""
    return part.single(_readings(spark, data_dir)).select("seq", "partition_id")


def partition_custom(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Each reading in partition ``vc mod n`` (non-negative); null levels left out."""
    df = _readings(spark, data_dir, "vc").where(F.col("vc").isNotNull())
    return part.by_id(df, n, part.modulo(F.col("vc"), n)).select("seq", "vc", "partition_id")
