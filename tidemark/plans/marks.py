"""Joins of the two timed mark streams and of the two untimed pair inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import joins
from tidemark.session import use_utc
from tidemark.sources.tables import LEFT_MARKS, PAIR_LEFT, PAIR_RIGHT, RIGHT_MARKS, read_table


def _marks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, data_dir, LEFT_MARKS), read_table(spark, data_dir, RIGHT_MARKS)


def join_window(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """Marks with an equal key in the same tumbling event-time window."""
    left, right = _marks(spark, data_dir)
    out = joins.window_join(left, right, size_s=size_s)
    return out.select("key", "left_seq", "right_seq", "left_ts", "right_ts", "window_start")


def join_interval(spark: SparkSession, data_dir: str, lower: int = -2, upper: int = 2) -> DataFrame:
    """Marks with an equal key whose right time lies within [left - 2 s, left + 2 s]."""
    left, right = _marks(spark, data_dir)
    out = joins.interval_join(left, right, lower=lower, upper=upper, right_cols=("seq", "ts", "n"))
    return out.select("key", "left_seq", "right_seq", "left_ts", "right_ts", F.col("right_n").alias("n"))


def join_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs with an equal id over all history, stamped when the later row arrived.

    A hot id's pairs are spread over many tasks by salting (see
    :func:`tidemark.operators.joins.salted_join`).
    """
    use_utc(spark)
    left = read_table(spark, data_dir, PAIR_LEFT).select(
        "id", F.col("seq").alias("left_seq"), "a", F.col("arrival_time").alias("l_time"))
    right = read_table(spark, data_dir, PAIR_RIGHT).select(
        "id", F.col("seq").alias("right_seq"), "b", "n", F.col("arrival_time").alias("r_time"))
    pairs = joins.salted_join(left, right, "id", left_id="left_seq", right_id="right_seq")
    return pairs.select("id", "left_seq", "right_seq", "a", "b", "n",
                        F.greatest("l_time", "r_time").alias("emitted_at"))
