"""Jobs over the threshold control stream (``threshold_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import strict_int
from tidemark.operators import transforms as tr
from tidemark.operators.joins import as_of_control
from tidemark.operators.parse import parse_positional
from tidemark.session import use_utc
from tidemark.sources.tables import READINGS, THRESHOLDS, read_table

THRESHOLD_SCHEMA = T.StructType([T.StructField("threshold", T.IntegerType())])


def thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, THRESHOLDS)


def ingest_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each control line as a 32-bit threshold, or ``rejected`` when it is not one integer."""
    return parse_positional(thresholds(spark, data_dir), THRESHOLD_SCHEMA)


def union_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading levels and valid threshold values merged into one integer stream."""
    levels = (read_table(spark, data_dir, READINGS).where(F.col("vc").isNotNull())
              .select(F.col("vc").alias("value"), F.lit("readings").alias("origin")))
    ctl = (thresholds(spark, data_dir).select(strict_int("value").alias("value"))
           .where(F.col("value").isNotNull()).select("value", F.lit("thresholds").alias("origin")))
    return tr.union_all(levels, ctl)


def valid_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control lines that hold one integer, with the value as ``threshold``."""
    p = parse_positional(thresholds(spark, data_dir), THRESHOLD_SCHEMA)
    return p.where(~F.col("rejected")).select("seq", "arrival_time", "threshold")


def alert_dynamic_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings checked against the threshold in force when they arrived (0 before any).

    Invalid control lines are ignored; :func:`ingest_positional` reports them.
    """
    data = read_table(spark, data_dir, READINGS).select("seq", "id", "vc", "arrival_time")
    out = as_of_control(data, valid_thresholds(spark, data_dir), value="threshold", default=0)
    return out.select("seq", "id", "vc", "threshold", tr.above("vc", F.col("threshold")).alias("alert"))
