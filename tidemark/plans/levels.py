"""Jobs that judge levels by a sensor's past or by the whole fleet, and the disorder of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import event_time, levels
from tidemark.session import use_utc
from tidemark.sources.tables import READINGS, read_table


def _readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, READINGS).select("seq", "id", *columns, "arrival_time")


def alert_unusual_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far above the median level of their sensor in the hour before."""
    return levels.unusual_levels(_readings(spark, data_dir, "vc"))


def sensors_high_at_once(spark: SparkSession, data_dir: str, level: int = 10) -> DataFrame:
    """How many sensors stand above ``level`` at the same time, at every change."""
    return levels.high_at_once(_readings(spark, data_dir, "vc"), level)


def delay_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every watermark delay that some reading needs: readings on time and windows complete with it."""
    return event_time.delays_needed(_readings(spark, data_dir, "ts"))
