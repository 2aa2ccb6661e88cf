"""Generated rows: a record derived from each index, bounded or rate-limited."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered(index: Column) -> Column:
    """The text record ``Number:<index>``."""
    return F.concat(F.lit("Number:"), index.cast("string"))


def generated(spark: SparkSession, count: int, make: Callable[[Column], Column] = numbered, *,
              partitions: int | None = None) -> DataFrame:
    """``count`` records, ``make(index)`` for index 0, 1, ...; built in parallel by ``range``."""
    return spark.range(0, count, 1, partitions).select(F.col("id").alias("index"), make(F.col("id")).alias("value"))


def generated_stream(spark: SparkSession, rows_per_second: int, make: Callable[[Column], Column] = numbered, *,
                     partitions: int | None = None) -> DataFrame:
    """An endless, rate-limited stream of ``make(index)`` records with their generation time."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    return reader.load().select(F.col("value").alias("index"), make(F.col("value")).alias("value"),
                                F.col("timestamp").alias("generated_at"))
