"""Stored tables, one Parquet file or folder per table below a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "sensor_readings"
LINES = "sensor_lines"
TEXT = "text_lines"
TOPICS = "topic_records"
LEFT_MARKS = "left_marks"
RIGHT_MARKS = "right_marks"
PAIR_LEFT = "pair_left"
PAIR_RIGHT = "pair_right"
THRESHOLDS = "threshold_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; filters and column selections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, data_dir: str, name: str, *, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The same table as an unbounded stream of its files.

    The table may be one file or a folder of part files; a pattern that
    matches only its name reads either, and files that land there later are
    picked up by later micro-batches.  A micro-batch takes files up to
    ``max_bytes_per_trigger``, or up to ``max_files_per_trigger`` files where
    that is given.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
