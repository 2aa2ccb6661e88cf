"""Text inputs: files read once, and landing folders read as unbounded streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files under ``path``.

    Lines are split on ``\\n`` only, so carriage returns stay in the value.
    """
    return spark.read.option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files landing in ``folder``, as an unbounded stream.

    Each line is stamped with ``arrival_time`` (processing time, when its
    micro-batch ran) so that arrival-time windows and timers compute from a
    stored column; files are replayable, unlike a socket.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).withColumn("arrival_time", F.current_timestamp())
