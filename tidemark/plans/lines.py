"""Jobs over landed text lines of readings (``sensor_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import first_token, hour_bucket, utf8_bytes
from tidemark.operators import transforms as tr
from tidemark.operators.parse import parse_readings
from tidemark.session import fresh_dir, use_utc
from tidemark.sinks.files import stream_named_text
from tidemark.sources.tables import LINES, READINGS, read_table, stream_table
from tidemark.streaming.jobs import run_to_table

ALERT_LEVEL = 10


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, LINES)


def source_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line with its arrival time, read as a stream of files.

    The reader's progress is checkpointed, so a restart neither loses nor
    repeats lines; once all files are in, the rows equal those of the table.
    """
    use_utc(spark)
    base = fresh_dir(spark, "line_stream")
    rows = stream_table(spark, data_dir, LINES).select("seq", "arrival_time", "value")
    run_to_table(rows, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{base}/out")


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line parsed into ``(id, ts, vc)`` or flagged ``rejected``.

    :func:`tidemark.streaming.jobs.run_ingest` runs the same parse as
    a restartable stream writing a readings table and a quarantine table.
    """
    return parse_readings(lines(spark, data_dir))


def ingest_and_alert(spark: SparkSession, data_dir: str, level: int = ALERT_LEVEL) -> DataFrame:
    """Parsed lines with ``status``: ``rejected``, ``alert`` (level above ``level``) or ``normal``."""
    p = parse_readings(lines(spark, data_dir), keep=("seq",))
    status = (F.when(F.col("rejected"), F.lit("rejected"))
              .when(F.col("vc") > level, F.lit("alert")).otherwise(F.lit("normal")))
    return p.select("seq", "id", "ts", "vc", status.alias("status"))


def sink_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record value per line (null key), as :func:`tidemark.sinks.kafka.write_records` sends it."""
    return lines(spark, data_dir).select("value")


def sink_kafka_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records keyed by the line's first space-separated token, valued by the whole line."""
    df = lines(spark, data_dir)
    return df.select("seq", utf8_bytes(first_token("value")).alias("key"), utf8_bytes("value").alias("value"))


def sink_bucketed_files(spark: SparkSession, data_dir: str, *, prefix: str = "lines", suffix: str = ".txt") -> DataFrame:
    """Stream every line into text files in a directory per arrival hour; returns the lines with their directory."""
    use_utc(spark)
    base = fresh_dir(spark, "bucketed_files")
    landed = stream_table(spark, data_dir, LINES).withColumn("bucket", hour_bucket("arrival_time"))
    stream_named_text(landed, f"{base}/files", f"{base}/checkpoint", prefix=prefix, suffix=suffix).awaitTermination()
    return lines(spark, data_dir).select("seq", hour_bucket("arrival_time").alias("bucket"), "value")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings and readings parsed from valid lines, all rows kept."""
    use_utc(spark)
    stored = read_table(spark, data_dir, READINGS).select("id", "ts", "vc", F.lit("readings").alias("origin"))
    parsed = (parse_readings(lines(spark, data_dir), keep=()).where(~F.col("rejected"))
              .select("id", "ts", "vc", F.lit("lines").alias("origin")))
    return tr.union_all(stored, parsed)
