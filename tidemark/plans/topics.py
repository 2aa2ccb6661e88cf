"""Jobs over message-topic records (``topic_records``, laid out as a topic log)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import running
from tidemark.operators.parse import parse_readings
from tidemark.session import use_utc
from tidemark.sources import kafka
from tidemark.sources.tables import TOPICS, read_table

MESSAGES = "messages"
SENSOR_LINES = "sensor-lines"
LOG_ORDER = ("kafka_time", "kafka_partition", "kafka_offset")
RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, TOPICS)


def source_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of both topics with key and value decoded to text."""
    return kafka.decoded(records(spark, data_dir), partition="kafka_partition",
                         offset="kafka_offset", timestamp="kafka_time")


def source_kafka_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of both topics that a committed-only consumer sees, with their value as text."""
    visible = kafka.committed_only(records(spark, data_dir), state="txn_state")
    return visible.select("topic", "kafka_partition", "kafka_offset", "kafka_time",
                          kafka.utf8_text("value").alias("value"))


def message_texts(records: DataFrame) -> DataFrame:
    """Records of the message topic that hold a message, with its text."""
    df = records.where((F.col("topic") == MESSAGES) & F.col("value").isNotNull())
    return df.select("topic", "kafka_partition", "kafka_offset", "kafka_time",
                     kafka.utf8_text("value").alias("message"))


def message_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per whole message, one update per record, in log order."""
    out = running.running_count(message_texts(records(spark, data_dir)), "message", name="n", order=LOG_ORDER,
                                dedupe_on=RECORD_ID)
    return out.select("kafka_partition", "kafka_offset", "message", "n")


def committed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    df = records(spark, data_dir).where(F.col("topic") == SENSOR_LINES)
    return kafka.committed_only(df, state="txn_state")


def relay_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records a committed-only relay copies, identified by source partition and offset.

    :func:`tidemark.streaming.jobs.run_relay` runs the relay itself.
    """
    df = committed_lines(spark, data_dir).distinct()
    return df.select(F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset"),
                     "key", "value", "kafka_time")


def topic_readings_to_jdbc(spark: SparkSession, data_dir: str, skipped: Observation | None = None) -> DataFrame:
    """Readings parsed from committed topic lines, as appended to table ``ws``.

    Only records of committed transactions count.  Records that hold no
    reading are skipped; ``skipped`` receives their number as ``skipped`` when
    the result is written.  :func:`tidemark.sinks.jdbc.append_rows` does the
    insert.
    """
    df = records(spark, data_dir).where((F.col("topic") == SENSOR_LINES) & (F.col("txn_state") == "committed"))
    df = df.select("kafka_partition", "kafka_offset", "value").distinct()
    parsed = parse_readings(df.select(kafka.utf8_text("value").alias("value")), keep=())
    rejected = F.coalesce(F.col("rejected"), F.lit(True))
    if skipped:
        parsed = parsed.observe(skipped, F.count(F.when(rejected, 1)).alias("skipped"))
    return parsed.where(~rejected).select("id", "ts", "vc")
