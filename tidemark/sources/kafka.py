"""Message topics: reading them, decoding records, committed-only reads.

:func:`read_topics` opens the Kafka source (batch or stream) with the
options the jobs rely on; it needs the Spark Kafka connector on the
classpath.  The remaining functions work on any DataFrame laid out like a
topic log (topic, partition, offset, timestamp, key, value), so stored copies
of a topic go through exactly the same code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import utf8_text

__all__ = ["read_topics", "decoded", "committed_only", "utf8_text"]


def read_topics(spark: SparkSession, bootstrap: str, topics: Sequence[str], *,
                stream: bool = True, starting: str = "earliest",
                group_id_prefix: str | None = None, read_committed: bool = False,
                options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` from ``starting`` offsets.

    ``read_committed`` hides records of aborted transactions (the consumer's
    ``isolation.level``).  Rows keep ``partition``, ``offset`` and
    ``timestamp`` next to the binary ``key`` and ``value``.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if read_committed:
        reader = reader.option("kafka.isolation.level", "read_committed")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def decoded(df: DataFrame, *, topic: str = "topic", partition: str = "partition",
            offset: str = "offset", timestamp: str = "timestamp", key: str = "key",
            value: str = "value") -> DataFrame:
    """Records with key and value decoded from UTF-8 (malformed bytes become U+FFFD)."""
    return df.select(F.col(topic).alias("topic"), F.col(partition).alias("kafka_partition"),
                     F.col(offset).alias("kafka_offset"), F.col(timestamp).alias("kafka_time"),
                     utf8_text(key).alias("key"), utf8_text(value).alias("value"))


def committed_only(df: DataFrame, *, state: str = "txn_state") -> DataFrame:
    """Records a ``read_committed`` consumer sees: aborted transactions dropped."""
    return df.where(F.coalesce(F.col(state) != F.lit("aborted"), F.lit(True)))
