"""Merging several feeds of readings into one history table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions import utf8_text
from tidemark.operators.parse import reading_fields
from tidemark.sources.kafka import committed_only
from tidemark.streaming.jobs import write_batch
from tidemark.streaming.stateful import drop_copies

FEEDS = ("stored", "lines", "topic")
HISTORY_SCHEMA = "id string, ts bigint, vc int, n_stored bigint, n_lines bigint, n_topic bigint, batch_id bigint"


def _delivery(rows: DataFrame, feed: str, place: Column, reading: Column, text: Column) -> DataFrame:
    """``feed, place, id, ts, vc, value``: ``place`` names a record within its feed."""
    return rows.select(F.lit(feed).alias("feed"), place.alias("place"), reading.alias("reading"), text.alias("value")).select(
        "feed", "place", "reading.id", "reading.ts", "reading.vc", "value")


def deliveries(stored: DataFrame, lines: DataFrame, records: DataFrame, topic: str = "sensor-lines") -> DataFrame:
    """Readings of stored tables, text lines and committed records of a topic in one layout.

    What holds no whole reading has a null ``id``, ``ts`` or ``vc``.
    """
    records = committed_only(records.where(F.col("topic") == topic))
    place = F.concat_ws("-", "kafka_partition", "kafka_offset")
    text = utf8_text("value")
    return (_delivery(stored, "stored", F.col("seq").cast("string"), F.struct("id", "ts", "vc"),
                      F.concat_ws(" ", "id", "ts", "vc"))
            .unionByName(_delivery(lines, "lines", F.col("seq").cast("string"), reading_fields("value"), F.col("value")))
            .unionByName(_delivery(records, "topic", place, reading_fields(text), text)))


def run_merge(rows: DataFrame, history: str, quarantine: str, checkpoint: str, *,
              available_now: bool = True) -> StreamingQuery:
    """Add a stream of :func:`deliveries` to the history table, and what holds no reading to ``quarantine``.

    A run reads only what landed since the last one, so running it again over
    the same input adds nothing.  Records stored twice count once.
    :func:`merged_history` reads the table.
    """
    whole = F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("vc").isNotNull()

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = [F.count_if(F.col("feed") == feed).alias(f"n_{feed}") for feed in FEEDS]
            write_batch(batch.where(whole).groupBy("id", "ts", "vc").agg(*counts), history, batch_id)
            write_batch(batch.where(~whole).select("feed", "place", "value"), quarantine, batch_id)
        finally:
            batch.unpersist()

    # Only what holds no reading keeps its text, which is shuffled and stored with the row.
    rows = rows.withColumn("value", F.when(~whole, F.col("value")))
    writer = drop_copies(rows, ["feed", "place"]).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def merged_history(spark: SparkSession, history: str) -> DataFrame:
    """One row per distinct reading: how often each feed delivered it so far."""
    return (spark.read.schema(HISTORY_SCHEMA).parquet(history).groupBy("id", "ts", "vc")
            .agg(*[F.sum(f"n_{feed}").alias(f"n_{feed}") for feed in FEEDS]))
