"""Writing records to Kafka topics.

Spark's Kafka sink delivers **at least once**: after a failure, records of
the interrupted batch may be written again.  For an exactly-once *result*
each record carries its source id (partition and offset) in a header, and
readers drop ids they have already seen (:func:`drop_seen`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def records(df: DataFrame, *, key: Column | str | None = None, value: Column | str = "value",
            headers: Column | None = None) -> DataFrame:
    """Shape rows as Kafka records: binary ``key`` (may be null) and ``value``."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    cols = [(col(key).cast("binary") if key is not None else F.lit(None).cast("binary")).alias("key"),
            col(value).cast("binary").alias("value")]
    if headers is not None:
        cols.append(headers.alias("headers"))
    return df.select(*cols)


def source_id_header(partition: Column | str, offset: Column | str) -> Column:
    """Header list identifying a record by its source partition and offset."""
    p = F.col(partition) if isinstance(partition, str) else partition
    o = F.col(offset) if isinstance(offset, str) else offset
    return F.array(F.struct(F.lit("src").alias("key"),
                            F.concat_ws(":", p.cast("string"), o.cast("string")).cast("binary").alias("value")))


def write_records(df: DataFrame, bootstrap: str, topic: str, *, checkpoint: str | None = None,
                  available_now: bool = True) -> StreamingQuery | None:
    """Send records to ``topic`` (at least once); streams need a checkpoint."""
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming write needs a checkpoint location")
        w = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
             .option("topic", topic).option("checkpointLocation", checkpoint))
        w = w.trigger(availableNow=True) if available_now else w
        return w.start()
    df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
    return None


def drop_seen(df: DataFrame, *, id_cols=("src_partition", "src_offset"),
              event_time: str | None = None, within: str | None = None) -> DataFrame:
    """Keep the first copy of each source record id.

    On a stream, give ``event_time`` and ``within`` to bound the state kept
    for deduplication (``dropDuplicatesWithinWatermark``).
    """
    if df.isStreaming and event_time and within:
        return df.withWatermark(event_time, within).dropDuplicatesWithinWatermark(list(id_cols))
    return df.dropDuplicates(list(id_cols))
