"""File outputs: hourly text directories, one folder per label, single files.

Spark's file writers name their files (``part-...``) and folders
(``bucket=<value>``) themselves.  :func:`stream_named_text` gives both the
names that the caller wants, by moving finished files to their place.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MIB = 1 << 20
OPEN_FILES_BYTES = 64 * MIB


def file_texts(df: DataFrame, value: str = "value", bucket: str = "bucket", max_bytes: int = MIB) -> DataFrame:
    """Lines joined into the contents of text files, one row (``value``, ``bucket``) per file.

    A file holds at most ``max_bytes``, newlines included; only a single line
    that is longer fills a larger file, alone.  A null line is an empty one.
    Each task joins the lines that it reads, and holds at most
    ``OPEN_FILES_BYTES`` of unfinished files, so this works on streams too
    and however many lines an hour has.
    """
    def join_lines(batches):
        import pandas as pd

        lines, sizes = {}, {}

        def finished(buckets):
            return pd.DataFrame({"value": [b"\n".join(lines.pop(b)) for b in buckets], "bucket": buckets})

        for batch in batches:
            for line, hour in zip(batch["value"], batch["bucket"]):
                size = len(line) + 1
                if hour in lines and sizes[hour] + size > max_bytes:
                    yield finished([hour])
                if hour not in lines:
                    lines[hour], sizes[hour] = [], 0
                lines[hour].append(line)
                sizes[hour] += size
            if sum(sizes[hour] for hour in lines) > OPEN_FILES_BYTES:
                yield finished(list(lines))
        yield finished(list(lines))

    rows = df.select(F.coalesce(F.col(value), F.lit("")).cast("binary").alias("value"),
                     F.col(bucket).cast("string").alias("bucket"))
    texts = rows.mapInPandas(join_lines, "value binary, bucket string")
    return texts.select(F.col("value").cast("string").alias("value"), F.col("bucket").alias(bucket))


def write_hourly_text(df: DataFrame, path: str, *, value: str = "value", bucket: str = "bucket",
                      max_bytes: int = MIB, mode: str = "append") -> None:
    """Write ``value`` lines as text files of at most ``max_bytes`` under ``path/bucket=<hour>/``.

    Lines of one hour are brought together first, so that files are nearly
    full; an hour with many lines still spreads over many tasks.
    """
    together = df.select(value, bucket).repartitionByRange(F.col(bucket), F.xxhash64(value))
    (file_texts(together, value, bucket, max_bytes).write.mode(mode).partitionBy(bucket)
     .option("maxRecordsPerFile", 1).text(path))


def stream_hourly_text(df: DataFrame, path: str, checkpoint: str, *, value: str = "value",
                       bucket: str = "bucket", max_bytes: int = MIB,
                       query_name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream lines into hourly text directories, exactly once across restarts.

    The file sink's commit log under ``path/_spark_metadata`` lists only
    finished files, and Spark's readers of ``path`` see only those.  Files
    hold at most ``max_bytes``, as in :func:`file_texts`.
    """
    w = (file_texts(df, value, bucket, max_bytes).writeStream.format("text").partitionBy(bucket)
         .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", 1)
         .outputMode("append"))
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(path)


def stream_named_text(df: DataFrame, path: str, checkpoint: str, *, prefix: str = "lines", suffix: str = ".txt",
                      value: str = "value", bucket: str = "bucket", max_bytes: int = MIB,
                      available_now: bool = True) -> StreamingQuery:
    """Stream lines into text files ``path/<bucket>/<prefix>-<micro-batch>-<task>-<number><suffix>``, exactly once.

    A micro-batch first writes all its files below ``path/_unfinished``, where
    Spark's readers don't look, and then moves each to its place.  If it
    stops while it writes, it is written again; if it stops while it moves
    files, the rest is moved.  This needs a file system that renames files at
    once.  Files hold at most ``max_bytes``, as in :func:`file_texts`.
    """
    spark = df.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = place(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        written = f"{path}/_unfinished/{batch_id}"
        if not files.exists(place(f"{written}/_SUCCESS")):
            together = batch.select(value, F.col(bucket).alias("bucket")).repartitionByRange("bucket", F.xxhash64(value))
            (file_texts(together, value, "bucket", max_bytes).write.mode("overwrite").partitionBy("bucket")
             .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").option("maxRecordsPerFile", 1).text(written))
        for folder in files.listStatus(place(written)):
            if not folder.isDirectory():
                continue
            target = f"{path}/{folder.getPath().getName().removeprefix('bucket=')}"
            files.mkdirs(place(target))
            for file in files.listStatus(folder.getPath()):
                task, number = re.search(r"part-(\d+)-.*c(\d+)", file.getPath().getName()).groups()
                name = f"{target}/{prefix}-{batch_id}-{task}-{number}{suffix}"
                if not files.rename(file.getPath(), place(name)):
                    raise OSError(f"could not move a finished file to {name}")

    writer = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_named_text(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all finished files of :func:`stream_named_text`, each with its ``bucket``."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return lines.select(F.element_at(F.split("_metadata.file_path", "/"), -2).alias("bucket"), "value")


def write_labelled(df: DataFrame, path: str, *, tag: str = "tag", fmt: str = "parquet",
                   mode: str = "append") -> None:
    """One destination folder per label, all written by one job."""
    df.write.mode(mode).partitionBy(tag).format(fmt).save(path)


def write_single_file(df: DataFrame, path: str, *, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a (small) result as exactly one file."""
    df.repartition(1).write.mode(mode).format(fmt).save(path)


def write_hourly(df: DataFrame, path: str, *, bucket: str = "bucket", fmt: str = "parquet",
                 mode: str = "append") -> None:
    """Write rows into ``path/bucket=<hour>/`` folders."""
    df.write.mode(mode).partitionBy(bucket).format(fmt).save(path)


def stream_hourly(df: DataFrame, path: str, checkpoint: str, *, bucket: str = "bucket",
                  fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Stream finished rows (append mode) into hourly folders, each row once."""
    w = (df.writeStream.format(fmt).partitionBy(bucket).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(path)


def read_hourly_text(spark, path: str) -> DataFrame:
    """Read back what the hourly text writers produced (finished files only).

    Lines are split on ``\n`` alone, so carriage returns inside a value
    come back unchanged.
    """
    return spark.read.option("lineSep", "\n").text(path)
