"""Appending rows to a database table over JDBC.

Spark inserts each partition in batches of ``batch_size`` rows inside one
transaction when the database supports transactions, so a failed and retried
task does not leave half of its rows behind; task retries are the
``spark.task.maxFailures`` setting.  Without transactions a retry can insert
rows twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def jdbc_options(url: str, table: str, *, user: str | None = None, password: str | None = None,
                 driver: str | None = None, batch_size: int = 100,
                 extra: Mapping[str, str] | None = None) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    opts.update(extra or {})
    return opts


def append_rows(df: DataFrame, url: str, table: str, *, batch_size: int = 100, **kw) -> None:
    """Plain inserts of every row of ``df`` into ``table`` (no upsert, no key).

    Each partition is one transaction.  Spark runs a failed task again, which
    repeats only that partition; any other failure is raised.
    """
    df.write.format("jdbc").options(**jdbc_options(url, table, batch_size=batch_size, **kw)).mode("append").save()


def stream_append_rows(df: DataFrame, url: str, table: str, checkpoint: str, *,
                       batch_size: int = 100, available_now: bool = True, **kw) -> StreamingQuery:
    """Append every micro-batch of a stream to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, url, table, batch_size=batch_size, **kw)
    w = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_table(spark, url: str, table: str, **kw) -> DataFrame:
    opts = jdbc_options(url, table, **kw)
    opts.pop("batchsize", None)
    return spark.read.format("jdbc").options(**opts).load()
