"""A stored table with one current row per key, kept up to date by a stream.

Rows lie in buckets by key.  A micro-batch rewrites only the buckets that it
touches, in a folder of its own, and then switches to them all at once by
writing a list of the current bucket folders.  Readers open the newest list,
so they see every key once, as of one micro-batch.  A micro-batch that is run
again writes the same folder and list.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BUCKETS = 64


class CurrentRows:
    """The table below ``path``: of rows with equal ``keys`` the one that is last by ``order``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str], order: Sequence[str],
                 buckets: int = BUCKETS):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.order, self.buckets = list(keys), list(order), buckets
        self._paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._paths(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _lists(self, before: int | None = None) -> list[int]:
        folder = self._paths(f"{self.path}/lists")
        if not self._files.exists(folder):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(folder)]
        numbers = sorted(int(n) for n in names if n.isdigit())
        return [n for n in numbers if before is None or n < before]

    def _folders(self, before: int | None = None) -> dict[str, str]:
        """Current folder of each bucket, as of the last micro-batch (``before`` the given one)."""
        known = self._lists(before)
        if not known:
            return {}
        return json.loads(self.spark.read.text(f"{self.path}/lists/{known[-1]}", wholetext=True).first()[0])

    def _open(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*[f"{self.path}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """All current rows, or those that were current before a micro-batch."""
        return self._open(sorted(self._folders(before).values()))

    def _latest(self, rows: DataFrame) -> DataFrame:
        names = self.spark.createDataFrame([], self.schema).columns
        values = [c for c in names if c not in self.keys]
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.struct(*self.order)).alias("latest"))
        return latest.select(*[c if c in self.keys else f"latest.{c}" for c in names])

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Bring the rows of a micro-batch in; a row replaces only earlier ones."""
        folders = self._folders(batch_id)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        given = self._latest(rows).withColumn("bucket", bucket).persist()
        try:
            touched = sorted(str(r["bucket"]) for r in given.select("bucket").distinct().collect())
            if not touched:
                return
            stored = self._open([folders[b] for b in touched if b in folders])
            merged = self._latest(given.drop("bucket").unionByName(stored)).withColumn("bucket", bucket)
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/{batch_id}")
        finally:
            given.unpersist()
        self._switch({**folders, **{b: f"rows/{batch_id}/bucket={b}" for b in touched}}, batch_id)

    def _switch(self, folders: dict[str, str], batch_id: int) -> None:
        # A list gets its number only when it is complete.
        draft, final = (self._paths(f"{self.path}/lists/{name}") for name in (f"draft-{batch_id}", str(batch_id)))
        stream = self._files.create(draft, True)
        stream.write(bytearray(json.dumps(folders).encode()))
        stream.close()
        if not self._files.rename(draft, final) and not self._files.exists(final):
            raise OSError(f"could not write {final}")


def run_upserts(rows: DataFrame, table: CurrentRows, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` up to date with a stream; a restart goes on after the last finished micro-batch."""
    writer = rows.writeStream.foreachBatch(table.merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
