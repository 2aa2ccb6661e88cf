"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so that a new delivery is
compared with everything seen before by a sort-merge anti-join that moves only
the new digests.  Everything runs on DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import new_folder
from tidemark.sources.tables import read_table

INDEX_COLUMNS = "digest binary, keep_id long, group_size long, delivery string"


class DigestIndex:
    """Digests of all texts admitted so far, with the id that stands for each.

    ``table`` names a catalog table; it is created by the first delivery.
    ``path`` is the folder of its files; give the same one each time.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int | None = None):
        self.spark, self.table, self.path = spark, table, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(self) -> DataFrame:
        """The index as a bucketed table: joins on ``digest`` don't shuffle it."""
        if self.spark.catalog.tableExists(self.table):
            return self.spark.table(self.table)
        return self.spark.createDataFrame([], INDEX_COLUMNS)

    def files(self) -> DataFrame:
        """The same rows without the bucket layout.

        Joins with hot digests read the index this way: Spark splits a hot
        key only if it shuffles both sides.
        """
        return self.spark.read.schema(INDEX_COLUMNS).parquet(self.path)

    def admit(self, groups: DataFrame, delivery: str) -> None:
        """Append the digests that are not in the index yet."""
        fresh = groups.join(self.read().select("digest"), "digest", "left_anti")
        (fresh.select("digest", "keep_id", "group_size", F.lit(delivery).alias("delivery"))
         .write.format("parquet").mode("append").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in UTF-8; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def find_copies(docs: DataFrame, index: DigestIndex, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, which row stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal
    texts the row with the largest id stays, unless an earlier delivery
    brought the text already: then ``keep_id`` is that delivery's row and none
    of the new rows stays.  ``group_size`` counts the rows of the delivery
    that brought the text.  Null and empty texts are equal.  Of rows that
    repeat both id and text, one stays.  Rows without an id stay only where
    all rows of their text have none.
    """
    delivery = uuid.uuid4().hex
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest"))
    index.admit(rows.groupBy("digest").agg(F.max("doc_id").cast("long").alias("keep_id"),
                                           F.count("*").alias("group_size")), delivery)
    repeat = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy(F.lit(1)))
    return (rows.withColumn("repeat", repeat).join(index.files(), "digest")
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
                     & (F.col("delivery") == delivery)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, index: DigestIndex, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    delivery = uuid.uuid4().hex
    groups = docs.groupBy(text_digest(text).alias("digest")).agg(
        F.max(doc_id).cast("long").alias("keep_id"), F.count("*").alias("group_size"))
    index.admit(groups, delivery)
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       text_digest(text).alias("digest"), F.col(doc_id).cast("long").alias("keep_id"))
    chosen = index.files().where(F.col("delivery") == delivery).select(
        F.col("digest").alias("d"), F.col("keep_id").alias("k"))
    repeat = F.row_number().over(Window.partitionBy("digest", "keep_id").orderBy(F.lit(1)))
    return (rows.join(chosen, F.col("digest").eqNullSafe(F.col("d")) & F.col("keep_id").eqNullSafe(F.col("k")), "left_semi")
            .withColumn("repeat", repeat).where("repeat = 1").select(*columns))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index of its own for one run."""
    return DigestIndex(spark, f"digests_{uuid.uuid4().hex}", new_folder(spark, "digests"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all ``documents``."""
    return find_copies(read_table(spark, data_dir, "documents"), new_index(spark))
