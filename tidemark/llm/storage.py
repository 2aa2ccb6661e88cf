"""Tables kept between the steps of a job, and graph components built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder that every executor can reach, for one run of a job.

    It lies below ``spark.checkpoint.dir``; where that is unset, below the
    warehouse folder, which is shared as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        context.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return fresh_dir(spark, name)


def store(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage (a lost executor costs no recomputation) and gives
    later joins the table's true size.
    """
    spark = table.sparkSession
    path = new_folder(spark, name)
    table.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def select_rows(docs: DataFrame, doc_id: str, ids: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose id is (``left_semi``) or isn't (``left_anti``) in the only column of ``ids``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("own_id"))
    return rows.join(ids.toDF("listed_id"), F.col("own_id") == F.col("listed_id"), how).select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Smallest id reachable by links, for every id that is not its own smallest.

    ``links`` holds pairs of long ids; order, repeats and self-links don't
    matter.  Returns ``id, component``; ids not returned are the smallest of
    their component (or have no link).

    Every id points to its smallest known neighbour.  Each round moves the
    pointers to the neighbour's own pointer and turns the links that are left
    into links between pointers, until nothing moves.  Paths halve with each
    round.  A round only groups by the pointing id, which has few links when
    links point to a common centre, so large components stay spread out.
    """
    a, b = F.col(one).cast("long"), F.col(other).cast("long")
    edges = store(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to"))
                  .where("id != to").distinct(), "links")
    while True:
        nearest = store(edges.groupBy("id").agg(F.min("to").alias("near")), "nearest")
        onward = nearest.select(F.col("id").alias("near"), F.col("near").alias("next"))
        moved = nearest.join(onward, "near", "left").select(
            "id", F.coalesce("next", "near").alias("to"), F.col("next").isNotNull().alias("moving"))
        left = edges.join(nearest, "id").where("to != near").select(
            F.col("to").alias("id"), F.col("near").alias("to"), F.lit(True).alias("moving"))
        edges = store(moved.union(left).groupBy("id", "to").agg(F.max("moving").alias("moving")), "links")
        if edges.where("moving").isEmpty():
            return edges.select("id", F.col("to").alias("component"))
