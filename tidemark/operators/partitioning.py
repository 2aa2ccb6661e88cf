"""Physical placement of rows: by key, at random, round-robin, replicated, single.

Each function returns the rows laid out in ``n`` Spark partitions plus a
``partition_id`` column holding the partition every row actually sits in,
so that a following write or ``foreachPartition`` sees exactly that layout.
Placements that depend only on row content (key hash, seeded hash,
custom id) are stable when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import write_once

PARTITION_ID = "partition_id"


def _tag_actual(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_ID, F.spark_partition_id())


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """All rows with equal keys in one partition (hash placement)."""
    return _tag_actual(df.repartition(n, *keys))


def by_id(df: DataFrame, n: int, partition: Column) -> DataFrame:
    """Rows placed in the partition given by an integer expression in ``[0, n)``."""
    return df.repartitionById(n, partition.cast("int")).withColumn(PARTITION_ID, partition.cast("int"))


def modulo(value: Column, n: int) -> Column:
    """``value mod n``, never negative (``-1`` goes to ``n - 1``)."""
    return F.pmod(value, F.lit(n)).cast("int")


def random_spread(df: DataFrame, n: int, *, on: str = "seq", seed: int = 42) -> DataFrame:
    """Pseudo-random placement from a seeded hash of ``on``: identical on every rerun."""
    return by_id(df, n, modulo(F.xxhash64(F.col(on), F.lit(seed)), n))


def round_robin(df: DataFrame, n: int, *, order: str = "seq") -> DataFrame:
    """Even placement: partition sizes differ by at most one row.

    Each row's global position is its position inside its input partition
    (after a deterministic sort by ``order``) plus the sizes of the input
    partitions before it -- a small table of one count per input partition.
    Position modulo ``n`` is the target.  The positions are written once, so
    that rows and counts come from the same layout.
    """
    src = df.sortWithinPartitions(order).withColumn("__in_part", F.spark_partition_id())
    src = src.withColumn("__pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    src = write_once(src, "positions")
    sizes = src.groupBy("__in_part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select("__in_part", (F.sum("__size").over(
        Window.orderBy("__in_part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    placed = src.join(F.broadcast(offsets), on="__in_part")
    target = modulo(F.coalesce(F.col("__off"), F.lit(0)) + F.col("__pos"), n)
    return by_id(placed, n, target).drop("__in_part", "__pos", "__off")


def replicate(df: DataFrame, n: int) -> DataFrame:
    """A copy of every row in each of the ``n`` partitions."""
    copies = df.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return by_id(copies, n, F.col("__copy")).drop("__copy")


def single(df: DataFrame) -> DataFrame:
    """Everything in one partition, for writing a small result as one file."""
    return df.repartition(1).withColumn(PARTITION_ID, F.lit(0))


def rescale(df: DataFrame, current: int, n: int, *, on: str = "seq") -> DataFrame:
    """Rows spread over ``current`` partitions by a hash of ``on``, then rescaled to ``n``.

    Shrinking merges neighbouring partitions without a further shuffle
    (``coalesce``); the shuffle before it keeps earlier steps at full width.
    Growing spreads the rows anew.
    """
    if n > current:
        return by_key(df, n, on)
    return _tag_actual(df.repartition(current, on).coalesce(n))
