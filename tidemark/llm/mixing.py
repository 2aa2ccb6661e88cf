"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential random key whose rate is its quality weight
(Efraimidis and Spirakis), stored as ``exp(-key)`` so that large values come
first: sorting a source by key draws its documents one
after the other with chances in proportion to quality.  A source whose target
exceeds its size is first taken whole as often as it fits; the rest of the
target is filled from the sorted documents up to the token budget.

All of it runs on DataFrame functions.  A source is never sorted as a whole:
key ranges are summed first, and only the one range in which the budget ends
is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import store
from tidemark.sources.tables import read_table

MOST_EPOCHS = 3
ROWS_PER_RANGE = 2000


def word_count(text: str) -> Column:
    """Number of runs of non-blank characters (ASCII white space separates)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_weight(text: str) -> Column:
    """A simple quality weight from 0.5 to 2: the share of lower-case letters and blanks, scaled."""
    chars = F.length(text)
    other = F.length(F.regexp_replace(F.col(text), r"[\p{Ll}\s]+", ""))
    return F.coalesce(F.when(chars > 0, 2 - 1.5 * other / chars), F.lit(0.5))


def source_targets(sizes: DataFrame, *, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to one row per source (``source, source_size``).

    Sources in code-point order (null last) weigh 1, 2, 3, repeating, and
    share the total size.  A target ends at ``most_epochs`` times the size of
    its source; what is cut goes to the others by weight.  The result is
    ``min(limit, level * weight)`` with the level at which targets sum to the
    total: sources are filled in the order of ``limit / weight``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rows = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
            .withColumn("limit", F.lit(most_epochs) * F.col("source_size"))
            .withColumn("ratio", F.col("limit") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("weights", F.sum("weight").over(everything))
            .withColumn("limits_before", F.sum("limit").over(filled) - F.col("limit"))
            .withColumn("weights_before", F.sum("weight").over(filled) - F.col("weight"))
            .withColumn("place", F.row_number().over(filled))
            .withColumn("level", (F.col("total") - F.col("limits_before"))
                        / (F.col("weights") - F.col("weights_before")))
            # The first source that its limit does not cut sets the level for all after it.
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("place", "level")))
                        .over(everything)["level"]))
    return rows.select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                quality: str | None = None, most_epochs: int = MOST_EPOCHS, seed: int = 17,
                cut_last: bool = True) -> DataFrame:
    """How many words the mix takes from each document.

    Returns ``doc_id, size, source_size, target, taken, source, text_hash``;
    the hash tells rows apart that share an id or have none.  ``quality`` names
    a column of positive weights; without it the share of prose weighs.
    ``taken`` counts repeats: a document drawn in each of two full epochs and once more
    counts three times.  With ``cut_last`` the last drawn document of a source
    is cut at the budget, so that a source gives its target to the word;
    without it only whole documents are taken, and the last one is taken if
    at least half of it fits.  Keys come from hashes of id and seed, so runs
    agree; documents with equal keys follow by size.  Empty and null texts
    have size 0 and give nothing.  Rows without a source form a source.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(doc_id).cast("string"), F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    weight = F.greatest(F.coalesce(F.col(quality).cast("double"), F.lit(0.0)), F.lit(0.001)) if quality else prose_weight(text)
    rows = store(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"),
        F.xxhash64(text).alias("text_hash"), F.pow(draw, 1 / weight).alias("key")), "sizes")

    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(by_source.select("source", "source_size"), most_epochs=most_epochs)
    whole = F.round("target").cast("long")
    plan = (by_source.select(F.col("source").alias("s"), "rows")
            .join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source")
            .withColumn("epochs", F.coalesce(F.floor(F.try_divide(whole, F.col("source_size"))), F.lit(0)))
            .withColumn("budget", whole - F.col("epochs") * F.col("source_size"))
            .withColumn("ranges", F.ceil(F.col("rows") / ROWS_PER_RANGE)))
    plan = store(plan, "targets")

    # Large keys are drawn first; equal ranges of 1 - key hold similar numbers of rows.
    ranged = rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "range", F.floor((1 - F.col("key")) * F.col("ranges")))
    order = Window.partitionBy("s").orderBy("range")
    last = (ranged.groupBy("s", "range", "budget").agg(F.sum("size").alias("in_range"))
            .withColumn("before", F.sum("in_range").over(order) - F.col("in_range"))
            .where("before <= budget").groupBy("s")
            .agg(F.max(F.struct("range", "before")).alias("end")))
    plan = store(plan.join(last.select(F.col("s").alias("e"), "end.*"), F.col("s").eqNullSafe(F.col("e")))
                 .drop("e").withColumnRenamed("range", "last_range"), "ends")

    ranged = rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "range", F.floor((1 - F.col("key")) * F.col("ranges")))
    result, more = ["doc_id", "size", "source_size", "target"], ["source", "text_hash"]
    full = F.col("epochs") * F.col("size")
    clear = ranged.where("range != last_range").select(
        *result, (full + F.when(F.col("range") < F.col("last_range"), F.col("size")).otherwise(0)).alias("taken"), *more)
    drawn = Window.partitionBy("source").orderBy(F.col("key").desc(), "doc_id", "size", "text_hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    room = F.col("budget") - F.col("before") - (F.sum("size").over(drawn) - F.col("size"))
    part = (F.greatest(F.least(room, F.col("size")), F.lit(0)) if cut_last
            else F.when(2 * room >= F.col("size"), F.col("size")).otherwise(0))
    ending = ranged.where("range = last_range").withColumn("part", part).select(
        *result, (full + F.col("part")).alias("taken"), *more)
    return clear.union(ending)


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, one row for each time they are taken.

    Only whole documents are taken; a repeated document is a repeated row.
    Rows that share both id and text are one document of the mix.
    """
    doc_id, text = options.get("doc_id", "doc_id"), options.get("text", "text")
    taken = mix_sources(docs, cut_last=False, **options).where("taken > 0").groupBy("doc_id", "text_hash").agg(
        F.max(F.expr("cast(taken / size as int)")).alias("times"))
    taken = store(taken.select(F.col("doc_id").alias("taken_id"), F.col("text_hash").alias("taken_hash"), "times"), "taken")
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("own_id"),
                       F.xxhash64(text).alias("own_hash"))
    return (rows.join(taken, F.col("own_id").eqNullSafe(F.col("taken_id")) & (F.col("own_hash") == F.col("taken_hash")))
            .withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*columns))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` mixed by source."""
    return mix_sources(read_table(spark, data_dir, "documents"))
