"""Jobs over lines of prose (``text_lines``): word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import space_tokens
from tidemark.operators import running
from tidemark.session import fresh_dir, use_utc
from tidemark.sources.tables import TEXT, read_table, stream_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, TEXT)


def tokens(lines: DataFrame, *, value: str = "value", keep=("line_id", "arrival_time")) -> DataFrame:
    """One row per token with its 1-based position ``pos`` in the line."""
    return lines.select(*keep, F.posexplode(space_tokens(value)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int"))


def count_words(lines: DataFrame, *, value: str = "value") -> DataFrame:
    """Occurrences of every word; partial counts are combined before the shuffle."""
    return (lines.select(F.explode(space_tokens(value)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per word over all lines ('Hello' and 'hello' differ)."""
    return count_words(text_lines(spark, data_dir))


def word_count_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count so far at every occurrence of a word, in line arrival order."""
    t = tokens(text_lines(spark, data_dir))
    out = running.running_count(t, "word", name="n", order=("arrival_time", "line_id", "pos"),
                                dedupe_on=None)
    return out.select("line_id", "pos", "word", "n")


def resumable_aggregate(spark: SparkSession, data_dir: str, *, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Word counts kept by a restartable streaming query; returns the current counts.

    The lines are read as a stream; state and progress live in
    ``checkpoint``, so running again with the same ``checkpoint`` and
    ``out`` continues where the last run stopped and counts no line twice.
    Without them, a fresh folder under the shared checkpoint folder is used.
    """
    from tidemark.streaming.jobs import current_word_counts, run_word_count
    use_utc(spark)
    if out is None or checkpoint is None:
        base = fresh_dir(spark, "resumable_aggregate")
        out, checkpoint = out or f"{base}/counts", checkpoint or f"{base}/checkpoint"
    lines = stream_table(spark, data_dir, TEXT).select("value")
    run_word_count(lines, out, checkpoint).awaitTermination()
    return current_word_counts(spark, out)
