"""Jobs over the ``sensor_readings`` table.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns the job's result as a DataFrame.  Rows of
``sensor_readings`` that share a ``seq`` are copies of one reading and count
once, except where a job is defined on stored rows (the JDBC load).  Sensor
ids compare exactly: ``"S1"`` and ``"s1 "`` are not ``"s1"``; a null id is a
key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import hour_bucket, null_text, utf8_bytes
from tidemark.operators import event_time as ev
from tidemark.operators import ranking, running, transforms as tr, windows as win
from tidemark.session import use_utc
from tidemark.sources.tables import READINGS, read_table

ALERT_LEVEL = 10


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, READINGS)


def event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` from ``ts`` (epoch seconds)."""
    return df.withColumn("event_time", F.timestamp_seconds("ts"))


# --- projections, filters and routing -------------------------------------

def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading mapped to its sensor id."""
    return tr.one_per(readings(spark, data_dir).select("seq", "id"))


def filter_rows(spark: SparkSession, data_dir: str, sensor: str = "s1") -> DataFrame:
    """Readings of one sensor; the filter is pushed into the Parquet scan."""
    df = readings(spark, data_dir).where(tr.id_equals(sensor))
    return tr.one_per(df.select("seq", "id", "ts", "vc"))


def expand_conditional(spark: SparkSession, data_dir: str) -> DataFrame:
    """``s1`` readings give their level; ``s2`` readings give ``"vc, ts"``; others nothing."""
    df = readings(spark, data_dir).where(F.col("id").isin("s1", "s2"))
    out = tr.expand_by_id(df, {"s1": tr.level_text(), "s2": tr.level_and_time_text()})
    return tr.one_per(out.select("seq", "text"))


def split_by_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings split into ``even`` and ``odd`` levels; null levels go nowhere."""
    df = readings(spark, data_dir).where(F.col("vc").isNotNull())
    return tr.one_per(df.select("seq", "vc", tr.parity_side().alias("side")))


def routes():
    """Routing rules, first match wins: ``s1``, then ``s2``; the rest go to ``main``."""
    return [("s1", tr.id_equals("s1")), ("s2", tr.id_equals("s2"))]


def route_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """First matching rule wins: ``s1``, then ``s2``, else ``main``."""
    df = readings(spark, data_dir)
    return tr.one_per(df.select("seq", "id", tr.first_match_tag(routes()).alias("tag")))


def sink_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings labelled with their destination (``s1``, ``s2`` or ``main``).

    :func:`tidemark.sinks.files.write_labelled` writes one folder per label.
    """
    df = readings(spark, data_dir)
    return tr.one_per(df.select("seq", tr.first_match_tag(routes()).alias("tag")))


def alert_threshold(spark: SparkSession, data_dir: str, level: int = ALERT_LEVEL) -> DataFrame:
    """Every reading, flagged when its level exceeds ``level``."""
    df = readings(spark, data_dir)
    return tr.one_per(df.select("seq", "id", "vc", tr.above("vc", level).alias("alert")))


# --- running results per sensor ------------------------------------------

def running_sum_field(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrival_time")
    out = running.running_sum_first(df, "id", "vc", first_of="ts", first_name="ts", name="vc_sum")
    return out.select("seq", "id", "ts", "vc_sum")


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrival_time")
    return running.running_max(df, "id", "vc", first_of="ts").select("seq", "id", "ts", "vc_max")


def running_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrival_time")
    out = running.running_max_by(df, "id", "vc", carry_cols=("seq", "ts"))
    return out.select("seq", "id", "best_seq", "best_ts", "best_vc")


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrival_time")
    out = running.running_sum_first(df, "id", "vc", first_of="ts", first_name="first_ts", name="vc_sum")
    return out.select("seq", "id", "first_ts", "vc_sum")


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    return running.running_total(df).select("seq", "id", "total")


def running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    return running.running_average(df).select("seq", "id", "avg")


def running_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    return running.running_top_values(df).select("seq", "id", "top3")


def running_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return running.running_histogram(readings(spark, data_dir).select(
        "seq", "id", "vc", "arrival_time"))


def consecutive_alerts(df: DataFrame, level: int = ALERT_LEVEL, **scan) -> DataFrame:
    """Readings with ``prev_vc`` (0 before a sensor's first) and ``alert``.

    A reading alerts when it and the sensor's previous reading both exceed
    ``level``; this is not a difference test.
    """
    out = running.previous_value(df, "id", "vc", first_default=0, name="prev_vc", **scan)
    return out.withColumn("alert", F.coalesce((F.col("vc") > level) & (F.col("prev_vc") > level),
                                              F.lit(False)))


def alert_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings with the consecutive-level alert; ``alert`` selects the alert output."""
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    return consecutive_alerts(df).select("seq", "id", "vc", "prev_vc", "alert")


def alerts_to_kafka_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert records keyed by sensor id, valued ``"id ts vc"``, ready for a topic.

    :func:`tidemark.sinks.kafka.write_records` publishes them.
    """
    df = readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrival_time")
    out = consecutive_alerts(df).where(F.col("alert") & F.col("id").isNotNull())
    text = F.concat_ws(" ", F.col("id"), null_text("ts"), null_text("vc"))
    return out.select("seq", utf8_bytes("id").alias("key"), utf8_bytes(text).alias("value"))


def previous_with_ttl(spark: SparkSession, data_dir: str, ttl_seconds: float = 5.0) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    out = running.previous_value(df, "id", "vc", name="prev_vc", ttl_seconds=ttl_seconds)
    return out.select("seq", "id", "prev_vc")


def record_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record count per source partition, each record counted once."""
    df = readings(spark, data_dir).select("seq", "source_partition", "arrival_time")
    out = running.running_count(df, "source_partition", name="n")
    return out.select("seq", "source_partition", "n")


# --- event time and late data -----------------------------------------------

def event_time_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "arrival_time")
    return ev.count_on_time(df, "id", size_s=10, delay_ms=0)


def event_time_bounded(spark: SparkSession, data_dir: str, delay_ms: int = 3000) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "arrival_time")
    return ev.count_on_time(df, "id", size_s=10, delay_ms=delay_ms)


def lateness_audit(spark: SparkSession, data_dir: str, delay_ms: int = 3000) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "arrival_time")
    d = ev.with_watermark(df, delay_ms=delay_ms)
    return d.select("seq", "id", "ts", "max_seen",
                    F.timestamp_millis(F.col("watermark_ms")).alias("watermark"),
                    (F.col("max_seen") - F.col("ts")).alias("behind"))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its lateness class; ``class = 'too_late'`` is the late output."""
    df = readings(spark, data_dir).select("seq", "id", "ts", "arrival_time")
    d = ev.classify_lateness(df, size_s=10, delay_ms=3000, lateness_ms=2000)
    return d.select("seq", "id", "ts", "window_start", "class")


def lateness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "arrival_time")
    return ev.lateness_counts(df, "id", size_s=10, delay_ms=3000, lateness_ms=2000)


def window_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrival_time")
    return ev.allowed_lateness_firings(df, "id", "vc", size_s=10, delay_ms=3000, lateness_ms=3000)


def idle_sources(spark: SparkSession, data_dir: str, timeout_s: float = 5.0) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "source_partition", "arrival_time")
    return ev.idle_gaps(df, "source_partition", timeout_s=timeout_s)


def deadline_event_time(spark: SparkSession, data_dir: str, delay_s: int = 5) -> DataFrame:
    df = readings(spark, data_dir).where(F.col("ts").isNotNull()).select("seq", "id", "ts")
    return ev.deadlines(df, "id", F.timestamp_seconds(F.col("ts") + delay_s), name="deadline")


def deadline_arrival_time(spark: SparkSession, data_dir: str, delay_s: int = 5) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "arrival_time")
    due = F.col("arrival_time") + F.make_dt_interval(secs=F.lit(delay_s))
    return ev.deadlines(df, "id", due, name="due_at")


def _top_levels(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    df = readings(spark, data_dir).where(F.col("ts").isNotNull() & F.col("vc").isNotNull())
    d = ev.with_watermark(df.select("seq", "ts", "vc", "arrival_time"), delay_ms=3000)
    w = F.window(F.timestamp_seconds("ts"), "10 seconds", "5 seconds")
    d = d.select("vc", "watermark_ms", w.alias("w"))
    d = d.where(F.col("watermark_ms").isNull() | (F.col("watermark_ms") < F.unix_millis("w.end") - 1))
    d = d.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "vc")
    top = ranking.most_frequent(d, ["window_start", "window_end"], "vc", n)
    return top.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "vc", "n")


def window_top_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The most frequent levels per 10 s event-time window sliding by 5 s."""
    return _top_levels(spark, data_dir, n)


def window_top_n_all(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return _top_levels(spark, data_dir, n)


# --- windows ----------------------------------------------------------------

def window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    df = event_time(readings(spark, data_dir).where(F.col("ts").isNotNull()).select("seq", "id", "ts", "vc"))
    return win.window_agg(df, ["id"], "event_time", "10 seconds")


def window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    df = event_time(readings(spark, data_dir).where(F.col("ts").isNotNull()).select("seq", "id", "ts", "vc"))
    return win.window_agg(df, ["id"], "event_time", "10 seconds", "5 seconds")


def window_tumbling_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.window_agg(readings(spark, data_dir).select("seq", "id", "vc", "arrival_time"), ["id"], "arrival_time", "10 seconds")


def window_sliding_arrival(spark: SparkSession, data_dir: str, size: str = "10 seconds",
                           slide: str = "2 seconds") -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    return win.window_agg(df, ["id"], "arrival_time", size, slide)


def window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.window_agg(readings(spark, data_dir).select("seq", "id", "vc", "arrival_time"), ["id"], "arrival_time", "10 seconds")
    return out.select("id", "window_start", "window_end", "vc_sum")


def window_aggregate_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.window_agg(readings(spark, data_dir).select("seq", "id", "vc", "arrival_time"), ["id"], "arrival_time", "10 seconds")
    return out.select("id", "window_start", "window_end", "n", "vc_sum")


def window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.window_first_and_sum(readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrival_time"), "id", "arrival_time", "10 seconds")
    return out.select("id", "window_start", "window_end", "first_ts", "vc_sum")


def window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    out = win.window_contents(readings(spark, data_dir).select("seq", "id", "ts", "vc", "arrival_time"), "id", "arrival_time", "10 seconds")
    return out.select("id", "window_start", "window_end", "n", "readings")


def window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    df = event_time(readings(spark, data_dir).where(F.col("ts").isNotNull()).select("seq", "ts", "vc"))
    return win.window_all_agg(df, "event_time", "10 seconds")


def window_global(spark: SparkSession, data_dir: str) -> DataFrame:
    return win.global_agg(readings(spark, data_dir).select("seq", "id", "vc"), "id")


def window_session(spark: SparkSession, data_dir: str, gap_seconds: int = 5) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    return win.sessions(df, "id", "arrival_time", gap_seconds)


def window_count(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    return win.count_blocks(df, "id", size).select("id", "block", "first_seq", "last_seq", "vc_sum")


def window_count_sliding(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    return win.count_sliding(df, "id", size, slide)


def window_counts_to_hourly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 10 s arrival-time counts and sums, with their hourly directory.

    The directory is the hour of the window's last instant, so a window
    ending exactly on the hour belongs to the hour it covers.
    :func:`tidemark.sinks.files.write_hourly` writes them.
    """
    df = readings(spark, data_dir).select("seq", "id", "vc", "arrival_time")
    out = win.window_agg(df, ["id"], "arrival_time", "10 seconds")
    bucket = hour_bucket(F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND"))
    return out.select(bucket.alias("bucket"), "id", "window_start", "window_end", "n", "vc_sum")


# --- loads --------------------------------------------------------------------

def sink_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows to append to table ``ws``: every stored row, exact repeats included.

    :func:`tidemark.sinks.jdbc.append_rows` inserts them in small batches.
    """
    return readings(spark, data_dir).select("id", "ts", "vc")


def hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and last known level per sensor and hour; silent hours keep the level before them."""
    use_utc(spark)
    df = read_table(spark, data_dir, READINGS).select("seq", "id", "ts", "vc", "arrival_time")
    return win.hourly_series(df.where("id is not null and ts is not null and vc is not null"))
