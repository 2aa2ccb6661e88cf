"""Sinks and streaming jobs: read back what was written, across restarts."""

from __future__ import annotations

import os
import uuid

import pyspark.sql.functions as F

from helpers import at
from tidemark.functions import hour_bucket
from tidemark.operators.running import running_count
from tidemark.sinks import files, jdbc, kafka

LINES_SCHEMA = "seq bigint, arrival_time timestamp, value string"
# Made-up landed lines, including dirty ones (blanks, CR, junk, a long line).
LINES = ["s1 1 2", "s1 1 2", " s2 3 4", "s3 5 x", "", "   ", "s1 7 8\r", "S1 9 10 extra",
         "junk", "s4 11 12 " + "y" * 300]


def lines_frame(spark, start=0, hours=(0, 1)):
    rows = [(start + i, at(3600 * hours[i % len(hours)] + i), v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def multiset(rows):
    from collections import Counter
    return Counter(tuple(r) for r in rows)


def test_hourly_text_files_stay_small_and_read_back(spark, scratch):
    df = lines_frame(spark).withColumn("bucket", hour_bucket("arrival_time"))
    out = os.path.join(scratch, "hourly")
    files.write_hourly_text(df, out, max_bytes=400)
    back = files.read_hourly_text(spark, out).select("bucket", "value").collect()
    assert multiset(back) == multiset(df.select("bucket", "value").collect())
    sizes = [os.path.getsize(os.path.join(r, f)) for r, _, fs in os.walk(out) for f in fs if f.endswith(".txt")]
    assert sizes and max(sizes) <= 400
    assert sorted(d for d in os.listdir(out) if d.startswith("bucket=")) == [
        "bucket=2025-06-01--00", "bucket=2025-06-01--01"]


def test_one_long_line_leaves_other_hourly_files_full(spark, scratch):
    lines = ["x" * 5000, None] + ["y" * 9] * 400
    df = spark.createDataFrame([(v, "h") for v in lines], "value string, bucket string").coalesce(1)
    texts = [r.value for r in files.file_texts(df, max_bytes=1000).collect()]
    assert len(texts) == 6
    assert max(len(t) + 1 for t in texts if "x" not in t) <= 1000
    assert multiset([(line,) for t in texts for line in t.split("\n")]) == multiset([(v or "",) for v in lines])


def test_stream_hourly_text_restart_writes_each_line_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    schema = lines_frame(spark).schema
    lines_frame(spark).write.parquet(os.path.join(landing, "part1"))

    def run():
        src = spark.readStream.schema(schema).parquet(os.path.join(landing, "*"))
        q = files.stream_hourly_text(src.withColumn("bucket", hour_bucket("arrival_time")), out, ckpt,
                                     max_bytes=30)
        q.awaitTermination()
    run()
    lines_frame(spark, start=100, hours=(2,)).write.parquet(os.path.join(landing, "part2"))
    run()
    run()
    back = files.read_hourly_text(spark, out).groupBy("bucket").count().collect()
    assert {r.bucket: r["count"] for r in back} == {
        "2025-06-01--00": 5, "2025-06-01--01": 5, "2025-06-01--02": 10}
    texts = [open(os.path.join(r, f), newline="").read() for r, _, fs in os.walk(out) for f in fs if f.endswith(".txt")]
    assert all(len(t) <= 30 or t.count("\n") == 1 for t in texts) and len(texts) < 20


def test_named_text_files_survive_a_stop_between_moves(spark, scratch, monkeypatch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "named")
    df = lines_frame(spark)
    df.write.parquet(os.path.join(landing, "part1"))

    def run(checkpoint):
        src = spark.readStream.schema(df.schema).parquet(os.path.join(landing, "*")).withColumn("bucket", hour_bucket("arrival_time"))
        files.stream_named_text(src, out, os.path.join(scratch, checkpoint), prefix="level", suffix=".log", max_bytes=30).awaitTermination()
        return sorted(os.path.relpath(os.path.join(r, f), out) for r, _, fs in os.walk(out) for f in fs if f.endswith(".log"))

    names = run("first")
    assert {n.split("/")[0] for n in names} == {"2025-06-01--00", "2025-06-01--01"}
    assert all(n.split("/")[1].startswith("level-0-") for n in names)
    # As if the job had stopped after the first moves: one file is back, and the batch is not marked as done.
    written = os.path.join(out, "_unfinished", "0", f"bucket={names[0].split('/')[0]}")
    task, number = names[0].removesuffix(".log").split("-")[-2:]
    os.rename(os.path.join(out, names[0]), os.path.join(written, f"part-{task}-x.c{number}.txt"))
    assert run("again") == names
    lines_frame(spark, start=100, hours=(2,)).write.parquet(os.path.join(landing, "part2"))
    run("again")
    assert run("again")[:len(names)] == names
    whole = spark.read.parquet(os.path.join(landing, "*")).select(hour_bucket("arrival_time"), F.coalesce("value", F.lit("")))
    assert multiset(files.read_named_text(spark, out).collect()) == multiset(whole.collect())
    sizes = [os.path.getsize(os.path.join(out, n)) for n in run("again")]
    assert min(sizes) <= 30 and len(sizes) < 20


def test_labelled_folders(spark, scratch):
    df = spark.createDataFrame([(1, "s1"), (2, "s2"), (3, "main"), (4, "main")], "seq bigint, tag string")
    out = os.path.join(scratch, "labelled")
    files.write_labelled(df, out)
    assert sorted(d for d in os.listdir(out) if d.startswith("tag=")) == ["tag=main", "tag=s1", "tag=s2"]
    assert multiset(spark.read.parquet(out).select("seq", "tag").collect()) == multiset(df.collect())


def test_jdbc_append_keeps_repeats_and_nulls(spark):
    url = f"jdbc:derby:memory:ws{uuid.uuid4().hex};create=true"
    rows = [("s1", 1, 2), ("s1", 1, 2), (None, None, None), ("s2", 3, 2147483647)]
    df = spark.createDataFrame(rows, "id string, ts bigint, vc int")
    jdbc.append_rows(df, url, "ws", batch_size=2)
    jdbc.append_rows(df.limit(1), url, "ws")
    back = jdbc.read_table(spark, url, "ws").collect()
    assert multiset(back) == multiset(rows + [rows[0]])


def test_kafka_record_shapes(spark):
    df = spark.createDataFrame([(0, 3, "s1 1 2")], "partition int, offset bigint, value string")
    rec = kafka.records(df, key=F.lit("s1"), value="value",
                        headers=kafka.source_id_header("partition", "offset")).collect()[0]
    assert rec.key == bytearray(b"s1") and rec.value == bytearray(b"s1 1 2")
    assert rec.headers[0].value == bytearray(b"0:3")


def test_text_sources_and_generated_rows(spark, scratch):
    from tidemark.sources.generated import generated, generated_stream
    from tidemark.sources.text import read_lines, stream_lines
    folder = os.path.join(scratch, "text")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("Hello Spark\nx y\r\n\nlast")
    assert [r.value for r in read_lines(spark, folder).collect()] == ["Hello Spark", "x y\r", "", "last"]
    q = (stream_lines(spark, folder).writeStream.format("parquet")
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True)
         .start(os.path.join(scratch, "out")))
    q.awaitTermination()
    back = spark.read.parquet(os.path.join(scratch, "out"))
    assert back.count() == 4 and back.where("arrival_time is null").count() == 0
    assert [r.value for r in generated(spark, 3).orderBy("index").collect()] == ["Number:0", "Number:1", "Number:2"]
    assert generated_stream(spark, 5).isStreaming


def landed(spark, scratch, rows, schema, cuts):
    """Rows landed file by file, one file per micro-batch."""
    folder = os.path.join(scratch, "landing")
    for i, (start, end) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
        spark.createDataFrame(rows[start:end], schema).coalesce(1).write.parquet(os.path.join(folder, f"f{i}"))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def test_topic_records_of_a_committed_only_consumer(spark, scratch):
    from tidemark.plans.topics import source_kafka_committed
    schema = ("topic string, kafka_partition int, kafka_offset bigint, kafka_time timestamp, key binary, "
              "value binary, txn_state string")
    # Made-up topic records.
    recs = [("t", 0, 0, at(0), b"k", b" a\xff", "committed"), ("t", 0, 1, at(1), b"k", b"b", "aborted"),
            ("u", 0, 0, at(2), None, None, None)]
    spark.createDataFrame(recs, schema).write.parquet(os.path.join(scratch, "topic_records.parquet"))
    got = sorted((r.topic, r.kafka_offset, r.value) for r in source_kafka_committed(spark, scratch).collect())
    assert got == [("t", 0, " a\ufffd"), ("u", 0, None)]
