"""Jobs that run user-supplied logic over ``sensor_readings``.

Each job shows one hook of :mod:`tidemark.operators.udfs` with a small,
realistic function.  The user functions are defined inside the jobs so that
they travel to the Python workers with the task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import udfs
from tidemark.session import fresh_dir, use_utc
from tidemark.sources.tables import READINGS, read_table, stream_table

FAULT_CODES = (-1, 65535, 2147483647)  # water-level values the feed uses as fault markers


def _readings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    use_utc(spark)
    df = read_table(spark, data_dir, READINGS)
    return (df.select(*cols) if cols else df).distinct()


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user mapping per reading: its rendering ``id@ts=vc`` computed in pandas batches."""
    def render(ids, ts, vc):
        import pandas as pd
        def txt(s):
            return s.astype("Int64").astype("string").fillna("null") if s.dtype != object else s.fillna("null")
        return (ids.fillna("null").astype("string") + "@" + txt(ts) + "=" + txt(vc)).astype(object)
    df = _readings(spark, data_dir, "seq", "id", "ts", "vc")
    return df.select("seq", "id", udfs.map_values(render, "string", "id", "ts", "vc").alias("text"))


def udf_predicate(spark: SparkSession, data_dir: str, sensor: str = "s2") -> DataFrame:
    """Readings kept by a reusable predicate object parameterised with a sensor id."""
    use_utc(spark)
    keep = udfs.IdIs(sensor)
    df = keep.apply(read_table(spark, data_dir, READINGS)).select("seq", "id", "ts", "vc")
    return df.distinct()


def udtf_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading turned into one row per condition it raises (none for a clean reading).

    Conditions: ``high`` above level 10, ``fault`` for a fault-code level,
    ``no_level``, ``no_time``.
    """
    faults = set(FAULT_CODES)

    def conditions(pdf):
        import pandas as pd
        rows = []
        for seq, ts, vc in zip(pdf["seq"], pdf["ts"], pdf["vc"]):
            if vc is None or vc != vc:
                rows.append((seq, "no_level"))
            else:
                if int(vc) in faults:
                    rows.append((seq, "fault"))
                elif vc > 10:
                    rows.append((seq, "high"))
            if ts is None or ts != ts:
                rows.append((seq, "no_time"))
        return pd.DataFrame(rows, columns=["seq", "condition"])
    df = _readings(spark, data_dir, "seq", "ts", "vc")
    return udfs.flat_map(df, conditions, "seq bigint, condition string")


def udf_with_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels doubled by a function that opens and closes once per task and knows its index."""
    def open_task(task):
        return {"task": task, "rows": 0}

    def double(state, pdf, task):
        import pandas as pd
        state["rows"] += len(pdf)
        return pd.DataFrame({"seq": pdf["seq"], "doubled": pdf["vc"].astype("int64") * 2,
                             "task": [task] * len(pdf)})

    def close_task(state):
        state.clear()

    df = _readings(spark, data_dir, "seq", "vc").where(F.col("vc").isNotNull())
    return udfs.map_with_lifecycle(df, open_task, double, close_task,
                                   "seq bigint, doubled bigint, task int")


def udaf_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, a user fold in arrival order keeping the first time and summing levels."""
    def keep_first_add_level(acc, row):
        a, b = acc["vc"], row["vc"]
        a = None if a is None or a != a else int(a)
        b = None if b is None or b != b else int(b)
        total = b if a is None else (a if b is None else a + b)
        return {"ts": acc["ts"], "vc": total}

    use_utc(spark)
    df = read_table(spark, data_dir, READINGS).select(
        "seq", "id", "ts", F.col("vc").cast("bigint").alias("vc"), "arrival_time")
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                           T.StructField("ts", T.LongType()), T.StructField("vc", T.LongType())])
    return udfs.fold_by_key(df, "id", keep_first_add_level, ["ts", "vc"], schema, keep=("seq", "id"))


def udaf_accumulator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, level sum and mean level from a (count, sum) accumulator."""
    def create():
        return (0, 0, 0)

    def add(acc, row):
        vc = row["vc"]
        if vc is None or vc != vc:
            return (acc[0] + 1, acc[1], acc[2])
        return (acc[0] + 1, acc[1] + int(vc), acc[2] + 1)

    def merge(a, b):
        return (a[0] + b[0], a[1] + b[1], a[2] + b[2])

    def result(acc):
        return (acc[0], acc[1] if acc[2] else None, (acc[1] / acc[2]) if acc[2] else None)

    acc_schema = T.StructType([T.StructField("rows", T.LongType()), T.StructField("total", T.LongType()),
                               T.StructField("valued", T.LongType())])
    res_schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("vc_sum", T.LongType()),
                               T.StructField("vc_avg", T.DoubleType())])
    df = _readings(spark, data_dir, "seq", "id", "vc")
    return udfs.aggregate_by_key(df, "id", create, add, merge, result, acc_schema, res_schema,
                                 columns=["vc"])


def udf_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window, a user summary: readings, median and spread of levels.

    The user function receives batches of complete windows and summarises
    them with one vectorised pandas ``groupby``.
    """
    keys = ["id", "window_start", "window_end"]

    def summary(pdf):
        g = pdf.groupby(keys, sort=False, dropna=False)["vc"]
        out = g.agg(["size", "median", "max", "min"]).reset_index()
        spread = (out["max"] - out["min"]).astype("Int64")
        # pandas turns a key column of nulls only into numbers.
        ids = out["id"].astype(object).where(out["id"].notna(), None)
        return out.assign(id=ids, n=out["size"].astype("int64"), median_vc=out["median"].astype("float64"),
                          spread=spread)[keys + ["n", "median_vc", "spread"]]

    df = _readings(spark, data_dir, "seq", "id", "vc", "arrival_time")
    return udfs.apply_per_window(df, ["id"], "arrival_time", "10 seconds", summary,
                                 "id string, window_start timestamp, window_end timestamp, n bigint, "
                                 "median_vc double, spread bigint", whole_groups=True)


def udf_stateful(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user stateful processor run per sensor over the readings as a stream.

    The processor keeps each sensor's last level and number of rises in
    value state and emits, per reading, the change from the previous level
    and the rises so far.  Output lands in a fresh folder under the shared
    checkpoint folder and is read back.
    """
    from pyspark.sql.streaming import StatefulProcessor
    from tidemark.streaming.jobs import run_to_table
    from tidemark.streaming.stateful import drop_copies, in_order, run_stateful

    class LevelRises(StatefulProcessor):
        def init(self, handle):
            self.last = handle.getValueState(
                "last", T.StructType([T.StructField("vc", T.LongType()), T.StructField("rises", T.LongType())]))

        def handleInputRows(self, key, rows, timerValues):
            import pandas as pd
            last, rises = self.last.get() if self.last.exists() else (None, 0)
            for part in in_order(rows, ["arrival_time", "seq"]):
                changes, counts = [], []
                for v in part["vc"].tolist():
                    v = None if v is None or v != v else int(v)
                    change = None if v is None or last is None else v - last
                    if change is not None and change > 0:
                        rises += 1
                    changes.append(change)
                    counts.append(rises)
                    if v is not None:
                        last = v
                out = part[["seq", "id", "vc"]].copy()
                out["change"] = pd.array(changes, dtype="Int64")
                out["rises"] = counts
                yield out
            self.last.update((last, rises))

        def close(self):
            pass

    use_utc(spark)
    base = fresh_dir(spark, "udf_stateful")
    rows = stream_table(spark, data_dir, READINGS).select("seq", "id", "vc", "arrival_time")
    out = run_stateful(drop_copies(rows), "id", LevelRises(),
                       "seq bigint, id string, vc int, change bigint, rises bigint")
    run_to_table(out, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/out")
