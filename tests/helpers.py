"""Small builders for hand-written test rows."""

from __future__ import annotations

import datetime as dt

READING_SCHEMA = "seq bigint, id string, ts bigint, vc int, arrival_time timestamp, source_partition int"
T0 = dt.datetime(2025, 6, 1, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def readings(spark, rows):
    """Rows ``(id, ts, vc)`` or ``(id, ts, vc, arrival_seconds)`` in arrival order."""
    out = []
    for i, r in enumerate(rows):
        ident, ts, vc = r[:3]
        arrival = at(r[3]) if len(r) > 3 else at(i)
        out.append((i, ident, ts, vc, arrival, 0))
    return spark.createDataFrame(out, READING_SCHEMA)


def column(df, name, order="seq"):
    return [r[name] for r in df.orderBy(order).collect()]
