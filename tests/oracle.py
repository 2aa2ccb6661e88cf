"""Compare a Spark result with DuckDB running the reference SQL on the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.create_function("utf8_replace", _utf8_replace, ["BLOB"], "VARCHAR", null_handling="special")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


_EPOCH = dt.datetime(1970, 1, 1)


def _utf8_replace(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def norm(v):
    """A hashable, order-free, zone-free form of one value."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, Decimal):
        return round(float(v), 9) if v != int(v) else int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        d = v - _EPOCH
        return ("ts", d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    out = []
    for r in rows:
        out.append(tuple(norm(_duck_map(x)) for x in r))
    return out


def _duck_map(x):
    # DuckDB returns MAP values as dicts already; structs as dicts too.
    if isinstance(x, dict) and set(x.keys()) == {"key", "value"}:
        return dict(zip(x["key"], x["value"]))
    if isinstance(x, list):
        return [tuple(_duck_map(v) for v in e.values()) if isinstance(e, dict) else _duck_map(e) for e in x]
    return x


def _key(t):
    return tuple((0, "") if x is None else (1, repr(x)) for x in t)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str | None:
    """None when ``a`` and ``b`` hold the same rows (as multisets)."""
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if sa == sb:
        return None
    from collections import Counter
    ca, cb = Counter(sa), Counter(sb)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"
