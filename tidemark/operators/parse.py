"""Parsing landed text into typed records, with a rejects flag instead of failures.

A reading line is ``"id ts vc"``: tokens split on single spaces (see
:func:`tidemark.functions.space_tokens`), at least three of them, ``ts`` a
64-bit and ``vc`` a 32-bit strict integer; further tokens are ignored.  A line
that does not parse is flagged ``rejected`` so that a job can quarantine it
instead of failing.  Everything is a column expression, so batch and stream
ingest share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import space_tokens, strict_int, strict_long


def reading_fields(line: Column | str) -> Column:
    """``struct<id, ts, vc, rejected>`` parsed from a reading line."""
    line = F.col(line) if isinstance(line, str) else line
    tokens = space_tokens(line)
    ts = strict_long(F.get(tokens, 1))
    vc = strict_int(F.get(tokens, 2))
    ok = F.coalesce((F.size(tokens) >= 3) & ts.isNotNull() & vc.isNotNull(), F.lit(False))
    return F.struct(
        F.when(ok, F.get(tokens, 0)).alias("id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, vc).alias("vc"),
        (~ok).alias("rejected"),
    )


def parse_readings(lines: DataFrame, *, value: str = "value", keep=("seq", "arrival_time")) -> DataFrame:
    """One row per line: kept columns, ``id``, ``ts``, ``vc`` and ``rejected``."""
    f = reading_fields(value).alias("__r")
    return lines.select(*keep, f).select(*keep, "__r.id", "__r.ts", "__r.vc", "__r.rejected")


def parse_positional(lines: DataFrame, schema: T.StructType, *, value: str = "value",
                     keep=("seq", "arrival_time")) -> DataFrame:
    """Parse space-separated lines into the fields of ``schema`` by position.

    String fields take the token as written; integer fields must be strict
    integers of their width.  A line is rejected when it has fewer tokens
    than fields or a number does not parse.  A one-field integer schema
    parses the *whole* line (no splitting), as control streams of one number
    per line expect.
    """
    line = F.col(value)
    fields = list(schema.fields)
    if len(fields) == 1:
        tokens = F.array(line)
    else:
        tokens = space_tokens(line)
    parsed, checks = [], [F.size(tokens) >= len(fields)]
    for i, f in enumerate(fields):
        tok = F.get(tokens, i)
        if isinstance(f.dataType, T.IntegerType):
            v = strict_int(tok)
            checks.append(v.isNotNull())
        elif isinstance(f.dataType, T.LongType):
            v = strict_long(tok)
            checks.append(v.isNotNull())
        else:
            v = tok.cast(f.dataType)
        parsed.append((f.name, v))
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    ok = F.coalesce(ok, F.lit(False))
    return lines.select(*keep, *[F.when(ok, v).alias(n) for n, v in parsed], (~ok).alias("rejected"))
