"""Top-N per window and rankings of count updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int | None,
          *, name: str = "rank") -> DataFrame:
    """Rank rows within each group by ``order`` (1, 2, ...) and keep the first ``n``.

    ``order`` must break every tie for the ranking to be deterministic.
    With ``n`` set, Catalyst's window group limit keeps only ``n`` rows per
    group before the full sort.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    return out.where(F.col(name) <= n) if n is not None else out


def most_frequent(df: DataFrame, group: Sequence[str], value: str, n: int) -> DataFrame:
    """The ``n`` most frequent values per group: count descending, then value ascending.

    Counting is pre-aggregated on the map side, so a group's rows never meet
    in one task; only its distinct values do.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    return top_n(counts, group, [F.col("n").desc(), F.col(value).asc()], n)
