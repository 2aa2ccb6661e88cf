"""Stateless row operators: projection, filters, routing, expansion, unions.

They are plain column expressions, so the same call serves a batch table and
a stream, filters reach the Parquet scan, and everything runs inside
whole-stage code generation.  Operators with several outputs tag each row
with its output; :func:`outputs` splits a tagged frame into one frame per tag.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import null_text


def one_per(df: DataFrame) -> DataFrame:
    """Keep one row of each group of copies.

    Copies of a record (rows sharing its ``seq``) are equal in every column,
    so a distinct over the selected columns keeps exactly one of each.
    Spark plans it as a hash aggregate on the whole row, which is cheaper
    than keeping ``first()`` values per id.
    """
    return df.distinct()


def id_equals(value: str, column: str = "id") -> Column:
    """Exact comparison: case, blanks and Unicode matter; null never matches."""
    return F.col(column) == F.lit(value)


def keep_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true (null counts as false)."""
    return df.where(predicate)


def expand_by_id(df: DataFrame, rules: Mapping[str, Column], *, column: str = "id",
                 name: str = "text") -> DataFrame:
    """Zero or one text row per input row, chosen by the row's exact id.

    ``rules`` maps an id to the text expression its rows produce; rows of
    other ids produce nothing.
    """
    expr = None
    for ident, text in rules.items():
        cond = F.col(column) == F.lit(ident)
        expr = F.when(cond, F.array(text)) if expr is None else expr.when(cond, F.array(text))
    return df.select("*", F.explode(expr).alias(name))


def level_text(value: str = "vc") -> Column:
    return null_text(value)


def level_and_time_text(value: str = "vc", ts: str = "ts") -> Column:
    return F.concat(null_text(value), F.lit(", "), null_text(ts))


def parity_side(value: str = "vc") -> Column:
    """``even`` or ``odd`` (negative values too); null for a null value."""
    v = F.col(value)
    return F.when(v.isNull(), None).when(v % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def first_match_tag(rules: Sequence[tuple[str, Column]], default: str = "main") -> Column:
    """The tag of the first rule whose condition holds, else ``default``."""
    expr = None
    for tag, cond in rules:
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def above(value: str, threshold: Column | int) -> Column:
    """``value > threshold``, false when either side is null."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.coalesce(F.col(value) > t, F.lit(False))


def outputs(df: DataFrame, tag: str, tags: Iterable[str]) -> dict[str, DataFrame]:
    """Split a tagged frame into one frame per tag (each a filter of the same plan)."""
    return {t: df.where(F.col(tag) == F.lit(t)) for t in tags}


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates within and across inputs stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
