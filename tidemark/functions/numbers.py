"""Strict integer parsing of untrusted text.

A number is ASCII digits with at most one leading ``+`` or ``-`` and nothing
else: no blanks, decimals, exponents or other digit scripts.  Values outside
the target type's range are rejected rather than wrapped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole string; $ would also match before a final newline.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_strict_integer(text: Column | str) -> Column:
    return _col(text).rlike(INTEGER_TEXT)


def strict_int(text: Column | str) -> Column:
    """32-bit integer of ``text``, or null when it is not a strict number."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_long(text: Column | str) -> Column:
    """64-bit integer of ``text``, or null when it is not a strict number."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
