"""Splitting lines on the single space character.

The rule matches a plain ``line.split(" ")`` in Java: leading and inner empty
tokens are kept, trailing empty tokens are dropped, an empty line is one empty
token and a line made only of spaces has no token at all.  Tabs, carriage
returns and non-breaking spaces are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column | str) -> Column:
    """``array<string>`` of the space-separated tokens of ``line``."""
    line = F.col(line) if isinstance(line, str) else line
    # rtrim removes trailing U+0020 only, which drops exactly the trailing
    # empty tokens; split keeps the leading and inner ones.
    trimmed = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def first_token(line: Column | str) -> Column:
    """Text before the first space; the whole line when it has none."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring_index(line, " ", 1)
