"""Time conversions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_time(ts: Column | str) -> Column:
    """Event time of a reading whose ``ts`` holds whole epoch seconds."""
    return F.timestamp_seconds(_col(ts))


def micros(t: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(t))


def hour_bucket(t: Column | str) -> Column:
    """Hourly directory name ``yyyy-MM-dd--HH`` of a timestamp.

    Rendered in the session time zone; the jobs pin that to UTC.
    """
    return F.date_format(_col(t), "yyyy-MM-dd--HH")


def null_text(c: Column | str) -> Column:
    """Decimal text of a value, with null written as ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))
