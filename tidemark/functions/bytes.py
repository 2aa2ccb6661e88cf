"""UTF-8 conversions between message payloads and text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(payload: Column | str) -> Column:
    """Decode UTF-8 bytes; each malformed sequence becomes U+FFFD."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(payload.cast("string"))


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a string (strings are valid UTF-8 inside Spark)."""
    text = F.col(text) if isinstance(text, str) else text
    return text.cast("binary")
