"""Column expressions shared by the operators: tokens, numbers, bytes, time."""

from tidemark.functions.text import space_tokens, first_token
from tidemark.functions.numbers import strict_int, strict_long, is_strict_integer
from tidemark.functions.bytes import utf8_text, utf8_bytes
from tidemark.functions.timecols import (
    epoch_seconds_time, micros, hour_bucket, null_text,
)

__all__ = [
    "space_tokens", "first_token", "strict_int", "strict_long",
    "is_strict_integer", "utf8_text", "utf8_bytes", "epoch_seconds_time",
    "micros", "hour_bucket", "null_text",
]
