"""Column functions on awkward inputs."""

from __future__ import annotations

import pytest

from tidemark.functions import first_token, space_tokens, strict_int, strict_long, utf8_text


@pytest.mark.parametrize("line, tokens", [
    ("a b", ["a", "b"]), (" a", ["", "a"]), ("a  b", ["a", "", "b"]), ("a b  ", ["a", "b"]),
    ("", [""]), ("   ", []), ("a\tb", ["a\tb"]), ("a b c", ["a b", "c"]), ("x\r", ["x\r"]),
])
def test_space_tokens(spark, line, tokens):
    assert spark.createDataFrame([(line,)], "v string").select(space_tokens("v")).first()[0] == tokens


def test_strict_numbers(spark):
    texts = ["12", "+12", "-3", "007", " 9", "11 ", "10.5", "", "NaN", "2147483647", "2147483648",
             "-2147483648", "1e3", "٣", "9223372036854775807", "9223372036854775808", "12\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", strict_int("v").alias("i"), strict_long("v").alias("l")).collect()
    got = {r.v: (r.i, r.l) for r in rows}
    assert got["12"] == (12, 12) and got["+12"] == (12, 12) and got["-3"] == (-3, -3) and got["007"] == (7, 7)
    for bad in (" 9", "11 ", "10.5", "", "NaN", "1e3", "٣", "12\n"):
        assert got[bad] == (None, None), bad
    assert got["2147483647"] == (2147483647, 2147483647)
    assert got["2147483648"] == (None, 2147483648)
    assert got["-2147483648"] == (-2147483648, -2147483648)
    assert got["9223372036854775807"] == (None, 9223372036854775807)
    assert got["9223372036854775808"] == (None, None)


def test_utf8_and_first_token(spark):
    # Made-up payloads, including malformed UTF-8 byte sequences.
    payloads = [b"ok", b"caf\xc3\xa9", b"bad\xff\xfeend", b"\xe2\x82", None]
    rows = spark.createDataFrame([(p,) for p in payloads], "b binary").select(utf8_text("b")).collect()
    assert [r[0] for r in rows] == [None if p is None else p.decode("utf-8", "replace") for p in payloads]
    firsts = spark.createDataFrame([("s1 1 2",), (" lead",), ("one",)], "v string").select(first_token("v")).collect()
    assert [r[0] for r in firsts] == ["s1", "", "one"]
