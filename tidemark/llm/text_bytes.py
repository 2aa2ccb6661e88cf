"""Array operations on the UTF-8 bytes of many texts at once.

Arrow hands texts to Python as one buffer with offsets; these helpers find
and hash words there without making a Python string of any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANKS = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, end row, bytes, offsets`` of slices of about ``chunk_bytes``; null texts are empty."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of some texts: their hashes, byte positions, and the first word of each text (and the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class WordHasher:
    """Finds runs of bytes other than ASCII white space and hashes each with 64 bits.

    A word's hash is a polynomial in its bytes, read off running sums over the
    whole buffer.  With ``lower`` A-Z count as a-z.
    """

    def __init__(self, lower: bool = False, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(1, 2**64, 256, np.uint64)
        if lower:
            self.values[65:91] = self.values[97:123]
        self.inside = np.ones(256, bool)
        self.inside[list(BLANKS)] = False
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if size > len(self.powers):
            size = 1 << (size - 1).bit_length()
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The words of texts that lie one after the other; long ones go through in pieces cut behind a blank."""
        parts, begin = [], 0
        while begin < len(data):
            end = self._cut(data, begin)
            starts, ends, hashes = self._piece(data[begin:end], np.clip(offsets - begin, 0, end - begin))
            parts.append((starts + begin, ends + begin, hashes))
            begin = end
        none = np.zeros(0, np.int64)
        starts, ends, hashes = parts[0] if len(parts) == 1 else [
            np.concatenate([empty, *column]) for empty, column in
            zip((none, none, none.astype(np.uint64)), zip(*parts) if parts else [[]] * 3)]
        return Words(hashes, starts, ends, np.searchsorted(starts, offsets))

    def _cut(self, data: np.ndarray, begin: int) -> int:
        if len(data) - begin <= 2 * CHUNK_BYTES:
            return len(data)
        end = begin + CHUNK_BYTES
        blanks = np.flatnonzero(~self.inside[data[begin:end]])
        while not len(blanks) and end < len(data):
            blanks = np.flatnonzero(~self.inside[data[end:end + CHUNK_BYTES]]) + end - begin
            end += CHUNK_BYTES
        return begin + int(blanks[-1]) + 1 if len(blanks) else len(data)

    def _piece(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self._reach(len(data))
        inside = self.inside[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[firsts], stops[lasts] = inside[firsts], inside[lasts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        return starts, ends, mix((sums[ends] - sums[starts]) * self.inverses[starts])
