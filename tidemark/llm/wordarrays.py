"""Words of many texts at once, as numpy arrays.

A word is a maximal run of characters other than space and U+0009-U+000D.  Those
separators are single bytes in UTF-8, so words are found, hashed and compared on
the Arrow byte buffer of a whole batch, without making a Python string per word.

Hashes are 64 bits: polynomial sums over the span (differences of one prefix sum)
followed by a finalizer.  Two given different spans collide with probability of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64)

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables = (_powers(_MULTIPLIER, 1 << 16), _powers(_INVERSE, 1 << 16))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _tables
    if len(_tables[0]) < n:
        size = 1 << (n - 1).bit_length()
        _tables = (_powers(_MULTIPLIER, size), _powers(_INVERSE, size))
    return _tables


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finalizer that spreads every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for each span; equal spans hash alike wherever they are."""
    power, inverse = _power_tables(len(values) + 1)
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a list of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text ``i``
    are ``first[i]:first[i + 1]``.  A null text has no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        if n and texts.buffers()[2] is not None:
            offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
            data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        else:
            offsets, data = np.zeros(n + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = _LOWER[data] if lower else data
        inside = ~_SEPARATOR[self.data]
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[self.offsets] = True
        starts, stops = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1] | begins[1:-1]
        stops[:-1] &= ~inside[1:] | begins[1:-1]
        self.start = np.flatnonzero(starts)
        self.end = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], self.start, self.end)

    def text_of(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and texts of every run of ``size`` words that lies in one text."""
    text = words.text_of()
    at = np.flatnonzero(np.arange(len(words)) + size <= words.first[1:][text]) if len(words) else text
    return at, text[at]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column`` and at most ``rows`` rows; a longer text stays whole."""
    for batch in batches:
        lengths = batch.column(column).cast(pa.large_string()).fill_null("")
        if not len(lengths):
            continue
        offsets = np.frombuffer(lengths.buffers()[1], dtype=np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
            high = min(high, low + rows) if rows else high
            yield batch.slice(low, high - low)
            low = high
