"""Vectorized text kernels: the words and word windows of Arrow text columns as 64-bit hashes.

A column's texts are taken as UTF-8 bytes, a bounded slice at a time, so that memory stays
small however long the column is. Every word gets a polynomial hash read off one running
sum over the slice; windows of words are hashed from the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 1 << 64)
STEP = 0xD1342543DE82EF95

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def lower_ascii() -> np.ndarray:
    """Byte values under which A-Z count as a-z."""
    values = BYTE_VALUES.copy()
    values[65:91] = BYTE_VALUES[97:123]
    return values


class _Powers:
    """Powers of the base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            for name, base in (("up", BASE), ("down", INVERSE_BASE)):
                factors = np.full(n + 1, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))
        return cls.up, cls.down


class Slice(NamedTuple):
    """Consecutive texts: rows ``row`` and following, text i at ``data[at[i]:at[i + 1]]``."""

    row: int
    data: np.ndarray
    at: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``limit`` bytes; a longer text stands alone.

    A null text counts as an empty one.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Words of a slice: text i has the words ``first[i]`` to ``first[i + 1] - 1``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def find_words(part: Slice, values: np.ndarray = BYTE_VALUES,
               breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Words are the longest runs of bytes that are no ``breaks``, within one text."""
    data, at = part.data, part.at
    n = len(data)
    inside = ~breaks[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = at[:-1] < at[1:]
    heads, tails = at[:-1][filled], at[1:][filled] - 1
    opens[heads] = inside[heads]
    closes[tails] = inside[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = span_hashes(data, start, end, values)
    return Words(start, end, hashes, np.searchsorted(start, at))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash of ``data[start[i]:end[i]]`` for every i, equal for equal bytes anywhere."""
    up, down = _Powers.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    hashes = (sums[end] - sums[start]) * down[start]
    return mix(hashes + (end - start).astype(np.uint64) * np.uint64(STEP))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` consecutive words, by the window's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= np.uint64(STEP)
        total += words[k:k + n]
    return mix(total + np.uint64(size))


def shingle_sets(part: Slice, size: int, values: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct ``size``-word shingles of each text.

    A text of fewer words has one shingle, its whole word sequence; one without words none.
    """
    words = find_words(part, values)
    windows = window_hashes(words.hash, size)
    first = words.first.tolist()
    for a, b in zip(first, first[1:]):
        if b - a >= size:
            yield np.unique(windows[a:b - size + 1])
        else:
            yield window_hashes(words.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64)
