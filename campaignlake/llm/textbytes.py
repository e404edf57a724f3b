"""Whole-array work on the UTF-8 bytes of many texts at once.

Tasks receive texts as Arrow columns. The functions here look at a column's bytes in place, find
words and hash words or fixed-length byte strings with a few numpy passes, so no text becomes a
Python string and no word is visited one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about so many bytes: working arrays stay small and in cache.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class TextSlice(NamedTuple):
    """Consecutive rows of a column: their bytes, and where each row's text begins (one more at the end)."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.starts) - 1


def _offsets(column: pa.Array) -> np.ndarray:
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)
    return offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)


def filled(column: pa.Array) -> pa.Array:
    """The column as text, a null as an empty text."""
    if pa.types.is_null(column.type) or column.null_count:
        return column.cast(pa.string()).fill_null("")
    return column


def row_ranges(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows of about ``most_bytes`` of text; a longer text is a run of its own."""
    n, row = len(column), 0
    starts = _offsets(column) if n else None
    while row < n:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + most_bytes, "right")) - 1)
        yield row, end
        row = end


def text_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's bytes, cut as ``row_ranges`` cuts its rows. A null text counts as an empty one."""
    column = filled(column)
    if not len(column):
        return
    starts, values = _offsets(column), column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    for row, end in row_ranges(column, most_bytes):
        yield TextSlice(row, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row])


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 2 * SLICE_BYTES)
        ups, downs = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        ups[0] = downs[0] = 1
        _powers = np.cumprod(ups), np.cumprod(downs)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class ByteHashes:
    """64-bit hashes of any byte strings of ``data``, each from two look-ups in one running sum."""

    def __init__(self, data: np.ndarray):
        ups, self._downs = _powers_to(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * ups[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]``; equal strings have equal hashes wherever they stand."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._downs[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of the strings of ``width`` bytes at every position that has one."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mixed((self._sums[width:] - self._sums[:n]) * self._downs[:n])


#: Byte classes. Every byte of a character outside ASCII counts as part of a word.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
IS_ALNUM = np.array([chr(b).isalnum() or b >= 128 for b in range(128)] + [True] * 128)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def word_bounds(text: TextSlice, is_word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends: runs of word bytes, which never cross from one text to the next."""
    inside = np.zeros(len(text.data) + 2, np.bool_)
    inside[1:-1] = is_word_byte[text.data]
    begins = inside[1:] & ~inside[:-1]
    ends = begins ^ (inside[1:] ^ inside[:-1])
    edges = text.starts[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]]
    begins[edges] = ends[edges] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive hashes, by the place of the first."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= _BASE
        total += hashes[k : k + n]
    return mixed(total)
