"""Vectorised reading of Arrow text columns: word and window hashes without a Python loop per word.

Words are runs of bytes outside a separator table, with A-Z lower-cased. A hash is a
polynomial over the bytes modulo 2**64, taken from one running sum over the whole buffer,
so the cost is a few array passes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

EXACT = np.arange(256, dtype=np.uint8)
LOWER = EXACT.copy()
LOWER[65:91] += 32

# True for the bytes that separate words.
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[48:58] = NOT_ALPHANUMERIC[65:91] = NOT_ALPHANUMERIC[97:123] = NOT_ALPHANUMERIC[128:] = False

_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD1342543DE82EF95
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Powers:
    """Powers of an odd step modulo 2**64 and of its inverse, extended when a longer buffer comes."""

    def __init__(self, step: int):
        self.steps = (step, pow(step, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, SLICE_BYTES + 1)
            for i, step in enumerate(self.steps):
                factors = np.full(size, step, np.uint64)
                factors[0] = 1
                self.tables[i] = np.cumprod(factors, dtype=np.uint64)
        return self.tables[0], self.tables[1]


_BYTES, _WORDS = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser of shifts and multiplications)."""
    v = values ^ np.uint64(salt)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows that hold about ``limit`` bytes; a NULL text is empty.

    A longer text makes a run of its own, so memory follows the longest single text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, start byte, end byte) of each word, in order; bytes that ``fold`` maps to the same one are equal."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    gap = separators[data]
    inside = ~gap
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    start, end = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    power, inverse = _BYTES.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[fold[data]] * power[: len(data)], dtype=np.uint64, out=total[1:])
    value = mix((total[end] - total[start]) * inverse[start])
    return value, np.searchsorted(offsets, start, side="right") - 1, start, end


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that hashes the bytes from ``start`` on, ``size`` of them, for arrays of places in ``data``."""
    power, inverse = _BYTES.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], dtype=np.uint64, out=total[1:])
    return lambda start, size: mix((total[start + size] - total[start]) * inverse[start])


def row_bounds(rows: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` rows begins in ``rows``, which ascends; one more entry than rows."""
    return np.searchsorted(rows, np.arange(count + 1))


def windows(values: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, row, first word) of each run of ``size`` words; a shorter row that has words is one window."""
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), made)
    first = np.arange(len(row)) - np.repeat(np.cumsum(made) - made, made) + bounds[row]
    last = np.minimum(first + size, bounds[row + 1])
    power, inverse = _WORDS.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], dtype=np.uint64, out=total[1:])
    return mix((total[last] - total[first]) * inverse[first]), row, first


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))


def counted_words(column: pa.Array, group: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes and their counts, for every ``group`` slices of the texts together."""
    held = []
    for _, data, offsets in slices(column):
        held.append(words(data, offsets, WHITESPACE)[0])
        if len(held) == group:
            yield counted(np.concatenate(held))
            held = []
    if held:
        yield counted(np.concatenate(held))
