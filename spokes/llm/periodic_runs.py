"""Phrases repeated over and over within a text, found exactly by recompression.

A text's words are compressed round by round: equal neighbours become one symbol, then pairs of
neighbours from two random halves of the alphabet do. Equal stretches are compressed alike
but for their ends, so the rounds form a grammar that tells in a few steps per round how far two
places of a text agree. A run of period q has a stretch of equal words q apart that is long enough to
cover a point of a grid whose mesh grows with q. Each grid point whose word recurs q words later
is extended both ways by the grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokes.llm import arrow_text as at

MIN_WORDS = 24
MIN_TURNS = 3  # a run holds its phrase at least this often
GRID_POINTS = 1 << 21  # looked at together; bounds memory for long texts


class Round(NamedTuple):
    """One round of the grammar: its symbols with a closing 0, and where each symbol of the next round begins."""

    names: np.ndarray
    heads: np.ndarray
    blocks: bool


def recompress(symbols: np.ndarray, fences: np.ndarray) -> list[Round]:
    """The grammar of ``symbols``; nothing is joined across the places marked in ``fences``, whose symbols are unique."""
    rounds: list[Round] = []
    names, size = symbols, len(symbols)
    while np.any(~fences[1:] & ~fences[:-1]):
        blocks = len(rounds) % 2 == 0
        joined = np.zeros(size, bool)
        if blocks:
            joined[1:] = names[1:] == names[:-1]
        else:
            left = (at.mix(names, len(rounds)) & np.uint64(1)).astype(bool)
            joined[1:] = left[:-1] & ~left[1:] & ~fences[1:] & ~fences[:-1]
        heads = np.append(np.flatnonzero(~joined), size)
        first, count = heads[:-1], np.diff(heads)
        second = count.astype(np.uint64) if blocks else at.mix(names[np.minimum(first + 1, size - 1)], 7)
        rounds.append(Round(np.append(names, np.uint64(0)), heads, blocks))
        names = np.where(count > 1, at.mix(names[first] * np.uint64(0xD1342543DE82EF95) + second, 3), names[first])
        fences, size = fences[first], len(first)
    return rounds


def mirrored(rounds: list[Round]) -> list[Round]:
    """The grammar read from right to left."""
    return [Round(np.append(names[-2::-1], np.uint64(0)), heads[-1] - heads[::-1], blocks) for names, heads, blocks in rounds]


def common_extension(rounds: list[Round], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from the places ``a`` and ``b`` on.

    Climbs while both places begin a symbol of the next round, after stepping over what is left of a
    joined symbol. From the round where they differ it goes down again; the symbols that differ there
    share at most one block or one half of a pair in each round below.
    """
    begin, a, b = a, a.copy(), b.copy()
    height = np.full(len(a), len(rounds))
    live = np.arange(len(a))
    for level, (names, heads, blocks) in enumerate(rounds):
        x, y = a[live], b[live]
        up_x, up_y = (np.searchsorted(heads, places, side="right") - 1 for places in (x, y))
        inside = (heads[up_x] != x) | (heads[up_y] != y)
        same = inside & (names[x] == names[y])
        if blocks:
            last = len(heads) - 1
            left_x, left_y = (heads[np.minimum(up + 1, last)] - places for up, places in ((up_x, x), (up_y, y)))
            step = np.where(same, np.minimum(left_x, left_y), 0)
            climbs = ~inside | (same & (left_x == left_y))
        else:
            step, climbs = same.astype(np.int64), ~inside | same
        a[live], b[live] = np.where(climbs, up_x + inside, x + step), np.where(climbs, up_y + inside, y + step)
        height[live[~climbs]] = level
        live = live[climbs]
    for level in range(len(rounds) - 1, -1, -1):
        names, heads, blocks = rounds[level]
        below = np.flatnonzero(height > level)
        x, y = heads[a[below]], heads[b[below]]
        same = names[x] == names[y]
        if blocks:
            step = np.where(same, np.minimum(*(heads[np.minimum(up[below] + 1, len(heads) - 1)] - places for up, places in ((a, x), (b, y)))), 0)
        else:
            step = same.astype(np.int64)
        a[below], b[below] = x + step, y + step
    return a - begin


def grid_points(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, place, period) of the grid points of texts with ``counts`` words, some at a time.

    Words that recur p later make a stretch of MIN_WORDS - p or (MIN_TURNS - 1) * p words at least, the mesh for p.
    """
    longest = np.where(counts >= MIN_WORDS, counts // MIN_TURNS, 0)
    row = np.repeat(np.arange(len(counts)), longest)
    period = np.arange(len(row)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    mesh = np.maximum(MIN_WORDS - period, (MIN_TURNS - 1) * period)
    points = -(-(counts[row] - period) // mesh)
    total = np.cumsum(points)
    first = 0
    while first < len(row):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + GRID_POINTS, side="right")))
        part = np.repeat(np.arange(first, last), points[first:last])
        nth = np.arange(len(part)) - (total[part] - points[part] - (total[first] - points[first]))
        yield row[part], nth * mesh[part], period[part]
        first = last


def runs_of(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, length, period) of all runs, by row, start and period; ``bounds`` tells where each row's words begin."""
    counts = np.diff(bounds)
    fenced = np.insert(values, bounds[1:], at.mix(np.arange(1, len(counts) + 1, dtype=np.uint64)))
    begins = bounds[:-1] + np.arange(len(counts))
    fences = np.zeros(len(fenced), bool)
    fences[begins + counts] = True
    forward = backward = None
    found = []
    for row, place, period in grid_points(counts):
        here = begins[row] + place
        hit = np.flatnonzero(fenced[here] == fenced[here + period])
        if not len(hit):
            continue
        if forward is None:
            forward = recompress(fenced, fences)
            backward = mirrored(forward)
        row, here, period = row[hit], here[hit], period[hit]
        before = common_extension(backward, len(fenced) - here - period, len(fenced) - here)
        length = before + common_extension(forward, here, here + period) + period
        long = length >= np.maximum(MIN_WORDS, MIN_TURNS * period)
        found.append(np.stack([row, here - before - begins[row], length, period])[:, long])
    if not found:
        return (np.zeros(0, np.int64),) * 4
    row, start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, length, start, row))  # a stretch of period q also has the periods 2q, 3q, ...; the first is the smallest
    row, start, length, period = (c[order] for c in (row, start, length, period))
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    row, start, length, period = (c[first] for c in (row, start, length, period))
    order = np.lexsort((period, start, row))
    return row[order], start[order], length[order], period[order]


def without_repeats(data: np.ndarray, offsets: np.ndarray, begin: np.ndarray, end: np.ndarray, row: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space; words lie from ``begin`` to ``end`` in ``data``."""
    begin, end, row = begin[keep], end[keep], row[keep]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[begin] += 1
    inside[end] -= 1
    mask = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    gaps = begin[1:][row[1:] == row[:-1]] - 1  # the blank before each word but a row's first
    text = data.copy()
    text[gaps] = 32
    mask[gaps] = True
    ends = np.concatenate([[0], np.cumsum(mask)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text[mask]))


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed): every text's runs and the text without their repetitions.

    Words are what ASCII whitespace separates, compared exactly and numbered from 0. A run is a
    stretch of words with smallest period q, ``MIN_WORDS`` words and ``MIN_TURNS`` periods long
    or longer, that can't be extended. ``runs`` has (start, length, period) by start and period;
    ``collapsed`` has the words that no run holds after its first q, joined by one space. NULL,
    empty and blank texts have no words and no runs. Repeated rows each get a row; other columns
    are ignored. A text is held by one task, whose memory grows with the longest one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in at.slices(batch.column(1)):
                value, row, begin, end = at.words(data, offsets, at.WHITESPACE, at.EXACT)
                bounds = at.row_bounds(row, len(offsets) - 1)
                whose, start, length, period = runs_of(value, bounds)
                change = np.zeros(len(value) + 1, np.int64)
                np.add.at(change, bounds[whose] + start + period, 1)
                np.add.at(change, bounds[whose] + start + length, -1)
                collapsed = without_repeats(data, offsets, begin, end, row, np.cumsum(change[:-1]) == 0)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(at.row_bounds(whose, len(bounds) - 1).astype(np.int32)), runs)
                yield pa.record_batch({"doc_id": batch.column(0).slice(first, len(bounds) - 1), "n_words": pa.array(np.diff(bounds)), "runs": lists, "collapsed": collapsed.cast(pa.string())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
