"""Finds benchmark questions in documents, even with other numbers, names or units put in.

Texts are turned into templates: numbers, names and units become typed placeholders, case and
punctuation go. Windows of a document are joined by hash with those of the benchmark, once by their
actual words and once by their template, unless that is mostly placeholders.
Windows with the question's own fillers count by themselves. Reworded ones count when the fillers
are consistent: whatever stands for one filler of the question stands for it throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm import arrow_text as at
from spokes.llm.shared import may_contain, membership_bits, written

WINDOW = 8  # words
SHORT = 4  # an item of fewer words is found only where a text says nothing else
LITERALS = 4  # words that a window needs besides placeholders to be found reworded
RUN = 6  # matching windows that make a leak: a run of 13 words; all of them for a shorter question
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "mg g kg t lb lbs oz gram grams kilogram kilograms ton tons pound pounds ounce ounces ml l liter liters litre litres gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros usd eur percent kmh mph hz khz mhz ghz w kw v a j kj cal kcal"
)
NUMBER, NAME, UNIT = (np.uint64(x) for x in (0xA5A5A5A5A5A5A5A1, 0xA5A5A5A5A5A5A5A2, 0xA5A5A5A5A5A5A5A3))

_DIGIT, _CAPITAL, _STOP = (np.zeros(256, bool) for _ in range(3))
_DIGIT[48:58] = _CAPITAL[65:91] = True
_STOP[[10, 33, 46, 58, 63]] = True  # a capital after these starts a sentence


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(UNITS.encode(), np.uint8)
    return np.sort(at.words(data, np.array([0, len(data)]), at.NOT_ALPHANUMERIC)[0])


_UNITS = _unit_hashes()


def templates(data: np.ndarray, offsets: np.ndarray, names: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template words, the words themselves, row bounds); placeholders stand for numbers, units after a number, and names.

    A name is a capitalised word inside a sentence. Lower-cased copies don't show them, so
    ``names`` may be left as plain words.
    """
    value, row, start, end = at.words(data, offsets, at.NOT_ALPHANUMERIC)
    template = value.copy()
    bounds = at.row_bounds(row, len(offsets) - 1)
    number = _DIGIT[data[start]] if len(start) else np.zeros(0, bool)
    template[number] = NUMBER
    after = np.zeros(len(value), bool)
    after[1:] = number[:-1] & (row[1:] == row[:-1])
    template[after & ~number & (_UNITS[np.minimum(np.searchsorted(_UNITS, value), len(_UNITS) - 1)] == value)] = UNIT
    if names and len(start):
        stops = np.concatenate([[0], np.cumsum(_STOP[data])])
        inner = np.zeros(len(value), bool)
        inner[1:] = (row[1:] == row[:-1]) & (stops[start[1:]] == stops[end[:-1]])
        shouted = _CAPITAL[data[np.minimum(start + 1, end - 1)]] & (end - start > 1)
        template[inner & _CAPITAL[data[start]] & ~shouted] = NAME
    return template, value, bounds


def _windows(column: pa.Array, ids: pa.Array, sizes: list[int], bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Rows of both readings of the texts, as ``template_windows`` gives them; with ``bits``, of windows set there."""
    for names, texts in ((False, pc.utf8_lower(column)), (True, column)):
        for first_row, data, offsets in at.slices(texts):
            template, value, bounds = templates(data, offsets, names)
            if names and not (template == NAME).any():
                continue
            slot = np.concatenate([[0], np.cumsum(np.isin(template, (NUMBER, NAME, UNIT)))])
            named = np.concatenate([[0], np.cumsum(template == NAME)])
            filled = np.flatnonzero(np.diff(slot))
            # Both readings have the same actual words; a second set of their fillers is of use for the benchmark only.
            for exact, size in product((False,) if names and bits is not None else (False, True), sizes):
                key, row, first = at.windows(value if exact else template, bounds, size)
                if bits is not None:
                    keep = may_contain(bits, key)
                    key, row, first = key[keep], row[keep], first[keep]
                last = np.minimum(first + size, bounds[row + 1])
                a, b = slot[first], slot[last]
                literals, inner = (last - first) - (b - a), named[last] - named[first]
                keep = np.full(len(key), True) if exact else (b > a) & (literals >= LITERALS)
                if names:
                    keep &= inner > 0
                wordy = literals + inner >= LITERALS
                key, row, first, last, a, b, wordy = (x[keep] for x in (key, row, first, last, a, b, wordy))
                ends = np.concatenate([[0], np.cumsum(b - a)])
                inside = np.arange(ends[-1]) - np.repeat(ends[:-1] - a, b - a)
                yield pa.record_batch({
                    "id": ids.take(pa.array(row + first_row)), "window": key.view(np.int64), "at": first - bounds[row], "words": last - first, "alone": np.diff(bounds)[row] == last - first,
                    "exact": np.full(len(key), exact), "wordy": wordy,
                    "fillers": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(value[filled[inside]].view(np.int64))),
                })


def template_windows(texts: DataFrame, id_column: str, sizes: list[int], among: DataFrame | None = None) -> DataFrame:
    """(id, window, at, words, alone, exact, wordy, fillers) of the windows of ``texts`` with ``sizes`` words; with ``among``, only those that may be in it.

    ``alone`` windows are all of their text. ``exact`` ones are hashes of the actual words, others of the template; ``wordy`` ones have enough words besides numbers and units.
    """
    bits = texts.sparkSession.sparkContext.broadcast(None if among is None else membership_bits(among, "window"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _windows(batch.column(1), batch.column(0), sizes, bits.value)

    kinds = "id long, window long, at long, words long, alone boolean, exact boolean, wordy boolean, fillers array<long>"
    return texts.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(rows, kinds)


def leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, run: int = RUN) -> DataFrame:
    """(doc_id, item_id, windows, reworded): each benchmark item that a document holds.

    ``benchmark`` has item_id and text. An item is held when ``run`` of its windows, or all if it
    has fewer, stand in the document word for word, in the same order and distance. It is also
    held when as many of its windows with enough plain words stand there with consistent
    fillers. ``reworded`` tells that some filler differs. An item with fewer words than a window
    is one shorter window; one with fewer than ``SHORT`` words is held only by a text that is nothing
    else, as such words stand in many texts by chance. Without doc_id or text
    nothing is found. Repeated rows give the same leak once.
    """
    items = template_windows(benchmark, "item_id", [window]).select(F.col("id").alias("item_id"), "window", "words", "wordy", F.col("at").alias("item_at"), F.col("fillers").alias("item_fillers"))
    items = written(items.distinct(), "benchmark")
    least = lambda places: F.least(F.countDistinct(places), F.lit(run))
    needed = items.groupBy("item_id").agg(least(F.col("item_at")).alias("needed"), least(F.when(F.col("wordy"), F.col("item_at"))).alias("needed_wordy"))
    short = [r["words"] for r in items.where(F.col("words") < window).select("words").distinct().collect()]
    found = template_windows(documents, "doc_id", [window, *short], items).where("id IS NOT NULL").select(F.col("id").alias("doc_id"), "window", "at", "alone", "exact", "fillers")
    hits = found.join(items, "window").where((F.col("words") >= SHORT) | F.col("alone")).select(
        "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "wordy", "item_fillers", F.when(F.col("exact"), F.col("item_fillers")).otherwise(F.col("fillers")).alias("fillers")
    )
    hits = written(hits.distinct(), "hits")

    place = ["doc_id", "item_id", "shift"]
    pairs = hits.select(*place, F.explode(F.arrays_zip("item_fillers", "fillers")).alias("pair")).select(*place, "pair.*").distinct()
    clash = pairs.groupBy(*place, "item_fillers").agg(F.count("*").alias("n")).where("n > 1").select(*place).distinct()
    same = F.col("fillers") == F.col("item_fillers")
    windows = hits.groupBy(*place, "item_at").agg(F.bool_or(same).alias("same"), F.bool_or("wordy").alias("wordy"), F.bool_or(~same).alias("reworded"))
    counted = windows.groupBy(*place).agg(F.count("*").alias("all"), F.count_if("same").alias("same"), F.count_if("wordy").alias("wordy"), F.bool_or("reworded").alias("reworded"))
    counted = counted.join(clash.withColumn("clash", F.lit(True)), place, "left").withColumn("windows", F.when(F.col("clash"), F.col("same")).otherwise(F.col("all")))
    return (
        counted.join(needed, "item_id").where("same >= needed OR (clash IS NULL AND wordy > 0 AND wordy >= needed_wordy)")
        .groupBy("doc_id", "item_id").agg(F.max("windows").alias("windows"), F.bool_and("reworded").alias("reworded"))
    )
