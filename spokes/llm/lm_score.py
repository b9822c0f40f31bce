"""Scores texts with a weighted backoff automaton over characters, beside a plain word-frequency score.

Smoothed n-grams of bytes become an automaton: a state is a context, an arc the log-probability
of the next byte, and a failure arc leads to the next shorter context. With failure arcs
resolved, one pass from left to right carries the state and adds up arc weights. Texts of one
batch are walked in step, one array operation per character position. The automaton holds the
most frequent contexts; where a text leaves them, the n-gram is looked up in the table of all arcs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm import arrow_text as at
from spokes.llm.shared import written

ORDER = 5  # bytes of an n-gram
DISCOUNT = 0.75  # taken from every count for bytes not seen in a context
STATES = 16384  # contexts that every task holds, the most frequent first, 2 KB for each; others are looked up by a join
FREQUENT_WORDS = 1 << 18  # words whose counts every task holds; others are looked up by a join
WALK_BYTES = 4 << 20
END = 10  # the end of a text; other whitespace is one space
END_WORD = np.uint64(0x454E44)


class Automaton(NamedTuple):
    """Arc weights (log10) and target states, 256 arcs for each state; a state is numbered by its first arc.

    States from ``full`` on are contexts of full length, whose weights are final.
    """

    weight: np.ndarray
    target: np.ndarray
    start: int
    full: int


def spelled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as the model reads them: A-Z lower-cased, one space between words, an end byte after each."""
    gap = at.WHITESPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    keep = ~gap
    keep[1:] |= gap[1:] & ~gap[:-1]
    keep &= ~(gap & first[:-1])  # no space before the first word
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    out = np.where(gap, 32, at.LOWER[data]).astype(np.uint8)[keep]
    return np.insert(out, kept[1:], END), kept + np.arange(len(kept))


def _ngrams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Packed n-grams and counts; a text starts as if spaces came before it."""
    for _, data, offsets in at.slices(column, 4 * at.SLICE_BYTES):
        text, ends = spelled(data, offsets)
        padded = np.insert(text, np.repeat(ends[:-1], ORDER - 1), 32).astype(np.uint64)
        starts = ends[:-1] + np.arange(len(ends) - 1) * (ORDER - 1)
        packed = np.zeros(len(padded), np.uint64)
        for i in range(ORDER):
            packed[i:] |= padded[: len(padded) - i] << np.uint64(8 * i)
        real = np.ones(len(padded), bool)
        real[(starts[:, None] + np.arange(ORDER - 1)).ravel()] = False
        yield at.counted(packed[real])


def context_of(gram: Column, length: Column) -> Column:
    """The ``length`` bytes before the last one of a packed n-gram."""
    return F.call_function("shiftrightunsigned", gram, F.lit(8)).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), length * 8) - 1)


def by_length(grams: DataFrame) -> DataFrame:
    """``grams`` (gram and others) once for every length of context, with length, context and next."""
    rows = grams.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(ORDER - 1))))
    return rows.withColumns({"context": context_of(F.col("gram"), F.col("length")), "next": F.col("gram").bitwiseAND(255)})


def train_automaton(texts: DataFrame, states: int = STATES) -> tuple[Automaton, DataFrame, DataFrame]:
    """The automaton of ``texts`` (text), all arcs (length, context, next, n) and all contexts (length, context, total, kinds).

    Every n-gram counts, and the most frequent contexts become states.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, counts in _ngrams(batch.column(0)):
                yield pa.record_batch({"gram": found.view(np.int64), "n": counts})

    grams = written(texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")
    arcs = written(by_length(grams).groupBy("length", "context", "next").agg(F.sum("n").alias("n")), "arcs")
    contexts = written(arcs.groupBy("length", "context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")), "contexts")
    top = contexts.orderBy(F.desc("total"), "length", "context").limit(states)
    held = arcs.join(F.broadcast(top.select("length", "context")), ["length", "context"]).toArrow()
    return build_automaton(*(held[c].to_numpy() for c in ("length", "context", "next", "n"))), arcs, contexts


def gram_weights(grams: DataFrame, arcs: DataFrame, contexts: DataFrame) -> DataFrame:
    """(gram, weight): the log10 probability of each n-gram's last byte after the others, by the rule of ``build_automaton``."""

    def counted(some: Column, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
        rows = by_length(grams).where(some).join(sent(contexts.where(some)), ["length", "context"])
        return rows.join(sent(arcs.where(some)), ["length", "context", "next"], "left")

    # Few contexts are shorter than two bytes, and each has a large share of the n-grams.
    levels = counted(F.col("length") < 2, F.broadcast).union(counted(F.col("length") >= 2, lambda table: table))
    level = F.struct("length", F.coalesce("n", F.lit(0)).alias("n"), "total", "kinds")
    chance = F.aggregate(
        F.array_sort(F.collect_list(level)), F.lit(1 / 256),
        lambda below, x: (F.greatest(x["n"] - F.lit(DISCOUNT), F.lit(0.0)) + F.lit(DISCOUNT) * x["kinds"] * below) / x["total"],
    )
    return levels.groupBy("gram").agg(F.log10(chance).alias("weight"))


def build_automaton(length: np.ndarray, context: np.ndarray, following: np.ndarray, n: np.ndarray) -> Automaton:
    """Absolute discounting: what each seen successor gives up goes to the next shorter context."""
    names = sorted({(int(a), int(b)) for a, b in zip(length, context)} | {(0, 0)})
    number = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), 256))
    np.add.at(counts, ([number[int(a), int(b)] for a, b in zip(length, context)], following), n)

    def longest(size: int, value: int) -> int:
        while (size, value) not in number:
            size -= 1
            value &= (1 << 8 * size) - 1
        return number[size, value]

    chance = np.empty_like(counts)
    target = np.empty(counts.shape, np.int32)
    for i, (size, value) in enumerate(names):  # shorter contexts come first
        fail = longest(size - 1, value & ((1 << 8 * (size - 1)) - 1)) if size else None
        below = np.full(256, 1 / 256) if fail is None else chance[fail]
        kinds, total = np.count_nonzero(counts[i]), counts[i].sum()
        chance[i] = (np.maximum(counts[i] - DISCOUNT, 0) + DISCOUNT * kinds * below) / total if total else below
        grown = min(size + 1, ORDER - 1)
        target[i] = 0 if fail is None else target[fail]
        for byte in range(256) if fail is None else np.flatnonzero(counts[i]):
            target[i, byte] = longest(grown, ((value << 8) | int(byte)) & ((1 << 8 * grown) - 1))
    return Automaton(np.log10(chance).astype(np.float32), target * np.int32(256), 256 * longest(ORDER - 1, int.from_bytes(b" " * (ORDER - 1))), 256 * sum(size < ORDER - 1 for size, _ in names))


def walk(column: pa.Array, model: Automaton) -> tuple[np.ndarray, pa.Array]:
    """The log10 probability of every text, and the n-grams that it leaves out, whose contexts the automaton lacks.

    All texts of a run advance together.
    """
    weight, target = model.weight.ravel(), model.target.ravel()
    scores, counts, grams = [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for _, data, offsets in at.slices(column, WALK_BYTES):
        text, ends = spelled(data, offsets)
        sizes = np.diff(ends)
        order = np.argsort(-sizes, kind="stable")
        begin, left = ends[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left")
        state = np.full(len(order), model.start, np.int32)
        path = np.empty(len(text), np.int32)
        for i, active in enumerate(left):
            spot = begin[:active] + i
            arc = state[:active] + text[spot]
            path[spot] = arc
            state[:active] = target[arc]
        outside = np.flatnonzero(path < model.full)
        found = weight[path].astype(np.float64)
        found[outside] = 0
        scores.append(np.add.reduceat(found, ends[:-1]))
        row = np.searchsorted(ends, outside, side="right") - 1
        packed = np.zeros(len(outside), np.int64)
        for i in range(ORDER):
            packed |= np.where(outside - i >= ends[row], text[outside - i], 32).astype(np.int64) << 8 * i
        counts.append(np.bincount(row, minlength=len(sizes)))
        grams.append(packed)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32)), pa.array(np.concatenate(grams)))
    return np.concatenate(scores), lists


def scored(documents: DataFrame, learn: Column, states: int = STATES) -> DataFrame:
    """(doc_id, learned, n_tokens, n_known, train_tokens, base_score, score) per row of ``documents``.

    The rows where ``learn`` is true train both models. Tokens are words between ASCII
    whitespace, A-Z lower-cased, then one end. ``base_score`` adds up log10 of the token's
    smoothed share of all training tokens (half a count for every distinct token and one more);
    ``n_known`` counts the tokens seen in training. ``score`` is the log10
    probability by all n-grams; ``states`` decides how many contexts every task holds, not the result. A NULL text is empty and has just the end. Repeated rows each get a row; with
    nothing to learn from, every token is unknown.
    """
    rows = documents.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learned"), "text")
    taught = rows.where("learned")
    model, arcs, contexts = train_automaton(taught, states)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"word": np.array([END_WORD]).view(np.int64), "n": np.array([batch.num_rows])})
            for found, counts in at.counted_words(batch.column(0)):
                yield pa.record_batch({"word": found.view(np.int64), "n": counts})

    words = written(taught.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "words")
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()
    divisor = sums["tokens"] + 0.5 * (sums["kinds"] + 1)
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    shared = documents.sparkSession.sparkContext.broadcast((model, np.append(frequent["word"].to_numpy(), (1 << 63) - 1), np.append(frequent["n"].to_numpy(), 0)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, known, counts = shared.value
        logs = np.log10(counts + 0.5)
        end = int(counts[np.searchsorted(known, END_WORD.astype(np.int64))]) if END_WORD.astype(np.int64) in known else 0
        for batch in batches:
            parts = []
            for _, data, offsets in at.slices(batch.column(2)):
                word, row, _, _ = at.words(data, offsets, at.WHITESPACE)
                word, bounds = word.view(np.int64), at.row_bounds(row, len(offsets) - 1)
                spot = np.searchsorted(known, word)
                hit = known[spot] == word
                held, logged = np.concatenate([[0], np.cumsum(hit)]), np.concatenate([[0.0], np.cumsum(np.where(hit, logs[spot], 0.0))])
                parts.append((np.diff(bounds) + 1, np.diff(held[bounds]) + (end > 0), np.diff(logged[bounds]) + np.log10(end + 0.5), word[~hit]))
            tokens, found, partial, rare = (np.concatenate(p) for p in zip(*parts))
            ends = np.concatenate([[0], np.cumsum(tokens - found - (end == 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rare))
            walked, outside = walk(batch.column(2), automaton)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tokens), pa.array(found), pa.array(partial), lists, pa.array(walked), outside], names=["doc_id", "learned", "n_tokens", "found", "partial", "rare", "walked", "outside"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    first = rows.mapInArrow(score, f"doc_id {kind}, learned boolean, n_tokens long, found long, partial double, rare array<long>, walked double, outside array<long>")
    first = written(first.withColumn("row", F.monotonically_increasing_id()), "scores")
    # A rare word that wasn't seen in training adds log10 of half a count.
    looked_up = first.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.5)).alias("logged"))
    more = F.coalesce("more", F.lit(0))
    base = F.col("partial") + F.coalesce("logged", F.lit(0.0)) + (F.size("rare") - more) * float(np.log10(0.5)) - F.col("n_tokens") * float(np.log10(divisor))
    outside = written(first.select("row", F.explode("outside").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times")), "outside")
    weights = written(gram_weights(outside.select("gram").distinct(), arcs, contexts), "weights")
    unwalked = outside.join(weights, "gram", "left").groupBy("row").agg(F.sum(F.col("times") * F.coalesce("weight", F.lit(float(np.log10(1 / 256))))).alias("unwalked"))
    score = (F.col("walked") + F.coalesce("unwalked", F.lit(0.0))).alias("score")
    return first.join(looked_up, "row", "left").join(unwalked, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("found") + more).alias("n_known"), F.lit(sums["tokens"]).cast("long").alias("train_tokens"), base.alias("base_score"), score
    )
