"""Documents whose sets of word n-grams overlap, found by a blocked sparse matrix product.

The incidence matrix has a row per distinct n-gram set and a column per n-gram. Columns are
ordered by rarity, and of each row only as many leading columns are indexed as a match must
touch (a bound from the row's size). Rows that meet there are multiplied block by block: a
block is one hub row and a bounded number of rows to compare with it; the product
accumulates their overlap counts, and pairs without a hub or centre are bounded by size first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm import arrow_text as at
from spokes.llm import links
from spokes.llm.shared import may_contain, membership_bits, written

WORDS = 5
SIMILARITY_PCT = 75
RARITY_BITS = 20  # the rarity table has 2**20 cells whatever the vocabulary
FREQUENT_WORDS = 400_000  # words that may fill it, the most frequent first
BLOCK_ROWS = 500
SHARED_PCT = 6  # of a row's columns are indexed beyond what a match must touch, so that matches touch as many more


def word_rarity(documents: DataFrame) -> np.ndarray:
    """A table of word frequency classes (0 rare, 255 most frequent), looked up by a word's hash.

    It only decides the order of columns, so words that share a cell cost time, never a match.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, counts in at.counted_words(batch.column(0)):
                often = counts > 1
                yield pa.record_batch({"word": found[often].view(np.int64), "n": counts[often]})

    top = (
        documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    )
    table = np.zeros(1 << RARITY_BITS, np.uint8)
    level = np.minimum(255, 10 * np.log2(np.maximum(top["n"].to_numpy(), 1))).astype(np.uint8)
    np.maximum.at(table, top["word"].to_numpy() & (len(table) - 1), level)
    return table


def ngram_sets(column: pa.Array, rarity: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as ascending 64-bit keys, the rarest first.

    The top byte is the frequency class of the n-gram's rarest word, the rest its hash.
    """
    for _, data, offsets in at.slices(column):
        value, row, _, _ = at.words(data, offsets, at.WHITESPACE)
        bounds = at.row_bounds(row, len(offsets) - 1)
        level = rarity[value.view(np.int64) & (len(rarity) - 1)]
        key, row, first = at.windows(value, bounds, words)
        last = bounds[row + 1] - 1
        rarest = level[first]
        for i in range(1, words):
            rarest = np.minimum(rarest, level[np.minimum(first + i, last)])
        key = (rarest.astype(np.uint64) << np.uint64(55)) | (key >> np.uint64(9))
        for a, b in pairwise(at.row_bounds(row, len(offsets) - 1)):
            yield at.distinct(key[a:b])


def set_id(keys: np.ndarray) -> int:
    """Equal for equal sets of keys."""
    return int(np.bitwise_xor.reduce(at.mix(keys, len(keys)))) >> 1


def size_classes(similarity_pct: int) -> np.ndarray:
    """Where classes of set sizes begin: sets that match are in one class or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(-(-starts[-1] * 100 // similarity_pct) + (similarity_pct == 100))
    return np.array(starts)


class Leading(NamedTuple):
    """The columns to index a row of the matrix by, each combined with a size class.

    In its ``own`` class, a row has as many of its rarest columns as any match must touch, and some more. In the class
    above it meets only larger rows, with which it shares more, so fewer do. Because of the columns added, rows that
    match have at least ``least`` indexed columns in common, or ``least_above`` in the class above.
    """

    tokens: np.ndarray
    own: int
    least: int
    least_above: int


NO_LEADING = Leading(np.zeros(0, np.uint64), 0, 0, 0)
LEADING_TYPE = "struct<tokens: array<long>, own: int, least: int, least_above: int>"


def leading_columns(keys: np.ndarray, similarity_pct: int, classes: np.ndarray) -> Leading:
    """``Leading`` for one row's ascending columns."""
    n = len(keys)
    own = int(np.searchsorted(classes, n, side="right"))
    least = [1 + int(classes[max(c, 0)]) * SHARED_PCT // 100 for c in (own - 2, own - 1)]  # by the smallest size in each group
    shared = -(-similarity_pct * n // 100), -(-2 * similarity_pct * n // (100 + similarity_pct))
    parts = [at.mix(keys[: n - s + more], own + i) for i, (s, more) in enumerate(zip(shared, least))]
    return Leading(np.concatenate(parts), len(parts[0]), *least)


def as_leading(rows: list[Leading]) -> pa.Array:
    """An Arrow column of LEADING_TYPE."""
    numbers = [pa.array([getattr(r, c) for r in rows], pa.int32()) for c in Leading._fields[1:]]
    return pa.StructArray.from_arrays([as_lists([r.tokens for r in rows]), *numbers], list(Leading._fields))


def promising_index(rows: DataFrame) -> DataFrame:
    """(token, id) of ``rows`` (id, leading) that have enough indexed columns in common with others to match any.

    Rows that share only a passage drop out here, before anything is compared. Copies of a row count once.
    """
    rows = rows.where("leading.own > 0")
    slot = lambda above: F.call_function("shiftleft", F.col("id"), F.lit(1)) + F.when(above, 1).otherwise(0)  # a row in its own class, or in the one above
    index = rows.select("id", "leading.own", F.posexplode("leading.tokens").alias("nth", "token")).select("token", slot(F.col("nth") >= F.col("own")).alias("slot"))
    everyone = Window.partitionBy("token")
    met = index.select("slot", (F.min("slot").over(everyone) != F.max("slot").over(everyone)).alias("met")).where("met").groupBy("slot").agg(F.count("*").alias("n"))
    sizes = rows.groupBy("id").agg(F.count("*").alias("copies"), F.max("leading.least").alias("least"), F.max("leading.least_above").alias("least_above"))
    needs = sizes.select("id", "copies", F.inline(F.array(F.struct(F.lit(False).alias("above"), F.col("least")), F.struct(F.lit(True).alias("above"), F.col("least_above").alias("least")))))
    kept = needs.withColumn("slot", slot(F.col("above"))).join(met, "slot").where(F.col("n") >= F.col("least") * F.col("copies"))
    kept = written(kept.groupBy("id").agg(F.bool_or(~F.col("above")).alias("in_own"), F.bool_or("above").alias("in_above")), "promising")
    tokens, own = F.col("leading.tokens"), F.col("leading.own")
    chosen = F.when(F.col("in_own") & F.col("in_above"), tokens).when(F.col("in_own"), F.slice(tokens, F.lit(1), own)).otherwise(F.slice(tokens, own + 1, F.size(tokens)))
    return rows.join(kept, "id").select(F.explode(chosen).alias("token"), "id")


def key_of_document() -> Column:
    """doc_id to look a document up by; rows without one share -1."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")).alias("doc_id")


def as_lists(arrays: list[np.ndarray]) -> pa.Array:
    """An Arrow list column of 64-bit keys."""
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)))


def incidence(documents: DataFrame, rarity: np.ndarray, words: int, similarity_pct: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, leading): set_id is equal for equal sets, and NULL for an empty one.

    ``leading`` has the columns to index. Copies of a set that the same task has met leave it empty.
    """
    table, classes = documents.sparkSession.sparkContext.broadcast(rarity), size_classes(similarity_pct)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            sizes, ids, leading = [], [], []
            for keys in ngram_sets(batch.column(1), table.value, words):
                n = len(keys)
                own = set_id(keys) if n else None
                sizes.append(n)
                ids.append(own)
                leading.append(NO_LEADING if not n or own in met else leading_columns(keys, similarity_pct, classes))
                met.add(own)
            yield pa.record_batch({"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.int64()), "leading": as_leading(leading)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, n_shingles long, set_id long, leading {LEADING_TYPE}")


def chosen_sets(documents: DataFrame, rarity: np.ndarray, words: int, doc_ids: DataFrame) -> DataFrame:
    """(set_id, keys) of the documents in ``doc_ids`` and of a few others; the rest are passed over unread."""
    table = documents.sparkSession.sparkContext.broadcast((rarity, membership_bits(doc_ids, "doc_id")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, bits = table.value
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(bits, batch.column(0).to_numpy())))
            sets = [keys for keys in ngram_sets(batch.column(1), levels, words) if len(keys)]
            yield pa.record_batch({"set_id": pa.array(map(set_id, sets), pa.int64()), "keys": as_lists(sets)})

    return documents.select(key_of_document(), "text").mapInArrow(rows, "set_id long, keys array<long>").dropDuplicates(["set_id"])


def overlap_counts(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, hub, shared, n_id, n_hub) for ``pairs`` (id, hub): the product of each block with its hub's row."""
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = pairs.join(blocks, "hub").select("hub", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "id")
    hubs = blocks.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("long").alias("id"))
    rows = placed.union(hubs).withColumn("set_id", F.coalesce("id", "hub")).join(sets, "set_id").select("hub", "block", "id", "keys")

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_row, hub_at = np.zeros(0, np.int64), None
        for batch in batches:
            hub, block, id_ = (batch.column(i) for i in range(3))
            keys = batch.column(3)
            ends = keys.offsets.to_numpy()
            flat = keys.values.to_numpy()
            hubs, is_hub = hub.to_numpy(), id_.is_null().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(is_hub)
            out = []
            for a, b in zip([0, *starts], [*starts, len(hubs)]):
                if a == b:
                    continue
                if is_hub[a]:
                    hub_row, hub_at, a = flat[ends[a] : ends[a + 1]], hubs[a], a + 1
                if a == b:
                    continue
                part = flat[ends[a] : ends[b]]
                spot = np.minimum(np.searchsorted(hub_row, part), len(hub_row) - 1)
                hits = np.concatenate([[0], np.cumsum(hub_row[spot] == part)])
                shared = hits[ends[a + 1 : b + 1] - ends[a]] - hits[ends[a:b] - ends[a]]
                out.append((id_.slice(a, b - a).to_numpy(), np.full(b - a, hub_at), shared, np.diff(ends[a : b + 1]), np.full(b - a, len(hub_row))))
            if out:
                yield pa.record_batch([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], names=["id", "hub", "shared", "n_id", "n_hub"])

    return (
        rows.repartition("hub", "block").sortWithinPartitions("hub", "block", F.col("id").asc_nulls_first())
        .mapInArrow(multiply, "id long, hub long, shared long, n_id long, n_hub long")
    )


def compared(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """(id, size, hub, shared, similarity, linked) for ``pairs`` (id, hub)."""
    union = F.col("n_id") + F.col("n_hub") - F.col("shared")
    return overlap_counts(pairs, sets).select(
        "id", F.col("n_id").alias("size"), "hub", "shared", (F.col("shared") / union).alias("similarity"), (100 * F.col("shared") >= similarity_pct * union).alias("linked")
    )


def linked_sets(index: DataFrame, keys_of: Callable[[DataFrame], DataFrame], similarity_pct: int) -> DataFrame:
    """(id, component) of the sets in ``index`` (token, id) that match another one, directly or through others.

    ``keys_of`` gets the sets (set_id, keys) for a column of ids; only sets that meet another are asked for.
    """
    pairs = written(links.hub_pairs(index), "pairs")
    sets = written(keys_of(pairs.select(F.explode(F.array("id", "hub")).alias("set_id")).distinct()), "sets")
    first = written(compared(pairs, sets, similarity_pct), "compared")
    members = written(links.unsettled(first, sets, similarity_pct), "members")
    central = written(compared(links.centre_pairs(members), sets, similarity_pct), "compared")
    found = first.union(central).where("linked").select("id", "hub")
    labels = links.components(found)
    rest = written(links.open_pairs(members, central, labels, similarity_pct), "pairs")
    if rest.isEmpty():
        return labels
    return links.components(found.union(compared(rest, sets, similarity_pct).where("linked").select("id", "hub")))


def ngram_components(documents: DataFrame, words: int = WORDS, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """(doc_id, n_shingles, component_id): one row per document with the smallest doc_id that links lead to.

    Documents link when the Jaccard similarity of their n-gram sets reaches ``similarity_pct``
    percent. Texts are split at ASCII whitespace, A-Z lower-cased; one with fewer words is a
    single n-gram. NULL, empty and blank texts have no n-grams and link with nothing; a row
    without doc_id links like any other but never names a component unless alone in it.
    Repeated rows each get a row; other columns are ignored.
    """
    rarity = word_rarity(documents)
    docs = written(incidence(documents, rarity, words, similarity_pct), "incidence")
    classes = docs.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    index = promising_index(docs.select(F.col("set_id").alias("id"), "leading"))

    def keys_of(members: DataFrame) -> DataFrame:
        return chosen_sets(documents, rarity, words, classes.join(members, "set_id").select(key_of_document()))

    labels = linked_sets(index, keys_of, similarity_pct)
    grouped = classes.join(labels.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "component").select("set_id", "component_id")
    return docs.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
