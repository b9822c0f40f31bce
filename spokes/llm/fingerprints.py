"""Fingerprints that tell how two texts differ: invertible Bloom lookup sketches of paragraph digests.

A sketch has a few cells. Every paragraph's digest is XORed into one cell of each third, so the
XOR of two sketches holds only what differs between the texts. A cell left with one digest gives
it away (a digest carries its own checksum); removing it from its other cells frees more, until
nothing is left. When that fails, the digests are split among more sketches and tried again.
All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 24  # in three thirds of 8
CHECK = (1 << 24) - 1
ROUNDS = 10
GROUP = 8  # digests that a sketch is meant to recover on a retry
BUCKETS = 1000
PART_END = r"\n|(?<=[.!?]) "


def digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs, which are its lines; empty ones are left out.

    Every line is cut at sentence ends, so that a change within it leaves the rest of it recognisable.
    """
    pieces = F.filter(F.split(text, PART_END), lambda p: F.length(p) > 0)

    def digest(piece: Column) -> Column:
        high = F.shiftrightunsigned(F.xxhash64(piece), 24)
        return F.shiftleft(high, 24).bitwiseOR(F.xxhash64(high).bitwiseAND(CHECK))

    return F.array_distinct(F.transform(pieces, digest))


def _with_cells(digest: Column) -> Column:
    """The digest and a bit for each of its cells: one of 0-7, one of 8-15 and one of 16-23, by different parts of it."""
    bits = [F.call_function("shiftleft", F.lit(1 << 8 * i), F.shiftright(digest, 24 + 3 * i).bitwiseAND(7).cast("int")) for i in range(3)]
    return F.struct(digest.alias("digest"), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).alias("cells"))


def _toggled(cells: Column, values: Column) -> Column:
    """The cells with ``values`` XORed in, which adds those that are absent and removes the others."""

    def cell(placed: Column, x: Column, i: Column) -> Column:
        return F.aggregate(placed, x, lambda a, d: F.when(F.call_function("shiftright", d["cells"], i).bitwiseAND(1) == 1, a.bitwiseXOR(d["digest"])).otherwise(a))

    placed = F.array(F.transform(values, _with_cells))
    return F.flatten(F.transform(placed, lambda p: F.transform(cells, lambda x, i: cell(p, x, i))))


def sketch(values: Column) -> Column:
    """The cells of a set of digests."""
    return _toggled(F.array_repeat(F.lit(0).cast("long"), CELLS), values)


def peeled(cells: Column) -> Column:
    """How many digests the cells hold, found by removing one after another; NULL when some can't be recovered."""

    def step(state: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(state["cells"], lambda x: (x != 0) & (F.xxhash64(F.shiftrightunsigned(x, 24)).bitwiseAND(CHECK) == x.bitwiseAND(CHECK))))
        return F.transform(F.array(alone), lambda a: F.struct(F.when(F.size(a) > 0, _toggled(state["cells"], a)).otherwise(state["cells"]).alias("cells"), (state["found"] + F.size(a)).alias("found")))[0]

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.when(~F.exists(s["cells"], lambda x: x != 0), s["found"]))


def _halved(groups: Column, bit: Column) -> Column:
    """Each group of digests (a, b) split in two by one bit of the digests."""
    half = lambda values, value: F.filter(values, lambda d: F.call_function("shiftright", d, bit).bitwiseAND(1) == value)
    return F.flatten(F.transform(groups, lambda g: F.array(*[F.struct(half(g["a"], v).alias("a"), half(g["b"], v).alias("b")) for v in (0, 1)])))


def _difference(group: Column) -> Column:
    """The number of digests that only one side of a group has; NULL when its sketches don't give it."""
    return peeled(_toggled(sketch(group["a"]), group["b"]))


def _split_difference(a: Column, b: Column) -> Column:
    """The number of differing digests, from a pair of sketches for every few of them.

    A group whose sketches can't be peeled is split among four more; if that fails too, it is compared directly.
    """
    halvings = F.greatest(F.lit(0), F.ceil(F.log2((F.size(a) + F.size(b)) / GROUP))).cast("int")
    bits = F.slice(F.array(*[F.lit(33 + i) for i in range(26)]), F.lit(1), halvings)
    groups = F.aggregate(bits, F.array(F.struct(a.alias("a"), b.alias("b"))), _halved)

    def one(group: Column) -> Column:
        again = F.transform(_halved(_halved(F.array(group), F.lit(61)), F.lit(62)), _difference)
        direct = F.size(F.array_except(group["a"], group["b"])) + F.size(F.array_except(group["b"], group["a"]))
        return F.coalesce(_difference(group), F.aggregate(again, F.lit(0), lambda x, y: x + y), direct)

    return F.aggregate(F.transform(groups, one), F.lit(0), lambda x, y: x + y)


def likeness(a: Column, b: Column, cells_a: Column, cells_b: Column) -> Column:
    """Common over all distinct paragraphs of two texts, from their sketches; 1 for two empty ones.

    ``a`` and ``b`` are the digests that more sketches are made of where the given ones don't suffice.
    """
    total = F.size(a) + F.size(b)
    differing = F.coalesce(peeled(F.zip_with(cells_a, cells_b, lambda x, y: x.bitwiseXOR(y))), _split_difference(a, b))
    return F.transform(F.array(differing), lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))[0]


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the text of the next one in descending doc_id order.

    The first follows the last. Rows without doc_id come last, equal ids by text hash. Ranges of
    ids are ordered apart; a range's highest document is also handed to the range above it.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / BUCKETS for i in range(1, BUCKETS + 1)]
    cuts = sorted(set(documents.select(F.percentile_approx("doc_id", shares, 10 * BUCKETS)).first()[0] or []))
    if cuts:
        cuts[-1] = documents.agg(F.max("doc_id")).first()[0]
    bounds = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<long>") if cuts else F.array().cast("array<long>")
    own = F.size(F.filter(bounds, lambda c: c < F.coalesce("doc_id", F.lit(-(1 << 63)))))
    placed = documents.withColumn("range", own)
    tops = F.when(F.get(bounds, F.col("range")) == F.col("doc_id"), F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")), F.struct(((F.col("range") + 1) % max(1, len(cuts))).alias("range"), F.lit(True).alias("guest"))))
    spread = placed.select("doc_id", "text", F.inline(F.coalesce(tops, F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))))).alias("at", "guest"))
    order = Window.partitionBy("at").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return spread.select("doc_id", "text", F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"), "guest").where("NOT guest").drop("guest")


def fingerprint(cells: Column) -> Column:
    """A sketch as text: equal texts have equal fingerprints."""
    return F.array_join(F.transform(cells, lambda x: F.lpad(F.hex(x), 16, "0")), "")
