"""Removes lines that repeat an earlier line of the corpus, exactly or nearly: an exact set-similarity join.

A line's tokens are its distinct words, ordered from rare to frequent. Only as many leading tokens
are indexed as two similar lines must share (prefix filter). Lines that meet there are dropped by
their sizes (length filter), by where the shared token stands (positional filter), and by 128 bits
that bound in how many tokens they differ; for the rest, the Jaccard similarity is computed. All
steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.shared import written

SIMILARITY_PCT = 75
SPACE = r"[ \t\n\x0B\f\r]+"
FREQUENT_WORDS = 60_000  # have a frequency level of their own; all other words count as rare
CELLS = 1 << 18  # of the table of levels, whatever the vocabulary
PARITY = ("even_bits", "odd_bits")


def words(text: Column) -> Column:
    """The words between ASCII whitespace, in lower case."""
    return F.array_remove(F.split(F.lower(text), SPACE), "")


def frequency_levels(documents: DataFrame) -> bytearray:
    """A frequency level (0 rare, 127 most frequent) for each cell of word hashes.

    It only decides the order of tokens, so words that share a cell cost time, never a match.
    """
    counts = documents.select(F.explode(words(F.col("text"))).alias("word")).groupBy(F.hash("word").alias("word")).count()
    top = counts.where("count > 1").orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    level = F.least(F.lit(127), F.floor(4 * F.log2("count"))).cast("int")
    table = bytearray(CELLS)
    for cell, n in top.groupBy(F.pmod("word", F.lit(CELLS))).agg(F.max(level)).collect():
        table[cell] = n
    return table


def tokens(line: Column, levels: bytearray) -> Column:
    """Hashes of the line's distinct words, the rarest first."""

    def placed(word: Column) -> Column:
        level = F.ascii(F.substr(F.lit(levels), F.pmod(word, F.lit(CELLS)) + 1, F.lit(1)).cast("string"))
        return level.cast("long") * (1 << 32) + word

    low_half = lambda v: F.shiftright(F.shiftleft(v, 32), 32).cast("int")
    return F.transform(F.sort_array(F.transform(F.array_distinct(F.transform(words(line), lambda w: F.hash(w))), placed)), low_half)


def lines_of(documents: DataFrame) -> DataFrame:
    """(at, key, line): every line that isn't blank, its place in the corpus, and a key that equal lines share, whatever their case.

    Places are ordered by doc_id (rows without one come last), then by text hash, then by line number.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line")).where(F.col("line").rlike(r"[^ \t\n\x0B\f\r]"))
    return rows.select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "copy", "place").alias("at"), F.xxhash64(F.lower("line")).alias("key"), "line")


def parity(hashes: Column) -> list[Column]:
    """128 bits in two halves, each bit telling whether an odd number of the hashes falls on it: two sets differ in at least as many tokens as bits."""

    def half(at: int) -> Column:
        bit = lambda h: F.call_function("shiftleft", (h.bitwiseAND(64) == at).cast("long"), h.bitwiseAND(63))
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(bit(h)))

    return [half(64 * i).alias(name) for i, name in enumerate(PARITY)]


def distinct_lines(every: DataFrame, levels: bytearray) -> DataFrame:
    """(key, first, places, tokens, id) and parity bits: one row for all equal lines of ``every``, with their first place."""
    lines = every.select("key", "at", tokens(F.col("line"), levels).alias("tokens")).groupBy("key").agg(F.min("at").alias("first"), F.count("*").alias("places"), F.first("tokens").alias("tokens"))
    return lines.select("*", F.monotonically_increasing_id().alias("id"), *parity(F.col("tokens")))


def in_order(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """(earlier, later): the lines of each pair (a, b) by their first place."""
    place = lambda side: lines.select(F.col("id").alias(side), F.col("first").alias(f"first_{side}"))
    swapped = F.col("first_b") < F.col("first_a")
    return pairs.join(place("a"), "a").join(place("b"), "b").select(F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("earlier"), F.when(swapped, F.col("a")).otherwise(F.col("b")).alias("later"))


def later_matches(pairs: DataFrame, lines: DataFrame, similarity_pct: int) -> DataFrame:
    """(id) of the later line of each pair (a, b) whose Jaccard similarity reaches ``similarity_pct`` percent.

    A comparison takes a copy of a line's tokens along. Pairs are therefore compared in shares of about half as many
    as there are lines, which bounds the disk they take; a line that one share matched drops out of the next.
    """
    pairs = written(in_order(pairs, lines), "pairs")
    shares = 1 + 2 * pairs.count() // max(1, lines.count())
    matched = None
    for share in range(shares):
        rest = pairs.where(F.pmod(F.xxhash64("earlier", "later"), F.lit(shares)) == share)
        rest = rest if matched is None else rest.join(matched, F.col("later") == F.col("id"), "left_anti")
        side = lambda name: lines.select(F.col("id").alias(name), F.col("tokens").alias(f"{name}_tokens"))
        both = rest.join(side("earlier"), "earlier").join(side("later"), "later").withColumn("shared", F.size(F.array_intersect("earlier_tokens", "later_tokens")))
        similar = (100 + similarity_pct) * F.col("shared") >= similarity_pct * (F.size("earlier_tokens") + F.size("later_tokens"))
        found = written(both.where(similar).select(F.col("later").alias("id")).distinct(), "matched")
        matched = found if matched is None else matched.union(found)
    return matched


def alike(a: dict[str, Column], b: dict[str, Column], similarity_pct: int) -> Column:
    """Whether the sizes ``n`` and the parity bits of two lines let them match."""
    similar_size = 100 * F.least(a["n"], b["n"]) >= similarity_pct * F.greatest(a["n"], b["n"])
    apart = sum(F.bit_count(a[bits].bitwiseXOR(b[bits])) for bits in PARITY)
    return similar_size & ((100 + similarity_pct) * apart <= (100 - similarity_pct) * (a["n"] + b["n"]))


def copies_of_one_line(lines: DataFrame) -> DataFrame:
    """(a, b): each line with the first document's lines that share two of its four rarest words, as most edited copies of one line do.

    A few pairs a line settle most of a large group of copies, which then needn't be compared with each other.
    """
    rare = [F.get("tokens", i) for i in range(4)]
    twos = F.array(*[F.xxhash64(rare[i], rare[j]) for i, j in ((0, 1), (1, 2), (2, 3), (0, 3))])
    marks = lines.where(F.size("tokens") >= 4).select("id", F.col("first.doc_id").alias("doc_id"), F.explode(twos).alias("mark"))
    groups = marks.groupBy("mark").agg(F.min_by("id", "doc_id").alias("earliest"), F.count("*").alias("members")).where("members > 1")
    return marks.join(groups, "mark").where("id <> earliest").select(F.col("id").alias("a"), F.col("earliest").alias("b")).distinct()


def candidates(lines: DataFrame, settled: DataFrame, similarity_pct: int) -> DataFrame:
    """(a, b): pairs of ``lines`` that pass all filters, less those whose later line is in ``settled`` (id).

    Of two lines in one document, or without a document's id, either counts as the later one.
    """
    size = F.size("tokens")
    leading = F.slice("tokens", F.lit(1), (size - F.ceil(similarity_pct * size / 100) + 1).cast("int"))
    rows = lines.select("id", F.col("first.doc_id").alias("doc_id"), *PARITY, size.alias("n"), leading.alias("leading")).join(settled.withColumn("settled", F.lit(True)), "id", "left")
    index = rows.select("id", F.coalesce("settled", F.lit(False)).alias("settled"), "doc_id", *PARITY, "n", F.posexplode("leading").alias("nth", "token"))

    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    line = lambda side: {c: side(c) for c in ("n", *PARITY)}
    most_shared = F.least(a("n") - a("nth"), b("n") - b("nth"))  # if this is the rarest token that both have
    in_reach = (100 + similarity_pct) * most_shared >= similarity_pct * (a("n") + b("n"))
    is_open = lambda one, other: ~one("settled") & F.coalesce(one("doc_id") >= other("doc_id"), F.lit(True))  # the other may be its first match
    met = index.alias("a").join(index.alias("b"), (a("token") == b("token")) & (a("id") < b("id")) & in_reach & alike(line(a), line(b), similarity_pct) & (is_open(a, b) | is_open(b, a)))
    return met.select(a("id").alias("a"), b("id").alias("b")).distinct()


def without_repeated_lines(documents: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """``documents`` with every line gone that repeats an earlier one, and how many went as ``lines_removed``.

    Lines match when their sets of words have a Jaccard similarity of ``similarity_pct`` percent
    (below 100) or more; case, order and repetition of words don't count, and words are told apart by a
    32-bit hash. Earlier is by doc_id and place; a line that no earlier one matches stays, and so do
    blank lines. Rows that repeat a document's id and text lose the same lines; rows without doc_id
    come last; a NULL text stays NULL.
    """
    levels = frequency_levels(documents)
    every = lines_of(documents)
    lines = written(distinct_lines(every, levels), "lines")
    copies = later_matches(written(copies_of_one_line(lines), "pairs"), lines, similarity_pct)
    others = later_matches(written(candidates(lines, copies, similarity_pct), "pairs"), lines, similarity_pct)
    matched = written(copies.union(others).distinct(), "matched").withColumn("matched", F.lit(True))

    repeated = lines.select("id", "key", "first", "places").join(matched, "id", "left").where("places > 1 OR matched")
    decided = written(repeated.select("key", F.when(F.col("matched").isNull(), F.col("first")).alias("kept")), "repeated")
    gone = every.select("key", "at").join(decided, "key").where(F.col("kept").isNull() | (F.col("at") != F.col("kept")))
    gone = gone.groupBy(F.col("at.doc_id").alias("__gone_id"), F.col("at.copy").alias("__gone_copy")).agg(F.collect_set("at.place").alias("__gone_lines"))
    gone = written(gone, "gone")

    text = documents["text"]
    held = documents.join(gone, documents["doc_id"].eqNullSafe(gone["__gone_id"]) & (F.xxhash64(text) == gone["__gone_copy"]), "left")
    left = lambda parts: F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "__gone_lines")
    rest = F.transform(F.array(F.split(text, "\n", -1)), lambda parts: F.array_join(F.transform(left(parts), lambda i: F.get(parts, i)), "\n"))[0]
    changed = F.when(F.col("__gone_lines").isNull(), text).otherwise(rest).alias("text")
    return held.select(
        *[changed if c == "text" else documents[c] for c in documents.columns if c != "lines_removed"],
        F.when(F.col("__gone_lines").isNull(), 0).otherwise(F.size("__gone_lines")).cast("long").alias("lines_removed"),
    )
