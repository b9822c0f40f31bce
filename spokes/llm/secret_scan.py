"""Finds secrets in text: known patterns, and random-looking strings that two character models tell from identifiers.

Each model is a first-order Markov chain over characters, one trained on random strings, one
on ordinary identifiers. A candidate is a secret when the log-likelihood ratio of the two per
character exceeds a margin. All steps are built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
PRIOR = 5.0  # observations that a character's overall share counts for
MARGIN = 0.5  # natural log units per character
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
KINDS = ("assign", "access", "hex", "random")


def candidate(joining: str) -> str:
    """A pattern for whole runs of letters, digits, '_', '+', '-' and ``joining``, with a letter; anything else separates them."""
    run = f"A-Za-z0-9_+{joining}-"
    return f"(?<![{run}])(?=[0-9_+{joining}-]*[A-Za-z])[{run}]{{16,}}(?![{run}])"


# '/' and '=' may belong to a key or stand before it, so a run counts as a whole and in parts.
CANDIDATES = (candidate("/="), candidate("/"), candidate(""))


def found(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, order, kind, end, value), in code points."""
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(one)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), SPANS).alias("spans"))
    spans = F.aggregate(pairs, start, add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.from_json(F.lit("[]"), SPANS))


SPANS = "array<struct<start:int,order:int,kind:string,end:int,value:string>>"


def known_secrets(text: Column) -> Column:
    """Spans of the three known patterns, by start and then kind."""
    assigned = F.filter(found(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGNED_CHARS)
    return F.array_sort(F.concat(assigned, found(text, ACCESS, "access"), found(text, HEX, "hex")))


def labelled_samples(documents: DataFrame) -> DataFrame:
    """(value, random) from the corpus itself: what known patterns hold, against all other long identifiers."""
    text = F.coalesce("text", F.lit(""))
    candidates = documents.select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATES[0]), F.lit(0))).alias("value"))
    return candidates.withColumn("random", F.col("value").rlike(f"^({ACCESS}|{HEX})$"))


def train(samples: DataFrame) -> Column:
    """The log-likelihood ratio of every pair of characters, as one array; its size is the alphabet's square.

    ``samples`` has value and random. Random strings of one alphabet, such as hexadecimal digits, also stand for random text over all characters:
    the random model is mixed half and half with an even distribution.
    """
    n = len(ALPHABET)
    pairs = samples.select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}

    def model(random: bool) -> list[float]:
        """Probabilities of the next character; one rarely seen before falls back on its overall share."""
        table = [[counts.get((random, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        seen = sum(map(sum, table))
        share = [(sum(row[i] for row in table) + 1) / (seen + n) for i in range(n)]
        return [(row[i] + PRIOR * share[i]) / (sum(row) + PRIOR) for row in table for i in range(n)]

    ratios = [math.log((0.5 * r + 0.5 / n) / o) for r, o in zip(model(True), model(False))]
    return F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")


def randomness(value: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio per character pair: above 0, the string looks random."""
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    n = len(ALPHABET)
    steps = F.zip_with(codes, F.slice(codes, 2, 1 << 30), lambda a, b: F.coalesce(F.get(ratios, F.when((a >= 0) & (b >= 0), a * n + b)), F.lit(0.0)))
    return F.aggregate(steps, F.lit(0.0), lambda x, y: x + y) / F.greatest(F.length(value) - 1, F.lit(1))


def secrets(documents: DataFrame, ratios: Column, margin: float = MARGIN) -> DataFrame:
    """(doc_id, base, spans) per document: spans of the known patterns, and those together with random strings.

    A span is (start, order, kind, end, value) with offsets in code points. A random string
    that overlaps a known span isn't reported again, nor is a part of a longer random string. A NULL or empty text has none; repeated
    rows each get a row; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    candidates = F.array_distinct(F.concat(*[found(text, pattern, "random") for pattern in CANDIDATES]))
    known = documents.select("doc_id", known_secrets(text).alias("base"), candidates.alias("candidates"))
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    fresh = F.filter("candidates", lambda c: (randomness(c["value"], ratios) > margin) & ~F.exists("base", lambda b: overlap(b, c)))
    scored = known.select("doc_id", "base", fresh.alias("fresh"))
    widest = F.filter("fresh", lambda c: ~F.exists("fresh", lambda w: overlap(w, c) & (F.length(w["value"]) > F.length(c["value"]))))
    return scored.select("doc_id", "base", F.array_sort(F.concat("base", widest)).alias("spans"))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
