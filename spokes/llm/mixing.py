"""Mixes sources to target weights by replicating documents: each gets a Poisson number of copies.

The Poisson distribution is inverted at a number drawn from a hash of the seed and the
document, so the same input gives the same copies whatever the partitioning or retries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.shared import written

SEED = 17
COPIES_AT_ONCE = 1024
STEP_RATE = 8.0


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) from a hash of ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / float(1 << 53)


def _poisson_below(rate: Column, uniform: Column) -> Column:
    """The smallest count whose cumulative probability exceeds ``uniform``; ``rate`` is at most STEP_RATE.

    Forty terms cover every number a 53-bit fraction can hold at such a rate.
    """

    def term(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        return F.struct(p.alias("p"), (state["total"] + p).alias("total"), (state["count"] + (uniform > state["total"]).cast("long")).alias("count"))

    p = F.exp(-rate)
    start = F.struct(p.alias("p"), p.alias("total"), F.lit(0).cast("long").alias("count"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(40)), start, term, lambda s: s["count"])


def poisson_count(rate: Column, *key: Column, seed: int = SEED) -> Column:
    """A Poisson draw with mean ``rate`` for ``key``; a large rate is a sum of draws of smaller ones."""
    parts = F.greatest(F.ceil(rate / STEP_RATE), F.lit(1))
    drawn = F.transform(F.sequence(F.lit(1).cast("long"), parts), lambda i: _poisson_below(rate / parts, _uniform(F.lit(seed), i, *key)))
    return F.aggregate(drawn, F.lit(0).cast("long"), lambda a, b: a + b)


def source_rates(documents: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """(source, documents, target, rate): how often a document of each source repeats on average.

    ``weights`` gives each source's share of the mix; they need not add up to one, and a source
    that isn't named gets none. Without weights every source gets the same share. The mix has
    ``size`` times as many documents as the input.
    """
    counts = documents.groupBy("source").agg(F.count("*").alias("documents"))
    if weights is None:
        weighed = counts.withColumn("weight", F.lit(1.0))
    else:
        table = counts.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double") if weights else None
        weighed = counts.join(table, "source", "left").fillna(0.0, ["weight"]) if table else counts.withColumn("weight", F.lit(0.0))
    weighed = written(weighed, "rates")
    total = weighed.agg(F.sum("weight").alias("weight"), F.sum("documents").alias("documents")).first()
    if not total["weight"]:
        return weighed.select("source", "documents", F.lit(0.0).alias("target"), F.lit(0.0).alias("rate"))
    target = F.col("weight") / total["weight"]
    return written(weighed.select("source", "documents", target.alias("target"), (target * float(math.ceil(total["documents"] * size)) / F.col("documents")).alias("rate")), "rates")


def mixed(documents: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = SEED) -> DataFrame:
    """``documents`` with each row repeated to meet its source's target, in a global random order.

    Columns stay as they are, with ``copy_number`` (from 1) added. A NULL source is a source of
    its own. Rows that repeat an id and text draw the same count. An empty table stays empty.
    The rates are a written table of one row per source, so the planner knows its size: it is
    broadcast only when small, and otherwise the join splits a source that holds many rows.
    """
    rates = source_rates(documents, weights, size).select(F.col("source").alias("__source"), F.col("rate").alias("__rate"))
    held = documents.join(rates, documents["source"].eqNullSafe(rates["__source"]), "left")
    copies = poisson_count(F.coalesce("__rate", F.lit(0.0)), F.col("doc_id"), F.xxhash64(documents["text"]), seed=seed)
    columns = [documents[c] for c in documents.columns if c != "copy_number"]
    names = [c for c in documents.columns if c != "copy_number"]
    counted = held.select(*columns, copies.alias("__copies")).where("__copies > 0")
    # In two steps, so that a row with very many copies makes no long array.
    parts = counted.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "__copies", F.lit(COPIES_AT_ONCE).cast("long"))).alias("__first"))
    repeated = parts.select(*names, F.explode(F.sequence("__first", F.least("__copies", F.col("__first") + COPIES_AT_ONCE - 1))).alias("copy_number"))
    return repeated.orderBy(F.xxhash64(F.lit(seed), "copy_number", "doc_id"), "doc_id", "copy_number")
