"""Written tables and fixed-size lookup structures that the text operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.session import new_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: it cuts lineage, survives lost executors and has a known size.

    Shuffle files of the write are removed when it ends, as nothing reads them again. Else they would
    fill the disks over a job of many steps.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; a text of plain ASCII takes the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def membership_bits(ids: DataFrame, column: str, log2_bits: int = 25) -> np.ndarray:
    """A bitmap of ``2**log2_bits`` bits with the bit of every value set: its size never grows with the data.

    Used before a join to leave out rows that have no partner; a shared bit only lets a
    row through that the join then drops. ``may_contain`` reads it.
    """
    bit = F.col(column).bitwiseAND((1 << log2_bits) - 1)
    found = (
        ids.select(F.shiftright(bit, 5).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(31).cast("int")).alias("bits"))
        .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    out = np.zeros(1 << (log2_bits - 5), np.uint32)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return out


def may_contain(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For int64 or uint64 ``values``: whether each one's bit is set."""
    bit = values.astype(np.int64, copy=False) & (len(bits) * 32 - 1)
    return (bits[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1


