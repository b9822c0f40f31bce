"""Rentals that ran at the same time on one bike or one rider account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.parse import epoch_seconds

BUCKETS = tuple(3600 * 16**i for i in range(8))  # from an hour to longer than all years that a time can have


def overlapping_rentals(rentals: DataFrame) -> DataFrame:
    """All pairs of ``rentals`` (rental_id, bike_id, user_id, start_time, end_time) that share a bike or rider and overlap.

    A rental is listed in the time buckets it touches, of the smallest size that it fits into, which are one or two.
    Another one that starts while it runs starts in one of them. So every pair meets once, however long a
    rental is, and a busy bike or rider is spread over its buckets.
    """
    start, end = epoch_seconds("start_time"), epoch_seconds("end_time")
    times = rentals.where("rental_id IS NOT NULL AND end_time > start_time").select("rental_id", "bike_id", "user_id", start.alias("start"), end.alias("end"))
    kinds = F.array(F.struct(F.lit("BIKE").alias("shared"), F.col("bike_id").alias("shared_id")), F.struct(F.lit("RIDER").alias("shared"), F.col("user_id").alias("shared_id")))
    size = F.coalesce(*[F.when(F.col("end") - F.col("start") <= s, F.lit(s)) for s in BUCKETS])
    spans = times.select("rental_id", "start", "end", size.alias("size"), F.inline(kinds)).where("shared_id <> ''").checkpoint()
    sizes = [r[0] for r in spans.select("size").distinct().collect()]  # at most one per entry of BUCKETS
    if not sizes:
        return spans.selectExpr("shared", "shared_id", "rental_id", "rental_id AS other_rental_id", "start AS overlap_sec")
    bucket = lambda time, size: F.floor(time / size)
    first = spans.withColumn("bucket", F.explode(F.sequence(bucket(F.col("start"), F.col("size")), bucket(F.col("end") - 1, F.col("size")))))
    second = spans.drop("size").withColumn("size", F.explode(F.array(*[F.lit(s) for s in sizes]))).withColumn("bucket", bucket(F.col("start"), F.col("size")))
    keys = ["shared", "shared_id", "size", "bucket"]
    pairs = first.select(*keys, F.struct("start", "rental_id", "end").alias("a")).join(second.select(*keys, F.struct("start", "rental_id", "end").alias("b")), keys)
    return pairs.where("struct(a.start, a.rental_id) < struct(b.start, b.rental_id) AND b.start < a.end").select(
        "shared", "shared_id", F.col("a.rental_id"), F.col("b.rental_id").alias("other_rental_id"), (F.least("a.end", "b.end") - F.col("b.start")).alias("overlap_sec")
    )
