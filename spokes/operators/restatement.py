"""How late and corrected rentals change revenue that was reported before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.numeric import money
from spokes.functions.parse import utc_wall
from spokes.operators.quality import VALID
from spokes.tables import LOADED_COL


def close_after(instant: Column) -> Column:
    """The first monthly close after ``instant``: closes are at 00:00 UTC on the 2nd."""
    wall = utc_wall(instant)
    this_month = F.date_add(F.trunc(F.to_date(wall), "month"), 1)
    return F.when(wall < this_month.cast("timestamp_ntz"), this_month).otherwise(F.add_months(this_month, 1))


def revenue_restatement(versions: DataFrame, loads: DataFrame) -> DataFrame:
    """Rentals and revenue per ride month as each monthly close saw them, and the change since the close before.

    ``versions`` holds every rental's successive lines with the microseconds ``s`` to ``e`` in
    which each is the latest; ``loads`` has the load times. A version enters the books at the
    first close after ``s`` and leaves them at the first after ``e``. Only these two entries
    are kept, summed per month and close, and a running total over the few closes gives the books.
    """
    counted = versions.where((F.col("dq_status") == VALID) & F.col("start_time").isNotNull()).select(
        F.trunc(F.to_date("start_time"), "month").alias("ride_month"), "s", "e", F.coalesce(money("price"), F.lit(0)).alias("amount")
    )
    entries = counted.select("ride_month", F.explode(F.array(
        F.struct(F.col("s").alias("t"), F.lit(1).alias("sign")), F.struct(F.col("e").alias("t"), F.lit(-1).alias("sign"))
    )).alias("entry"), "amount").where(F.col("entry.t") < 1 << 61)  # the latest version never leaves
    booked = entries.groupBy("ride_month", close_after(F.timestamp_micros("entry.t")).alias("close_date")).agg(
        F.sum("entry.sign").alias("rentals"), F.sum(F.col("entry.sign") * F.col("amount")).alias("amount")
    )
    last_load = loads.agg(F.max(LOADED_COL)).first()[0]
    last_close = close_after(F.lit(last_load).cast("timestamp"))
    grid = booked.groupBy("ride_month").agg(F.min("close_date").alias("first_close")).select(
        "ride_month", F.explode(F.sequence("first_close", last_close, F.expr("INTERVAL 1 MONTH"))).alias("close_date")
    )
    running = Window.partitionBy("ride_month").orderBy("close_date")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(running.rowsBetween(Window.unboundedPreceding, 0))
    books = grid.join(booked, ["ride_month", "close_date"], "left").select("close_date", "ride_month", total("rentals").alias("rentals"), total("amount").alias("amount"))
    shown = books.where((F.col("rentals") > 0) & (F.col("ride_month") < F.trunc("close_date", "month"))).withColumn("revenue", F.round("amount", 2))
    before = F.lag(F.struct("close_date", "revenue")).over(running)
    change = F.when(F.col("before.close_date") == F.add_months("close_date", -1), F.col("revenue") - F.col("before.revenue"))
    return shown.withColumn("before", before).select("close_date", "ride_month", F.col("rentals").cast("long").alias("rentals"), F.col("revenue").cast("double").alias("revenue"), change.cast("double").alias("change"))
