"""Where bikes stand between rentals: moves that no rental explains, and the opening stock a day needs.

Both read the latest line of every rental, invalid ones included, since such a trip moves its bike too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.operators.quality import VALID


def unexplained_moves(rentals: DataFrame) -> DataFrame:
    """Rentals whose bike next starts at another station than where it was left, such as after rebalancing.

    Rentals of a bike follow each other by start time, then rental id. ``overlaps`` marks pairs
    where the next rental starts before the first one ends.
    """
    by_bike = Window.partitionBy("bike_id").orderBy("start_time", "rental_id")
    following = F.lead(F.struct("rental_id", "start_station_id", "start_time")).over(by_bike)
    trips = rentals.where("rental_id IS NOT NULL AND bike_id IS NOT NULL AND start_time IS NOT NULL").withColumn("following", following)
    return trips.where("end_station_id <> following.start_station_id").select(
        "rental_id", F.col("following.rental_id").alias("next_rental_id"), "bike_id",
        F.col("end_station_id").alias("from_station_id"), F.col("following.start_station_id").alias("to_station_id"),
        F.col("end_time").alias("left_at"), F.col("following.start_time").alias("found_at"),
        F.coalesce(F.col("following.start_time") < F.col("end_time"), F.lit(False)).alias("overlaps"),
    )


def opening_stock_targets(rentals: DataFrame, stations_valid: DataFrame) -> DataFrame:
    """Per VALID station and UTC day with moves: the opening stocks that leave a bike and a free dock all day.

    Moves of one instant count net, and are summed before the shuffle, so a busy station sends
    at most one row per task and second.
    """
    stations = stations_valid.where(F.col("dq_status") == VALID).select("station_id", "capacity")
    known = rentals.where("rental_id IS NOT NULL")
    moves = known.select(F.col("start_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(-1).alias("change")).union(
        known.select("end_station_id", "end_time", F.lit(1))
    )
    net = moves.where("station_id IS NOT NULL AND at IS NOT NULL").groupBy("station_id", "at").agg(F.sum("change").alias("change"))
    day = net.withColumn("ride_date", F.to_date("at"))
    since_opening = Window.partitionBy("station_id", "ride_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    extremes = day.withColumn("stock", F.sum("change").over(since_opening)).groupBy("station_id", "ride_date").agg(
        F.least(F.min("stock"), F.lit(0)).cast("long").alias("lowest_change"), F.greatest(F.max("stock"), F.lit(0)).cast("long").alias("highest_change")
    )
    bounds = extremes.join(stations, "station_id").withColumns({
        "min_opening": (1 - F.col("lowest_change")).cast("long"),
        "max_opening": (F.col("capacity") - 1 - F.col("highest_change")).cast("long"),
    })
    return bounds.select("station_id", "ride_date", "lowest_change", "highest_change", "min_opening", "max_opening", (F.col("min_opening") <= F.col("max_opening")).alias("feasible"))
