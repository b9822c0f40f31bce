"""Operational reports over the curated rental fact and the validated dimensions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.numeric import pct_half_up, ratio_half_up, sum_money
from spokes.functions.parse import epoch_seconds, utc_wall
from spokes.operators.quality import VALID
from spokes.tables import FILE_COL, LOADED_COL, ROW_COL


def _valid(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("dq_status") == VALID)


def daily_revenue_by_zone(fact: DataFrame, stations_valid: DataFrame) -> DataFrame:
    """Rentals and revenue per UTC day of start and city zone of the start station."""
    zones = stations_valid.select(F.col("station_id").alias("start_station_id"), "city_zone")
    return (
        _valid(fact).join(zones, "start_station_id")
        .groupBy(F.to_date("start_time").alias("ride_date"), "city_zone")
        .agg(F.count(F.lit(1)).alias("rentals"), F.coalesce(sum_money("price"), F.lit(0.0)).alias("revenue"))
    )


def station_flow_daily(fact: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and UTC day, for rebalancing."""
    v = _valid(fact)
    moves = v.select(
        F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("ride_date"),
        F.lit(1).alias("dep"), F.lit(0).alias("arr"),
    ).unionByName(
        v.select(
            F.col("end_station_id").alias("station_id"), F.to_date("end_time").alias("ride_date"),
            F.lit(0).alias("dep"), F.lit(1).alias("arr"),
        )
    )
    return (
        moves.filter(F.col("station_id").isNotNull() & F.col("ride_date").isNotNull())
        .groupBy("station_id", "ride_date")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )


def top_routes(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used start-to-end routes; ties by start then end station id."""
    routes = (
        _valid(fact).filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("duration_sec").alias("avg_duration_sec"))
    )
    # A global top-k: Spark keeps a k-row heap per task and merges them, never sorting all routes.
    top = routes.orderBy(F.col("trips").desc(), "start_station_id", "end_station_id").limit(k)
    w = Window.orderBy(F.col("trips").desc(), "start_station_id", "end_station_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "start_station_id", "end_station_id", "trips", "avg_duration_sec"
    )


def hourly_demand(fact: DataFrame) -> DataFrame:
    """Departures per start station and UTC hour, with the hour's share of the station's departures."""
    per = (
        _valid(fact).filter(F.col("start_time").isNotNull())
        .groupBy("start_station_id", F.hour("start_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    total = F.sum("departures").over(Window.partitionBy("start_station_id"))
    return per.select("start_station_id", "hour", "departures", pct_half_up(F.col("departures"), total).alias("share_of_station_pct"))


def rider_summary(fact: DataFrame, users_valid: DataFrame) -> DataFrame:
    """Per VALID rider: trips, spend, first and last trip and distinct start stations."""
    per = _valid(fact).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("trips"),
        sum_money("price").alias("total_spend"),
        F.min("start_time").alias("first_trip"),
        F.max("start_time").alias("last_trip"),
        F.count_distinct("start_station_id").alias("stations"),
    )
    riders = users_valid.filter(F.col("dq_status") == VALID).select("user_id")
    return riders.join(per, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.col("total_spend"), F.lit(0.0)).alias("total_spend"),
        "first_trip",
        "last_trip",
        F.coalesce(F.col("stations"), F.lit(0)).cast("bigint").alias("stations"),
    )


def rider_cohort_retention(fact: DataFrame) -> DataFrame:
    """Riders per first-trip month cohort and their activity in each later month."""
    trips = _valid(fact).filter(F.col("user_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "user_id", F.trunc(F.to_date("start_time"), "month").alias("month")
    )
    active_months = trips.distinct()
    cohorts = active_months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active_months.join(cohorts, "user_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_riders"))
    )
    return activity.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_riders", "cohort_size")


def bike_utilization(fact: DataFrame, bikes_valid: DataFrame, start: date, end: date) -> DataFrame:
    """Per VALID bike: trips, kilometres, ride hours and share of ``[start, end)`` spent riding."""
    seconds = int((datetime.combine(end, datetime.min.time()) - datetime.combine(start, datetime.min.time())).total_seconds())
    positive = F.when(F.col("duration_sec") > 0, F.col("duration_sec"))
    per = _valid(fact).groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance_km").alias("total_km"),
        F.sum(positive).alias("ride_s"),
    )
    bikes = bikes_valid.filter(F.col("dq_status") == VALID).select("bike_id")
    ride_s = F.coalesce(F.col("ride_s"), F.lit(0))
    return bikes.join(per, "bike_id", "left").select(
        "bike_id",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce(F.col("total_km"), F.lit(0.0)).alias("total_km"),
        (ride_s / F.lit(3600.0)).alias("ride_hours"),
        ratio_half_up(ride_s, F.lit(seconds)).alias("utilization_pct"),
    )


FLAG_COLUMNS = ("low_battery_flag", "high_usage_flag", "service_overdue_flag", "firmware_issue_flag")


def bike_maintenance_queue(bikes_valid: DataFrame) -> DataFrame:
    """VALID bikes with at least one condition flag, and how many issues they have."""
    count = sum((F.col(c) for c in FLAG_COLUMNS[1:]), F.col(FLAG_COLUMNS[0])).cast("int")
    return (
        bikes_valid.filter(F.col("dq_status") == VALID)
        .select("bike_id", *FLAG_COLUMNS, count.alias("issue_count"))
        .filter(F.col("issue_count") > 0)
    )


def revenue_by_rider_segment(fact: DataFrame, users_valid: DataFrame) -> DataFrame:
    """Rentals, riders and revenue by rider segment: student, corporate, both or neither."""
    seg = (
        F.when((F.col("student_flag") == 1) & (F.col("corporate_user_flag") == 1), F.lit("BOTH"))
        .when(F.col("student_flag") == 1, F.lit("STUDENT"))
        .when(F.col("corporate_user_flag") == 1, F.lit("CORPORATE"))
        .otherwise(F.lit("NONE"))
    )
    riders = users_valid.select("user_id", seg.alias("segment"))
    return (
        _valid(fact).join(riders, "user_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("rentals"),
            F.count_distinct("user_id").alias("riders"),
            F.coalesce(sum_money("price"), F.lit(0.0)).alias("revenue"),
        )
    )


def approx_daily_riders(rentals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct riders per UTC day of trip start (HyperLogLog++, mergeable partials)."""
    return (
        rentals.filter(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy(F.to_date("start_time").alias("ride_date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("riders"))
    )


def approx_duration_quantiles(rentals: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive trip durations per start station.

    ``percentile_approx`` merges per-task quantile sketches, so a hot station costs one
    sketch per task rather than a shuffle of its rows into one sort.
    """
    q = F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy)
    per = rentals.filter(F.col("duration_sec") > 0).groupBy("start_station_id").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("q")
    )
    return per.select(
        "start_station_id", "trips",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"),
    )


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_order: tuple[str, ...],
    payload: str,
    bucket: str = "month",
) -> DataFrame:
    """For each left row, ``payload`` of the latest right row with the same key and time <= the left time.

    Right rows are ordered by ``right_time`` then ``right_order``. Both sides are split by
    (key, time bucket): inside a bucket a running last-value finds the match; a left row
    with no match inside its bucket takes the latest right row of any earlier bucket,
    found over the small per-(key, bucket) summary. A key with many rows spreads over
    its buckets instead of one task. Adds the column ``payload`` to ``left``.
    """
    lt, rt = F.col(left_time), F.col(right_time)
    l = left.withColumn("_b", F.trunc(F.to_date(lt), bucket)).withColumn("_t", lt).withColumn("_side", F.lit(1))
    r = right.select(
        F.col(key), rt.alias("_t"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)],
        F.col(payload).alias("_payload"),
    ).withColumn("_b", F.trunc(F.to_date("_t"), bucket))
    rstruct = F.struct(F.col("_t"), *[F.col(f"_o{i}") for i in range(len(right_order))], F.col("_payload"))
    r = r.select(key, "_b", "_t", rstruct.alias("_r"), F.lit(0).alias("_side"))

    # Inside a bucket: right rows sort before left rows at equal times, so "<=" holds.
    cols = [c for c in left.columns]
    lu = l.select(*cols, "_b", "_t", "_side", F.lit(None).cast(r.schema["_r"].dataType).alias("_r"))
    ru = r.select(*[F.lit(None).cast(left.schema[c].dataType).alias(c) if c != key else F.col(key) for c in cols], "_b", "_t", "_side", "_r")
    w = Window.partitionBy(key, "_b").orderBy("_t", "_side", "_r").rowsBetween(Window.unboundedPreceding, 0)
    inside = lu.unionByName(ru).withColumn("_in", F.last("_r", ignorenulls=True).over(w)).filter(F.col("_side") == 1)

    # Carry-in from earlier buckets over one row per (key, bucket).
    last_per_bucket = r.groupBy(key, "_b").agg(F.max("_r").alias("_last"))
    buckets = l.select(key, "_b").distinct().unionByName(last_per_bucket.select(key, "_b")).distinct()
    prior = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.join(last_per_bucket, [key, "_b"], "left").withColumn("_carry", F.max("_last").over(prior))
    out = inside.join(carry.select(key, "_b", "_carry"), [key, "_b"], "left")
    return out.select(*cols, F.coalesce(F.col("_in"), F.col("_carry"))["_payload"].alias(payload))


def rider_city_at_trip(rentals: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Each rental's rider city as known when the trip started, from rider lines loaded by then."""
    trips = rentals.filter(F.col("user_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "rental_id", "user_id", "start_time"
    )
    lines = raw_users.filter(F.col("user_id").isNotNull()).select(
        "user_id", utc_wall(LOADED_COL).alias("_loaded"), FILE_COL, ROW_COL, "city"
    )
    out = asof_latest(trips, lines, "user_id", "start_time", "_loaded", (FILE_COL, ROW_COL), "city")
    return out.withColumnRenamed("city", "city_at_trip")
