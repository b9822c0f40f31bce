"""Learned reports: a classifier for the source's review flag and a station demand forecast.

Both train and score with Spark: features are built with DataFrame expressions and the
classifier is a Spark ML logistic regression fitted by distributed gradient steps, so
training data never passes through the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.parse import date_literal, ntz_literal

_NUMERIC = (
    "duration", "distance", "speed", "price", "hour", "log_duration",
    "very_short", "very_long", "very_fast", "very_far",
)


def trip_features(rentals: DataFrame) -> DataFrame:
    """Model inputs from a validated rental: measures, start hour, channel and plan; missing values as -1."""
    dur = F.col("duration_sec").cast("double")
    return rentals.select(
        "*",
        F.coalesce(dur, F.lit(-1.0)).alias("duration"),
        F.coalesce(F.col("distance_km"), F.lit(-1.0)).alias("distance"),
        F.coalesce(F.col("speed_kmh"), F.lit(-1.0)).alias("speed"),
        F.coalesce(F.col("price"), F.lit(-1.0)).alias("price_f"),
        F.coalesce(F.hour("start_time").cast("double"), F.lit(-1.0)).alias("hour"),
        F.when(dur > 0, F.log1p(dur)).otherwise(F.lit(-1.0)).alias("log_duration"),
        # Threshold indicators of the trip measures, so shallow trees separate the review rules directly.
        F.coalesce((dur < 60).cast("double"), F.lit(0.0)).alias("very_short"),
        F.coalesce((dur >= 72000).cast("double"), F.lit(0.0)).alias("very_long"),
        F.coalesce((F.col("speed_kmh") > 80).cast("double"), F.lit(0.0)).alias("very_fast"),
        F.coalesce((F.col("distance_km") > 100).cast("double"), F.lit(0.0)).alias("very_far"),
        F.coalesce(F.lower(F.trim(F.col("channel"))), F.lit("none")).alias("channel_f"),
        F.coalesce(F.col("plan_type"), F.lit("none")).alias("plan_f"),
    ).drop("price").withColumnRenamed("price_f", "price")


def flagged_trip_classifier(rentals: DataFrame, split: date, max_iter: int = 50, reg: float = 0.001) -> DataFrame:
    """Learn the review flag on trips started before ``split`` and score trips from ``split`` on.

    ``rentals`` are validated rentals carrying the latest raw line's ``is_flagged`` and
    ``plan_type``; only rows whose flag is exactly 'True' or 'False' are used. Returns
    one row per scored rental with ``flag_probability`` in [0, 1].
    """
    labelled = trip_features(
        rentals.filter(F.col("is_flagged").isin("True", "False") & F.col("start_time").isNotNull())
    ).withColumn("label", (F.col("is_flagged") == "True").cast("double")).checkpoint()
    cut = ntz_literal(split)
    train = labelled.filter(F.col("start_time") < cut)
    score = labelled.filter(F.col("start_time") >= cut)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="channel_f", outputCol="channel_i", handleInvalid="keep"),
        StringIndexer(inputCol="plan_f", outputCol="plan_i", handleInvalid="keep"),
        VectorAssembler(inputCols=[*_NUMERIC, "channel_i", "plan_i"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=reg),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("rental_id", vector_to_array("probability")[1].alias("flag_probability"))


def daily_departures(valid_fact: DataFrame) -> DataFrame:
    """Departures per start station and UTC day."""
    return (
        valid_fact.filter(F.col("start_station_id").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("start_station_id", F.to_date("start_time").alias("ride_date"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def station_demand_forecast(valid_fact: DataFrame, first: date, last: date, history_days: int = 56) -> DataFrame:
    """Forecast daily departures per station for ``first..last`` from days before ``first``.

    The level is the station's mean over the last ``history_days`` days (zero days
    included), scaled by the day-of-week profile of the whole network over all history.
    The point forecast is the median of a Poisson count with that mean, which minimises
    the expected absolute error. Stations with departures before ``first`` are forecast.
    """
    daily = daily_departures(valid_fact)
    hist = daily.filter(F.col("ride_date") < date_literal(first))
    recent_from = date_literal(first - timedelta(days=history_days))
    level = hist.groupBy("start_station_id").agg(
        (F.sum(F.when(F.col("ride_date") >= recent_from, F.col("departures")).otherwise(F.lit(0))) / F.lit(float(history_days))).alias("level")
    )
    # Network day-of-week profile: mean departures on each weekday over the mean day, from history.
    per_day = hist.groupBy("ride_date").agg(F.sum("departures").alias("n"))
    dow = per_day.groupBy(F.dayofweek("ride_date").alias("dow")).agg(F.avg("n").alias("dow_mean"))
    overall = F.avg("dow_mean").over(Window.partitionBy())
    profile = dow.select("dow", (F.col("dow_mean") / overall).alias("factor"))
    days = level.select(
        "start_station_id", "level",
        F.explode(F.sequence(date_literal(first), date_literal(last))).alias("ride_date"),
    ).withColumn("dow", F.dayofweek("ride_date"))
    rate = F.col("level") * F.coalesce(F.col("factor"), F.lit(1.0))
    # Median of a Poisson variable with mean rate (close approximation): floor(rate + 1/3 - 0.02 / rate).
    median = F.when(rate > 0, F.greatest(F.floor(rate + F.lit(1.0 / 3) - F.lit(0.02) / rate), F.lit(0.0))).otherwise(F.lit(0.0))
    return days.join(profile, "dow", "left").select(
        "start_station_id", "ride_date", median.cast("double").alias("predicted_departures")
    )
