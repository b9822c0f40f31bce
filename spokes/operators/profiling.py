"""Load profiling over raw tables: replays, re-sends, per-file state, per-batch audit and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.parse import to_double, to_rounded_long, to_utc_timestamp, utc_wall
from spokes.operators.dedup import distinct_lines
from spokes.tables import FILE_COL, LOADED_COL, ROW_COL, Entity


def duplicate_report(raw: DataFrame, entity: Entity) -> DataFrame:
    """Raw rows, landed lines, replays, distinct and re-sent keys and NULL-key lines of one entity.

    Three chained aggregates (per line, per key, overall), each combining map-side.
    """
    key = entity.key
    per_line = raw.groupBy(FILE_COL, ROW_COL, key).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_line.groupBy(key).agg(F.count(F.lit(1)).alias("lines"), F.sum("copies").alias("rows"))
    totals = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        F.count_if(F.col(key).isNotNull()).alias("distinct_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("lines") > 1)).alias("resent_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("lines"))), F.lit(0)).cast("bigint").alias("null_key_lines"),
    )
    return totals.select(
        F.lit(entity.name).alias("entity"),
        "raw_rows",
        "distinct_lines",
        (F.col("raw_rows") - F.col("distinct_lines")).alias("replayed_rows"),
        "distinct_keys",
        "resent_keys",
        "null_key_lines",
    )


def load_status(raw: DataFrame, entity_name: str) -> DataFrame:
    """Per landed file: distinct lines loaded, replayed rows, last line number and load time."""
    return raw.groupBy(F.col(FILE_COL).alias("file_name")).agg(
        F.count_distinct(ROW_COL).alias("rows_loaded"),
        F.count(F.lit(1)).alias("_rows"),
        F.max(ROW_COL).alias("last_row"),
        F.max(LOADED_COL).alias("loaded_at"),
    ).select(
        F.lit(entity_name).alias("entity"), "file_name", "rows_loaded",
        (F.col("_rows") - F.col("rows_loaded")).alias("replayed_rows"), "last_row", "loaded_at",
    )


def rental_line_failures():
    """Validity test of a rental line as the validator parses it: end before start or a negative measure."""
    start, end = to_utc_timestamp("start_time"), to_utc_timestamp("end_time")
    return (
        F.coalesce(end < start, F.lit(False))
        | F.coalesce(to_rounded_long("duration_sec") < 0, F.lit(False))
        | F.coalesce(to_double("distance_km") < 0, F.lit(False))
    )


def batch_audit(raw_rentals: DataFrame) -> DataFrame:
    """Per load batch of rentals: rows received, landed lines, distinct rentals and lines failing validity.

    ``runtime_ms`` is filled by jobs that time each batch as they run it; a report
    computed afterwards over all batches leaves it NULL.
    """
    per_line = raw_rentals.groupBy(LOADED_COL, FILE_COL, ROW_COL).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("rental_id").alias("rental_id"),
        F.first(rental_line_failures()).alias("_bad"),
    )
    return per_line.groupBy(F.col(LOADED_COL).alias("load_time")).agg(
        F.sum("copies").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct("rental_id").alias("distinct_rentals"),
        F.count_if(F.col("_bad")).alias("dq_failures"),
    ).withColumn("runtime_ms", F.lit(None).cast("bigint"))


def late_arrival_report(raw_rentals: DataFrame) -> DataFrame:
    """Per load batch: lines with a start time, those that started more than a day before the load date, and the worst delay.

    A day's trips land the next day, so a one-day difference is on time. A load without late lines has a
    delay of 0, and one without any start time has zeros.
    """
    lag_days = F.datediff(F.to_date(utc_wall(LOADED_COL)), F.to_date(to_utc_timestamp("start_time")))
    lines = distinct_lines(raw_rentals).select(F.col(LOADED_COL).alias("load_time"), lag_days.alias("lag"))
    return lines.groupBy("load_time").agg(
        F.count("lag").alias("lines"), F.count_if(F.col("lag") > 1).alias("late_lines"), F.coalesce(F.max(F.when(F.col("lag") > 1, F.col("lag"))), F.lit(0)).cast("int").alias("max_lateness_days")
    )


def rental_corrections(raw_rentals: DataFrame) -> DataFrame:
    """Rentals re-sent with a different price or duration text, with first and latest values.

    Lines are dealt by rental before anything is grouped, so that no task sorts all that it read.
    """
    lines = raw_rentals.filter(F.col("rental_id").isNotNull()).repartition("rental_id").dropDuplicates(["rental_id", FILE_COL, ROW_COL])
    order = F.struct(F.col(LOADED_COL), F.col(FILE_COL), F.col(ROW_COL))
    values = F.struct(order.alias("o"), F.col("price").alias("price"), F.col("duration_sec").alias("duration"))
    texts = F.struct(F.coalesce(F.col("price"), F.lit("\u0000null")), F.coalesce(F.col("duration_sec"), F.lit("\u0000null")))
    per = lines.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("versions"),
        (F.min(texts) != F.max(texts)).alias("_differ"),
        F.min(values).alias("_first"),
        F.max(values).alias("_last"),
    )
    return per.filter("_differ").select(
        "rental_id", "versions",
        F.col("_first.price").alias("first_price"), F.col("_last.price").alias("latest_price"),
        F.col("_first.duration").alias("first_duration"), F.col("_last.duration").alias("latest_duration"),
    )
