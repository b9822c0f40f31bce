"""Streaming jobs over the raw rentals table as it grows: quarantine, trip alerts and windowed demand.

Loads may arrive in any order and any time later, so nothing is dropped for its age. Replays
of a landed line repeat its file, line number and load time exactly: a batch is compared with
earlier output of the same load dates only, which is a pruned read of a partitioned table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.parse import epoch_seconds, to_double, to_rounded_long, to_utc_timestamp, utc_wall
from spokes.operators.quality import first_failure
from spokes.plans.warehouse import Warehouse
from spokes.tables import FILE_COL, LOADED_COL, RENTALS, ROW_COL

RAW_SCHEMA = RENTALS.text_schema().add(FILE_COL, "string").add(ROW_COL, "long").add(LOADED_COL, "timestamp")


def raw_rental_stream(spark: SparkSession, root: str, table: str = "raw_rentals", max_files: int | None = None) -> DataFrame:
    """The raw rentals table under ``root`` as a stream, ``max_files`` of its files at a time if set.

    A table stored as a folder of part files is streamed from that folder; otherwise every
    file named like the table is read, in subfolders too. Before there is either, the stream waits for a
    file or folder directly under ``root``.
    """
    folder = f"{root.rstrip('/')}/{table}.parquet"
    limit = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    if Warehouse(spark, root).is_folder(folder):
        return spark.readStream.schema(spark.read.parquet(folder).schema).options(**limit).parquet(folder)
    named = {"pathGlobFilter": f"{table}.parquet", "recursiveFileLookup": "true"}
    try:
        schema = spark.read.options(**named).parquet(root).schema
    except AnalysisException:  # nothing has landed
        return spark.readStream.schema(RAW_SCHEMA).options(**limit).parquet(f"{folder}*")
    return spark.readStream.schema(schema).options(**named, **limit).parquet(root)


def quarantine_reason() -> Column:
    """Why a rental line cannot be used, first match; NULL when usable."""
    return first_failure(
        [
            ("MISSING_ID", F.col("rental_id").isNull()),
            ("BAD_START_TIME", to_utc_timestamp("start_time").isNull()),
            ("BAD_DURATION", to_double("duration_sec").isNull()),
            ("BAD_PRICE", to_double("price").isNull()),
        ],
        ok=None,
    )


def quarantine_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unusable lines with the reason, and the columns in ``keep``."""
    return lines.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull()).select(
        FILE_COL, ROW_COL, "rental_id", "reason", *keep
    )


def trip_alerts(
    lines: DataFrame, keep: tuple[str, ...] = (), min_duration: int = 60, max_speed_kmh: float = 80, stationary_after: int = 300
) -> DataFrame:
    """One row per line and trip rule it breaks, with the columns in ``keep``; NULL tests do not fire."""
    dur = to_rounded_long("duration_sec")
    dist = to_double("distance_km")
    rules = F.array(
        F.when(dur < min_duration, F.lit("ULTRA_SHORT")),
        F.when((dur > 0) & (dist / (dur / F.lit(3600.0)) > max_speed_kmh), F.lit("TOO_FAST")),
        F.when((dist == 0) & (dur > stationary_after), F.lit("STATIONARY")),
    )
    return lines.select(
        FILE_COL, ROW_COL, "rental_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"), *keep
    )


def _load_date() -> Column:
    return F.to_date(utc_wall(F.col(LOADED_COL))).alias("load_date")


def _drain(stream: DataFrame, wh: Warehouse, name: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand all waiting rows to ``write`` in micro-batches; a later run goes on from there."""
    q = (
        stream.writeStream.option("checkpointLocation", f"{wh.root}/_checkpoints/{name}")
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def _emit_once(stream: DataFrame, wh: Warehouse, name: str, rows: Callable[..., DataFrame], schema: str) -> DataFrame:
    """Append what ``rows`` makes of each landed (file, line), once however often the line arrives.

    Each batch writes a folder of its own, by load date, and leaves out lines that earlier
    batches wrote for the same dates. A retried batch rewrites its folder.
    """
    base = wh.path("stream", name)
    stored = wh.spark.read.schema(f"{schema}, batch string, load_date date").option("basePath", base)

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"{batch_id:010d}"
        lines = batch.withColumn("load_date", _load_date()).dropDuplicates([FILE_COL, ROW_COL])
        if wh.exists(base):
            dates = [r[0] for r in batch.select(_load_date()).distinct().collect()]
            earlier = stored.parquet(base).filter(F.col("load_date").isin(dates) & (F.col("batch") != part))
            lines = lines.join(earlier.select(FILE_COL, ROW_COL).distinct(), [FILE_COL, ROW_COL], "left_anti")
        found = rows(lines, keep=("load_date",))
        found.repartition("load_date").write.mode("overwrite").partitionBy("load_date").parquet(f"{base}/batch={part}")

    _drain(stream, wh, name, write)
    return stored.parquet(base).drop("batch", "load_date")


def stream_dq_quarantine(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Route unusable rental lines to the quarantine table as they arrive."""
    schema = f"{FILE_COL} string, {ROW_COL} long, rental_id string, reason string"
    return _emit_once(raw_rental_stream(spark, root), wh, "rentals_quarantine", quarantine_lines, schema)


def stream_anomaly_alerts(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Emit an alert per incoming rental line and trip rule it breaks."""
    schema = f"{FILE_COL} string, {ROW_COL} long, rental_id string, rule string"
    return _emit_once(raw_rental_stream(spark, root), wh, "rental_alerts", trip_alerts, schema)


_LINE = ("start_station_id", "start_time", LOADED_COL, FILE_COL, ROW_COL)


def _first_lines(lines: DataFrame) -> DataFrame:
    """Each rental's first-loaded line."""
    first = F.min_by(F.struct(*_LINE), F.struct(LOADED_COL, FILE_COL, ROW_COL)).alias("first")
    return lines.filter(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(first).select("rental_id", "first.*")


def stream_windowed_demand(spark: SparkSession, root: str, wh: Warehouse, minutes: int = 15) -> DataFrame:
    """Departures per start station and aligned window, from each rental's first-loaded line.

    Every batch stores the first line it has of each rental; the earliest of them counts, so a
    rental counts once however late it is sent again and in whatever order loads arrive.
    Rentals with no parsable start time give no departure.
    """
    base = wh.path("stream", "first_lines")
    _drain(
        raw_rental_stream(spark, root), wh, "first_lines",
        lambda batch, batch_id: _first_lines(batch).write.mode("overwrite").parquet(f"{base}/batch={batch_id:010d}"),
    )
    span = minutes * 60
    aligned = F.floor(epoch_seconds("start_ts") / span) * span
    window_start = F.timestamp_add("SECOND", aligned, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (
        _first_lines(spark.read.option("basePath", base).parquet(base))
        .withColumn("start_ts", to_utc_timestamp("start_time")).filter(F.col("start_ts").isNotNull())
        .groupBy("start_station_id", window_start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
