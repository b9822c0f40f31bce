"""Merges rental lines into the rental fact as they arrive, on a timer.

What a rental's lines add up to does not depend on how they are grouped: the first line gives its
identity, the last one its measures, and any line can flag it. So each batch is added up by
itself, compared with the fact, and only rentals that it changes are merged into their months. Lines may
come in any order; a replayed line changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokes.operators import merge as M
from spokes.operators import validate as V
from spokes.operators.governance import audit_row
from spokes.plans.monthly import MONTH, MonthlyTable, month_of
from spokes.plans.warehouse import AUDIT, CURATED, Warehouse
from spokes.streaming.rentals import raw_rental_stream
from spokes.tables import FILE_COL, LOADED_COL, ROW_COL

MEASURES = M.FACT_UPDATE_COLUMNS
IDENTITY = tuple(c for c in M.FACT_COLUMNS if c not in (*MEASURES, "rental_id", "ingestion_ts", "is_flagged"))
COLUMNS = tuple(c for c in M.FACT_COLUMNS if c != "ingestion_ts")
_LINE = "struct<loaded: timestamp, file: string, row: bigint>"
_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in M.FACT_SCHEMA if f.name != "ingestion_ts") + f", first_line {_LINE}, last_line {_LINE}"


def rental_fact(wh: Warehouse) -> MonthlyTable:
    """The merged fact; ``first_line`` and ``last_line`` tell which lines a row's values come from."""
    return MonthlyTable(wh, CURATED, "rentals_by_month", _SCHEMA)


def accepted_lines(lines: DataFrame, dimensions: V.Validated, as_of: datetime) -> DataFrame:
    """Lines with an id whose rider, bike and start station are valid, each as a fact row of its own."""
    typed = V.type_rental_lines(lines.where("rental_id IS NOT NULL"), extra=(FILE_COL, ROW_COL))
    kept = V.with_trip_metrics(V.kept_by_references(typed, dimensions.users, dimensions.bikes, dimensions.stations), as_of)
    line = F.struct(F.col(LOADED_COL).alias("loaded"), F.col(FILE_COL).alias("file"), F.col(ROW_COL).alias("row"))
    flagged = M.anomaly_flag(F.col("duration_sec"), F.col("speed_kmh"), F.col("distance_km"))
    return kept.select("rental_id", *IDENTITY, *MEASURES, flagged.alias("is_flagged"), line.alias("first_line"), line.alias("last_line"))


def added_up(rows: DataFrame) -> DataFrame:
    """One row per rental: identity of the first line, measures of the last, flagged if any row is."""
    merged = rows.groupBy("rental_id").agg(
        F.min_by(F.struct(*IDENTITY, "first_line"), "first_line").alias("a"), F.max_by(F.struct(*MEASURES, "last_line"), "last_line").alias("b"), F.bool_or("is_flagged").alias("is_flagged")
    )
    return merged.select("rental_id", "a.*", "b.*", "is_flagged", month_of("a.start_time").alias(MONTH)).select(*COLUMNS, "first_line", "last_line", MONTH)


def merge_lines(lines: DataFrame, version: int, wh: Warehouse, dimensions: V.Validated, as_of: datetime) -> None:
    """Merge a batch of lines into the fact and log its row count; repeating a ``version`` starts from the state before it.

    To find the rentals it already has, a merge reads their ids and line marks; whole rows are read and
    written only in months that change.
    """
    fact = rental_fact(wh)
    new = added_up(accepted_lines(lines, dimensions, as_of)).checkpoint()
    stored = fact.read(before=version).select("rental_id", *[F.col(c).alias(f"stored_{c}") for c in ("first_line", "last_line", "is_flagged", MONTH)])
    earlier = F.col("stored_first_line").isNull() | (F.col("first_line") < F.col("stored_first_line"))
    changes = new.join(stored, "rental_id", "left").where(earlier | (F.col("last_line") > F.col("stored_last_line")) | (F.col("is_flagged") & ~F.col("stored_is_flagged")))
    changes = changes.withColumn("moves_to", F.when(earlier, F.col(MONTH))).checkpoint()
    months = [r[0] for r in changes.select(F.explode(F.array_compact(F.array("stored_month", "moves_to")))).distinct().collect()]
    rows = fact.replace_months(added_up(fact.read(months, before=version).unionByName(changes.select(new.columns))), months, version)
    wh.append(audit_row(wh.spark, "RENTALS_BY_MONTH", as_of, rows), AUDIT, "merge_log", part=f"{version:08d}")


def start_rental_merge(
    spark: SparkSession, root: str, wh: Warehouse, dimensions: Callable[[], V.Validated], as_of: Callable[[], datetime],
    processing_time: str | None = "5 minutes", max_files: int | None = None,
) -> StreamingQuery:
    """Start merging the lines of the raw rentals table under ``root``, which may still be missing.

    Runs every ``processing_time``, or once over all that waits if that is None, in batches of ``max_files`` files if set. Each
    batch asks ``dimensions`` for the validated riders, bikes and stations. A stopped merge goes on where it was.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_lines(batch, batch_id + 1, wh, dimensions(), as_of())

    timer = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    stream = raw_rental_stream(spark, root, max_files=max_files)
    return stream.writeStream.option("checkpointLocation", f"{wh.root}/_checkpoints/rentals_by_month").foreachBatch(merge).trigger(**timer).start()
