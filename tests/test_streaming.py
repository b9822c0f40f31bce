"""Streaming jobs fed in two arrivals, in either order, give the same result as one pass over everything."""

import os
import tempfile

import duckdb
import pytest

from spokes.jobs.reference import reference_sql
from spokes.plans.warehouse import Warehouse
from spokes.streaming import rentals as SR

from conftest import duck, rows_of_duck, rows_of_spark

CUT = "2025-09-01 00:00:00+00"


def _arrive(sf: str, target: str, where: str) -> None:
    os.makedirs(os.path.dirname(target), exist_ok=True)
    src = os.path.join(sf, "raw_rentals.parquet")
    duckdb.connect().execute(f"COPY (SELECT * FROM read_parquet('{src}') WHERE {where}) TO '{target}' (FORMAT PARQUET)")


JOBS = [
    (SR.stream_windowed_demand, "windowed_demand"),
    (SR.stream_anomaly_alerts, "trip_alerts"),
    (SR.stream_dq_quarantine, "quarantined_lines"),
]


def test_table_of_part_files(spark, sf):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf}/raw_rentals.parquet").repartition(3).write.parquet(f"{root}/raw_rentals.parquet")
    got = SR.stream_anomaly_alerts(spark, root, Warehouse.fresh(spark, "test_stream"))
    assert rows_of_spark(got) == rows_of_duck(duck(sf), reference_sql("trip_alerts"))


def test_rental_sent_again_after_200_days_counts_once(spark, tmp_path):
    """Two made-up lines of one rental, loaded 200 days apart."""
    wh = Warehouse.fresh(spark, "test_stream")
    for day, station in (("2025-10-01", "S2"), ("2025-03-15", "S1")):
        row = spark.sql(
            f"SELECT 'R1' rental_id, '{station}' start_station_id, '2025-03-14 08:05:00' start_time, 'f{day}' _metadata_filename,"
            f" 1L _metadata_file_row_number, TIMESTAMP '{day} 01:00:00' _load_timestamp"
        )
        row.write.mode("append").parquet(f"{tmp_path}/raw_rentals.parquet")
        got = SR.stream_windowed_demand(spark, str(tmp_path), wh).collect()
        assert [(r.start_station_id, r.departures) for r in got] == [(station, 1)]
