"""The streamed merge: any grouping and order of lines, stops and replays give the fact of one run, and untouched months stay."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from spokes.jobs.layers import AS_OF, raw_tables
from spokes.operators import validate as V
from spokes.plans.warehouse import CURATED, Warehouse
from spokes.streaming import merging


def _dimensions(spark, sf):
    v = V.validate_all(raw_tables(spark, sf), AS_OF)
    return V.Validated(*(df.checkpoint() for df in (v.stations, v.bikes, v.users)), rentals=None)


def _files(wh):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{wh.path(CURATED, 'rentals_by_month').removeprefix('file:')}/**/*.parquet", recursive=True)}


def test_a_merge_leaves_other_months_alone(spark, sf):
    raw, dimensions = raw_tables(spark, sf).rentals, _dimensions(spark, sf)
    wh = Warehouse.fresh(spark, "test_merge")
    merging.merge_lines(raw, 1, wh, dimensions, AS_OF)
    before, rows = _files(wh), merging.rental_fact(wh).read()
    merging.merge_lines(raw.where("_load_timestamp < '2025-06-01'"), 2, wh, dimensions, AS_OF)
    assert _files(wh) == before  # known lines change nothing
    one = rows.where("month = '2025-07'").orderBy("rental_id").first()
    correction = raw.where(F.col("rental_id") == one["rental_id"]).limit(1).withColumn("price", F.lit("99.5")).withColumn("_load_timestamp", F.lit("2026-02-28 12:00:00").cast("timestamp"))
    for _ in range(2):  # a repeated merge starts from the state before it
        merging.merge_lines(correction, 3, wh, dimensions, AS_OF)
        now = _files(wh)
        assert {p: t for p, t in now.items() if p in before} == before
        assert all("v=00000003/month=2025-07" in p for p in now.keys() - before.keys())
        changed = merging.rental_fact(wh).read()
        assert changed.count() == rows.count()
        assert [r["rental_id"] for r in changed.select("rental_id", "price").exceptAll(rows.select("rental_id", "price")).collect()] == [one["rental_id"]]
