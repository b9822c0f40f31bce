"""Rentals re-sent with other values, over lines made up for this test."""

from datetime import datetime

from spokes.operators.profiling import rental_corrections
from spokes.tables import FILE_COL, LOADED_COL, ROW_COL


def test_corrections_take_one_shuffle(spark):
    at = lambda day: datetime(2025, 3, day)
    rows = [
        ("R1", "1.0", "60", "f1", 1, at(1)), ("R1", "1.0", "60", "f1", 1, at(1)), ("R1", None, "60", "f2", 1, at(2)),
        ("R2", "2.0", None, "f1", 2, at(1)), ("R2", "2.0", None, "f2", 2, at(2)), (None, "1", "1", "f1", 3, at(1)), (None, "2", "1", "f1", 4, at(1)),
    ]
    lines = spark.createDataFrame(rows, f"rental_id string, price string, duration_sec string, {FILE_COL} string, {ROW_COL} long, {LOADED_COL} timestamp")
    found = rental_corrections(lines)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [("R1", 2, "1.0", None, "60", "60")]
