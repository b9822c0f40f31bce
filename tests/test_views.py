"""KPI views show the tables of the latest refresh."""

from datetime import datetime

from spokes.jobs.layers import raw_tables
from spokes.plans import batch
from spokes.plans.warehouse import Warehouse

from conftest import rows_of_spark


def test_a_repeated_refresh_changes_nothing(spark, sf):
    wh = Warehouse.fresh(spark, "repeat")
    raw = raw_tables(spark, sf)
    first = rows_of_spark(batch.refresh(raw, wh, datetime(2026, 3, 1)).dim_users)
    again = batch.refresh(raw, wh, datetime(2026, 3, 1))
    assert rows_of_spark(again.dim_users) == first
    assert wh.read_appended("audit", batch.AUDIT_TABLE).count() == 1
