"""Physical plans stay scalable: no all-pairs joins, no Python rows, pruned scans, partial dedup limits."""

import pytest

from spokes.jobs import curated, layers, reports
from spokes.plans.warehouse import Warehouse

JOBS = [
    layers.validate_rentals, layers.orphan_rentals, layers.gps_distance, curated.upsert_rentals,
    curated.table_changes, curated.scd2_users, reports.kpi_revenue_by_channel, reports.kpi_rider_engagement,
    reports.kpi_station_availability, reports.kpi_engagement_trend, reports.kpi_channel_share, reports.anomaly_catalog,
    reports.repeated_short_trips, reports.device_reuse, reports.daily_revenue_by_zone, reports.top_routes,
    reports.hourly_demand, reports.rider_summary, reports.rider_cohort_retention, reports.rider_city_at_trip,
    reports.revenue_by_rider_segment, reports.approx_duration_quantiles, reports.duplicate_report, reports.batch_audit,
    reports.row_access_by_zone, reports.unexplained_bike_moves, reports.opening_stock, reports.restated_revenue,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_all_pairs_join_or_python_rows(spark, sf, job):
    plan = plan_of(job(spark, sf))
    assert not [k for k in FORBIDDEN if k in plan]


def test_exceptions_read_the_rentals_once(spark, sf, monkeypatch):
    plans = []
    monkeypatch.setattr(Warehouse, "append", lambda self, df, *a, **k: plans.append(plan_of(df)))
    monkeypatch.setattr(Warehouse, "read_appended", lambda *a: None)
    reports.dq_exceptions(spark, sf)
    assert len([line for line in plans[0].splitlines() if "FileScan" in line and "rental_id" in line]) == 1


def test_dedup_limits_before_the_shuffle(spark, sf):
    plan = plan_of(layers.latest_per_key_rentals(spark, sf))
    assert plan.count("WindowGroupLimit") == 2


def test_revenue_scan_reads_only_needed_columns(spark, sf):
    plan = plan_of(reports.kpi_revenue_by_channel(spark, sf))
    rental_scans = [line for line in plan.splitlines() if "FileScan" in line and "rental_id" in line]
    assert rental_scans
    for unused in ("plan_type", "device_info", "start_gps", "is_flagged"):
        assert all(unused not in line for line in rental_scans)


@pytest.mark.parametrize("job", [reports.top_routes, reports.hourly_demand, reports.approx_duration_quantiles, reports.station_demand_forecast])
def test_busy_station_is_spread_before_it_is_aggregated(spark, sf, job):
    """Without broadcasts, rows joined by station are shuffled again, by rider, before the aggregation."""
    keep = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job(spark, sf)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", keep)
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert "user_id" in joins[0] and "start_station_id" in joins[-1]
