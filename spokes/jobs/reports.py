"""Report jobs: KPIs, anomaly rules, operational analytics and load profiling.

Reports over "the curated fact" use the fact a full refresh into an empty warehouse
produces, built lazily so Catalyst can prune columns and push filters down to the
raw scans.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokes.jobs.layers import AS_OF, raw_tables, validated
from spokes.operators import analytics as A
from spokes.operators import anomalies as R
from spokes.operators import kpis as K
from spokes.operators import profiling as P
from spokes.operators import validate as V
from spokes.operators.accounts import account_keys, linked_accounts
from spokes.operators.governance import dq_exceptions as dq_exception_rows, row_access_by_zone as zone_policy
from spokes.operators.movements import opening_stock_targets, unexplained_moves
from spokes.operators.restatement import revenue_restatement
from spokes.plans.batch import curated_fact
from spokes.plans.incremental import rental_versions
from spokes.plans.warehouse import AUDIT, Warehouse
from spokes.tables import ENTITIES, read_table

YEAR_START = date(2025, 3, 1)
YEAR_END = date(2026, 3, 1)


def _fact(spark: SparkSession, root: str) -> tuple[V.Validated, DataFrame]:
    """Validated tables and the curated fact a full refresh would produce, both lazy."""
    v = validated(spark, root)
    return v, curated_fact(v.rentals, AS_OF)


# KPIs -------------------------------------------------------------------------------------


def kpi_anomaly_score(spark: SparkSession, root: str) -> DataFrame:
    """Share of validated rentals that are ultra-short or unrealistically fast."""
    return K.anomaly_score(validated(spark, root).rentals)


def kpi_anomaly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly score per calendar month of trip start."""
    return K.anomaly_trend(validated(spark, root).rentals)


def kpi_avg_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and mean price per channel over validated rentals, invalid ones included."""
    return K.avg_revenue(validated(spark, root).rentals)


def kpi_channel_share(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's share of validated rentals."""
    return K.channel_share(validated(spark, root).rentals)


def kpi_revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and total price per channel over VALID fact rows."""
    return K.revenue_by_channel(_fact(spark, root)[1])


def kpi_rider_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Riders active in the last 30 days over all valid riders."""
    v, fact = _fact(spark, root)
    return K.rider_engagement(fact, v.users, AS_OF)


def kpi_fleet_health(spark: SparkSession, root: str) -> DataFrame:
    """Share of valid bikes passing every health check."""
    return K.fleet_health(V.validate_bikes(raw_tables(spark, root).bikes, AS_OF), AS_OF)


def kpi_fleet_components(spark: SparkSession, root: str) -> DataFrame:
    """Valid bikes passing each health check separately."""
    return K.fleet_components(V.validate_bikes(raw_tables(spark, root).bikes, AS_OF), AS_OF)


def kpi_station_availability(spark: SparkSession, root: str) -> DataFrame:
    """Estimated share of the year each valid station had a bike and a free dock."""
    v, fact = _fact(spark, root)
    # Several parts of the figure read the fact; written once, it is not validated anew for each.
    moves = fact.select("dq_status", "start_station_id", "start_time", "end_station_id", "end_time").checkpoint()
    return K.station_availability(v.stations, moves, YEAR_START, YEAR_END)


def kpi_engagement_trend(spark: SparkSession, root: str) -> DataFrame:
    """Active and dormant riders at each monthly reporting date."""
    v, fact = _fact(spark, root)
    return K.engagement_trend(fact, v.users, date(2025, 4, 1), date(2026, 3, 1))


# Anomaly rules ------------------------------------------------------------------------------


def repeated_short_trips(spark: SparkSession, root: str) -> DataFrame:
    """Short trips that are at least the rider's second within 24 hours."""
    return R.repeated_short_trips(validated(spark, root).rentals)


def gps_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rentals whose start or end GPS lies more than 500 m from its station."""
    v = validated(spark, root)
    return R.gps_mismatch(v.rentals, v.stations)


def outside_geofence(spark: SparkSession, root: str) -> DataFrame:
    """Rentals starting more than 200 m from the start station."""
    v = validated(spark, root)
    return R.outside_geofence(v.rentals, v.stations)


def unrealistic_trip(spark: SparkSession, root: str) -> DataFrame:
    """Rentals with an implausible speed or distance."""
    return R.unrealistic_trip(validated(spark, root).rentals)


def zero_battery_start(spark: SparkSession, root: str) -> DataFrame:
    """E-bike rentals whose bike's latest battery reading is zero."""
    v = validated(spark, root)
    return R.zero_battery_start(v.rentals, v.bikes)


def device_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Devices used by three or more rider accounts."""
    return R.device_reuse(validated(spark, root).rentals)


def anomaly_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per rental and anomaly rule it meets, with the rule's severity."""
    v = validated(spark, root)
    return R.anomaly_catalog(v.rentals, v.stations, v.bikes)


# Operational analytics ----------------------------------------------------------------------


def daily_revenue_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and revenue per day and start-station zone."""
    v, fact = _fact(spark, root)
    return A.daily_revenue_by_zone(fact, v.stations)


def station_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day, for rebalancing."""
    return A.station_flow_daily(_fact(spark, root)[1])


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most used start-to-end station routes."""
    return A.top_routes(_fact(spark, root)[1])


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Departures per start station and hour of day."""
    return A.hourly_demand(_fact(spark, root)[1])


def rider_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per valid rider: trips, spend, first and last trip, stations used."""
    v, fact = _fact(spark, root)
    return A.rider_summary(fact, v.users)


def rider_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Riders per first-trip month and their activity in later months."""
    return A.rider_cohort_retention(_fact(spark, root)[1])


def bike_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per valid bike: trips, kilometres, ride hours and share of the year in use."""
    v, fact = _fact(spark, root)
    return A.bike_utilization(fact, v.bikes, YEAR_START, YEAR_END)


def bike_maintenance_queue(spark: SparkSession, root: str) -> DataFrame:
    """Valid bikes needing attention, with the issues found."""
    return A.bike_maintenance_queue(V.validate_bikes(raw_tables(spark, root).bikes, AS_OF))


def revenue_by_rider_segment(spark: SparkSession, root: str) -> DataFrame:
    """Rentals, riders and revenue by rider segment."""
    v, fact = _fact(spark, root)
    return A.revenue_by_rider_segment(fact, v.users)


def rider_city_at_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each rental's rider city as known when the trip started."""
    return A.rider_city_at_trip(validated(spark, root).rentals, raw_tables(spark, root).users)


def approx_daily_riders(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct riders per day of trip start."""
    return A.approx_daily_riders(validated(spark, root).rentals)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip duration per start station."""
    return A.approx_duration_quantiles(validated(spark, root).rentals)


# Fleet movements, books and accounts --------------------------------------------------------


def _latest_rentals(spark: SparkSession, root: str) -> DataFrame:
    """The latest line of every rental, typed; none is left out."""
    return V.typed_rentals(raw_tables(spark, root).rentals)


def unexplained_bike_moves(spark: SparkSession, root: str) -> DataFrame:
    """Moves of bikes between stations that no rental explains."""
    return unexplained_moves(_latest_rentals(spark, root))


def opening_stock(spark: SparkSession, root: str) -> DataFrame:
    """Range of opening bike stock per station and day that keeps a bike and a free dock available."""
    return opening_stock_targets(_latest_rentals(spark, root), V.validate_stations(raw_tables(spark, root).stations, AS_OF))


def restated_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per ride month as each monthly close saw it, and its change since the close before."""
    rentals = raw_tables(spark, root).rentals
    return revenue_restatement(rental_versions(rentals), rentals)


def linked_rider_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of rider accounts tied together by a shared e-mail, phone or handset."""
    raw = raw_tables(spark, root)
    return linked_accounts(account_keys(V.validate_users(raw.users, AS_OF), raw.rentals))


# Governance views ---------------------------------------------------------------------------


def row_access_by_zone(spark: SparkSession, root: str, role: str = "OPS_WEST") -> DataFrame:
    """Valid stations in zones granted to the caller's role."""
    stations = V.validate_stations(raw_tables(spark, root).stations, AS_OF)
    grants = read_table(spark, root, "zone_grants")
    return zone_policy(stations, grants, role).select("station_id", "station_name", "city_zone")


def dq_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Every data-quality exception, appended to the audit trail and returned as stored."""
    v = validated(spark, root)
    checked = V.check_references(V.typed_rentals(raw_tables(spark, root).rentals), v.users, v.bikes, v.stations)
    rows = dq_exception_rows(v.stations, v.bikes, v.users, V.with_trip_metrics(checked, AS_OF))
    wh = Warehouse.fresh(spark, "dq_exceptions")
    wh.append(rows, AUDIT, "dq_exceptions", part="full-run")
    return wh.read_appended(AUDIT, "dq_exceptions")


# Load profiling -----------------------------------------------------------------------------


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Per entity: raw rows, replays, re-sent keys and NULL keys."""
    raw = raw_tables(spark, root)
    parts = [P.duplicate_report(raw.by_name(e.name), e) for e in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_status(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines loaded, replayed rows, last line and load time."""
    raw = raw_tables(spark, root)
    parts = [P.load_status(raw.by_name(e.name), e.name) for e in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch audit rows of the rentals loads, appended to the audit trail and returned as stored."""
    rows = P.batch_audit(raw_tables(spark, root).rentals)
    wh = Warehouse.fresh(spark, "batch_audit")
    wh.append(rows, AUDIT, "batch_audit", part="rentals")
    return wh.read_appended(AUDIT, "batch_audit")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late-arriving rentals per load batch."""
    return P.late_arrival_report(raw_tables(spark, root).rentals)


def rental_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Rentals re-sent with a different price or duration, first and latest values."""
    return P.rental_corrections(raw_tables(spark, root).rentals)


def mask_rentals(spark: SparkSession, root: str, role: str = "ANALYST") -> DataFrame:
    """Validated rentals with GPS masked for non-administrator roles."""
    from spokes.jobs.curated import mask_rental_gps

    return mask_rental_gps(validated(spark, root).rentals, role)


# Streaming over the raw rentals table ---------------------------------------------------------


def stream_dq_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unusable rental lines routed to a quarantine table as they stream in."""
    from spokes.streaming import rentals as SR

    return SR.stream_dq_quarantine(spark, root, Warehouse.fresh(spark, "stream_dq_quarantine"))


def stream_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per incoming rental line and trip rule it breaks."""
    from spokes.streaming import rentals as SR

    return SR.stream_anomaly_alerts(spark, root, Warehouse.fresh(spark, "stream_anomaly_alerts"))


def stream_windowed_demand(spark: SparkSession, root: str) -> DataFrame:
    """Departures per start station in 15-minute windows, from the rental stream."""
    from spokes.streaming import rentals as SR

    return SR.stream_windowed_demand(spark, root, Warehouse.fresh(spark, "stream_windowed_demand"))


# Learned reports --------------------------------------------------------------------------------


def flagged_trip_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Review-flag probability for trips from 2025-12-01, learned from earlier trips."""
    from spokes.operators.learning import flagged_trip_classifier as classify

    rentals = validated(spark, root, rental_extra=("is_flagged", "plan_type")).rentals
    return classify(rentals, date(2025, 12, 1))


def station_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily departures per station for February 2026, forecast from earlier history."""
    from spokes.operators.learning import station_demand_forecast as forecast

    fact = _fact(spark, root)[1]
    return forecast(fact.filter(fact.dq_status == "VALID"), date(2026, 2, 1), date(2026, 2, 28))
