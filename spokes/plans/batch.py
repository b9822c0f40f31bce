"""Full batch refresh: raw tables to validated tables, rental fact, dimensions and audit row."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from spokes.operators import merge as M
from spokes.operators import validate as V
from spokes.operators.governance import audit_row_count
from spokes.plans.views import register_views
from spokes.plans.warehouse import AUDIT, CURATED, VALIDATED, Warehouse, version_of
from spokes.tables import RawTables

FACT_TABLE = "rentals_final"
AUDIT_TABLE = "audit_log"


@dataclass
class RefreshResult:
    validated: V.Validated
    fact: DataFrame
    dim_users: DataFrame
    dim_bikes: DataFrame
    dim_stations: DataFrame
    audit: DataFrame


def validate_and_store(raw: RawTables, wh: Warehouse, as_of: datetime, version=None) -> V.Validated:
    """Replace the four validated tables, dimensions first so rentals check against stored rows."""
    stations = wh.replace(V.validate_stations(raw.stations, as_of), VALIDATED, "stations_valid", version)
    bikes = wh.replace(V.validate_bikes(raw.bikes, as_of), VALIDATED, "bikes_valid", version)
    users = wh.replace(V.validate_users(raw.users, as_of), VALIDATED, "users_valid", version)
    rentals = wh.replace(
        V.validate_rentals(raw.rentals, users, bikes, stations, as_of), VALIDATED, "rentals_valid", version
    )
    return V.Validated(stations, bikes, users, rentals)


def refresh(raw: RawTables, wh: Warehouse, as_of: datetime) -> RefreshResult:
    """One batch run at ``as_of`` over ``raw``, merging into what ``wh`` held before it; the KPI views then show its tables.

    A repeated run starts from the same state and replaces only its own snapshots.
    """
    version = version_of(as_of)
    v = validate_and_store(raw, wh, as_of, version)
    fact = M.apply_anomaly_rules(M.upsert_fact(wh.read_before(CURATED, FACT_TABLE, version), v.rentals, as_of))
    fact = wh.replace(fact, CURATED, FACT_TABLE, version)
    dim_users = wh.replace(M.scd2_users(wh.read_before(CURATED, "dim_users", version), v.users, as_of), CURATED, "dim_users", version)
    dim_bikes = wh.replace(
        M.upsert_current(wh.read_before(CURATED, "dim_bikes", version), M.bike_dimension_rows(v.bikes), "bike_id"),
        CURATED, "dim_bikes", version,
    )
    dim_stations = wh.replace(
        M.upsert_current(wh.read_before(CURATED, "dim_stations", version), M.station_dimension_rows(v.stations), "station_id"),
        CURATED, "dim_stations", version,
    )
    audit = audit_row_count(fact, "RENTALS_FINAL", as_of)
    wh.append(audit, AUDIT, AUDIT_TABLE, part=f"fact-{version}")
    register_views(wh, as_of)
    return RefreshResult(v, fact, dim_users, dim_bikes, dim_stations, audit)


def curated_fact(validated_rentals: DataFrame, as_of: datetime) -> DataFrame:
    """The fact a refresh into an empty warehouse produces, without writing it.

    Reports over the curated fact use this lazy form so Catalyst can prune and push
    filters through validation instead of reading a stored snapshot.
    """
    return M.apply_anomaly_rules(M.upsert_fact(None, validated_rentals, as_of))
