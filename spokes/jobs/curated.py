"""Jobs of the curated layer: batch refresh, fact merges, rider history, dimensions and governance views.

Two-run jobs replay the history in two loads: the first sees only rows landed before
2025-09-01 and runs as of that day, the second sees everything and runs as of
2026-03-01. Each run writes its snapshots to the same fresh warehouse.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.jobs.layers import AS_OF, raw_tables
from spokes.operators import merge as M
from spokes.operators import validate as V
from spokes.operators.governance import mask_columns, row_access as row_policy
from spokes.plans import batch
from spokes.plans.incremental import fold_user_history
from spokes.plans.views import DASHBOARD_VIEWS
from spokes.plans.warehouse import AUDIT, CURATED, VALIDATED, Warehouse

FIRST_RUN_AS_OF = datetime(2025, 9, 1)
FIRST_RUN_CUTOFF_UTC = "2025-09-01 00:00:00+00:00"


def _first_run_raw(spark: SparkSession, root: str):
    """Raw tables as the first run sees them: rows loaded before its run date."""
    return raw_tables(spark, root).loaded_before(F.lit(FIRST_RUN_CUTOFF_UTC).cast("timestamp"))


def _validated_runs(spark: SparkSession, root: str, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Validated rentals of the first and second run, each written as its own snapshot."""
    v1 = V.validate_all(_first_run_raw(spark, root), FIRST_RUN_AS_OF)
    r1 = wh.replace(v1.rentals, VALIDATED, "rentals_valid", 1)
    v2 = V.validate_all(raw_tables(spark, root), AS_OF)
    r2 = wh.replace(v2.rentals, VALIDATED, "rentals_valid", 2)
    return r1, r2


def _upserted_fact(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """The fact after merging the first and then the second run's validated rentals."""
    r1, r2 = _validated_runs(spark, root, wh)
    f1 = wh.replace(M.upsert_fact(None, r1, FIRST_RUN_AS_OF), CURATED, "rentals_final", 1)
    return wh.replace(M.upsert_fact(f1, r2, AS_OF), CURATED, "rentals_final", 2)


def upsert_rentals(spark: SparkSession, root: str) -> DataFrame:
    """The rental fact after merging the first and then the second run's validated rentals."""
    return _upserted_fact(spark, root, Warehouse.fresh(spark, "upsert_rentals"))


def apply_anomaly_rules(spark: SparkSession, root: str) -> DataFrame:
    """The merged fact rewritten with anomaly flags set."""
    wh = Warehouse.fresh(spark, "apply_anomaly_rules")
    fact = _upserted_fact(spark, root, wh)
    flagged = wh.replace(M.apply_anomaly_rules(fact), CURATED, "rentals_final", 3)
    return flagged.select("rental_id", "duration_sec", "distance_km", "speed_kmh", "is_flagged")


def table_changes(spark: SparkSession, root: str) -> DataFrame:
    """Inserts, updates and deletes of validated rentals between the two runs."""
    wh = Warehouse.fresh(spark, "table_changes")
    r1, r2 = _validated_runs(spark, root, wh)
    return M.table_changes(r1, r2, "rental_id").select("rental_id", "change_type", "price")


def incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The first run's fact with the change rows between the runs merged in."""
    wh = Warehouse.fresh(spark, "incremental_upsert")
    r1, r2 = _validated_runs(spark, root, wh)
    f1 = wh.replace(M.upsert_fact(None, r1, FIRST_RUN_AS_OF), CURATED, "rentals_final", 1)
    changes = wh.replace(M.table_changes(r1, r2, "rental_id"), VALIDATED, "rentals_changes", 2)
    return wh.replace(M.apply_changes(f1, changes, AS_OF), CURATED, "rentals_final", 2)


def _rider_history(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """Rider history after the first and second run."""
    u1 = V.validate_users(_first_run_raw(spark, root).users, FIRST_RUN_AS_OF)
    d1 = wh.replace(M.scd2_users(None, u1, FIRST_RUN_AS_OF), CURATED, "dim_users", 1)
    u2 = V.validate_users(raw_tables(spark, root).users, AS_OF)
    return wh.replace(M.scd2_users(d1, u2, AS_OF), CURATED, "dim_users", 2)


def scd2_users(spark: SparkSession, root: str) -> DataFrame:
    """Rider history after the two runs."""
    return _rider_history(spark, root, Warehouse.fresh(spark, "scd2_users"))


def mask_email(spark: SparkSession, root: str, role: str = "ANALYST") -> DataFrame:
    """Rider history with e-mail masked for every role but the administrator."""
    return mask_columns(_rider_history(spark, root, Warehouse.fresh(spark, "mask_email")), role, ["email"])


def row_access(spark: SparkSession, root: str, role: str = "Emberford") -> DataFrame:
    """Rider history rows whose city equals the caller's role."""
    return row_policy(_rider_history(spark, root, Warehouse.fresh(spark, "row_access")), role, "city")


def batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full run into an empty warehouse; returns the curated rental fact."""
    result = batch.refresh(raw_tables(spark, root), Warehouse.fresh(spark, "batch_refresh"), AS_OF)
    return result.fact


def audit_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The audit log after a full batch run: one row with the fact's row count."""
    wh = Warehouse.fresh(spark, "audit_row_count")
    batch.refresh(raw_tables(spark, root), wh, AS_OF)
    return wh.read_appended(AUDIT, batch.AUDIT_TABLE)


def dim_bikes(spark: SparkSession, root: str) -> DataFrame:
    """Current-state bike dimension upserted from VALID bikes."""
    wh = Warehouse.fresh(spark, "dim_bikes")
    bikes = V.validate_bikes(raw_tables(spark, root).bikes, AS_OF)
    return wh.replace(M.upsert_current(wh.read(CURATED, "dim_bikes"), M.bike_dimension_rows(bikes), "bike_id"), CURATED, "dim_bikes")


def dim_stations(spark: SparkSession, root: str) -> DataFrame:
    """Current-state station dimension upserted from VALID stations."""
    wh = Warehouse.fresh(spark, "dim_stations")
    stations = V.validate_stations(raw_tables(spark, root).stations, AS_OF)
    return wh.replace(
        M.upsert_current(wh.read(CURATED, "dim_stations"), M.station_dimension_rows(stations), "station_id"),
        CURATED, "dim_stations",
    )


def mask_pii(spark: SparkSession, root: str, role: str = "ANALYST") -> DataFrame:
    """Validated riders with contact data masked for non-administrator roles."""
    users = V.validate_users(raw_tables(spark, root).users, AS_OF)
    masked = mask_columns(users, role, ["email", "phone", "address"])
    return masked.select("user_id", "email", "phone", "address", "city", "corporate_user_flag", "student_flag")


def mask_rental_gps(rentals: DataFrame, role: str) -> DataFrame:
    """Validated rentals with trip GPS masked for non-administrator roles."""
    return mask_columns(rentals, role, ["start_gps", "end_gps"])


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The fact after every load batch: pending batches caught up in one fold, the last one run as a scheduled step."""
    from spokes.plans.incremental import refresh_incrementally

    return refresh_incrementally(
        spark, raw_tables(spark, root), Warehouse.fresh(spark, "incremental_refresh"), scheduled_tail=1
    )


def rider_history_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Rider history with one run per load batch, dated by the batch; all batches are folded in one pass."""
    history = fold_user_history(raw_tables(spark, root))
    return Warehouse.fresh(spark, "rider_history").replace(history, CURATED, "dim_users")


def _measures(spark: SparkSession, view: str, as_of: datetime) -> DataFrame:
    """A KPI view's figures as one row per measure."""
    shown = spark.table(view)
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in shown.columns if c != "channel"]
    channel = F.col("channel") if "channel" in shown.columns else F.lit(None).cast("string")
    return shown.select(F.lit(as_of.date()).alias("run_date"), F.lit(view).alias("view_name"), channel.alias("channel"), F.inline(F.array(*values)))


def kpi_views(spark: SparkSession, root: str) -> DataFrame:
    """What the five dashboard views show after each of the two runs."""
    wh = Warehouse.fresh(spark, "kpi_views")
    shown = []
    for raw, as_of in ((_first_run_raw(spark, root), FIRST_RUN_AS_OF), (raw_tables(spark, root), AS_OF)):
        batch.refresh(raw, wh, as_of)
        shown += [_measures(spark, view, as_of) for view in DASHBOARD_VIEWS]
    return reduce(DataFrame.unionByName, shown)


def stream_merge_rentals(spark: SparkSession, root: str) -> DataFrame:
    """The rental fact after merging the streamed rental lines month by month; ends when all lines are merged."""
    from spokes.streaming.merging import COLUMNS, rental_fact, start_rental_merge

    wh, raw = Warehouse.fresh(spark, "stream_merge_rentals"), raw_tables(spark, root)
    stored = {
        "stations": wh.replace(V.validate_stations(raw.stations, AS_OF), VALIDATED, "stations_valid"),
        "bikes": wh.replace(V.validate_bikes(raw.bikes, AS_OF), VALIDATED, "bikes_valid"),
        "users": wh.replace(V.validate_users(raw.users, AS_OF), VALIDATED, "users_valid"),
    }
    merge = start_rental_merge(spark, root, wh, lambda: V.Validated(**stored, rentals=None), lambda: AS_OF, processing_time=None)
    merge.awaitTermination()
    return rental_fact(wh).read().select(*COLUMNS)


def held_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Rentals held back for a missing rider, bike or station, and when each was released into the fact."""
    from spokes.plans import propagation

    wh = Warehouse.fresh(spark, "held_rentals")
    states = propagation.refresh_changed(raw_tables(spark, root), wh)
    return wh.replace(propagation.held_rentals(states.read()), CURATED, "rentals_held")
