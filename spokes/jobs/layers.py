"""Jobs of the validated layer: each reads the raw tables under ``root`` and returns a DataFrame.

Jobs that own a table write it as a new snapshot in a fresh warehouse under the
cluster's shared folder and return it as read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.geo import EARTH_RADIUS_KM, haversine, parse_gps
from spokes.functions.parse import to_utc_timestamp
from spokes.functions.text import clean_email, clean_phone
from spokes.operators import validate as V
from spokes.operators.dedup import distinct_lines, latest_per_key
from spokes.plans.warehouse import VALIDATED, Warehouse
from spokes.tables import FILE_COL, ROW_COL, RawTables

# The reporting date of the full-history run.
AS_OF = datetime(2026, 3, 1)


def raw_tables(spark: SparkSession, root: str) -> RawTables:
    """The four raw tables under ``root``."""
    return RawTables.read(spark, root)


def validated(spark: SparkSession, root: str, as_of: datetime = AS_OF, rental_extra: tuple[str, ...] = ()) -> V.Validated:
    """All four validated tables over the full raw tables (lazy, not written)."""
    return V.validate_all(raw_tables(spark, root), as_of, rental_extra)


def validate_stations(spark: SparkSession, root: str) -> DataFrame:
    """Validated stations, written as the new validated-stations snapshot."""
    raw = raw_tables(spark, root)
    out = V.validate_stations(raw.stations, AS_OF)
    return Warehouse.fresh(spark, "validate_stations").replace(out, VALIDATED, "stations_valid")


def validate_bikes(spark: SparkSession, root: str) -> DataFrame:
    """Validated bikes with condition flags, written as the new validated-bikes snapshot."""
    raw = raw_tables(spark, root)
    out = V.validate_bikes(raw.bikes, AS_OF)
    return Warehouse.fresh(spark, "validate_bikes").replace(out, VALIDATED, "bikes_valid")


def validate_users(spark: SparkSession, root: str) -> DataFrame:
    """Validated riders with age and segment flags, written as the new validated-riders snapshot."""
    raw = raw_tables(spark, root)
    out = V.validate_users(raw.users, AS_OF)
    stored = Warehouse.fresh(spark, "validate_users").replace(out, VALIDATED, "users_valid")
    return stored.select(*V.USER_COLUMNS_OUT)


def validate_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Dimensions are validated and written first; rentals are checked against the written tables."""
    raw = raw_tables(spark, root)
    wh = Warehouse.fresh(spark, "validate_rentals")
    stations = wh.replace(V.validate_stations(raw.stations, AS_OF), VALIDATED, "stations_valid")
    bikes = wh.replace(V.validate_bikes(raw.bikes, AS_OF), VALIDATED, "bikes_valid")
    users = wh.replace(V.validate_users(raw.users, AS_OF), VALIDATED, "users_valid")
    rentals = V.validate_rentals(raw.rentals, users, bikes, stations, AS_OF)
    return wh.replace(rentals, VALIDATED, "rentals_valid")


def latest_per_key_rentals(spark: SparkSession, root: str) -> DataFrame:
    """The latest raw row of every rental id, all raw columns unchanged."""
    raw = raw_tables(spark, root)
    return latest_per_key(raw.rentals, ["rental_id"])


def orphan_rentals(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated rentals the reference check drops, with the first reference that failed."""
    v = validated(spark, root)
    raw = raw_tables(spark, root)
    return V.orphan_rentals(raw.rentals, v.users, v.bikes, v.stations)


def utc_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Start and end times of every landed rental line, parsed to UTC."""
    lines = distinct_lines(raw_tables(spark, root).rentals)
    return lines.select(
        FILE_COL,
        ROW_COL,
        to_utc_timestamp("start_time").alias("start_time_utc"),
        to_utc_timestamp("end_time").alias("end_time_utc"),
    )


def gps_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle kilometres between each validated rental's start and end GPS points."""
    rentals = validated(spark, root).rentals
    return rentals.select(
        "rental_id",
        haversine(parse_gps("start_gps"), parse_gps("end_gps"), EARTH_RADIUS_KM).alias("gps_km"),
    )


def clean_email_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw e-mail, its cleaned form and how many raw rows carry it."""
    users = raw_tables(spark, root).users
    return users.groupBy(F.col("email").alias("raw_email")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_email", clean_email("raw_email").alias("email"), "rows"
    )


def clean_phone_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw phone, its cleaned form and how many raw rows carry it."""
    users = raw_tables(spark, root).users
    return users.groupBy(F.col("phone").alias("raw_phone")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_phone", clean_phone("raw_phone").alias("phone"), "rows"
    )


def standardize_category(spark: SparkSession, root: str) -> DataFrame:
    """Every raw categorical value of five columns with its standard code and row count."""
    raw = raw_tables(spark, root)
    profiles = [
        ("station_status", raw.stations, "status", V.station_status_code),
        ("bike_type", raw.bikes, "bike_type", V.bike_type_code),
        ("bike_status", raw.bikes, "status", V.bike_status_code),
        ("gender", raw.users, "gender", V.gender_code),
        ("kyc_status", raw.users, "kyc_status", V.kyc_code),
    ]
    parts = [
        df.groupBy(F.col(col).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("column"), "raw_value", code("raw_value").alias("code"), "rows")
        for name, df, col, code in profiles
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
