"""Validated layer: type, clean, deduplicate and label each landed entity.

Each validator keeps every key, valid or not, and labels it; consumers decide what
to filter. The latest landed row of a key wins, so a newer invalid row hides an
older valid one. Vocabularies and thresholds are parameters with the project's
defaults.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions.parse import (
    to_boolean_text,
    to_double,
    to_rounded_long,
    to_strict_date,
    to_utc_timestamp,
    ntz_literal,
    date_literal,
)
from spokes.functions.numeric import range_or_null
from spokes.functions.text import clean_email, clean_phone, is_blank, standardize
from spokes.operators.dedup import latest_per_key
from spokes.operators.quality import VALID, first_failure, flag, status_of

# Standard codes and the lower-case spellings that map to them.
STATION_STATUS = {"ACTIVE": ("active", "in_service"), "INACTIVE": ("inactive", "out_of_service")}
BIKE_TYPE = {"CLASSIC": ("classic", "regular"), "EBIKE": ("ebike", "electric")}
BIKE_STATUS = {
    "ACTIVE": ("available", "active", "in_service"),
    "INACTIVE": ("inactive", "out_of_service", "repair"),
}
GENDER = {"MALE": ("male", "m"), "FEMALE": ("female", "f")}
KYC = {"VERIFIED": ("verified", "approved"), "PENDING": ("pending",), "REJECTED": ("rejected", "failed")}

UNKNOWN = "UNKNOWN"
OTHER = "OTHER"


def station_status_code(col: Column | str) -> Column:
    return standardize(col, STATION_STATUS, UNKNOWN)


def bike_type_code(col: Column | str) -> Column:
    return standardize(col, BIKE_TYPE, UNKNOWN, trim=True)


def bike_status_code(col: Column | str) -> Column:
    return standardize(col, BIKE_STATUS, UNKNOWN)


def gender_code(col: Column | str) -> Column:
    return standardize(col, GENDER, OTHER)


def kyc_code(col: Column | str) -> Column:
    return standardize(col, KYC, UNKNOWN)


def validate_stations(raw: DataFrame, as_of: datetime, strict_geo: bool = False) -> DataFrame:
    """One labelled row per station id (NULL ids as one row), from its latest landed row.

    Out-of-range coordinates stay VALID unless ``strict_geo`` is set, which labels them INVALID_GEO.
    """
    typed = raw.withColumn("_install", to_strict_date("install_date"))
    latest = latest_per_key(typed, ["station_id"], [F.col("_install").desc_nulls_last()])
    return label_stations(latest, as_of, strict_geo=strict_geo)


def label_stations(latest: DataFrame, as_of: datetime, keep: tuple[str, ...] = (), strict_geo: bool = False) -> DataFrame:
    """Clean and label station rows (one per key, or every landed line), carrying ``keep`` columns."""
    name = F.trim(F.col("station_name"))
    lat = F.round(to_double("latitude"), 6)
    lon = F.round(to_double("longitude"), 6)
    capacity = to_rounded_long("capacity")
    cleaned = latest.select(
        "station_id",
        name.alias("station_name"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        range_or_null(capacity, lo=0).alias("capacity"),
        "neighborhood",
        F.upper(F.trim(F.col("city_zone"))).alias("city_zone"),
        F.col("_install").alias("install_date"),
        station_status_code("status").alias("status"),
        *keep,
    )
    reason = first_failure([
        ("MISSING_ID", F.col("station_id").isNull()),
        ("MISSING_NAME", F.col("station_name").isNull()),
        ("INVALID_GEO", F.col("latitude").isNull() | F.col("longitude").isNull()
         | (~(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)) if strict_geo else F.lit(False))),
        ("INVALID_CAPACITY", F.col("capacity").isNull()),
    ])
    out_cols = [c for c in cleaned.columns if c not in keep]
    return (
        cleaned.withColumn("dq_reason", reason)
        .select(
            *out_cols,
            status_of(F.col("dq_reason")).alias("dq_status"),
            "dq_reason",
            ntz_literal(as_of).alias("validated_at"),
            *keep,
        )
    )


def validate_bikes(
    raw: DataFrame,
    as_of: datetime,
    low_battery_below: float = 15,
    high_usage_above: float = 50000,
    service_overdue_days: int = 180,
) -> DataFrame:
    """One labelled, flagged row per bike id (NULL ids as one row), from its latest landed row."""
    typed = raw.withColumn("_service", to_strict_date("last_service_date"))
    latest = latest_per_key(typed, ["bike_id"], [F.col("_service").desc_nulls_last()])
    return label_bikes(latest, as_of, low_battery_below, high_usage_above, service_overdue_days)


def label_bikes(
    latest: DataFrame,
    as_of: datetime,
    low_battery_below: float = 15,
    high_usage_above: float = 50000,
    service_overdue_days: int = 180,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Clean, label and flag bike rows (one per key, or every landed line), carrying ``keep`` columns."""
    odometer = to_double("odometer_km")
    battery = to_double("battery_level")
    cleaned = latest.select(
        "bike_id",
        bike_type_code("bike_type").alias("bike_type"),
        bike_status_code("status").alias("status"),
        to_strict_date("purchase_date").alias("purchase_date"),
        F.col("_service").alias("last_service_date"),
        range_or_null(odometer, lo=0).alias("odometer_km"),
        range_or_null(battery, 0, 100).alias("battery_level"),
        "firmware_version",
        *keep,
    )
    ebike = F.col("bike_type") == "EBIKE"
    reason = first_failure([
        ("MISSING_ID", F.col("bike_id").isNull()),
        ("INVALID_TYPE", F.col("bike_type") == UNKNOWN),
        ("INVALID_ODOMETER", F.col("odometer_km").isNull()),
        ("INVALID_BATTERY", ebike & F.col("battery_level").isNull()),
        ("INVALID_SERVICE_DATE", F.col("last_service_date") < F.col("purchase_date")),
    ])
    as_of_date = date_literal(as_of)
    out_cols = [c for c in cleaned.columns if c not in keep]
    return (
        cleaned.withColumn("dq_reason", reason)
        .select(
            *out_cols,
            status_of(F.col("dq_reason")).alias("dq_status"),
            "dq_reason",
            flag(ebike & (F.col("battery_level") < low_battery_below)).alias("low_battery_flag"),
            flag(F.col("odometer_km") > high_usage_above).alias("high_usage_flag"),
            flag(F.datediff(as_of_date, F.col("last_service_date")) > service_overdue_days).alias(
                "service_overdue_flag"
            ),
            flag(is_blank("firmware_version")).alias("firmware_issue_flag"),
            ntz_literal(as_of).alias("validated_at"),
            *keep,
        )
    )


def validate_users(raw: DataFrame, as_of: datetime, min_age_exclusive: int = 10, strict_phone: bool = False) -> DataFrame:
    """One labelled row per rider id (NULL ids as one row), with age and segment flags.

    ``strict_phone`` also rejects numbers with fewer than ten digits.
    """
    typed = raw.withColumn("_registered", to_strict_date("registration_date"))
    latest = latest_per_key(typed, ["user_id"], [F.col("_registered").desc_nulls_last()])
    return label_users(latest, as_of, min_age_exclusive, strict_phone=strict_phone)


def label_users(
    latest: DataFrame, as_of: datetime, min_age_exclusive: int = 10, keep: tuple[str, ...] = (), strict_phone: bool = False
) -> DataFrame:
    """Clean and label rider rows (one per key, or every landed line), carrying ``keep`` columns."""
    dob = to_strict_date("dob")
    is_student = to_boolean_text("is_student")
    cleaned = latest.select(
        "user_id",
        F.trim(F.col("customer_name")).alias("customer_name"),
        dob.alias("dob"),
        gender_code("gender").alias("gender"),
        clean_email("email").alias("email"),
        (clean_phone("phone") if not strict_phone else F.when(F.length(clean_phone("phone")) == 10, clean_phone("phone"))).alias("phone"),
        "address",
        "city",
        "state",
        "region",
        kyc_code("kyc_status").alias("kyc_status"),
        F.col("_registered").alias("registration_date"),
        is_student.alias("is_student"),
        "corporate_id",
        (F.lit(as_of.year) - F.year(dob)).cast("int").alias("age"),
        *keep,
    )
    reason = first_failure([
        ("MISSING_ID", F.col("user_id").isNull()),
        ("MISSING_NAME", F.col("customer_name").isNull()),
        ("MISSING_DOB", F.col("dob").isNull()),
        ("INVALID_AGE", F.col("age") <= min_age_exclusive),
        ("INVALID_EMAIL", F.col("email").isNull()),
        ("INVALID_PHONE", F.col("phone").isNull()),
        ("INVALID_KYC", F.col("kyc_status") == UNKNOWN),
    ])
    corporate = F.col("corporate_id").isNotNull() & (F.col("corporate_id") != "")
    out_cols = [c for c in cleaned.columns if c not in keep]
    return (
        cleaned.withColumn("dq_reason", reason)
        .select(
            *out_cols,
            status_of(F.col("dq_reason")).alias("dq_status"),
            "dq_reason",
            flag(corporate).alias("corporate_user_flag"),
            flag(F.col("is_student")).alias("student_flag"),
            ntz_literal(as_of).alias("validated_at"),
            *keep,
        )
    )


USER_COLUMNS_OUT = (
    "user_id", "customer_name", "dob", "gender", "email", "phone", "address", "city", "state",
    "region", "kyc_status", "registration_date", "is_student", "corporate_id", "age", "dq_status",
    "dq_reason", "corporate_user_flag", "student_flag",
)

RENTAL_COLUMNS_OUT = (
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id", "start_time",
    "end_time", "duration_sec", "distance_km", "price", "channel", "device_info", "start_gps",
    "end_gps", "_load_timestamp", "speed_kmh", "ultra_short_trip_flag", "unrealistic_speed_flag",
    "dq_status", "validated_at",
)


def trip_speed(distance_km: Column, duration_sec: Column) -> Column:
    """km/h, NULL unless the duration is positive."""
    return F.when(duration_sec > 0, distance_km / (duration_sec / F.lit(3600.0)))


def typed_rentals(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Latest landed row per rental id (NULL ids as one row), typed, with trip metrics.

    ``extra`` names raw text columns to carry along unchanged.
    """
    return type_rental_lines(latest_per_key(raw, ["rental_id"]), extra)


def type_rental_lines(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed rental columns of landed rental lines, with ``extra`` columns carried along."""
    latest = lines
    duration = to_rounded_long("duration_sec")
    distance = to_double("distance_km")
    typed = latest.select(
        "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id",
        to_utc_timestamp("start_time").alias("start_time"),
        to_utc_timestamp("end_time").alias("end_time"),
        duration.alias("duration_sec"),
        distance.alias("distance_km"),
        to_double("price").alias("price"),
        "channel", "device_info", "start_gps", "end_gps", "_load_timestamp",
        *extra,
    )
    return typed


def with_trip_metrics(df: DataFrame, as_of: datetime, ultra_short_below: int = 60, max_speed_kmh: float = 60) -> DataFrame:
    """Speed, trip flags, validity status and validation time."""
    dur, dist = F.col("duration_sec"), F.col("distance_km")
    speed = trip_speed(dist, dur)
    invalid = (F.col("end_time") < F.col("start_time")) | (dur < 0) | (dist < 0)
    return (
        df.withColumn("speed_kmh", speed)
        .withColumn("ultra_short_trip_flag", flag(dur < ultra_short_below))
        .withColumn("unrealistic_speed_flag", flag((dur > 0) & (F.col("speed_kmh") > max_speed_kmh)))
        .withColumn("dq_status", F.when(invalid, F.lit("INVALID")).otherwise(F.lit(VALID)))
        .withColumn("validated_at", ntz_literal(as_of))
    )


REFERENCE_ORDER = (("user", "user_id"), ("bike", "bike_id"), ("start_station", "start_station_id"))


def check_references(
    rentals: DataFrame, users: DataFrame, bikes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add ``failed_reference``: the first of user, bike, start station that is not a VALID id.

    NULL ids fail. Each dimension contributes one boolean marker through a left join on
    its distinct VALID ids; adaptive execution broadcasts a small dimension and splits
    a hot station's partition otherwise.
    """
    out = rentals
    dims = {"user": (users, "user_id"), "bike": (bikes, "bike_id"), "start_station": (stations, "station_id")}
    for name, col in REFERENCE_ORDER:
        dim, key = dims[name]
        ids = dim.filter(F.col("dq_status") == VALID).select(F.col(key).alias(col)).withColumn(f"_ok_{name}", F.lit(True))
        out = out.join(ids, on=col, how="left")
    failed = F.lit(None).cast("string")
    for name, _ in reversed(REFERENCE_ORDER):
        failed = F.when(F.col(f"_ok_{name}").isNull(), F.lit(name)).otherwise(failed)
    return out.withColumn("failed_reference", failed).drop(*(f"_ok_{n}" for n, _ in REFERENCE_ORDER))


def kept_by_references(
    rentals: DataFrame, users: DataFrame, bikes: DataFrame, stations: DataFrame, check_end_station: bool = False
) -> DataFrame:
    """Rentals whose user, bike and start station (and end station, if asked) are VALID ids, as semi-joins.

    Stations are checked first and riders last: the rows then lie spread by rider, so that an
    aggregation by a busy station starts with partial results on every task.
    """
    out = rentals
    dims = {"user": (users, "user_id"), "bike": (bikes, "bike_id"), "start_station": (stations, "station_id")}
    checks = ([("end_station", "end_station_id")] if check_end_station else []) + list(reversed(REFERENCE_ORDER))
    dims["end_station"] = (stations, "station_id")
    for name, col in checks:
        dim, key = dims[name]
        ids = dim.filter(F.col("dq_status") == VALID).select(F.col(key).alias(col))
        out = out.join(ids, on=col, how="left_semi")
    return out


def validate_rentals(
    raw: DataFrame,
    users: DataFrame,
    bikes: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    extra: tuple[str, ...] = (),
    check_end_station: bool = False,
) -> DataFrame:
    """Typed, deduplicated rentals whose references are valid, with speed, flags and status.

    The end station is not checked unless ``check_end_station`` is set.
    """
    typed = typed_rentals(raw, extra)
    kept = kept_by_references(typed, users, bikes, stations, check_end_station)
    return with_trip_metrics(kept, as_of).select(*RENTAL_COLUMNS_OUT, *extra)


def orphan_rentals(raw: DataFrame, users: DataFrame, bikes: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicated rentals the reference check drops, with the first failed reference."""
    latest = latest_per_key(raw, ["rental_id"])
    checked = check_references(
        latest.select("rental_id", "user_id", "bike_id", "start_station_id"), users, bikes, stations
    )
    return checked.filter(F.col("failed_reference").isNotNull()).select(
        "rental_id", "user_id", "bike_id", "start_station_id", "failed_reference"
    )


class Validated:
    """The four validated tables of one run."""

    def __init__(self, stations: DataFrame, bikes: DataFrame, users: DataFrame, rentals: DataFrame):
        self.stations = stations
        self.bikes = bikes
        self.users = users
        self.rentals = rentals

    def frames(self) -> dict[str, DataFrame]:
        return {"stations": self.stations, "bikes": self.bikes, "users": self.users, "rentals": self.rentals}


def validate_all(raw, as_of: datetime, rental_extra: tuple[str, ...] = ()) -> Validated:
    """Validate the dimensions first, then rentals against them."""
    stations = validate_stations(raw.stations, as_of)
    bikes = validate_bikes(raw.bikes, as_of)
    users = validate_users(raw.users, as_of)
    rentals = validate_rentals(raw.rentals, users, bikes, stations, as_of, rental_extra)
    return Validated(stations, bikes, users, rentals)
