"""Curated layer merges: fact upsert, change capture, SCD2 rider history and current-state dimensions.

Parquet has no MERGE, so each merge is a keyed join that yields the complete new
snapshot; the caller writes it to a new folder. Joins are on unique, high-cardinality
keys (NULL keys are skipped), so they shuffle evenly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokes.functions.parse import date_literal, ntz_literal

FACT_COLUMNS = (
    "rental_id", "user_id", "bike_id", "start_station_id", "end_station_id", "start_time",
    "end_time", "duration_sec", "distance_km", "price", "channel", "speed_kmh",
    "ultra_short_trip_flag", "unrealistic_speed_flag", "dq_status", "ingestion_ts", "is_flagged",
)

# Measures a later load may correct; the trip's identity, stations and times stay as first inserted.
FACT_UPDATE_COLUMNS = (
    "price", "duration_sec", "distance_km", "speed_kmh", "ultra_short_trip_flag",
    "unrealistic_speed_flag", "dq_status",
)

FACT_SCHEMA = T.StructType([
    T.StructField("rental_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("bike_id", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("ultra_short_trip_flag", T.IntegerType()),
    T.StructField("unrealistic_speed_flag", T.IntegerType()),
    T.StructField("dq_status", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampNTZType()),
    T.StructField("is_flagged", T.BooleanType()),
])

USER_DIM_COLUMNS = ("user_id", "email", "city", "start_date", "end_date", "is_current")


def fact_rows(validated_rentals: DataFrame, as_of: datetime) -> DataFrame:
    """Validated rentals with an id, shaped as new fact rows: stamped ``as_of`` and unflagged."""
    return validated_rentals.filter(F.col("rental_id").isNotNull()).select(
        *[c for c in FACT_COLUMNS if c not in ("ingestion_ts", "is_flagged")],
        ntz_literal(as_of).alias("ingestion_ts"),
        F.lit(False).alias("is_flagged"),
    )


def upsert_by_key(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    columns: Sequence[str],
    update_columns: Sequence[str],
    stamp: dict[str, Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``: update matched rows, insert new ones, delete nothing.

    A matched row takes every ``update_columns`` value from the source, NULLs included,
    plus the ``stamp`` values; its other columns keep their target values. Unmatched
    source rows are inserted whole. Source keys must be unique and non-NULL.
    """
    if target is None:
        return source.select(*columns)
    stamp = stamp or {}
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_in_s"))
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in columns], F.lit(True).alias("_in_t"))
    joined = t.join(s, F.col(f"t_{key}") == F.col(f"s_{key}"), "full_outer")
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    out = []
    for c in columns:
        if c == key:
            out.append(F.coalesce(F.col(f"t_{c}"), F.col(f"s_{c}")).alias(c))
        elif c in update_columns or c in stamp:
            new = stamp.get(c, F.col(f"s_{c}"))
            out.append(F.when(in_s & in_t, new).when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    return joined.select(*out)


def upsert_fact(
    fact: DataFrame | None,
    validated_rentals: DataFrame,
    as_of: datetime,
    update_columns: Sequence[str] = FACT_UPDATE_COLUMNS,
) -> DataFrame:
    """Merge a run's validated rentals into the rental fact.

    Matched rentals take the run's measures and status and are stamped ``as_of``;
    new rentals are inserted unflagged; rentals absent from the run keep their row.
    """
    source = fact_rows(validated_rentals, as_of)
    return upsert_by_key(
        fact, source, "rental_id", FACT_COLUMNS, update_columns, {"ingestion_ts": ntz_literal(as_of)}
    )


def anomaly_flag(duration: Column, speed: Column, distance: Column,
                 min_duration_sec: int = 60, max_speed_kmh: float = 80, stationary_after_sec: int = 300) -> Column:
    """Trip anomaly: ultra-short, too fast, or no distance over a long time. NULL tests are false."""
    return (
        F.coalesce(duration < min_duration_sec, F.lit(False))
        | F.coalesce(speed > max_speed_kmh, F.lit(False))
        | F.coalesce((distance == 0) & (duration > stationary_after_sec), F.lit(False))
    )


def update_where(df: DataFrame, predicate: Column, values: dict[str, Column | object]) -> DataFrame:
    """Conditional update: rows meeting ``predicate`` take ``values``; others keep theirs. A NULL test updates nothing."""
    updates = {}
    for name, value in values.items():
        new = value if isinstance(value, Column) else F.lit(value)
        updates[name] = F.when(F.coalesce(predicate, F.lit(False)), new).otherwise(F.col(name))
    return df.withColumns(updates)


def apply_anomaly_rules(fact: DataFrame, **thresholds) -> DataFrame:
    """Set ``is_flagged`` on fact rows meeting a rule; a flag once set is never cleared.

    All three rules in one projection over the fact, so applying it again changes nothing.
    """
    hit = anomaly_flag(F.col("duration_sec"), F.col("speed_kmh"), F.col("distance_km"), **thresholds)
    unflagged = fact.withColumn("is_flagged", F.coalesce(F.col("is_flagged"), F.lit(False)))
    return update_where(unflagged, hit, {"is_flagged": True})


def table_changes(old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = ("validated_at",)) -> DataFrame:
    """Row changes from ``old`` to ``new`` on non-NULL ``key``.

    INSERT when only in new, DELETE when only in old, UPDATE when any compared column
    differs (NULLs equal). Unchanged keys give no row. Carries the new row's columns,
    NULL for DELETE.
    """
    compared = [c for c in new.columns if c != key and c not in ignore]
    o = old.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_ok"), *[F.col(c).alias(f"o_{c}") for c in compared], F.lit(True).alias("_in_o")
    )
    n = new.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_nk"), *[F.col(c) for c in new.columns if c != key], F.lit(True).alias("_in_n")
    )
    joined = o.join(n, F.col("_ok") == F.col("_nk"), "full_outer")
    in_o, in_n = F.col("_in_o").isNotNull(), F.col("_in_n").isNotNull()
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"o_{c}").eqNullSafe(F.col(c))
    change = F.when(in_n & ~in_o, F.lit("INSERT")).when(in_o & ~in_n, F.lit("DELETE")).when(differs, F.lit("UPDATE"))
    return (
        joined.withColumn("change_type", change)
        .filter(F.col("change_type").isNotNull())
        .select(F.coalesce(F.col("_nk"), F.col("_ok")).alias(key), "change_type", *[c for c in new.columns if c != key])
    )


def apply_changes(
    fact: DataFrame,
    changes: DataFrame,
    as_of: datetime,
    update_columns: Sequence[str] = FACT_UPDATE_COLUMNS,
) -> DataFrame:
    """Merge change rows into the fact: INSERT and UPDATE rows as an upsert; DELETE rows are ignored.

    Applying the same changes twice yields the same fact.
    """
    source = changes.filter(F.col("change_type").isin("INSERT", "UPDATE"))
    return upsert_fact(fact, source, as_of, update_columns)


def scd2_users(
    dim: DataFrame | None,
    users: DataFrame,
    run_date: date | datetime,
    tracked: Sequence[str] = ("email", "city"),
) -> DataFrame:
    """Rider history as slowly changing dimension type 2.

    A rider without a current row gets one. A rider whose current row differs null-safely
    in a tracked column has it closed on ``run_date`` and gets a new current row in the
    same run. Unchanged and absent riders keep their rows. NULL ids are skipped. Every
    rider keeps exactly one current row and periods ``[start_date, end_date)`` never overlap.
    """
    day = date_literal(run_date)
    src = users.filter(F.col("user_id").isNotNull()).select("user_id", *tracked)
    if dim is None:
        return src.select(
            "user_id", *tracked, day.alias("start_date"), F.lit(None).cast("date").alias("end_date"),
            F.lit(True).alias("is_current"),
        )
    history = dim.filter(~F.col("is_current"))
    current = dim.filter(F.col("is_current")).select(
        F.col("user_id").alias("c_user_id"), *[F.col(c).alias(f"c_{c}") for c in tracked],
        F.col("start_date").alias("c_start_date"),
    )
    s = src.select(F.col("user_id").alias("s_user_id"), *[F.col(c).alias(f"s_{c}") for c in tracked])
    joined = current.join(s, F.col("c_user_id") == F.col("s_user_id"), "full_outer")
    has_c, has_s = F.col("c_user_id").isNotNull(), F.col("s_user_id").isNotNull()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(f"c_{c}").eqNullSafe(F.col(f"s_{c}"))
    null_date = F.lit(None).cast("date")
    kept_or_closed = F.when(
        has_c,
        F.struct(
            F.col("c_user_id").alias("user_id"),
            *[F.col(f"c_{c}").alias(c) for c in tracked],
            F.col("c_start_date").alias("start_date"),
            F.when(has_s & changed, day).otherwise(null_date).alias("end_date"),
            (~(has_s & changed)).alias("is_current"),
        ),
    )
    opened = F.when(
        has_s & (~has_c | changed),
        F.struct(
            F.col("s_user_id").alias("user_id"),
            *[F.col(f"s_{c}").alias(c) for c in tracked],
            day.alias("start_date"),
            null_date.alias("end_date"),
            F.lit(True).alias("is_current"),
        ),
    )
    rows = joined.select(F.explode(F.filter(F.array(kept_or_closed, opened), lambda x: x.isNotNull())).alias("r"))
    return history.select(*USER_DIM_COLUMNS).unionByName(rows.select("r.*"))


def bike_dimension_rows(bikes_valid: DataFrame) -> DataFrame:
    """Current-state bike rows from VALID validated bikes."""
    return bikes_valid.filter(F.col("dq_status") == "VALID").select(
        "bike_id", "bike_type", "status",
        F.round(F.col("battery_level"), 0).try_cast("bigint").alias("battery_level"),
        (F.col("status") == "ACTIVE").alias("is_active"),
    )


def station_dimension_rows(stations_valid: DataFrame) -> DataFrame:
    """Current-state station rows from VALID validated stations."""
    return stations_valid.filter(F.col("dq_status") == "VALID").select(
        "station_id", "station_name", "city_zone", "capacity",
        (F.col("status") == "ACTIVE").alias("is_active"),
    )


def upsert_current(dim: DataFrame | None, rows: DataFrame, key: str) -> DataFrame:
    """Current-state dimension: every column of a matched key is replaced; new keys are inserted."""
    cols = rows.columns
    return upsert_by_key(dim, rows, key, cols, [c for c in cols if c != key])
