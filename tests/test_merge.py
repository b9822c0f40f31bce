"""Merges, rider history, change capture and anomaly flags on rows built here."""

from datetime import date, datetime

from pyspark.sql import Row
from pyspark.sql import functions as F

from spokes.operators import merge as M

AS_OF_1 = datetime(2025, 9, 1)
AS_OF_2 = datetime(2026, 3, 1)


def rentals(spark, rows):
    cols = [c for c in M.FACT_COLUMNS if c not in ("ingestion_ts", "is_flagged")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in M.FACT_SCHEMA.fields if f.name in cols)
    base = dict.fromkeys(cols)
    return spark.createDataFrame([Row(**{**base, **r}) for r in rows], schema)


def test_upsert_updates_measures_keeps_identity_and_skips_null_ids(spark):
    first = rentals(spark, [
        {"rental_id": "R1", "user_id": "U1", "price": 10.0, "duration_sec": 30, "dq_status": "VALID"},
        {"rental_id": "R2", "user_id": "U2", "price": 5.0, "dq_status": "VALID"},
        {"rental_id": None, "user_id": "U9", "price": 1.0, "dq_status": "VALID"},
    ])
    fact = M.apply_anomaly_rules(M.upsert_fact(None, first, AS_OF_1))
    second = rentals(spark, [
        {"rental_id": "R1", "user_id": "U-changed", "price": None, "duration_sec": 600, "dq_status": "INVALID"},
        {"rental_id": "R3", "user_id": "U3", "price": 7.0, "dq_status": "VALID"},
    ])
    out = {r.rental_id: r for r in M.apply_anomaly_rules(M.upsert_fact(fact, second, AS_OF_2)).collect()}
    assert set(out) == {"R1", "R2", "R3"}
    assert out["R1"].user_id == "U1" and out["R1"].price is None and out["R1"].duration_sec == 600
    assert out["R1"].dq_status == "INVALID" and out["R1"].ingestion_ts == AS_OF_2
    assert out["R1"].is_flagged is True  # set by the first run's 30 s trip and never cleared
    assert out["R2"].ingestion_ts == AS_OF_1 and out["R3"].is_flagged is False


def test_upsert_and_rules_are_idempotent(spark):
    src = rentals(spark, [{"rental_id": f"R{i}", "duration_sec": i * 40, "distance_km": 0.0, "speed_kmh": 0.0} for i in range(10)])
    once = M.apply_anomaly_rules(M.upsert_fact(None, src, AS_OF_1))
    twice = M.apply_anomaly_rules(M.upsert_fact(once, src, AS_OF_1))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_scd2_closes_and_opens_in_one_run(spark):
    run1 = spark.createDataFrame(
        [("U1", "a@x.org", "Emberford"), ("U2", None, "Tindale"), ("U3", "c@x.org", None), (None, "n@x.org", "X")],
        "user_id string, email string, city string",
    )
    dim1 = M.scd2_users(None, run1, AS_OF_1)
    run2 = spark.createDataFrame(
        [("U1", "a@x.org", "Quillby"), ("U2", None, "Tindale"), ("U3", "c@x.org", None), ("U4", "d@x.org", "Loxley")],
        "user_id string, email string, city string",
    )
    dim2 = M.scd2_users(dim1, run2, AS_OF_2).collect()
    by_user = {}
    for r in dim2:
        by_user.setdefault(r.user_id, []).append(r)
    assert None not in by_user
    assert all(sum(r.is_current for r in rows) == 1 for rows in by_user.values())
    u1 = sorted(by_user["U1"], key=lambda r: r.start_date)
    assert [(r.city, r.start_date, r.end_date, r.is_current) for r in u1] == [
        ("Emberford", date(2025, 9, 1), date(2026, 3, 1), False), ("Quillby", date(2026, 3, 1), None, True),
    ]
    assert len(by_user["U2"]) == 1 and len(by_user["U3"]) == 1 and by_user["U4"][0].start_date == date(2026, 3, 1)


def test_table_changes_compares_nulls_as_equal(spark):
    old = spark.createDataFrame([("R1", 1.0, None), ("R2", 2.0, "x"), ("R3", 3.0, "y"), (None, 0.0, "z")], "rental_id string, price double, note string")
    new = spark.createDataFrame([("R1", 1.0, None), ("R2", 2.5, "x"), ("R4", 4.0, "w"), (None, 9.0, "z")], "rental_id string, price double, note string")
    got = {r.rental_id: (r.change_type, r.price) for r in M.table_changes(old, new, "rental_id").collect()}
    assert got == {"R2": ("UPDATE", 2.5), "R3": ("DELETE", None), "R4": ("INSERT", 4.0)}


def test_anomaly_flag_boundaries(spark):
    df = spark.createDataFrame(
        [(59, 1.0, 1.0), (60, 1.0, 1.0), (300, 0.0, 0.0), (301, 0.0, 0.0), (600, 80.0, 10.0), (600, 80.1, 10.0), (None, None, None)],
        "duration_sec long, speed_kmh double, distance_km double",
    ).withColumn("is_flagged", F.lit(None).cast("boolean"))
    got = [r.is_flagged for r in M.apply_anomaly_rules(df).collect()]
    assert got == [True, False, False, True, False, True, False]


def test_update_where_leaves_null_tests_alone(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "n int, s string")
    out = M.update_where(df, F.col("n") > 2, {"s": "hit"}).collect()
    assert [r.s for r in out] == ["a", "b", "hit"]


def test_strict_options_are_off_by_default(spark):
    from spokes.operators import validate as V
    from spokes.tables import LINEAGE_COLUMNS, STATION_COLUMNS

    # Made-up station rows for the test: one with an impossible latitude.
    rows = [("S1", "Dock", "999", "78.5", "10", "N", "Z1", "2020-01-01", "active", "f.csv", 1, datetime(2025, 1, 1))]
    schema = ", ".join(f"{c} string" for c in STATION_COLUMNS) + ", _metadata_filename string, _metadata_file_row_number long, _load_timestamp timestamp"
    raw = spark.createDataFrame(rows, schema).select(*STATION_COLUMNS, *LINEAGE_COLUMNS)
    assert V.validate_stations(raw, AS_OF_2).first().dq_status == "VALID"
    strict = V.validate_stations(raw, AS_OF_2, strict_geo=True).first()
    assert (strict.dq_status, strict.dq_reason) == ("INVALID", "INVALID_GEO")
