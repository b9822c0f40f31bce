"""Station search, overlaps, demand breaks, custom rules and late loads against plain versions, over rows made up for these tests."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokes.operators import breaks, overlaps, profiling


def _metres(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
    return 2 * 6371000 * math.asin(math.sqrt(min(1, math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2)))


def test_overlaps_of_short_and_endless_rentals(spark):
    rng, zero = random.Random(2), datetime(2025, 3, 1)
    rows = []
    for i in range(200):
        start = zero + timedelta(seconds=rng.randrange(0, 40 * 86400))
        rows.append((f"R{i}", f"B{i % 4}", f"U{i % 7}", start, start + timedelta(seconds=rng.choice([0, 60, 3600, 90_000, 3 * 10**7, 9 * 10**10]))))
    rows += [(None, "B1", "U1", zero, zero + timedelta(1)), ("N", None, "", zero, zero + timedelta(9)), ("O", "B0", "U0", None, zero), ("T1", "T", "T", zero, zero + timedelta(1)), ("T2", "T", "T", zero + timedelta(1), zero + timedelta(2)), ("T0", "T", None, zero, zero + timedelta(1))]
    rentals = spark.createDataFrame(rows, "rental_id string, bike_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    want = set()
    for a in rows:
        for b in rows:
            if None in (a[0], b[0], a[3], b[3]) or not (a[3] < a[4] and b[3] < b[4]) or not ((a[3], a[0]) < (b[3], b[0]) and b[3] < a[4]):
                continue
            want |= {(kind, a[k], a[0], b[0], int((min(a[4], b[4]) - b[3]).total_seconds())) for kind, k in (("BIKE", 1), ("RIDER", 2)) if a[k] and a[k] == b[k]}
    found = [tuple(r) for r in overlaps.overlapping_rentals(rentals).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    assert overlaps.overlapping_rentals(rentals.limit(0)).count() == 0


def test_planted_breaks_are_found_and_steady_demand_rarely_breaks():
    rng = np.random.default_rng(3)
    planted = np.concatenate([rng.poisson(5, 120), rng.poisson(12, 120), rng.poisson(4, 125)])
    assert [abs(day - true) <= 3 for (day, *_), true in zip(breaks.level_breaks(planted), (120, 240), strict=True)] == [True, True]
    alarms = sum(bool(breaks.level_breaks(rng.poisson(6, 365))) for _ in range(2000)) / 2000
    assert 0.02 < alarms < 0.07
    assert breaks.level_breaks(np.full(30, 4)) == [] and breaks.level_breaks(np.array([0])) == []
    assert breaks.level_breaks(np.array([1] * 5 + [3] * 5)) == [(5, pytest.approx(math.sqrt(10) / 2), 1.0, 3.0)]


def test_daily_departures_count_only_valid_rentals(spark):
    first = date(2025, 3, 1)
    rows = [("A", datetime(2025, 3, 1 + d, 23, 59), "VALID") for d in range(20) for _ in range(1 if d < 10 else 9)]
    rows += [("A", datetime(2025, 3, 1), "INVALID")] * 50 + [("A", datetime(2025, 2, 28), "VALID"), (None, datetime(2025, 3, 2), "VALID"), ("B", None, "VALID")]
    fact = spark.createDataFrame(rows, "start_station_id string, start_time timestamp_ntz, dq_status string")
    assert [tuple(r)[:2] + tuple(r)[3:] for r in breaks.station_demand_breaks(fact, first, date(2025, 3, 20)).collect()] == [("A", date(2025, 3, 11), 1.0, 9.0)]


def test_loads_without_late_lines_or_times_have_zeros(spark):
    lines = [("a", 1, "2025-03-05 10:00:00", "2025-03-02 01:00:00"), ("b", 1, None, "2025-03-03 01:00:00"), ("c", 1, "2025-03-01 09:00:00", "2025-03-04 01:00:00"), ("c", 2, "2025-03-03 09:00:00", "2025-03-04 01:00:00")]
    raw = spark.createDataFrame(lines, "_metadata_filename string, _metadata_file_row_number long, start_time string, loaded string").withColumn("_load_timestamp", F.col("loaded").cast("timestamp"))
    assert [tuple(r)[1:] for r in profiling.late_arrival_report(raw).orderBy("load_time").collect()] == [(1, 0, 0), (0, 0, 0), (2, 1, 3)]
