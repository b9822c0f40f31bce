"""Outages, availability and nightly rebalancing, over readings and stations made up for these tests."""

import itertools
import random
import tracemalloc
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from spokes.operators import rebalancing

READINGS = "station_id string, at timestamp_ntz, bikes bigint, docks bigint"


def _least(stock, low, high, km):
    """Fewest bikes missing or too many, then the least distance, over all final stocks and all pairings of single bikes."""
    best = None
    for final in itertools.product(range(sum(stock) + 1), repeat=len(stock)):
        if sum(final) != sum(stock):
            continue
        off = sum(max(lo - f, f - hi, 0) for f, lo, hi in zip(final, low, high, strict=True))
        if best and off > best[0]:
            continue
        giving = [i for i, (s, f) in enumerate(zip(stock, final, strict=True)) for _ in range(s - f)]
        taking = [i for i, (s, f) in enumerate(zip(stock, final, strict=True)) for _ in range(f - s)]
        far = min(sum(km[a][b] for a, b in zip(giving, order, strict=True)) for order in itertools.permutations(taking))
        best = min(best or (off, far), (off, far))
    return best


def test_plans_meet_the_ranges_over_the_least_distance():
    rng = random.Random(4)
    for _ in range(150):
        n = rng.randint(1, 4)
        stock = np.array([rng.choice([0, 0, 1, 2, 3]) for _ in range(n)])
        low = np.array([rng.randint(0, 2) for _ in range(n)])
        high = low + [rng.randint(0, 2) for _ in range(n)]
        places = [complex(rng.randint(0, 3), rng.randint(0, 3)) for _ in range(n)]
        km = np.array([[abs(a - b) for b in places] for a in places])
        moves = rebalancing.cheapest_moves(stock, low, high, km)
        final = stock - moves.sum(1) + moves.sum(0)
        off = np.maximum(np.maximum(low - final, final - high), 0).sum()
        assert (moves >= 0).all() and (moves.sum(1) <= stock).all() and not moves.diagonal().any()
        assert (off, (moves * km).sum()) == pytest.approx(_least(stock.tolist(), low.tolist(), high.tolist(), km))


def test_a_large_network_takes_memory_in_proportion_to_its_stations():
    n, rng = 3000, np.random.default_rng(5)
    stations = pd.DataFrame({"plan_date": date(2025, 3, 9), "station_id": [f"S{i:04}" for i in range(n)], "lat": rng.uniform(19, 20, n), "lon": rng.uniform(74, 75, n), "stock": rng.choice([0, 5, 10], n), "low": 1, "high": 9})
    tracemalloc.start()
    try:
        plan = rebalancing._night(stations)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    moved = plan.groupby("to_station_id")["bikes"].sum().sub(plan.groupby("from_station_id")["bikes"].sum(), fill_value=0)
    assert stations.set_index("station_id")["stock"].add(moved, fill_value=0).between(1, 9).all()
    assert peak < 8 * n * n / 4  # a table of all distances would take four times as much


def test_a_night_takes_the_last_stock_and_last_weeks_range(spark):
    stations = spark.createDataFrame(
        [("A", 10, 0.0, 0.0, "VALID"), ("B", 10, 0.0, 1.0, "VALID"), ("C", 10, 0.0, 0.1, "INVALID"), ("D", 1, 0.0, 0.1, "VALID"), ("E", 9, None, 0.1, "VALID")],
        "station_id string, capacity int, latitude double, longitude double, dq_status string",
    )
    at = lambda day, hour: datetime(2025, 3, day, hour)
    readings = [("A", at(8, 3), 1, 1), ("A", at(8, 21), 9, 1), ("B", at(8, 21), 0, 9), ("C", at(8, 21), 9, 0), ("D", at(8, 21), 9, 0), ("E", at(8, 21), 9, 0), ("A", at(9, 3), 10, 0), ("B", at(9, 3), 5, 5)]
    targets = [("B", date(2025, 3, 2), 4, 8, True), ("A", date(2025, 3, 2), 9, 3, False)]
    plan = rebalancing.rebalancing_plan(spark.createDataFrame(readings, READINGS), stations, spark.createDataFrame(targets, "station_id string, ride_date date, min_opening bigint, max_opening bigint, feasible boolean"))
    km = pytest.approx(np.radians(1) * 6371)
    assert sorted(map(tuple, plan.collect())) == [(date(2025, 3, 9), "A", "B", 4, km), (date(2025, 3, 10), "A", "B", 1, km)]
