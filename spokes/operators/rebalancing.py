"""Overnight plans that move bikes between stations, so that each opens with bikes and free docks.

A night's plan is a minimum-cost flow. Each station has a range that its opening stock should lie
in. Stations outside their range must give or take bikes; those inside may, as far as the range
allows. Nights are planned side by side, each in one task, which holds a few numbers per station;
distances are computed where they are needed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.geo import EARTH_RADIUS_KM, station_point
from spokes.operators.quality import VALID

DETOUR_KM = 1e-6  # added to every move, so that no bike goes by way of a third station

Near = Callable[[int, float], tuple[int, np.ndarray]]
Flows = list[dict[int, int]]  # for each station, numbers of bikes by the other station


def attainable_ranges(stock: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that the bikes at hand can meet, and that leave the fewest bikes missing or too many in the given ones."""
    if stock.sum() < low.sum():
        return np.minimum(stock, low), low
    if stock.sum() > high.sum():
        return high, np.maximum(stock, high)
    return low, high


def _relieve(held: np.ndarray, high: np.ndarray, price: np.ndarray, near: Near, came: Flows, went: Flows) -> None:
    """Send the bikes that stations hold above ``high`` to stations with room, at the least distance in all.

    Bikes take the shortest way to the nearest room, one path after another; a path may send earlier bikes
    elsewhere. ``price`` keeps the lengths of all ways that remain from being negative. As going straight is never
    longer, a way only turns where earlier bikes arrived, and only stations within reach of the nearest room
    are looked at.
    """
    n, reach, dearest = len(held), 1.0, price.max(initial=0)
    met = np.array([bool(c) for c in came])
    for start in np.flatnonzero(held > high).tolist():
        while held[start] > high[start]:
            far, before = np.full(n, np.inf), np.full(n, -1)
            far[start], best, end, first, last = 0, np.inf, -1, start, start + 1
            ways = [(0.0, start, True)]
            while ways and ways[0][0] < best:
                so_far, at, gives = heapq.heappop(ways)
                if so_far > far[at]:
                    continue
                if not gives:  # bikes that came here may go elsewhere instead
                    for v in came[at]:
                        if so_far < far[v]:
                            far[v], before[v], first, last = so_far, at, min(first, v), max(last, v + 1)
                            heapq.heappush(ways, (so_far, v, True))
                            if held[v] < high[v] and so_far + max(price[v], 0) < best:
                                best, end = so_far + max(price[v], 0), v
                    continue
                within = reach if best == np.inf else best - so_far - price[at] + dearest
                while True:
                    a, km = near(at, within)
                    b = a + len(km)
                    through = so_far + np.maximum(km + DETOUR_KM + price[at] - price[a:b], 0)
                    ends = np.where(held[a:b] < high[a:b], through + np.maximum(price[a:b], 0), np.inf)
                    i = int(ends.argmin())
                    needed = min(best, ends[i]) - so_far - price[at] + dearest
                    if needed <= within or b - a == n:
                        break
                    within = needed if needed < np.inf else 4 * within
                if ends[i] < best:
                    best, end = ends[i], a + i
                nearer = (through < far[a:b]) & (through <= best)
                far[a:b][nearer], before[a:b][nearer] = through[nearer], at
                first, last = min(first, a), max(last, b)
                for v in (a + np.flatnonzero(nearer & met[a:b])).tolist():
                    heapq.heappush(ways, (float(far[v]), v, False))
            price[first:last] += np.minimum(far[first:last] - best, 0)

            path, v = [], end
            while v != start:
                path.append((int(before[v]), v))
                v = int(before[v])
            bikes = int(min(held[start] - high[start], high[end] - held[end], *[came[u][v] for u, v in path if v in came[u]]))
            held[start] -= bikes
            held[end] += bikes
            for u, v in path:
                if v in came[u]:
                    came[u][v] -= bikes
                    went[v][u] -= bikes
                    if not came[u][v]:
                        del came[u][v], went[v][u]
                        met[u] = bool(came[u])
                else:
                    came[v][u] = went[u][v] = came[v].get(u, 0) + bikes
                    met[v] = True


def cheapest_flows(stock: np.ndarray, low: np.ndarray, high: np.ndarray, near: Near) -> Flows:
    """For each station, how many bikes go to which others, at the least total distance.

    ``near(station, km)`` gives the distances to a run of stations that holds all within so many km, and where the run
    begins. First, stations with too many bikes give them away; then those with too few fetch theirs, which is the
    same task with all signs and ways turned round.
    """
    low, high = attainable_ranges(stock, low, high)
    held, price = stock.copy(), np.zeros(len(stock))
    came, went = [{} for _ in stock], [{} for _ in stock]
    _relieve(held, high, price, near, came, went)
    _relieve(-held, -low, -price, near, went, came)
    return went


def cheapest_moves(stock: np.ndarray, low: np.ndarray, high: np.ndarray, km: np.ndarray) -> np.ndarray:
    """``cheapest_flows`` for a small network with a table of distances, as a table too."""
    moves = np.zeros(km.shape, np.int64)
    for u, taking in enumerate(cheapest_flows(stock, low, high, lambda at, within: (0, km[at]))):
        for v, bikes in taking.items():
            moves[u, v] = bikes
    return moves


def _night(stations: pd.DataFrame) -> pd.DataFrame:
    """The moves of one night; stations lie by latitude, so that near ones are found in a narrow band."""
    s = stations.sort_values(["lat", "station_id"], ignore_index=True)
    lat, lon = np.radians(s["lat"].to_numpy()), np.radians(s["lon"].to_numpy())

    def km(u: int | np.ndarray, v: slice | np.ndarray) -> np.ndarray:
        half = np.sin((lat[v] - lat[u]) / 2) ** 2 + np.cos(lat[u]) * np.cos(lat[v]) * np.sin((lon[v] - lon[u]) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))

    def near(at: int, within: float) -> tuple[int, np.ndarray]:
        band = within / EARTH_RADIUS_KM + 1e-12
        a, b = np.searchsorted(lat, (lat[at] - band, lat[at] + band)).tolist()
        return a, km(at, slice(a, b))

    flows = cheapest_flows(*[s[c].to_numpy(np.int64) for c in ("stock", "low", "high")], near)
    giving, taking, bikes = np.array([(u, v, n) for u, to in enumerate(flows) for v, n in to.items()], np.int64).reshape(-1, 3).T
    ids = s["station_id"].to_numpy()
    return pd.DataFrame({"plan_date": s["plan_date"].iloc[0], "from_station_id": ids[giving], "to_station_id": ids[taking], "bikes": bikes, "distance_km": km(giving, taking)})


def rebalancing_plan(readings: DataFrame, stations_valid: DataFrame, targets: DataFrame) -> DataFrame:
    """Bikes to move in each night after a day with dock readings.

    ``readings`` (station_id, at, bikes) gives each station's last stock of the day. ``targets``
    (station_id, ride_date, min_opening, max_opening, feasible) gives the range of the same weekday a week
    earlier; where there is none that can be met, a bike and a free dock are enough. Stations that aren't
    valid, have fewer than two docks, no known place or no reading that day take no part.
    """
    places = stations_valid.where((F.col("dq_status") == VALID) & (F.col("capacity") >= 2)).select("station_id", "capacity", station_point("latitude", "longitude").alias("place")).where("place IS NOT NULL")
    stock = readings.groupBy("station_id", F.date_add(F.to_date("at"), 1).alias("plan_date")).agg(F.max_by("bikes", "at").alias("stock"))
    ranges = targets.where("feasible").select("station_id", F.date_add("ride_date", 7).alias("plan_date"), "min_opening", "max_opening")
    nights = stock.join(places, "station_id").join(ranges, ["station_id", "plan_date"], "left").select(
        "plan_date", "station_id", "place.lat", "place.lon", "stock",
        F.coalesce("min_opening", F.lit(1)).cast("long").alias("low"), F.coalesce("max_opening", F.col("capacity") - 1).cast("long").alias("high"),
    )
    return nights.groupBy("plan_date").applyInPandas(_night, "plan_date date, from_station_id string, to_station_id string, bikes bigint, distance_km double")
