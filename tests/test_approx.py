"""Approximate reports within their stated error of a brute-force exact answer."""

import math

from spokes.jobs import layers, reports


def test_daily_riders_within_five_percent(spark, sf):
    approx = {r.ride_date: r.riders for r in reports.approx_daily_riders(spark, sf).collect()}
    rows = layers.validated(spark, sf).rentals.select("user_id", "start_time").collect()
    exact: dict = {}
    for r in rows:
        if r.user_id is not None and r.start_time is not None:
            exact.setdefault(r.start_time.date(), set()).add(r.user_id)
    assert set(approx) == set(exact)
    for day, users in exact.items():
        assert abs(approx[day] - len(users)) <= 0.05 * len(users)


def test_duration_quantiles_within_one_percent_of_rank(spark, sf):
    got = {r.start_station_id: r for r in reports.approx_duration_quantiles(spark, sf).collect()}
    groups: dict = {}
    for r in layers.validated(spark, sf).rentals.select("start_station_id", "duration_sec").collect():
        if r.duration_sec is not None and r.duration_sec > 0:
            groups.setdefault(r.start_station_id, []).append(r.duration_sec)
    assert set(got) == set(groups)
    for station, durations in groups.items():
        durations.sort()
        n = len(durations)
        assert got[station].trips == n
        for q, value in ((0.5, got[station].p50), (0.9, got[station].p90), (0.99, got[station].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(durations) if d == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
