"""Estimates checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

from stationstats import queries as Q
from stationstats.operators import lines as L
from stationstats.sources import tables as T


def test_station_count_estimate_within_five_percent(spark, sf001):
    est = Q.approx_station_count(spark, sf001).collect()[0].stations_estimate
    exact = L.temperature_readings(T.landed_lines(spark, sf001)).select("station_id").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_quantile_ranks_within_one_percent(spark, sf001):
    readings = L.temperature_readings(T.landed_lines(spark, sf001))
    values: dict[str, list[float]] = {}
    for r in readings.where("element = 'TMAX' and not isnan(value)").collect():
        values.setdefault(r.station_id, []).append(r.value)
    for row in Q.approx_tmax_quantiles(spark, sf001).collect():
        vs = sorted(values[row.station_id])
        n = len(vs)
        assert row.readings == n
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters_bounds(spark, sf001):
    parsed = L.parsed_lines(T.landed_lines(spark, sf001)).select("station_id").collect()
    counts = Counter(r.station_id for r in parsed)
    n = sum(counts.values())
    got = {r.station_id: r.lines_estimate for r in Q.heavy_hitter_stations(spark, sf001).collect()}
    for station, c in counts.items():
        if c >= 0.01 * n:
            assert station in got
        if c < 0.005 * n:
            assert station not in got
    for station, est in got.items():
        assert abs(est - counts[station]) <= 0.001 * n
