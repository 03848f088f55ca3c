"""Estimates from similar airports: pairs are compared in tiles, with the results
of comparing them one by one."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from lookback.operators import similar

START = dt.datetime(2024, 2, 1)


@pytest.fixture(scope="module")
def readings():
    """Invented temperatures of nine airports; each lacks some hours, one never changes."""
    random = np.random.default_rng(5)
    common = random.normal(8, 5, 300)
    temps = {a: np.round(common + random.normal(a, 1 + a / 3, 300), 1) for a in range(1, 9)} | {9: np.full(300, 4.1)}
    return {a: {h: float(t) for h, t in enumerate(row) if random.random() > 0.1} for a, row in temps.items()}


def _tables(spark, readings):
    rows = [(a, START + dt.timedelta(hours=h), t) for a, row in readings.items() for h, t in row.items()]
    gaps = [(a, START + dt.timedelta(hours=h)) for a, row in readings.items() for h in range(300) if h not in row]
    zones = [(a, -6 if a != 8 else -5) for a in readings]
    return (
        spark.createDataFrame(rows, "airport_id long, obs_ts timestamp_ntz, temp_c double"),
        spark.createDataFrame(gaps, "airport_id long, obs_ts timestamp_ntz"),
        spark.createDataFrame(zones, "airport_id long, time_zone int"),
    )


def test_tiles_give_what_single_pairs_give(spark, readings, monkeypatch):
    monkeypatch.setattr(similar, "TILE_AIRPORTS", 3, raising=False)
    weather, missing, zones = _tables(spark, readings)
    pairs = {}
    for a in range(1, 8):
        for b in set(range(1, 8)) - {a}:
            x, y = np.array([(readings[a][h], readings[b][h]) for h in readings[a] if h in readings[b]]).T
            pairs[a, b] = round(float(np.corrcoef(x, y)[0, 1]), 6), x.mean() - y.mean()
    found = similar.similar_airports(weather, zones)
    got = {(r.airport_id, r.donor_id): (r.correlation, r.shift) for r in found.collect()}
    assert got.keys() == pairs.keys()
    assert all(got[k] == pytest.approx(pairs[k], abs=2e-6) for k in pairs)

    for r in similar.fill_from_similar(weather, missing, found).collect():
        hour = int((r.obs_ts - START).total_seconds() // 3600)
        offers = [(-pairs[r.airport_id, b][0], b) for b in range(1, 8) if (r.airport_id, b) in pairs and hour in readings[b]]
        if not offers:
            assert (r.donor_id, r.correlation, r.temp_c) == (None, None, None)
            continue
        donor = min(offers)[1]
        assert r.donor_id == donor
        assert math.isclose(r.temp_c, readings[donor][hour] + pairs[r.airport_id, donor][1], abs_tol=1e-6)


def test_airports_are_not_paired_hour_by_hour(spark, readings):
    weather, _, zones = _tables(spark, readings)
    plan = similar.similar_airports(weather, zones)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "obs_ts" in line]
