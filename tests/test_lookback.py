"""The lookback join on hand-made hourly weather, and its invariants on the
sample data."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lookback.functions.timeparts import floor_hour
from lookback.operators import temporal as tp
from lookback.plans.preparation import Preparation
from lookback.schemas import READING_STRUCT

T = dt.datetime
HOURLY = "airport_id bigint, obs_ts timestamp_ntz, temp_c double, sky string, visibility double, wind_speed double, weather_type string, precip double"
FLIGHTS = "origin_id bigint, dest_id bigint, dep_ts timestamp_ntz, arr_ts timestamp_ntz, delay_min double"


def weather(spark, missing=()):
    start = T(2024, 1, 1)
    rows = []
    for airport in (1, 2):
        for h in range(72):
            ts = start + dt.timedelta(hours=h)
            if (airport, ts) in missing:
                continue
            rows.append((airport, ts, float(h), "CLR", 10.0, 5.0, "", 0.0))
    return spark.createDataFrame(rows, HOURLY)


def join(spark, flights, missing=()):
    f = spark.createDataFrame(flights, FLIGHTS)
    return tp.lookback_join(f, weather(spark, missing)).collect()


def arrival(dep):
    return dep + dt.timedelta(hours=1)


@pytest.mark.parametrize(
    "dep,first,last",
    [
        (T(2024, 1, 2, 9, 5), T(2024, 1, 1, 22), T(2024, 1, 2, 9)),
        (T(2024, 1, 2, 9, 0), T(2024, 1, 1, 22), T(2024, 1, 2, 9)),
        (T(2024, 1, 2, 0, 0), T(2024, 1, 1, 13), T(2024, 1, 2, 0)),
    ],
)
def test_window_bounds(spark, dep, first, last):
    (row,) = join(spark, [(1, 2, dep, arrival(dep), 0.0)])
    assert row.wo_11h.obs_ts == first and row.wo_00h.obs_ts == last
    hours = [row[f"wo_{s:02d}h"].obs_ts for s in range(11, -1, -1)]
    assert hours == [first + dt.timedelta(hours=i) for i in range(12)]


def test_first_day_and_incomplete_buckets_drop(spark):
    late_first_day = (1, 2, T(2024, 1, 1, 23), T(2024, 1, 2, 0), 0.0)
    assert join(spark, [late_first_day]) == []
    jan2 = (1, 2, T(2024, 1, 2, 20), T(2024, 1, 2, 21), 0.0)
    jan3 = (1, 2, T(2024, 1, 3, 20), T(2024, 1, 3, 21), 0.0)
    got = join(spark, [jan2, jan3], missing={(1, T(2024, 1, 2, 11))})
    assert [r.dep_ts for r in got] == [T(2024, 1, 3, 20)]
    assert join(spark, [jan2, jan3], missing={(1, T(2024, 1, 2, 12))}) == []
    to_jan4 = (1, 2, T(2024, 1, 3, 20), T(2024, 1, 4, 1), 0.0)
    assert join(spark, [to_jan4]) == []


def test_window_coverage_keeps_flights_with_own_hours(spark):
    f = spark.createDataFrame([(1, 2, T(2024, 1, 2, 20), T(2024, 1, 2, 21), 0.0)], FLIGHTS)
    w = weather(spark, missing={(1, T(2024, 1, 2, 3))})
    assert tp.lookback_join(f, w).count() == 0
    assert tp.lookback_join(f, w, coverage=tp.COVERAGE_WINDOW).count() == 1


def test_window_coverage_with_gaps_around_the_window(spark):
    """Missing hours before or after a flight's own 12 neither drop it nor move its
    readings; one among the 12 drops it."""
    flights = [(1, 2, T(2024, 1, 2, h, 30), T(2024, 1, 2, h + 1), 0.0) for h in (0, 14, 15, 20, 22)]
    missing = {(1, T(2024, 1, 2, 3)), (1, T(2024, 1, 2, 21)), (2, T(2024, 1, 1, 12))}
    f = spark.createDataFrame(flights, FLIGHTS)
    got = tp.lookback_join(f, weather(spark, missing), coverage=tp.COVERAGE_WINDOW).orderBy("dep_ts").collect()
    assert [r.dep_ts.hour for r in got] == [0, 15, 20]
    for row in got:
        for s in range(12):
            assert row[f"wo_{s:02d}h"].obs_ts == row.dep_ts.replace(minute=0) - dt.timedelta(hours=s)
            assert row[f"wd_{s:02d}h"].obs_ts == row.arr_ts - dt.timedelta(hours=s)


def test_window_coverage_does_not_search_the_readings_per_flight(spark):
    """Searching all 36 readings of a day for each flight took longer than the join."""
    f = spark.createDataFrame([(1, 2, T(2024, 1, 2, 20), T(2024, 1, 2, 21), 0.0)], FLIGHTS)
    joined = tp.lookback_join(f, weather(spark), coverage=tp.COVERAGE_WINDOW)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "slice(_bucket_history" in plan and "filter(_bucket_history" not in plan


def test_repeated_flights_stay_repeated(spark):
    dep = T(2024, 1, 2, 9, 5)
    assert len(join(spark, [(1, 2, dep, arrival(dep), 0.0)] * 3)) == 3


def test_histories_on_sample(spark, data_root):
    joined = Preparation.from_dir(spark, os.path.join(data_root, "sf0.01")).joined
    checks = []
    for side, anchor in (("wo", "dep_ts"), ("wd", "arr_ts")):
        for s in range(12):
            slot = F.col(f"{side}_{s:02d}h")
            expected = F.timestamp_add("HOUR", F.lit(-s), floor_hour(anchor))
            checks.append((slot["obs_ts"] != expected) | slot.isNull())
    bad = joined.where(F.greatest(*[c.cast("int") for c in checks]) == 1).count()
    assert joined.count() > 0 and bad == 0
    assert joined.schema["wo_00h"].dataType.simpleString() == READING_STRUCT.simpleString()
