"""Flight cleaning and local times on hand-written rows (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from lookback.plans.preparation import Preparation
from lookback.schemas import FLIGHT_RECORD_TYPES

from rows import mismatch, spark_rows

COLS = list(FLIGHT_RECORD_TYPES) + ["_c12"]
SCHEMA = (
    "fl_date date, op_carrier string, op_carrier_fl_num int, origin_airport_id bigint, dest_airport_id bigint, "
    "crs_dep_time int, crs_elapsed_time double, arr_delay_new double, cancelled double, diverted double, "
    "weather_delay double, nas_delay double, _c12 string"
)
D = dt.date


def flight(day, dep, elapsed, delay=5.0, origin=1, dest=2, cancelled=0.0, diverted=0.0, carrier="AA", num=1, nas=None):
    return (day, carrier, num, origin, dest, dep, elapsed, delay, cancelled, diverted, None, nas, None)


@pytest.fixture
def stations(spark):
    # Airport 1 at UTC-5, airport 2 at UTC-8, airport 3 at UTC-5.
    return spark.createDataFrame([(1, 101, -5), (2, 102, -8), (3, 103, -5)], "airport_id bigint, wban bigint, time_zone int")


def prep(spark, rows, stations):
    raw = spark.createDataFrame(rows, SCHEMA)
    weather = spark.createDataFrame([], "wban bigint, obs_date int, obs_time int, dry_bulb_celsius string, sky_condition string, visibility string, wind_speed string, weather_type string, hourly_precip string")
    return Preparation.from_tables(raw, weather, stations)


def test_local_times(spark, stations):
    rows = [
        flight(D(2013, 1, 2), 905, 360.0),
        flight(D(2013, 1, 2), 5, 60.0),
        flight(D(2013, 12, 31), 2330, 300.0, origin=2, dest=3),
        flight(D(2013, 1, 2), 2400, 60.0, num=2),
        flight(D(2013, 1, 2), 975, 60.0, num=3),
        flight(D(2013, 1, 2), 60, 60.0, num=4),
    ]
    got = {(r.dep_ts, r.arr_ts) for r in prep(spark, rows, stations).flights.collect()}
    T = dt.datetime
    assert got == {
        (T(2013, 1, 2, 9, 5), T(2013, 1, 2, 12, 5)),
        (T(2013, 1, 2, 0, 5), T(2013, 1, 1, 22, 5)),
        (T(2013, 12, 31, 23, 30), T(2014, 1, 1, 7, 30)),
        (None, None),
    }


def test_cleaning_rules(spark, stations):
    day = D(2024, 2, 1)
    rows = [
        flight(day, 900, 60.0, delay=None),  # delay null -> 0
        flight(day, 901, 60.0, delay=float("nan")),  # delay NaN -> 0
        flight(day, 902, None),  # no duration: dropped
        flight(day, 903, float("nan")),  # NaN duration: dropped
        flight(day, 904, 60.0, cancelled=1.0),  # cancelled: dropped
        flight(day, 905, 60.0, diverted=None),  # null flag: dropped
        flight(day, 906, 60.0, nas=None),  # repeat differing as null vs 0: one row
        flight(day, 906, 60.0, nas=0.0),
        flight(day, 907, 60.0, carrier="AA"),  # repeat differing in carrier: two rows
        flight(day, 907, 60.0, carrier="BB"),
        flight(day, 908, 60.0, dest=99),  # unknown airport: dropped
    ]
    got = sorted((r.dep_ts.minute, r.delay_min) for r in prep(spark, rows, stations).flights.collect())
    assert got == [(0, 0.0), (1, 0.0), (6, 5.0), (7, 5.0), (7, 5.0)]


def test_airport_list_ignores_dropped_flights(spark, stations):
    day = D(2024, 2, 1)
    rows = [flight(day, 900, 60.0, origin=1, dest=2), flight(day, 900, 60.0, origin=3, dest=99)]
    got = {(r.airport_id, r.wban) for r in prep(spark, rows, stations).airports.collect()}
    assert got == {(1, 101), (2, 102)}


def test_broadcast_bound_does_not_change_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    small = Preparation.from_dir(spark, data_dir)
    shuffled = Preparation.from_dir(spark, data_dir, broadcast_rows=0)
    assert not shuffled.stations_small
    _, a = spark_rows(small.joined)
    _, b = spark_rows(shuffled.joined)
    assert len(a) > 0
    assert mismatch(a, b) is None
