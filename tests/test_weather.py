"""Hourly resampling: de-duplication, day means, imputation and the hourly pick,
on readings made up for the test."""

from __future__ import annotations

import datetime as dt

from lookback.operators import weather as wx

RAW = "wban bigint, obs_date int, obs_time int, dry_bulb_celsius string, sky_condition string, visibility string, wind_speed string, weather_type string, hourly_precip string"


def reading(time, temp, vis, wind, precip, day=20240102, sky="CLR", wtype=" "):
    return (7, day, time, temp, sky, vis, wind, wtype, precip)


def hourly(spark, rows):
    df = spark.createDataFrame(rows, RAW)
    return sorted(
        (r.obs_ts, r.temp_c, r.visibility, r.wind_speed, r.precip) for r in wx.hourly_from_raw(df, "wban").collect()
    )


def test_imputation_and_hourly_pick(spark):
    rows = [
        reading(15, "10", "10", "4", "T"),
        reading(53, "20", "6", "7", "0.5"),
        reading(153, "M", "2", "VR", "0"),
        reading(253, "90", "M", "M", "M"),
    ]
    T = dt.datetime
    assert hourly(spark, rows) == [
        (T(2024, 1, 2, 0), 10.0, 10.0, 4.0, 0.0),
        (T(2024, 1, 2, 1), 15.0, 2.0, -1.0, 0.0),
        (T(2024, 1, 2, 2), 90.0, 8.0, 5.5, 0.25),
    ]


def test_day_without_complete_reading_vanishes(spark):
    rows = [reading(153, "M", "2", "VR", "0"), reading(253, "90", "M", "M", "M")]
    assert hourly(spark, rows) == []


def test_same_minute_survivor_is_least(spark):
    rows = [reading(53, "5", "9", "3", "0"), reading(53, "4", "9", "3", "0"), reading(53, "M", "1", "3", "0")]
    assert [r[1] for r in hourly(spark, rows)] == [4.0]


def test_invalid_hour_feeds_means_but_drops(spark):
    rows = [reading(53, "10", "10", "4", "0"), reading(2453, "30", "10", "4", "0"), reading(153, "M", "10", "4", "0")]
    got = hourly(spark, rows)
    assert [r[0].hour for r in got] == [0, 1]
    assert got[1][1] == 20.0
