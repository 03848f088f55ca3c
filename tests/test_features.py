"""Labels, calendar parts, weather flags and the size of the feature vector."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lookback.functions.timeparts import week_of_month_day
from lookback.operators import features as ft
from lookback.operators.drift import feature_drift
from lookback.plans.preparation import Preparation

from rows import mismatch, spark_rows


def test_label_threshold(spark):
    df = spark.createDataFrame([(14.9,), (15.0,), (None,)], "delay_min double")
    assert [r[0] for r in df.select(ft.label_expr("delay_min", 15)).collect()] == [0, 1, 0]


def test_week_of_month_day(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 7, 8, 9, 31)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    assert [r[0] for r in df.select(week_of_month_day("ts")).collect()] == [1, 7, 1, 2, 3]


def test_weather_flags_are_literal_substrings(spark):
    df = spark.createDataFrame([("-FZRA FG+",), ("FG",), ("",), (None,), ("SN FZFG",)], "t string")
    rows = df.select(*ft.weather_type_flag_columns("t")).collect()
    assert rows[0].asDict() == {"ra": 1, "sn": 0, "fg_plus": 1, "wind": 0, "fzdz": 0, "fzra": 1, "fzfg": 0}
    assert all(sum(r) == 0 for r in rows[1:4])
    assert rows[4].asDict() == {"ra": 0, "sn": 1, "fg_plus": 0, "wind": 0, "fzdz": 0, "fzra": 0, "fzfg": 1}


@pytest.fixture(scope="module")
def joined(spark, data_root):
    return Preparation.from_dir(spark, os.path.join(data_root, "sf0.001")).joined


@pytest.mark.parametrize("origin,dest,size", [(0, 0, 34), (2, 5, 132), (11, 11, 342), (None, None, 6)])
def test_feature_count(joined, origin, dest, size):
    text, numeric = ft.feature_roles(ft.feature_table(joined, 15, origin, dest))
    assert len(text) + len(numeric) == size


def test_range_outside_lookback_is_rejected(joined):
    with pytest.raises(ValueError):
        ft.select_hour_slots(joined, 12, 5)


def test_slot_selection_order(joined):
    cols = ft.select_hour_slots(joined).columns
    assert cols[:3] == ["wo_00h", "wo_01h", "wo_02h"] and cols[3:9] == [f"wd_0{i}h" for i in range(6)]


def test_feature_table_values(joined):
    table = ft.feature_table(joined)
    first = joined.limit(1).collect()[0]
    f = ft.feature_table(joined.limit(1)).collect()[0]
    assert f.origin_id == str(first.origin_id)
    assert f.wo_00h_temp_c == first.wo_00h.temp_c
    assert f.wd_05h_hour == first.wd_05h.obs_ts.hour
    assert f.label == (1 if first.delay_min >= 15 else 0)
    assert table.columns[:7] == ["origin_id", "dest_id", "dep_hour", "arr_hour", "dep_year", "arr_year", "label"]


def test_drift_against_counting_shares(spark):
    nan = float("nan")
    rows = [(True, "a", 1.0, None), (True, "b", 2.0, None), (True, None, nan, 1), (False, "a", 1.0, 1), (False, "a", 3.0, 2), (False, "c", 3.0, 2)]
    table = spark.createDataFrame(rows, "recent boolean, text string, number double, partly int")
    table = table.withColumn("same", F.lit(7))
    got = {r["column_name"]: r["distance"] for r in feature_drift(table, "recent").collect()}
    # text: shares 1/2, 1/2, 0 and 2/3, 0, 1/3; number: at most 2.0 all against a third.
    assert got == pytest.approx({"text": 0.5, "number": 2 / 3, "partly": 2 / 3, "same": 0.0})
    empty = {r["column_name"]: r["distance"] for r in feature_drift(table.where("recent"), "recent").collect()}
    assert set(empty.values()) == {None}


def test_features_need_only_their_own_hours(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    whole = Preparation.from_dir(spark, data).joined
    short = Preparation.from_dir(spark, data, hours=3, dest_hours=6).joined
    assert [c for c in short.columns if c.startswith("w")] == [f"wo_{h:02d}h" for h in (2, 1, 0)] + [f"wd_{h:02d}h" for h in range(5, -1, -1)]
    got, want = spark_rows(ft.feature_table(short))[1], spark_rows(ft.feature_table(whole))[1]
    assert want and mismatch(got, want) is None
